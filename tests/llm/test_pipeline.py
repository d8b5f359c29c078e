"""End-to-end pipeline tests, plus tests of every operator on empty tables and conflicting column names.

The credential in the test data is fake.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, repeat, unhex

import corpus_pipeline
from brickbeta.llm.bpe import decode_ids, encode_texts
from brickbeta.llm.columns import with_computed_columns
from brickbeta.llm.decontamination import find_leaks
from brickbeta.llm.embeddings import group_similar_vectors
from brickbeta.llm.licenses import scan_licenses
from brickbeta.llm.quality import fit_quality_model, score_quality
from brickbeta.llm.queries import chat_round_trip
from brickbeta.llm.secret_scan import scan_secrets
from brickbeta.llm.substrings import remove_repeated_passages
from brickbeta.llm.tables import Corpus
from brickbeta.llm.token_store import read_token_store, write_token_store
from brickbeta.storage.scratch import checkpoint, create_scratch_folder, scratch_scope
from tests.llm.support import documents, generate_text, stored
from tests.support import assert_rows_equal

CONFLICTING_COLUMNS = """
    key row salt Score count kept n_kept place words leaks contaminated text_key runs root node original masked
    token_ids decoded n_words parts a.b
""".split()
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def generate_paragraphs(seed):
    return "\n".join(
        f"{generate_text(f'{seed} {line}', 20).capitalize()}." for line in range(8)
    )


def test_pipeline_applies_all_stages(spark, sample_tables, tmp_path):
    corpus = Corpus(spark, sample_tables)
    benchmark_text = stored(sample_tables, "benchmark", "text")[0][0]
    injected_docs = {
        -9: generate_paragraphs("clean"),
        -8: generate_paragraphs("clean"),
        -7: generate_paragraphs("clean") + " One more remark.",
        -6: generate_text("junk", 100).upper().replace(" ", "!! "),
        -5: f"{generate_paragraphs('leak')} {benchmark_text}",
        -4: f"{generate_paragraphs('secret')} Use password=madeUpForTheTest1 there.",
        -3: None,
    }
    corpus.documents.union(documents(spark, list(injected_docs.items()))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus.labels.write.parquet(str(tmp_path / "labels.parquet"))
    corpus.benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    result = spark.read.parquet(str(tmp_path / "tokens"))
    retained_docs = decode_ids(result.filter("doc_id < 0")).select("doc_id", "decoded")
    assert_rows_equal(
        retained_docs,
        [
            (-9, injected_docs[-9]),
            (-4, injected_docs[-4].replace("madeUpForTheTest1", "<SECRET>")),
        ],
    )
    assert (
        result.filter("restores_text").count()
        == result.count()
        > 0.6 * corpus.documents.count()
    )


@pytest.mark.parametrize("name", ["quality", "near_duplicates", "secrets", "tokens"])
def test_stage_limits_arrow_batch_size_without_truncating_text(
    spark, sample_tables, name
):
    def measure_batch(texts):
        return [
            [texts.get_total_buffer_size()] * len(texts),
            list(map(len, texts.to_pylist())),
        ]

    session = spark.newSession()
    texts = session.range(0, 1001, 1, 1).selectExpr(
        "repeat('a', IF(id = 500, 1000000, 10000)) AS text"
    )
    with scratch_scope():
        STAGES[name](
            session, documents(session, [generate_paragraphs(0)]), sample_tables
        )
        batch_metrics = with_computed_columns(
            texts, measure_batch, [col("text")], "batch_bytes bigint, n_chars bigint"
        )
        max_batch_bytes, n_chars = batch_metrics.agg(
            F.max("batch_bytes"), F.sum("n_chars")
        ).first()
    assert max_batch_bytes < 2_000_000 and n_chars == 11_000_000
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None


def test_stage_preserves_session_arrow_batch_limit(spark, sample_tables):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_SETTING, "8m")
    with scratch_scope():
        corpus_pipeline.mask_credentials(
            session, documents(session, [generate_paragraphs(0)]), sample_tables
        )
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING) == "8m"


def store_and_read(spark, docs, _):
    path = create_scratch_folder(spark, "tokens")
    write_token_store(docs, path, end_id=0)
    return read_token_store(spark, path)


OPERATORS = {
    "passages": lambda spark, docs, _: remove_repeated_passages(docs),
    "licenses": lambda spark, docs, _: scan_licenses(docs),
    "scores": lambda spark, docs, _: score_quality(
        docs, fit_quality_model(docs, docs.withColumn("quality", lit(1)))
    ),
    "round trip": lambda spark, docs, _: decode_ids(encode_texts(docs)),
    "store": store_and_read,
    "vectors": lambda spark, docs, _: group_similar_vectors(
        docs.selectExpr(
            "*",
            "doc_id AS vec_id",
            "array(1.0D, length(text)) AS embedding",
            "0 AS label",
        )
    ),
    "chat": lambda spark, docs, _: chat_round_trip(
        docs.selectExpr("*", "doc_id AS conv_id", "0 AS turn", "lang AS role")
    ),
    "leaks": lambda spark, docs, _: find_leaks(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "findings": lambda spark, docs, _: scan_secrets(docs),
}
STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = [
    *[(1, generate_paragraphs(1))] * 2,
    (1, generate_paragraphs(2)),
    (2, generate_paragraphs(1)),
    (None, generate_paragraphs(3)),
]
EDGE_CASE_ROWS += [(3, None), (4, "")]
EXPECTED_ROW_COUNTS = {"chat": 6, "quality": 5, "near_duplicates": 5}


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    invalid_utf8_df = documents(spark, [(5, "")]).withColumn(
        "text", repeat(unhex(lit("FF2420")).cast("string"), 99)
    )
    df = (
        documents(spark, EDGE_CASE_ROWS)
        .union(invalid_utf8_df)
        .withColumn("tags", create_map(lit("a"), lit(1)))
    )
    df = df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))
    return checkpoint(df if request.param == "odd" else df.limit(0))


@pytest.fixture(scope="module")
def results(spark, docs, sample_tables):
    """Run the operators concurrently, since query planning dominates their runtime on small tables."""

    def run_operator(operator):
        result = operator(spark, docs, sample_tables)
        return result.dtypes, result.collect()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_operator, operator)
            for name, operator in (STAGES | OPERATORS).items()
        }


@pytest.mark.parametrize("name", [*STAGES, *OPERATORS])
def test_handles_edge_case_and_empty_tables(docs, results, name):
    dtypes, rows = results[name].result()
    assert len(rows) == (
        0 if docs.isEmpty() else EXPECTED_ROW_COUNTS.get(name, len(EDGE_CASE_ROWS) + 1)
    )
    if name in list(STAGES)[:-1]:
        assert dtypes == docs.dtypes and all(
            row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS
        )
