"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder containing the labels
and the benchmark. All stages except the last preserve their input columns. Empty input produces empty output.

The stages share executors. Once the joins have filled the JVM heap, Python workers are limited to the memory outside
it, so stages that run Python process text in small batches.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from brickbeta.llm.bpe import encode_and_decode
from brickbeta.llm.columns import use_small_batches, sanitize_text
from brickbeta.llm.decontamination import drop_contaminated
from brickbeta.llm.minhash import MinHash, drop_near_duplicates
from brickbeta.llm.quality import drop_low_quality
from brickbeta.llm.queries import fit_corpus_quality_model
from brickbeta.llm.secret_scan import mask_secrets
from brickbeta.llm.tables import Corpus
from brickbeta.storage.scratch import create_scratch_folder, scratch_scope
from brickbeta.storage.sinks import write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the corpus labels, including null and blank texts."""
    use_small_batches(spark)
    return drop_low_quality(docs, fit_corpus_quality_model(Corpus(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (at least 80% similar). Rows without an ID or words are not clustered."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document and update ``n_chars``. All rows are kept, and null text remains null."""
    use_small_batches(spark)
    return mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (none for null text) and record a round-trip check in ``restores_text``."""
    use_small_batches(spark)
    decoded = encode_and_decode(docs.select("doc_id", "text"))
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return decoded.select(
        "doc_id",
        "token_ids",
        n_tokens,
        (col("decoded") == sanitize_text()).alias("restores_text"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", mask_credentials),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents.

    Each result is written as Parquet to the shared scratch folder and read back. A stage's intermediate data is
    deleted as soon as its result is written.
    """
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        output_path = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = write_parquet(stage(spark, docs, sf_dir), output_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn a folder of raw documents into token ids for training."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the Parquet folder for the token ids")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    with scratch_scope():
        write_parquet(run(spark, args.corpus), args.output)


if __name__ == "__main__":
    main()
