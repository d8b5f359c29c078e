"""Named queries that run each operator over a corpus directory and return one summary row per input.

Texts and id lists are reported as digests, so two runs can be compared without transferring the corpus.
``queries_sql`` contains plain SQL equivalents of the deduplication queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from brickbeta.llm.bpe import encode_and_decode
from brickbeta.llm.chat import (
    format_conversations,
    extract_spans,
    parse_turns,
    text_parts,
)
from brickbeta.llm.decontamination import find_leaks
from brickbeta.llm.embeddings import group_similar_vectors
from brickbeta.llm.license_templates import BASE_PHRASES
from brickbeta.llm.licenses import scan_licenses
from brickbeta.llm.minhash import MinHash, group_near_duplicates
from brickbeta.llm.quality import (
    MIN_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from brickbeta.llm.secret_scan import BASE_PATTERNS, scan_secrets
from brickbeta.llm.substrings import remove_repeated_passages
from brickbeta.llm.tables import Corpus
from brickbeta.llm.token_store import read_token_store, write_token_store
from brickbeta.storage.scratch import create_scratch_folder


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and summarize the retained text."""
    deduplicated = remove_repeated_passages(
        Corpus(spark, data_dir).documents, min_words=50
    )
    # The pattern skips single spaces to avoid one replacement per word.
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document mentions, and separately report the positions of the three base phrases."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scanned = scan_licenses(Corpus(spark, data_dir).documents)
    scanned = scanned.withColumn(
        "base",
        F.filter("licenses", lambda match: match["template"] < len(BASE_PHRASES)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_corpus_quality_model(corpus: Corpus) -> QualityModel:
    """Fit the quality model on three quarters of the labels, holding out the rest for evaluation."""
    return fit_quality_model(corpus.documents, corpus.labels.filter(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    corpus = Corpus(spark, data_dir)
    scored = score_quality(corpus.documents, fit_corpus_quality_model(corpus))
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on five-word shingles, and keep the first of each group."""
    return group_near_duplicates(
        Corpus(spark, data_dir).documents, MinHash(threshold=0.85)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode it back to text."""
    decoded = encode_and_decode(Corpus(spark, data_dir).documents)
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store with end-of-document id 0, then read it back and summarize it."""
    path = create_scratch_folder(spark, "tokens")
    write_token_store(Corpus(spark, data_dir).documents, path, end_id=0)
    stored = read_token_store(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and cosine similarity >= 0.98, and keep the first of each group."""
    return group_similar_vectors(Corpus(spark, data_dir).embeddings, min_cosine=0.98)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations of plain ``text`` turns, then parse them back and summarize the turns and loss spans."""

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_segments(column_name: str) -> Column:
        """Concatenate a conversation's segments in order, because a digest cannot be computed per segment."""
        return array_join(
            sort_array(collect_list(struct("segment", column_name)))[column_name], ""
        )

    formatted = format_conversations(
        turns.select("conv_id", "turn", "role", text_parts().alias("parts"))
    )
    parsed = formatted.withColumn("turns", parse_turns(col("formatted")))
    parsed = parsed.withColumn(
        "listing", array_join(transform("turns", serialize_turn), "")
    )
    parsed = parsed.withColumn(
        "learned", array_join(extract_spans(col("formatted"), col("loss_spans")), "")
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sha2(concat_segments("listing"), 256).alias("turns_sha256"),
        F.sum(length("learned")).alias("loss_chars"),
        sha2(concat_segments("learned"), 256).alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    corpus = Corpus(spark, data_dir)
    return find_leaks(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, and separately summarize matches of the three base patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        formatted = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    return scan_secrets(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
