"""Detect benchmark contamination in documents, using only built-in Spark functions.

A window is a span of a document with the same word count as some benchmark item. Windows and items are fingerprinted
with a SimHash of their weighted word shingles. Multi-index hashing finds all items of a window's size within the
Hamming radius, and these candidates are verified by the exact weighted Jaccard similarity of their shingles.

There is one window per position and item size, far too many to fingerprint. A window cannot reach the threshold if its
shingles are mostly out of vocabulary (OOV, absent from the whole benchmark), or if none occur in an item of its size,
so such windows are pruned without affecting the results. Duplicate texts are searched once.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from brickbeta.llm.columns import sanitize_text, with_lookup_columns
from brickbeta.llm.simhash import HammingIndex, add_votes, fingerprint, zero_votes
from brickbeta.operators.lookups import MAX_BROADCAST_ROWS, join_lookup
from brickbeta.storage.scratch import checkpoint, repartition_for_write

# Long regions are split into overlapping chunks ("stretches") with a stride of at least this many window starts.
STRETCH_STARTS = 256
# Bloom filter size in 64-bit words. A benchmark with more shingles than this is too large to broadcast, so rows are
# prefiltered before the join.
FILTER_WORDS = MAX_BROADCAST_ROWS

# A term is encoded as shingle id * _WEIGHT_RANGE + shingle weight. OOV shingles have id 0.
_WEIGHT_RANGE = 64
_ROUNDING = 1e-9
_STRETCH = ["key", "first"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for contamination detection.

    A window matches an item if the weighted Jaccard similarity of their shingle multisets reaches ``min_similarity``.
    A shingle's weight is 1 + floor(log2(inverse document frequency across items)), which downweights wording shared by
    many items. Exact matches are always found. With the default radius, candidate recall is about 99% for windows with
    a similarity of exactly 0.8; increase the radius when lowering the threshold.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    index: HammingIndex = HammingIndex()

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("The least similarity must be above 0 and at most 1")


@dataclass(frozen=True)
class _BenchmarkIndex:
    """The shingle vocabulary (``term`` and item ``sizes``) and fingerprinted items. Sizes are measured in shingles."""

    shingles: DataFrame
    n_shingles: int
    items: DataFrame
    shortest: int
    longest: int
    foreign_term: int


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``leaks``, the ``benchmark`` items found anywhere in each text, and a ``contaminated`` flag.

    Text is lowercased and tokenized into runs of letters, marks and digits, so matching ignores case, punctuation and
    whitespace. Each leak has the ``item_id`` and the best window's ``first_word`` (zero-based), ``n_words`` and
    ``similarity``.

    Null or empty texts are never flagged. Items shorter than one shingle are ignored because they could match by
    chance. Items with identical words are deduplicated and reported under their smallest id. The result for a row
    depends only on its text, even if its id is null or duplicated.
    """
    docs_with_leaks = with_lookup_columns(
        docs.drop("contaminated"),
        _text_hash(),
        _find_leaks_by_key(docs, benchmark, search),
    )
    return docs_with_leaks.withColumns(
        {"contaminated": isnotnull("leaks"), "leaks": coalesce("leaks", array())}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving the input columns."""
    flagged = find_leaks(
        docs.select("text", struct("*").alias("original")), benchmark, search
    )
    return flagged.filter(~col("contaminated")).select("original.*")


def _text_hash() -> Column:
    """Return a 128-bit hash of the ``text`` column."""
    return struct(xxhash64("text").alias("high"), xxhash64(lit(1), "text").alias("low"))


def _split_words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its start position (``place``) and ``hash``."""
    last_start = F.size("words") - width
    exploded = rows.withColumn(
        "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    words = [col("words")[col("place") + offset] for offset in range(width)]
    return exploded.withColumns(
        {"shingle": concat_ws(" ", *words), "hash": xxhash64(*words)}
    ).drop("words")


def _collect_sorted_shingles() -> Column:
    return sort_array(collect_list(struct("place", "hash", "term"))).alias("shingles")


def _term_weight(term: Column) -> Column:
    return term % _WEIGHT_RANGE


def _total_weight(terms: Column) -> Column:
    return aggregate(
        terms, lit(0).cast("bigint"), lambda acc, term: acc + _term_weight(term)
    )


def _build_benchmark_index(benchmark: DataFrame, width: int) -> _BenchmarkIndex:
    distinct_items = repartition_for_write(
        benchmark.groupBy(_split_words().alias("words")).agg(
            F.min("item_id").alias("item_id")
        )
    )
    numbered_items = distinct_items.withColumns(
        {"item": monotonically_increasing_id(), "size": F.size("words") - width + 1}
    )
    item_shingles = checkpoint(_explode_shingles(numbered_items, width))
    stats = item_shingles.agg(
        count("*"), count_if(col("place") == 0), F.min("size"), F.max("size")
    ).first()
    n_shingles, n_items, min_size, max_size = (stat or 0 for stat in stats)

    sizes = sort_array(collect_set("size")).alias("sizes")
    frequencies = repartition_for_write(
        item_shingles.groupBy("shingle", "hash").agg(
            count_distinct("item").alias("n_items"), sizes
        )
    )
    weight = length(F.bin(floor(n_items / col("n_items"))))
    term = (monotonically_increasing_id() + 1) * _WEIGHT_RANGE + weight
    vocabulary = checkpoint(
        frequencies.select("shingle", "hash", term.alias("term"), "sizes")
    )

    shingles_by_item = (
        join_lookup(item_shingles, vocabulary, ["shingle", "hash"])
        .groupBy("item", "item_id")
        .agg(_collect_sorted_shingles())
    )
    votes = aggregate(
        "shingles",
        zero_votes(),
        lambda acc, shingle: add_votes(
            acc, shingle["hash"], _term_weight(shingle["term"])
        ),
    )
    items = shingles_by_item.select(
        "item",
        "item_id",
        F.size("shingles").alias("size"),
        fingerprint(votes, zero_votes()).alias("item_print"),
        sort_array("shingles.term").alias("item_terms"),
    )
    return _BenchmarkIndex(
        vocabulary,
        n_shingles,
        checkpoint(repartition_for_write(items)),
        min_size,
        max_size,
        n_items.bit_length(),
    )


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return the ``leaks`` of each contaminated text, keyed by text hash (``key``)."""
    benchmark_index = _build_benchmark_index(benchmark, search.shingle_words)
    hamming_index = search.index
    texts = docs.select(_text_hash().alias("key"), "text")
    chunks = checkpoint(
        _chunk_regions(
            texts,
            _find_candidate_regions(texts, benchmark_index, search),
            benchmark_index,
            search.shingle_words,
        )
    )

    indexed_items = benchmark_index.items.withColumn(
        "block", explode(hamming_index.filing_keys(col("item_print")))
    )
    probes = _windows(chunks, search).withColumn(
        "block", explode(hamming_index.lookup_keys(col("print")))
    )
    matches = join_lookup(
        probes,
        indexed_items.select("size", "block", "item", "item_print"),
        ["size", "block"],
    )
    matches = matches.filter(
        hamming_index.is_within_radius(col("print"), col("item_print"))
    )
    candidates = matches.groupBy(*_STRETCH, "item").agg(
        collect_set("start").alias("starts")
    )

    candidates = candidates.join(
        chunks.select(*_STRETCH, col("shingles.term").alias("terms")), _STRETCH
    )
    best_windows = _select_best_windows(
        join_lookup(candidates, benchmark_index.items, ["item"])
    )
    n_words = (col("size") + search.shingle_words - 1).alias("n_words")
    leak = struct("item_id", "first_word", n_words, "similarity")
    verified = best_windows.filter(col("similarity") >= search.min_similarity)
    return verified.groupBy("key").agg(sort_array(collect_list(leak)).alias("leaks"))


def _apply_bloom_filter(df: DataFrame, shingles: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` passes a Bloom filter of ``shingles``. Each shingle sets four bits of one 64-bit word."""
    slot = shiftrightunsigned("hash", 24) % FILTER_WORDS
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftrightunsigned("hash", shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = broadcast(
        shingles.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("word"))
    )
    return df.join(
        bloom_filter,
        (slot == col("slot")) & (col("word").bitwiseAND(mask) == mask),
        "semi",
    )


def _find_candidate_regions(
    texts: DataFrame, benchmark_index: _BenchmarkIndex, search: LeakSearchConfig
) -> DataFrame:
    """Find each text's candidate ``regions``: shingle ranges outside which no window can reach the threshold.

    OOV shingles have the maximum weight, so the threshold also bounds the number of OOV shingles in a window.
    """
    max_oov_ratio = 1 - search.min_similarity + _ROUNDING
    max_oov = math.floor(max_oov_ratio * benchmark_index.longest)
    shingle_hashes = _explode_shingles(
        texts.select("key", _split_words().alias("words")), search.shingle_words
    ).drop("shingle")
    if benchmark_index.n_shingles > FILTER_WORDS:
        shingle_hashes = _apply_bloom_filter(shingle_hashes, benchmark_index.shingles)
    matches = (
        join_lookup(
            shingle_hashes, benchmark_index.shingles.select("hash"), ["hash"], "semi"
        )
        .select("key", "place")
        .distinct()
    )

    window_spec = Window.partitionBy("key").orderBy("place")
    matches = matches.withColumn(
        "opens", col("place") - lag("place").over(window_spec) > max_oov + 1
    )
    regions = matches.withColumn("region", count_if("opens").over(window_spec)).groupBy(
        "key", "region"
    )
    margin = least(
        floor(count("*") * max_oov_ratio / search.min_similarity), lit(max_oov)
    ).cast("int")
    regions = regions.agg(
        struct(
            (F.min("place") - margin).alias("low"),
            (F.max("place") + margin).alias("high"),
        ).alias("bounds"),
        count("*").alias("n_known"),
    )
    regions = regions.filter(
        col("n_known") >= (1 - max_oov_ratio) * benchmark_index.shortest
    )
    return repartition_for_write(
        regions.groupBy("key").agg(sort_array(collect_list("bounds")).alias("regions"))
    )


def _chunk_regions(
    texts: DataFrame, regions: DataFrame, benchmark_index: _BenchmarkIndex, width: int
) -> DataFrame:
    """Split regions into bounded-length chunks of ``shingles``, each starting at position ``first``.

    ``sizes`` lists the sizes of the items that share at least one shingle with the chunk.

    Positions beyond either end of a text are padded with OOV shingles, so a text that covers most of an item still
    yields a full-size window.
    """
    stride = max(STRETCH_STARTS, benchmark_index.longest)
    chunks = join_lookup(texts, regions, ["key"]).select(
        "key", "regions", _split_words().alias("words")
    )
    chunks = chunks.select("key", "words", inline("regions"))
    chunks = chunks.withColumn("first", explode(sequence("low", "high", lit(stride))))
    start = col("first")
    end = least(col("first") + stride + benchmark_index.longest, col("high")) + width
    clamped_start = greatest(start, lit(0))
    padded_words = concat(
        array_repeat(lit(""), clamped_start - start),
        F.slice("words", clamped_start + 1, end - clamped_start),
        array_repeat(lit(""), end - greatest(F.size("words"), clamped_start)),
    )
    chunk_shingles = _explode_shingles(
        chunks.select(*_STRETCH, padded_words.alias("words")).distinct(), width
    )
    chunk_terms = join_lookup(
        chunk_shingles, benchmark_index.shingles, ["shingle", "hash"], "left"
    ).fillna(benchmark_index.foreign_term, "term")
    sizes = sort_array(array_distinct(flatten(collect_set("sizes")))).alias("sizes")
    return repartition_for_write(
        chunk_terms.groupBy(*_STRETCH).agg(_collect_sorted_shingles(), sizes)
    )


def _prefix_sums(shingles_col: str) -> Column:
    """Compute prefix sums of total ``weight``, in-vocabulary weight (``known``) and ``votes``, with a leading zero entry."""

    def make_entry(weight: Column, known_weight: Column, votes: Column) -> Column:
        return array(
            struct(
                weight.alias("weight"),
                known_weight.alias("known"),
                votes.alias("votes"),
            )
        )

    def accumulate(acc: Column, shingle: Column) -> Column:
        previous = element_at(acc, -1)
        weight = _term_weight(shingle["term"])
        known_weight = previous["known"] + when(
            shingle["term"] > _WEIGHT_RANGE, weight
        ).otherwise(0)
        votes = add_votes(previous["votes"], shingle["hash"], weight)
        return concat(acc, make_entry(previous["weight"] + weight, known_weight, votes))

    zero = lit(0).cast("bigint")
    return aggregate(shingles_col, make_entry(zero, zero, zero_votes()), accumulate)


def _windows(stretches: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Return the ``start``, ``size`` and SimHash (``print``) of each window with enough in-vocabulary weight to match."""

    def get_boundary_sums(start: Column, field: str) -> tuple[Column, Column]:
        return col("running")[start + col("size")][field], col("running")[start][field]

    def can_reach_threshold(start: Column) -> Column:
        (known_end, known_start), (weight_end, weight_start) = get_boundary_sums(
            start, "known"
        ), get_boundary_sums(start, "weight")
        return (known_end - known_start) / (
            weight_end - weight_start
        ) >= search.min_similarity

    def fingerprint_window(start: Column) -> Column:
        return struct(
            start.alias("start"),
            fingerprint(*get_boundary_sums(start, "votes")).alias("print"),
        )

    # Chunks are small but CPU-intensive, so repartition explicitly rather than let size on disk determine parallelism.
    repartitioned = stretches.repartition(
        int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_STRETCH
    )
    chunk_sums = repartitioned.select(
        *_STRETCH, "sizes", _prefix_sums("shingles").alias("running")
    )
    sizes = F.filter("sizes", lambda size: size < F.size("running"))
    starts = F.filter(
        sequence(lit(0), F.size("running") - col("size") - 1), can_reach_threshold
    )
    return chunk_sums.withColumn("size", explode(sizes)).select(
        *_STRETCH, "size", inline(transform(starts, fingerprint_window))
    )


def _select_best_windows(candidates: DataFrame) -> DataFrame:
    """Return the best window's ``similarity`` and ``first_word`` per text and item, breaking ties by earliest position."""
    item_terms = col("item_terms")
    repeated_terms = array_distinct(
        F.filter(item_terms, lambda term, i: term == get(item_terms, i + 1))
    )
    windows = candidates.withColumns(
        {"repeated": repeated_terms, "item_weight": _total_weight(item_terms)}
    )
    windows = windows.withColumn("start", explode("starts"))
    windows = windows.withColumn(
        "terms", F.slice("terms", col("start") + 1, col("size"))
    )

    def add_repeat_weight(acc: Column, term: Column) -> Column:
        n_shared = least(
            *(
                F.size(terms) - F.size(array_remove(terms, term))
                for terms in ("terms", "item_terms")
            )
        )
        return acc + greatest(n_shared - 1, lit(0)) * _term_weight(term)

    intersection_weight = aggregate(
        "repeated",
        _total_weight(array_intersect("terms", item_terms)),
        add_repeat_weight,
    )
    similarity = col("shared") / (
        _total_weight(col("terms")) + col("item_weight") - col("shared")
    )
    first_word = greatest(col("first") + col("start"), lit(0))
    sort_key = struct((-similarity).alias("distance"), first_word.alias("word"))
    best_windows = (
        windows.withColumn("shared", intersection_weight)
        .groupBy("key", "item", "item_id", "size")
        .agg(F.min(sort_key).alias("best"))
    )
    return best_windows.withColumns(
        {"similarity": -col("best.distance"), "first_word": col("best.word")}
    )
