"""Cluster near-duplicate texts with MinHash and locality-sensitive hashing (LSH).

Each text's set of word shingles is reduced to a signature: the minima of many universal hash functions. Texts that
match on a full band share an LSH bucket and become candidates. Candidate pairs are filtered by signature agreement,
then verified by exact Jaccard similarity. The large-star/small-star algorithm finds the connected components.

Candidate pairs are never materialized. Texts with identical shingle sets are deduplicated, and the rest are compared
in bounded-size tiles that emit only spanning edges. A linear-cost first pass connects most of each large cluster.
A second pass compares texts that share a bucket but are still in different components, so no candidate is missed.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from brickbeta.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sorted_unique,
    split_words,
    window_hashes,
)
from brickbeta.llm.columns import sanitize_text, with_computed_columns
from brickbeta.llm.groups import merge_labels, with_components
from brickbeta.operators.components import connected_components
from brickbeta.operators.lookups import join_lookup
from brickbeta.storage.scratch import checkpoint, repartition_for_write

# A tile is a pair of blocks. A block holds about this many texts or shingles, whichever limit is reached first.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 19

_TEXT = ["doc_id", "text_key"]
_LEFT, _RIGHT, _BOTH = 1, 2, 3


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The number of bands and the minimum signature agreement are derived from ``miss_chance``, the maximum false
    negative rate of each filter for a pair exactly at the threshold. The rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**self.band_size))
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    @property
    def min_agreement(self) -> int:
        """The lower ``miss_chance`` quantile of the number of matching signature values for a pair at the threshold."""
        binomial_pmf = np.ones(1)
        for _ in range(self.n_hashes):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.threshold, self.threshold]
            )
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_chance))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        words = split_words(texts, lower=True)
        padding = self.shingle_words - 1
        # Pad the end of each text so that one shorter than a shingle still produces a single shingle.
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.values) + padding * len(texts), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        shingles = window_hashes(padded, self.shingle_words)
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        return [
            sorted_unique(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, shingle set digest and signature (the low 16 bits of each minimum)."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        hash_params = np.random.RandomState(self.seed).randint(
            0, 1 << 32, (self.n_hashes, 2), np.uint32
        )
        signatures = np.zeros((len(sets), self.n_hashes), np.uint16)
        hashed = np.empty_like(values)
        for column, (multiplier, offset) in enumerate(hash_params):
            np.multiply(values, multiplier | 1, out=hashed)
            hashed += offset
            signatures[sizes > 0, column] = np.minimum.reduceat(hashed, starts)
        return [
            sizes,
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            [row.tobytes() for row in signatures],
        ]

    def buckets(self) -> Column:
        """Return an array column with one LSH bucket per band of ``signature``."""
        band_bytes = 2 * self.band_size
        starts = sequence(lit(1), lit(self.n_bands * band_bytes), lit(band_bytes))
        return transform(
            starts,
            lambda start: xxhash64(start, substring("signature", start, band_bytes)),
        )

    def link_tile(self, tile: pa.Table, min_agreement: int) -> pa.Table:
        """Compare the two sides of a tile and return edges from each ``component`` to the smallest reachable one."""
        components = tile["component"].to_numpy()
        sides = tile["side"].to_numpy()
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint16
        ).reshape(len(tile), -1)
        bands = window_hashes(signatures.ravel().astype(np.uint64), self.band_size)[
            :: self.band_size
        ]
        bands = bands.reshape(len(tile), -1).copy()
        labels = components.copy()
        sets = None
        is_pending = sides & _RIGHT > 0
        for row in np.flatnonzero(sides & _LEFT):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (labels != labels[row]))
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1) >= min_agreement
            ]
            if len(candidates):
                sets = sets or _ShingleSets(
                    self.shingle_sets(tile["text"].combine_chunks()), self.threshold
                )
                merge_labels(labels, np.append(sets.similar(row, candidates), row))
        changed = labels != components
        return pa.table({"node": components[changed], "root": labels[changed]})


class _ShingleSets:
    """A tile's shingle sets, dictionary-encoded for vectorized one-to-many comparison."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        dict_encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._sets = np.split(
            dict_encoded.indices.to_numpy().astype(np.intp), np.cumsum(self._sizes)[:-1]
        )
        self._marked = np.zeros(len(dict_encoded.dictionary), np.int32)
        self._threshold = Fraction(threshold).limit_denominator()

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``row`` meets the threshold, using integer arithmetic."""
        self._marked[self._sets[row]] = 1
        is_shared = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        self._marked[self._sets[row]] = 0
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[row] + self._sizes[candidates] - intersection_sizes
        return candidates[
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        ]


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group documents into the connected components of the near-duplicate graph.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle produces one shingle
    containing all its words; a null or blank text has no shingles and matches nothing.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and
    ``kept`` (whether that id is the row's own). Other columns are ignored. Rows with the same id are treated as one
    document, which matches anything that any of its texts matches. Rows with a null id have no component and are kept.
    """
    text_key = xxhash64("text").alias("text_key")
    texts = docs.select(
        col("doc_id").cast("bigint"), text_key, sanitize_text().alias("text")
    )
    sketch_schema = "n_shingles bigint, digest binary, signature binary"
    sketches = checkpoint(
        with_computed_columns(texts, minhash.sketch, [col("text")], sketch_schema).drop(
            "text"
        )
    )

    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    duplicate_digests = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.max("doc_id").alias("last")
    )
    duplicate_digests = repartition_for_write(
        duplicate_digests.filter(col("root") < col("last")).drop("last")
    )
    eligible = join_lookup(eligible, duplicate_digests, ["digest"], "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    deduplicated = eligible.filter(col("root") == col("doc_id"))

    edges = eligible.select(col("doc_id").alias("node"), "root").union(
        _find_near_duplicate_links(deduplicated, texts, minhash)
    )
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", edges)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by the smallest text.

    All columns are preserved. Rows with a null id or no words match nothing and are kept.
    """
    by_doc_id = (
        group_near_duplicates(docs, minhash).dropna(subset="doc_id").groupBy("doc_id")
    )
    affected_ids = checkpoint(
        repartition_for_write(
            by_doc_id.agg(count_if("kept").alias("n_kept")).filter(col("n_kept") != 1)
        )
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_docs = join_lookup(
        rows, affected_ids.select("doc_id"), ["doc_id"], "anti"
    ).select("row.*")
    duplicate_ids = affected_ids.filter(col("n_kept") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("row.text"), col("row").cast("string")
    )
    ranked = join_lookup(rows, duplicate_ids, ["doc_id"], "semi").withColumn(
        "place", row_number().over(window)
    )
    return unique_docs.union(ranked.filter(col("place") == 1).select("row.*"))


def _find_near_duplicate_links(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges that span the near-duplicate components of texts with distinct shingle sets."""
    load = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_TEXTS)).alias(
        "load"
    )
    banded = sketches.select(*_TEXT, load, explode(minhash.buckets()).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = repartition_for_write(
        buckets.filter(col("leader") < col("last")).drop("last")
    )
    by_text = join_lookup(banded, shared_buckets, ["bucket"]).groupBy(*_TEXT, "load")
    # The blocking key ("circle") is the smallest id in any of a text's buckets, so most of its candidates share it.
    candidates = checkpoint(
        repartition_for_write(
            by_text.agg(F.min("leader").alias("circle"), _collect_buckets())
        )
    )
    signatures = repartition_for_write(
        sketches.select(*_TEXT, "signature").join(candidates, _TEXT, "semi").distinct()
    )
    payloads = checkpoint(
        repartition_for_write(join_lookup(texts, signatures, _TEXT).distinct())
    )

    blocks = _assign_blocks(candidates, col("circle"))
    roots = connected_components(
        _link_tiles(_build_initial_tiles(blocks), payloads, minhash), "node", "root"
    )
    blocks_with_roots = blocks.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    unresolved = _find_unresolved_texts(
        blocks_with_roots.withColumn("component", coalesce("root", "doc_id"))
    )
    if unresolved.isEmpty():
        return roots
    return roots.union(
        _link_tiles(_build_remaining_tiles(unresolved), payloads, minhash)
    )


def _collect_buckets() -> Column:
    return sort_array(collect_set("bucket")).alias("buckets")


def _assign_blocks(texts: DataFrame, blocking_key: Column) -> DataFrame:
    """Hash-partition each blocking key (``team``) into ``n_parts`` blocks of bounded load, indexed by ``part``."""
    keyed = texts.withColumn("team", blocking_key)
    large_groups = (
        keyed.groupBy("team")
        .agg(ceil(F.sum("load")).alias("n_parts"))
        .filter(col("n_parts") > 1)
    )
    with_block_counts = join_lookup(keyed, large_groups, ["team"], "left").fillna(
        1, "n_parts"
    )
    return with_block_counts.withColumn("part", pmod(xxhash64(*_TEXT), col("n_parts")))


def _build_initial_tiles(blocks: DataFrame) -> DataFrame:
    """Build first-pass tiles, replicating each blocking key's first block to its other blocks to connect the tiles."""
    target_blocks = sequence(least(lit(1), col("n_parts") - 1), col("n_parts") - 1)
    tiles = blocks.withColumn(
        "host", explode(when(col("part") == 0, target_blocks).otherwise(array("part")))
    )
    tile_key = struct("team", "host").alias("tile")
    return tiles.select(
        *_TEXT, tile_key, lit(_BOTH).alias("side"), col("doc_id").alias("component")
    )


def _find_unresolved_texts(blocks: DataFrame) -> DataFrame:
    """Return texts with ``buckets`` that span both multiple components and multiple first-pass blocks."""
    members = blocks.withColumn("bucket", explode("buckets")).drop("buckets")
    has_multiple = {
        name: F.min(name) < F.max(name) for name in ("component", "team", "part")
    }
    buckets = members.groupBy("bucket").agg(
        (
            has_multiple["component"] & (has_multiple["team"] | has_multiple["part"])
        ).alias("is_open")
    )
    by_text = join_lookup(members, buckets.filter("is_open"), ["bucket"]).groupBy(
        *_TEXT, "load", "circle", "component"
    )
    return checkpoint(repartition_for_write(by_text.agg(_collect_buckets())))


def _build_remaining_tiles(texts: DataFrame) -> DataFrame:
    """Build second-pass tiles covering every pair of texts that share a bucket but not a component.

    A large component gets its own blocking key, so its blocks are compared with other blocks but not with each other.
    """
    large_components = (
        texts.groupBy("component")
        .agg((F.sum("load") > 1).alias("is_large"))
        .filter("is_large")
    )
    blocking_key = when(col("is_large"), xxhash64("is_large", "component")).otherwise(
        xxhash64("circle")
    )
    blocks = _assign_blocks(
        join_lookup(texts, large_components, ["component"], "left"), blocking_key
    )
    members = blocks.withColumn("bucket", explode("buckets")).drop("buckets")

    sole_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("sole_component")
    bucket_groups = members.groupBy(
        "bucket", col("team").alias("rival"), col("n_parts").alias("n_rival_parts")
    )
    comparisons = join_lookup(members, bucket_groups.agg(sole_component), ["bucket"])
    comparisons = comparisons.filter(
        ~col("component").eqNullSafe(col("sole_component"))
    )
    comparisons = comparisons.select(
        *_TEXT, "component", "team", "part", "rival", "n_rival_parts"
    ).distinct()
    comparisons = comparisons.withColumn(
        "rival_part", explode(sequence(lit(0), col("n_rival_parts") - 1))
    )

    block_id = xxhash64("team", "part")
    other_block_id = xxhash64("rival", "rival_part")
    tile_key = struct(
        least(block_id, other_block_id).alias("left"),
        greatest(block_id, other_block_id).alias("right"),
    )
    side = (
        when(block_id < other_block_id, _LEFT)
        .when(block_id > other_block_id, _RIGHT)
        .otherwise(_BOTH)
    )
    return comparisons.select(
        *_TEXT, tile_key.alias("tile"), side.alias("side"), "component"
    )


def _link_tiles(tiles: DataFrame, payloads: DataFrame, minhash: MinHash) -> DataFrame:
    min_agreement = minhash.min_agreement
    by_tile = tiles.join(payloads, _TEXT).groupBy("tile")
    return by_tile.applyInArrow(
        lambda tile: minhash.link_tile(tile, min_agreement), "node bigint, root bigint"
    )
