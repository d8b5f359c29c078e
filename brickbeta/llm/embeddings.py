"""Group near-duplicate vectors with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the posting lists of the
first few. Two vectors in the same posting list are a candidate pair if their signatures share enough pivots, and
candidates are verified by exact cosine similarity. Identical vectors are deduplicated before indexing. Skewed posting
lists are split into blocks, and each pair of blocks is compared as a tile that returns one row per vector, not per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from brickbeta.llm.arrays import to_list_array
from brickbeta.llm.columns import with_computed_columns
from brickbeta.llm.groups import merge_labels, with_components
from brickbeta.operators.lookups import join_lookup
from brickbeta.storage.scratch import checkpoint

# The block size is twice the average posting list length, subject to these limits on vectors and total elements.
MIN_BLOCK_VECTORS, MAX_BLOCK_VECTORS = 256, 16_384
MAX_BLOCK_VALUES = 1 << 23

_LIST = ["label", "width", "pivot"]
_SCORES_AT_ONCE = 1 << 22
_ROWS_AT_ONCE = 1024


@dataclass(frozen=True)
class PivotIndexConfig:
    """Settings for the pivot-permutation index.

    A vector's signature holds its ``n_nearest`` pivots, and the vector is indexed under the first ``n_posted``. A
    candidate pair must share at least ``min_shared`` pivots. Pivots are chosen from a sample whose size is
    ``pivots_per_root`` times the square root of the largest label group's size, capped at ``max_sample_values`` total
    elements. All rows are indexed, whether sampled or not.

    Pivots are separated by at least ``spacing`` times the angle of the similarity threshold. Otherwise a dense cluster
    would contain many pivots, and noise would determine which of them its members are nearest to.
    """

    n_nearest: int = 16
    n_posted: int = 4
    min_shared: int = 5
    pivots_per_root: float = 4.0
    max_sample_values: int = 1 << 24
    spacing: float = 4.0


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Link vectors that have the same ``label`` and an ``embedding`` cosine similarity of at least ``min_cosine``.

    Similarities are computed exactly in double precision, so there are no false positives, but the index may miss a
    few links. A vector is never linked if its id or label is null, or if it is null, zero or has a null or non-finite
    element. Vectors of different dimensions are not compared.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the row's own id).
    Other columns are ignored. Duplicate rows are linked to each other, and rows with the same id share a component.
    """
    vector_hash = struct(
        xxhash64("label", "embedding").alias("high"),
        xxhash64("embedding", "label").alias("low"),
    )
    keyed_vectors = vectors.select(
        col("vec_id").cast("bigint"),
        "label",
        "embedding",
        when(_is_valid_vector(), vector_hash).alias("key"),
    )
    grouped = keyed_vectors.dropna(subset="key").groupBy(
        "key", "label", "embedding", size("embedding").alias("width")
    )
    distinct_vectors = checkpoint(
        grouped.agg(F.min("vec_id").alias("node"), count("*").alias("n_copies"))
    )

    stats = (
        distinct_vectors.groupBy("label", "width")
        .count()
        .agg(F.max("count"), F.max("width"))
        .first()
    )
    n_vectors, width = stats[0] or 0, stats[1] or 1
    pivots = _select_pivots(distinct_vectors, n_vectors, width, min_cosine, index)
    compute_signatures = partial(
        _find_nearest_pivots, pivots=pivots, n_nearest=index.n_nearest
    )
    signatures = checkpoint(
        with_computed_columns(
            distinct_vectors,
            compute_signatures,
            [col("embedding")],
            "nearest array<int>",
        )
    )

    avg_list_size = n_vectors * index.n_posted // max(len(pivots), 1)
    block_size = min(
        max(2 * avg_list_size, MIN_BLOCK_VECTORS),
        MAX_BLOCK_VECTORS,
        math.ceil(MAX_BLOCK_VALUES / width),
    )
    tiles = _build_tiles(signatures, index.n_posted, block_size).groupBy(
        *_LIST, "left", "right"
    )
    schema = (
        "key struct<high: bigint, low: bigint>, node bigint, root bigint, n_near bigint"
    )
    matches = checkpoint(
        tiles.applyInArrow(lambda tile: _link_tile(tile, min_cosine, index), schema)
    )

    link_counts = distinct_vectors.select(
        "key", "node", (col("n_copies") - 1).alias("n")
    ).union(matches.drop("root"))
    link_counts = link_counts.groupBy("key", col("node").alias("original")).agg(
        F.sum("n").alias("n_links")
    )
    vectors_with_counts = join_lookup(
        keyed_vectors.select("vec_id", "key"),
        link_counts.filter(col("n_links") > 0),
        ["key"],
        "left",
    )
    edges = matches.select("node", "root").union(
        vectors_with_counts.select("vec_id", "original")
    )
    return with_components(
        vectors_with_counts.select("vec_id", zeroifnull("n_links").alias("n_links")),
        "vec_id",
        edges,
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & is_finite & exists("embedding", lambda value: value != 0)


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Zero-pad the vectors to ``width`` and L2-normalize them."""
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Rescale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_pivots(
    distinct_vectors: DataFrame,
    n_vectors: int,
    width: int,
    min_cosine: float,
    index: PivotIndexConfig,
) -> np.ndarray:
    """Select well-separated unit vectors as pivots from a deterministic sample."""
    sample_size = min(
        math.ceil(index.pivots_per_root * math.sqrt(n_vectors)),
        max(1, index.max_sample_values // width),
    )
    sample = (
        distinct_vectors.orderBy("key")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    pivots = _to_unit_vectors(sample, width).astype(np.float32)
    n_selected = 0
    max_cosine = math.cos(min(index.spacing * math.acos(min_cosine), math.pi))
    for candidate in pivots:
        if not (pivots[:n_selected] @ candidate > max_cosine).any():
            pivots[n_selected] = candidate
            n_selected += 1
    return pivots[:n_selected].copy()


def _find_nearest_pivots(
    embeddings: pa.Array, pivots: np.ndarray, n_nearest: int
) -> list:
    """Return the indices of each vector's nearest pivots, nearest first."""
    n_nearest = min(n_nearest, len(pivots))
    signatures = []
    chunk_size = max(1, _SCORES_AT_ONCE // max(pivots.shape))
    for start in range(0, len(embeddings), chunk_size):
        distances = (
            -_to_unit_vectors(
                embeddings[start : start + chunk_size], pivots.shape[1]
            ).astype(np.float32)
            @ pivots.T
        )
        nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
        signatures.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        )
    return [
        to_list_array(
            np.concatenate(signatures).ravel().astype(np.int32),
            np.arange(len(embeddings) + 1) * n_nearest,
        )
    ]


def _build_tiles(signatures: DataFrame, n_posted: int, block_size: int) -> DataFrame:
    """Build posting lists and replicate each posting to every tile with its block (``part``) as ``left`` or ``right``."""
    postings = signatures.withColumn("pivot", explode(F.slice("nearest", 1, n_posted)))
    block_counts = postings.groupBy(*_LIST).agg(
        ceil(count("*") / block_size).alias("n_parts")
    )
    postings = join_lookup(
        postings, block_counts.filter(col("n_parts") > 1), _LIST, "left"
    ).fillna(1, "n_parts")
    postings = postings.withColumn("part", pmod("key.low", col("n_parts")))
    postings = postings.withColumn(
        "other", explode(sequence(lit(0), col("n_parts") - 1))
    )
    return postings.withColumns(
        {"left": least("part", "other"), "right": greatest("part", "other")}
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the pivots shared by each pair of left and right signatures, considering only ids less than ``below``."""
    pivot_ids, local_ids = np.unique(np.vstack([left, right]), return_inverse=True)
    membership = np.zeros(
        (len(pivot_ids), len(right)), np.min_scalar_type(left.shape[1])
    )
    membership[local_ids[len(left) :], np.arange(len(right))[:, None]] = right < below
    return sum(membership[column] for column in local_ids[: len(left)].T)


def _iter_candidate_pairs(
    tile: pa.Table, index: PivotIndexConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's candidate pairs in bounded chunks of (left row indices, right row indices, candidate mask)."""
    pivot, left_block, right_block = (
        tile[name][0].as_py() for name in ("pivot", "left", "right")
    )
    signatures = (
        tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    posting_pivots = signatures[:, : index.n_posted]
    min_shared = min(index.min_shared, signatures.shape[1])

    def chunk_rows(block: int) -> list[np.ndarray]:
        row_indices = np.flatnonzero(tile["part"].to_numpy() == block)
        return [
            row_indices[start : start + _ROWS_AT_ONCE]
            for start in range(0, len(row_indices), _ROWS_AT_ONCE)
        ]

    same_block_pairs = combinations_with_replacement(chunk_rows(left_block), 2)
    cross_block_pairs = product(chunk_rows(left_block), chunk_rows(right_block))
    for left, right in (
        same_block_pairs if left_block == right_block else cross_block_pairs
    ):
        is_candidate = (
            _count_shared_pivots(signatures[left], signatures[right]) >= min_shared
        )
        # Deduplicate pairs that occur in several posting lists by keeping only the list with the smallest pivot id.
        is_candidate &= (
            _count_shared_pivots(
                posting_pivots[left], posting_pivots[right], below=pivot
            )
            == 0
        )
        if left is right:
            is_candidate = np.triu(is_candidate, 1)
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        yield left[left_mask], right[right_mask], is_candidate[left_mask][:, right_mask]


def _link_tile(tile: pa.Table, min_cosine: float, index: PivotIndexConfig) -> pa.Table:
    """For each linked vector in a tile, return its near-duplicate row count and the smallest reachable ``node``."""
    unit_vectors = _to_unit_vectors(
        tile["embedding"].combine_chunks(), tile["width"][0].as_py()
    )
    n_copies = tile["n_copies"].to_numpy()
    n_near = np.zeros(len(tile), np.int64)
    roots = tile["node"].to_numpy().copy()
    for left, right, is_candidate in _iter_candidate_pairs(tile, index):
        is_linked = is_candidate & (
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        )
        n_near[left] += is_linked @ n_copies[right]
        n_near[right] += n_copies[left] @ is_linked
        for row in np.flatnonzero(is_linked.any(axis=1)):
            merge_labels(roots, np.append(right[is_linked[row]], left[row]))
    return pa.table(
        {"key": tile["key"], "node": tile["node"], "root": roots, "n_near": n_near}
    ).filter(n_near > 0)
