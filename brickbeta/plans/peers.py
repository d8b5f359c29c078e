"""Pairwise asset correlations within each industry, and groups of strongly correlated assets.

To avoid a self-join, each industry is split into blocks of bounded size. A task correlates a pair of blocks (a tile)
by matrix multiplication, so a large industry becomes many small tiles distributed across the cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from brickbeta.defaults import MIN_STDDEV, MIN_PAIRS, TIE_DECIMALS
from brickbeta.operators.components import connected_components
from brickbeta.operators.correlation import filter_min_observations
from brickbeta.operators.histories import (
    flatten_column,
    pack_histories,
    get_tickers,
    to_matrix,
)
from brickbeta.operators.lookups import join_lookup
from brickbeta.operators.relational import drop_incomplete, spread
from brickbeta.operators.returns import RETURN_COLUMN, compute_one_month_returns
from brickbeta.storage.scratch import checkpoint

BLOCK_SIZE = 256
STRONG_CORRELATION_THRESHOLD = 0.7

# A variance below this fraction of the raw sum of squares suffers from catastrophic cancellation and is recomputed.
_CANCELLATION_LIMIT = 1e-4
_RECOMPUTE_BATCH_SIZE = 4096


def compute_peer_correlations(
    prices: DataFrame,
    listings: DataFrame,
    min_months: int = MIN_PAIRS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of industry peers over the months in which both have a return."""

    def correlate_pairs(tile: pa.Table) -> pa.Table:
        a, b, n_months, r = _correlate_tile(tile, min_months)
        pair_columns = {
            "a": get_tickers(tile).take(a),
            "b": get_tickers(tile).take(b),
            "industry_id": tile["industry_id"].take(a),
        }
        return pa.table(
            {
                **pair_columns,
                "n_months": n_months,
                "pearson_r": pa.array(r, mask=np.isnan(r)),
            }
        )

    tiles = _group_into_tiles(
        _build_return_histories(prices), listings, min_months, block_size
    )
    pairs = tiles.applyInArrow(
        correlate_pairs,
        "a string, b string, industry_id bigint, n_months bigint, pearson_r double",
    )
    return pairs.select(
        least("a", "b").alias("ticker_a"),
        greatest("a", "b").alias("ticker_b"),
        *pairs.columns[2:]
    )


def find_comovement_groups(
    prices: DataFrame,
    listings: DataFrame,
    threshold: float = STRONG_CORRELATION_THRESHOLD,
    min_months: int = MIN_PAIRS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group assets into connected components of strongly correlated peers, each labelled by its smallest ticker.

    Each tile emits at most one edge per asset, which avoids materializing all pairs of a large, highly correlated
    group.
    """

    def build_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        a, b, _, r = _correlate_tile(tile, min_months)
        is_strong = np.round(r, TIE_DECIMALS) >= threshold
        return pa.table(
            {
                "a": get_tickers(tile),
                "b": get_tickers(tile).take(
                    _label_connected_components(len(tile), a[is_strong], b[is_strong])
                ),
            }
        )

    histories = checkpoint(_build_return_histories(prices))
    edges = _group_into_tiles(histories, listings, min_months, block_size).applyInArrow(
        build_edges, "a string, b string"
    )
    non_root_members = connected_components(edges, "a", "b").toDF(
        "ticker", "group_ticker"
    )
    members = histories.select("ticker").join(non_root_members, "ticker", "left")
    members = members.withColumn("group_ticker", coalesce("group_ticker", "ticker"))
    with_counts = join_lookup(
        members,
        non_root_members.groupBy("group_ticker").count(),
        ["group_ticker"],
        "left",
    )
    return with_counts.select(
        "ticker", "group_ticker", (zeroifnull("count") + 1).alias("group_size")
    )


def _build_return_histories(prices: DataFrame) -> DataFrame:
    return pack_histories(compute_one_month_returns(prices), {RETURN_COLUMN: "values"})


def _group_into_tiles(
    histories: DataFrame, listings: DataFrame, min_months: int, block_size: int
) -> GroupedData:
    """Replicate each history to every tile that pairs its block with itself or another block of the same industry."""
    industries = drop_incomplete(listings, ["industry_id"]).select(
        "ticker", "industry_id"
    )
    block_counts = industries.groupBy("industry_id").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    members = filter_min_observations(histories, min_months).join(
        join_lookup(industries, block_counts, ["industry_id"]), "ticker"
    )
    replicas = members.withColumn("block", pmod(xxhash64("ticker"), "n_blocks"))
    replicas = replicas.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    replicas = replicas.withColumns(
        {
            "left_block": least("block", "other"),
            "right_block": greatest("block", "other"),
        }
    )
    tile_key = ("industry_id", "left_block", "right_block")
    return spread(
        replicas.select(*tile_key, "block", "ticker", "months", "values"), *tile_key
    ).groupBy(*tile_key)


def _correlate_tile(
    tile: pa.Table, min_months: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Correlate the pairs in a tile that have at least ``min_months`` overlapping months.

    Returns the left and right row indices, the overlap counts and the correlations (NaN where undefined).
    """
    values, present = to_matrix(tile, np.unique(flatten_column(tile, "months")))
    centered = _center_values(values, present)
    block, left_block, right_block = (
        tile[name].to_numpy() for name in ("block", "left_block", "right_block")
    )
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)

    has_min_overlap = present[left] @ present[right].T >= min_months
    pair_indices = np.nonzero(
        np.triu(has_min_overlap, 1)
        if left_block[0] == right_block[0]
        else has_min_overlap
    )
    a = left[pair_indices[0]]
    b = right[pair_indices[1]]

    def pairwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x[left] @ y[right].T)[pair_indices]

    n = pairwise_dot(present, present)
    sx = pairwise_dot(centered, present)
    sy = pairwise_dot(present, centered)
    raw_xx = pairwise_dot(centered**2, present)
    raw_yy = pairwise_dot(present, centered**2)
    xx = raw_xx - sx * sx / n
    yy = raw_yy - sy * sy / n
    xy = pairwise_dot(centered, centered) - sx * sy / n

    unstable_pairs = np.flatnonzero(
        (xx < _CANCELLATION_LIMIT * raw_xx) | (yy < _CANCELLATION_LIMIT * raw_yy)
    )
    for start in range(0, len(unstable_pairs), _RECOMPUTE_BATCH_SIZE):
        batch = unstable_pairs[start : start + _RECOMPUTE_BATCH_SIZE]
        overlap_mask = present[a[batch]] * present[b[batch]]
        x, y = _center_values(values[a[batch]], overlap_mask), _center_values(
            values[b[batch]], overlap_mask
        )
        xx[batch], yy[batch], xy[batch] = (
            (x * x).sum(axis=1),
            (y * y).sum(axis=1),
            (x * y).sum(axis=1),
        )

    has_variance = np.minimum(xx, yy) >= n * MIN_STDDEV**2
    return (
        a,
        b,
        n.astype(np.int64),
        xy / np.sqrt(np.where(has_variance, xx * yy, np.nan)),
    )


def _center_values(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    return (
        values - np.average(values, axis=1, weights=present, keepdims=True)
    ) * present


def _label_connected_components(
    n_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each row of a tile with the smallest row index in its connected component."""
    labels = np.arange(n_rows)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels
