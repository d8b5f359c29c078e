"""Approximate nearest neighbour search over all assets, avoiding an all-pairs comparison.

The n assets are partitioned into sqrt(n) k-means cells, as in an inverted file (IVF) index. Each asset probes the
cells nearest first, with an adaptive search depth: the depth doubles as long as one of its top matches comes from
the farther half of the candidates scanned so far.
"""

import math
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from brickbeta.defaults import TIE_DECIMALS
from brickbeta.frames import create_empty_df, create_local_df
from brickbeta.functions.numeric import round_for_ties
from brickbeta.models.clusters import (
    Clustering,
    compute_proximity_scores,
    fit_kmeans,
    chunk_vectors,
)
from brickbeta.operators.histories import (
    HistoryMatrix,
    ArrowRows,
    get_tickers,
    to_matrix,
)
from brickbeta.operators.relational import spread
from brickbeta.storage.scratch import checkpoint

BLOCK_SIZE = 2048

_MATCHES_SCHEMA = "ticker string, neighbour string, similarity double, depth bigint"


class NeighbourSearchResult(NamedTuple):
    """The ranked ``neighbours`` of every asset, and the number of ordered pairs compared to find them."""

    neighbours: DataFrame
    n_compared: int


def find_similar_assets(
    vectors: HistoryMatrix,
    k: int = 5,
    probe_factor: float = 8,
    n_cells: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> NeighbourSearchResult:
    """Find each asset's ``k`` approximate nearest neighbours, with their exact ``similarity``.

    Every asset is compared with at least ``probe_factor * sqrt(n_assets)`` candidates.
    """
    top_matches = create_empty_df(vectors.rows.sparkSession, _MATCHES_SCHEMA)
    n_compared = 0
    if n_assets := vectors.rows.count():
        cells = fit_kmeans(
            vectors, n_cells or math.isqrt(n_assets), starts=1, tolerance=0.02
        )
        members = _assign_probe_cells(vectors, cells, 0, 1)
        queries = vectors
        searched_depth = 0
        depth = max(probe_factor * math.sqrt(n_assets), 4 * k)
        while searched_depth < n_assets:
            probes = _assign_probe_cells(queries, cells, searched_depth, depth)
            if not (probe_counts := dict(probes.groupBy("cell").count().collect())):
                break
            n_compared += int(
                sum(cells.sizes[cell] * n for cell, n in probe_counts.items())
            )
            tiles = _build_tiles(probes, members, probe_counts, cells.sizes, block_size)
            top_matches = checkpoint(
                _rank_top_k(
                    top_matches.union(_search_tiles(tiles, vectors.months, k)), k
                ).drop("rank_no")
            )
            pending_tickers = top_matches.filter(col("depth") > depth / 2).select(
                "ticker"
            )
            queries = replace(
                vectors, rows=vectors.rows.join(pending_tickers, "ticker", "semi")
            )
            searched_depth, depth = depth, 2 * depth
    return NeighbourSearchResult(_rank_top_k(top_matches, k).drop("depth"), n_compared)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("ticker").orderBy(
        round_for_ties("similarity").desc(), "neighbour"
    )
    ranked = matches.select(
        "ticker", row_number().over(rank_window).alias("rank_no"), *matches.columns[1:]
    )
    return ranked.filter(col("rank_no") <= k)


def _find_top_matches(
    queries: ArrowRows, members: ArrowRows, months: np.ndarray, k: int
) -> pa.Table:
    """Return each query's ``k`` most similar members, excluding self-matches and breaking ties by ascending ticker."""
    members = members.sort_by("ticker")
    member_vectors, _ = to_matrix(members, months)
    similarity = to_matrix(queries, months)[0] @ member_vectors.T
    remaining_scores = np.round(similarity, TIE_DECIMALS)
    self_idx = pc.index_in(queries["ticker"], members["ticker"])
    remaining_scores[
        np.flatnonzero(self_idx.is_valid()), self_idx.drop_null().to_numpy()
    ] = -np.inf

    rows = [np.empty(0, np.int64)]
    columns = [np.empty(0, np.int64)]
    for _ in range(min(k, len(members))):
        best_idx = remaining_scores.argmax(axis=1)
        matched_rows = np.flatnonzero(
            remaining_scores[np.arange(len(queries)), best_idx] > -np.inf
        )
        remaining_scores[matched_rows, best_idx[matched_rows]] = -np.inf
        rows.append(matched_rows)
        columns.append(best_idx[matched_rows])
    query_idx = np.concatenate(rows)
    member_idx = np.concatenate(columns)
    matches = {
        "ticker": get_tickers(queries).take(query_idx),
        "neighbour": get_tickers(members).take(member_idx),
    }
    return pa.table(
        {
            **matches,
            "similarity": similarity[query_idx, member_idx],
            "depth": queries["depth"].take(query_idx),
        }
    )


def _assign_probe_cells(
    vectors: HistoryMatrix, cells: Clustering, start_depth: float, end_depth: float
) -> DataFrame:
    """Return one row per asset and ``cell`` starting in ``[start_depth, end_depth)``, with the ``depth`` it ends at.

    A cell's starting depth is the total number of members in the cells nearer to the asset.
    """
    centres = cells.centres
    sizes = cells.sizes.astype(np.int64)

    def select_cells(values: np.ndarray) -> pa.Array:
        nearest_first = (-compute_proximity_scores(values, centres)).argsort(
            axis=1, kind="stable"
        )
        ends = np.cumsum(sizes[nearest_first], axis=1)
        starts = ends - sizes[nearest_first]
        in_range = (starts >= start_depth) & (starts < end_depth)
        probes = pa.StructArray.from_arrays(
            [nearest_first[in_range], ends[in_range]], ["cell", "depth"]
        )
        return pa.ListArray.from_arrays([0, *np.cumsum(in_range.sum(axis=1))], probes)

    def assign_batch(values: np.ndarray, _: np.ndarray) -> dict[str, pa.Array]:
        return {
            "visited": pa.concat_arrays(
                [select_cells(chunk) for chunk in chunk_vectors(values, centres)]
            )
        }

    passthrough_cols = ["ticker", "months", "values"]
    assignments = checkpoint(
        vectors.derive(
            assign_batch,
            "visited array<struct<cell: bigint, depth: bigint>>",
            passthrough_cols,
        )
    )
    return assignments.select(*passthrough_cols, inline("visited"))


def _build_tiles(
    probes: DataFrame,
    members: DataFrame,
    probe_counts: dict[int, int],
    cell_sizes: np.ndarray,
    block_size: int,
) -> DataFrame:
    """Pair every query block with every member block within each cell, to avoid skew from hot cells."""
    counts = [
        {
            "cell": cell,
            "n_seeker_blocks": math.ceil(n / block_size),
            "n_member_blocks": math.ceil(cell_sizes[cell] / block_size),
        }
        for cell, n in probe_counts.items()
    ]
    schema = "cell bigint, n_seeker_blocks int, n_member_blocks int"
    block_counts = broadcast(create_local_df(probes.sparkSession, counts, schema))

    def salt_and_replicate(df: DataFrame, role: str, other_role: str) -> DataFrame:
        df = df.join(block_counts, "cell").withColumn(
            f"{role}_block", pmod(xxhash64("ticker"), f"n_{role}_blocks")
        )
        other_block_id = explode(sequence(lit(0), col(f"n_{other_role}_blocks") - 1))
        return df.withColumn(f"{other_role}_block", other_block_id).withColumn(
            "is_member", lit(role == "member")
        )

    return salt_and_replicate(probes, "seeker", "member").unionByName(
        salt_and_replicate(members, "member", "seeker")
    )


def _search_tiles(tiles: DataFrame, months: np.ndarray, k: int) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_top_matches(
            tile.filter(pc.invert(tile["is_member"])),
            tile.filter(tile["is_member"]),
            months,
            k,
        )

    tile_keys = ("cell", "seeker_block", "member_block")
    tiles = spread(
        tiles.select(*tile_keys, "is_member", "ticker", "months", "values", "depth"),
        *tile_keys,
    )
    return tiles.groupBy(*tile_keys).applyInArrow(search_tile, _MATCHES_SCHEMA)
