"""K-means over return vectors that gives the same non-empty clusters under any partitioning.

MLlib's k-means initialisation depends on the partition layout, and it may return empty clusters. This module uses
k-means|| (Bahmani et al., 2012) with deterministic sampling based on a hash of the ticker. Multiple initialisations
run through Lloyd's algorithm together, and every iteration scans all assets.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, posexplode, row_number, xxhash64

from brickbeta.defaults import TIE_DECIMALS
from brickbeta.frames import create_empty_df
from brickbeta.operators.histories import HistoryMatrix, to_matrix
from brickbeta.storage.scratch import checkpoint

_MAX_SCORES_PER_CHUNK = 1 << 22
# Vectors within this squared distance are treated as identical.
_SAME_VECTOR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Clustering:
    """An assignment of unit vectors to their nearest ``centres``, with the resulting ``means`` and ``sizes``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    @property
    def cost(self) -> float:
        """The within-cluster sum of squared distances to the means (inertia)."""
        return float(self.sizes @ (1 - (self.means**2).sum(axis=1)))


def compute_proximity_scores(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score each vector against each centre; a higher score means a closer centre."""
    return vectors @ centres.T - (centres**2).sum(axis=1) / 2


def chunk_vectors(vectors: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Split the vectors into chunks to limit the memory needed to score them against all centres."""
    return np.array_split(
        vectors, 1 + len(vectors) * len(centres) // _MAX_SCORES_PER_CHUNK
    )


def fit_kmeans(
    vectors: HistoryMatrix, k: int, starts: int = 8, tolerance: float = 1e-3
) -> Clustering:
    """Fit ``k`` clusters, or fewer only if there are fewer than ``k`` distinct vectors.

    Each run stops when an iteration would leave a cluster empty or its relative cost reduction is below ``tolerance``.
    """
    active_runs = dict(enumerate(_init_centres(vectors, k, starts)))
    results = {}
    while active_runs:
        for (run_id, centres), stats in zip(
            list(active_runs.items()),
            _compute_cluster_stats(vectors, list(active_runs.values())),
        ):
            del active_runs[run_id]
            if run_id in results and not stats.sizes.all():
                continue
            result = Clustering(
                centres, stats.sums / np.maximum(stats.sizes, 1)[:, None], stats.sizes
            )
            has_improved = run_id not in results or results[
                run_id
            ].cost - result.cost > tolerance * abs(result.cost)
            if has_improved and not np.allclose(
                result.means, centres, rtol=0, atol=1e-12
            ):
                active_runs[run_id] = result.means
            results[run_id] = result
    return min(
        results.values(),
        key=lambda result: round(result.cost / result.sizes.sum(), TIE_DECIMALS),
    )


def cluster_assets(vectors: HistoryMatrix, k: int = 8) -> DataFrame:
    """Return each asset's cluster and distance to its mean, with clusters numbered in order of their first ticker."""
    if vectors.is_empty():
        return create_empty_df(
            vectors.rows.sparkSession, "ticker string, cluster_no int, distance double"
        )
    clustering = fit_kmeans(vectors, k)
    centres = clustering.centres
    means = clustering.means

    def assign_clusters(values: np.ndarray, _: np.ndarray) -> dict[str, np.ndarray]:
        labels, _ = _find_nearest_centres(values, centres)
        return {
            "cluster": labels,
            "distance": np.linalg.norm(values - means[labels], axis=1),
        }

    assignments = checkpoint(
        vectors.derive(assign_clusters, "cluster bigint, distance double")
    )
    clusters = assignments.groupBy("cluster").agg(F.min("ticker").alias("first_ticker"))
    cluster_numbers = clusters.select(
        "cluster", row_number().over(Window.orderBy("first_ticker")).alias("cluster_no")
    )
    return assignments.join(broadcast(cluster_numbers), "cluster").select(
        "ticker", "cluster_no", "distance"
    )


class _ClusterStats(NamedTuple):
    """Per-centre aggregates of the assigned vectors: count, sum of squared distances and vector sum."""

    sizes: np.ndarray
    costs: np.ndarray
    sums: np.ndarray


def _find_nearest_centres(
    values: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centre and the squared distance to it."""
    labels = np.concatenate(
        [
            compute_proximity_scores(chunk, centres).argmax(axis=1)
            for chunk in chunk_vectors(values, centres)
        ]
    )
    sq_distances = ((values - centres[labels]) ** 2).sum(axis=1)
    return labels, np.where(sq_distances > _SAME_VECTOR_TOLERANCE, sq_distances, 0)


def _compute_cluster_stats(
    vectors: HistoryMatrix, centre_sets: Sequence[np.ndarray]
) -> list[_ClusterStats]:
    """Compute cluster statistics for several sets of centres in a single pass over all vectors."""

    def aggregate_batch(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
        labels, sq_distances = _find_nearest_centres(values, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        totals = np.zeros((len(centres), 2 + values.shape[1]))
        terms = np.column_stack([np.ones(len(values)), sq_distances, values])[
            labels.argsort(kind="stable")
        ]
        totals[sizes > 0] = np.add.reduceat(terms, (sizes.cumsum() - sizes)[sizes > 0])
        return totals

    stacked = vectors.total(
        lambda values, _: np.vstack(
            [aggregate_batch(values, centres) for centres in centre_sets]
        )
    )
    parts = np.split(stacked, np.cumsum([len(centres) for centres in centre_sets])[:-1])
    return [_ClusterStats(part[:, 0], part[:, 1], part[:, 2:]) for part in parts]


def _init_centres(vectors: HistoryMatrix, k: int, starts: int) -> list[np.ndarray]:
    """Choose up to ``k`` distinct initial centres per run, from candidates weighted by cluster size.

    Candidates are sampled uniformly at first, then in proportion to their squared distance from earlier candidates.
    """
    candidate_sets, costs = [np.empty((0, len(vectors.months)))] * starts, [
        vectors.rows.count()
    ] * starts
    for round_no in itertools.count():
        candidate_sets = _sample_candidates(
            vectors,
            candidate_sets,
            (k + 8) / np.maximum(costs, _SAME_VECTOR_TOLERANCE),
            round_no,
        )
        if not all(map(len, candidate_sets)):
            continue
        run_stats = _compute_cluster_stats(vectors, candidate_sets)
        costs = [stats.costs.sum() for stats in run_stats]
        if round_no:
            centre_sets = [
                _kmeans_plus_plus(candidates, stats.sizes, k, run_id)
                for run_id, (candidates, stats) in enumerate(
                    zip(candidate_sets, run_stats)
                )
            ]
            if all(
                len(centres) == k or not cost
                for centres, cost in zip(centre_sets, costs)
            ):
                return centre_sets


def _sample_candidates(
    vectors: HistoryMatrix,
    candidate_sets: list[np.ndarray],
    scales: np.ndarray,
    round_no: int,
) -> list[np.ndarray]:
    """Extend each run's candidates, sampling by squared distance to the nearest one times the run's scale."""

    def compute_probabilities(values: np.ndarray, _: np.ndarray) -> dict[str, list]:
        sq_distances = [
            (
                _find_nearest_centres(values, candidates)[1]
                if len(candidates)
                else np.ones(len(values))
            )
            for candidates in candidate_sets
        ]
        return {"chances": list(np.column_stack(sq_distances) * scales)}

    probabilities = vectors.derive(
        compute_probabilities,
        "chances array<double>",
        keep=["ticker", "months", "values"],
    )
    probabilities = probabilities.select(
        "ticker", "months", "values", posexplode("chances").alias("start", "chance")
    )
    uniform_hash = xxhash64("ticker", "start", lit(round_no)) / 2.0**64 + 0.5
    sampled = (
        probabilities.filter(uniform_hash < col("chance")).toArrow().sort_by("ticker")
    )
    values, _ = to_matrix(sampled, vectors.months)
    return [
        np.vstack([candidates, values[sampled["start"].to_numpy() == run_id]])
        for run_id, candidates in enumerate(candidate_sets)
    ]


def _kmeans_plus_plus(
    values: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Select up to ``k`` distinct rows using weighted k-means++."""
    rng = np.random.default_rng(seed)
    centre_indices = []
    sq_distances = np.full(len(values), 4.0)
    while (
        len(centre_indices) < k and (sampling_weights := weights * sq_distances).any()
    ):
        centre_indices.append(
            rng.choice(len(values), p=sampling_weights / sampling_weights.sum())
        )
        sq_distances = np.minimum(
            sq_distances, _find_nearest_centres(values, values[centre_indices[-1:]])[1]
        )
    return values[centre_indices]
