"""Pack each asset's monthly values into one row of arrays for linear algebra operations.

A history has at most one value per calendar month, so rows stay small regardless of quote frequency. Tasks unpack
each Arrow batch of these rows into a matrix with one column per month.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
)

from brickbeta.defaults import MIN_PAIRS
from brickbeta.functions.aggregates import varies
from brickbeta.functions.months import month_number
from brickbeta.operators.returns import RETURN_COLUMN, compute_monthly_returns
from brickbeta.storage.scratch import checkpoint

ArrowRows = pa.RecordBatch | pa.Table


def pack_histories(
    monthly: DataFrame, columns: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each ticker into ``n_months``, ascending month numbers in ``months``, and one array per mapped column."""
    points = sort_array(
        collect_list(struct(month_number("month").alias("month_no"), *columns))
    )
    packed = monthly.groupBy("ticker").agg(
        count("*").alias("n_months"), points.alias("points"), *extra_aggs
    )
    arrays = {
        name: col("points")[column]
        for column, name in {"month_no": "months", **columns}.items()
    }
    return packed.withColumns(arrays).drop("points")


def get_tickers(rows: ArrowRows) -> pa.Array | pa.ChunkedArray:
    """Return the tickers cast to ``pa.string()``, the only string type a grouped function may return."""
    return rows["ticker"].cast(pa.string())


def flatten_column(rows: ArrowRows, column: str) -> np.ndarray:
    """Flatten an array column into a NumPy array in row order."""
    return pc.list_flatten(rows[column]).to_numpy()


def lengths(rows: ArrowRows, column: str) -> np.ndarray:
    """Return the length of each array in a column."""
    return pc.list_value_length(rows[column]).to_numpy()


def to_matrix(rows: ArrowRows, months: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert histories to a zero-filled asset-by-month matrix of ``values`` and a 0/1 mask of observed entries."""
    indices = np.repeat(np.arange(len(rows)), lengths(rows, "months")), np.searchsorted(
        months, flatten_column(rows, "months")
    )
    values, mask = np.zeros((2, len(rows), len(months)))
    values[indices], mask[indices] = flatten_column(rows, "values"), 1
    return values, mask


@dataclass(frozen=True)
class HistoryMatrix:
    """A distributed matrix of assets by ``months``, backed by checkpointed histories."""

    rows: DataFrame
    months: np.ndarray

    @classmethod
    def store(cls, histories: DataFrame) -> HistoryMatrix:
        """Checkpoint packed histories and collect their distinct months."""
        rows = checkpoint(histories)
        return cls(
            rows,
            np.sort(rows.select(explode("months")).distinct().toArrow()[0].to_numpy()),
        )

    def is_empty(self) -> bool:
        return len(self.months) == 0

    def total(
        self, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum the 2D result of ``batch_fn(values, mask)`` over all batches, merging per-task sums in a shuffle."""
        months = self.months

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtotal = sum(batch_fn(*to_matrix(batch, months)) for batch in batches)
            if np.ndim(subtotal):
                i, j = np.indices(subtotal.shape).reshape(2, -1)
                yield pa.record_batch({"i": i, "j": j, "amount": subtotal.ravel()})

        partial_sums = self.rows.select("months", "values").mapInArrow(
            sum_partition, "i bigint, j bigint, amount double"
        )
        sums = (
            partial_sums.repartition("i")
            .groupBy("i", "j")
            .agg(F.sum("amount").alias("amount"))
        )
        sorted_entries = sort_array(collect_list(struct("j", "amount")))
        matrix = (
            sums.groupBy("i")
            .agg(sorted_entries["amount"].alias("row"))
            .toArrow()
            .sort_by("i")
        )
        return flatten_column(matrix, "row").reshape(len(matrix), -1)

    def derive(
        self,
        batch_fn: Callable[[np.ndarray, np.ndarray], Mapping[str, ArrayLike]],
        schema: str,
        keep: Sequence[str] = ("ticker",),
    ) -> DataFrame:
        """Return the ``keep`` columns plus the per-asset columns computed by ``batch_fn(values, mask)`` on each batch."""
        months = self.months

        def transform_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in keep},
                        **batch_fn(*to_matrix(batch, months)),
                    }
                )

        return self.rows.mapInArrow(
            transform_batches, f"{self.rows.select(*keep).schema.toDDL()}, {schema}"
        )


def build_unit_return_vectors(
    prices: DataFrame, min_returns: int = MIN_PAIRS
) -> HistoryMatrix:
    """Mean-centre and L2-normalise each non-constant return series, so that dot products are cosine similarities."""
    norm = stddev_pop(RETURN_COLUMN) * sqrt(count("*"))
    moments = (
        avg(RETURN_COLUMN).alias("mean"),
        norm.alias("norm"),
        varies(RETURN_COLUMN).alias("varies"),
    )
    histories = pack_histories(
        compute_monthly_returns(prices), {RETURN_COLUMN: "values"}, *moments
    )
    eligible = histories.filter((col("n_months") >= min_returns) & col("varies"))
    scaled = transform("values", lambda value: (value - col("mean")) / col("norm"))
    return HistoryMatrix.store(
        eligible.select("ticker", "n_months", "months", scaled.alias("values"))
    )
