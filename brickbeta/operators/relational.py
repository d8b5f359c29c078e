"""General-purpose projections, filters and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in the mapping's order. Names may contain spaces and dots."""
    return df.select(*(col(f"`{old}`").alias(new) for old, new in mapping.items()))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(reduce(and_, (col(column).isNotNull() for column in columns)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_without_pushdown(
    df: DataFrame, passthrough_columns: Sequence[str], expressions: Mapping[str, Column]
) -> DataFrame:
    """Select expensive expressions and block predicate pushdown, so that downstream filters reuse their values.

    Catalyst pushes a filter below a plain projection by inlining the projected expressions, which would parse every
    line twice. It cannot push a filter on generated columns below their generator.
    """
    values = struct(*(column.alias(name) for name, column in expressions.items()))
    return df.select(*passthrough_columns, inline(array(values)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys across all cores, for compute-heavy work on inputs small enough to be coalesced."""
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)
