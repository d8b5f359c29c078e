"""Helpers for adding result columns to a DataFrame of documents with an arbitrary schema."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brickbeta.llm.arrays import iter_slices
from brickbeta.operators.lookups import join_lookup
from brickbeta.storage.scratch import register_scope_cleanup

# Intermediate arrays are many times larger than the input text, so tasks process batches in slices of this size.
SLICE_BYTES = 2 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 512 << 10


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python until the current ``scratch_scope``, or else the session, ends.

    The default batch size is up to 64 MB, and a task holds several copies of each batch off-heap. A row that exceeds
    the limit is not split. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SMALL_BATCH_BYTES)
        register_scope_cleanup(lambda: spark.conf.unset(BATCH_BYTES_CONFIG_KEY))


def sanitize_text(name: str = "text") -> Column:
    """Convert nulls in a text column to empty strings and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def with_computed_columns(
    df: DataFrame, func: Callable[..., list], inputs: list[Column], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of the input columns in an Arrow UDF.

    The first input must hold strings or lists, whose sizes determine the slice boundaries. Only the input columns are
    sent to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], SLICE_BYTES):
                yield pa.record_batch(
                    func(*(column[row_slice] for column in columns)),
                    schema=arrow_schema,
                ).to_struct_array()
        # Python workers are reused across tasks, so Arrow would otherwise retain freed memory through all later stages.
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result = arrow_udf(process_batches, spark_schema)(input_struct)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup: DataFrame
) -> DataFrame:
    """Left join a lookup table with one row per ``key`` to add its non-key columns. Unmatched rows get nulls."""
    lookup_columns = [name for name in lookup.columns if name != "key"]
    # Wrap the caller's columns in a struct to avoid name collisions in the join.
    wrapped = df.drop(*lookup_columns).select(
        struct("*").alias("row"), join_key.alias("key")
    )
    return join_lookup(wrapped, lookup, ["key"], "left").select(
        "row.*", *lookup_columns
    )
