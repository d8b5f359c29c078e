"""Parquet upserts and deletes whose cost scales with the batch size rather than the table size."""

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from brickbeta.errors import UnrecognizedOutputError
from brickbeta.frames import create_empty_df
from brickbeta.storage.paths import HadoopPath
from brickbeta.storage.sinks import write_parquet

# Exceeding this many layers triggers compaction of the newest ones.
MAX_LAYERS = 12

_VERSIONS = "versions"
_DELETED = "is_delete_marker"


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the SQL expression that derives it from a row's key."""

    column: str
    expression: str


def partition_by_year(time: str) -> Partitioning:
    """Partition by calendar year to enable partition pruning. Rows with a null time go to year 0."""
    return Partitioning("calendar_year", f"coalesce(year({time}), 0)")


def partition_by_month(time: str) -> Partitioning:
    """Partition by calendar month, for tables where scanning a full year is too expensive."""
    return Partitioning(
        "calendar_month", f"coalesce(year({time}) * 100 + month({time}), 0)"
    )


def partition_by_hash(key: str, buckets: int = 8) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for tables whose key has no time column."""
    return Partitioning("bucket", f"pmod(hash({key}), {buckets})")


class _Layer(NamedTuple):
    folder: str
    n_bytes: int


@dataclass(frozen=True)
class PartitionedTable:
    """A keyed, merge-on-read table stored in a folder. Supports one writer at a time.

    The table consists of a partitioned base layer and one delta layer of upserts and tombstones per subsequent batch.
    For each key, the newest layer takes precedence. Each write commits a small manifest listing the new version's
    layers. Committed layers are immutable, so an interrupted write leaves the table unchanged. A layer's folder is
    reused once neither of the two latest versions references it.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partitioning: Partitioning

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if it was never written."""
        layers = self._layers()
        if not layers:
            return create_empty_df(self.spark, self.schema)
        df, *deltas = (self._scan(layer, partitions) for layer in layers)
        if deltas:
            changed_keys = reduce(DataFrame.union, deltas).select(
                struct(*self.key).alias("changed_key")
            )
            # Struct comparison is null-safe. AQE can split a skewed key on the left side of this join.
            unchanged = df.join(
                changed_keys, struct(*self.key) == col("changed_key"), "left_anti"
            )
            df = unchanged.union(self._newest(deltas).filter(~col(_DELETED)))
        return df.drop(_DELETED, self.partitioning.column)

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of the given rows."""
        return sorted(
            row[0]
            for row in rows.selectExpr(self.partitioning.expression)
            .distinct()
            .collect()
        )

    def create(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may contain duplicate keys or be read from the table itself."""
        partition_column = self.partitioning.column
        # Range partitioning splits skewed partitions evenly, writes few files, and clusters rows by asset.
        # Breaking ties by source partition ID also lets it split a heavily duplicated key.
        df = self._conformed(rows, self.schema).withColumn(
            "origin", spark_partition_id()
        )
        self._publish(
            [
                self._write(
                    df.orderBy(partition_column, *self.key, "origin").drop("origin"),
                    partition_column,
                )
            ]
        )

    def merge(self, changes: DataFrame, delete_flag: str | None = None) -> None:
        """Idempotently upsert ``changes`` (one row per key), deleting keys where ``delete_flag`` is true."""
        is_deleted = col(delete_flag) if delete_flag else lit(False)
        if not (layers := self._layers()):
            self.create(changes.filter(~is_deleted))
            return
        delta = self._conformed(
            changes.withColumn(_DELETED, is_deleted),
            f"{self.schema}, {_DELETED} boolean",
        )
        layers.append(self._write(delta))
        self._publish(layers)
        if len(layers) > MAX_LAYERS:
            self._fold(layers)

    def _fold(self, layers: list[_Layer]) -> None:
        """Compact the newest layers into one. Include an older layer once the later ones together reach its size."""
        sizes = [layer.n_bytes for layer in layers]
        start = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        if start == 0:
            self.create(self.read())
        else:
            self._publish(
                [
                    *layers[:start],
                    self._write(
                        self._newest([self._scan(layer) for layer in layers[start:]])
                    ),
                ]
            )

    def _newest(self, changes: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key from delta layers ordered oldest first. Keys must be unique within a layer."""
        combined = reduce(
            DataFrame.union,
            (df.withColumn("layer_no", lit(i)) for i, df in enumerate(changes)),
        )
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("layer_no"))
        )
        return (
            combined.withColumn("layer_no", recency_rank)
            .filter(col("layer_no") == 1)
            .drop("layer_no")
        )

    def _conformed(self, rows: DataFrame, schema: str) -> DataFrame:
        partition_value = expr(self.partitioning.expression).cast("int")
        return rows.to(StructType.fromDDL(schema)).withColumn(
            self.partitioning.column, partition_value
        )

    def _scan(
        self, layer: _Layer, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {_DELETED} boolean, {self.partitioning.column} int"
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{layer.folder}")
        return (
            df
            if partitions is None
            else df.filter(col(self.partitioning.column).isin(*partitions))
        )

    def _write(self, rows: DataFrame, partition_column: str | None = None) -> _Layer:
        # Commit an empty version first, so layers without a manifest always mean corruption, not an interrupted write.
        if not self._n_versions():
            self._publish([])
        referenced_folders = {
            layer.folder
            for versions_back in (0, 1)
            for layer in self._layers(versions_back)
        }
        prefix = "base" if partition_column else "changes"
        folder = next(
            name
            for i in itertools.count()
            if (name := f"{prefix}-{i}") not in referenced_folders
        )
        write_parquet(rows, f"{self.path}/{folder}", partition_column)
        return _Layer(
            folder, HadoopPath(self.spark, f"{self.path}/{folder}").size_in_bytes()
        )

    def _n_versions(self) -> int:
        folder = HadoopPath(self.spark, self.path)
        n_versions = (folder / _VERSIONS).count_children("*.json")
        if not n_versions and folder.count_children() > folder.count_children(
            _VERSIONS
        ):
            raise UnrecognizedOutputError(
                f"{self.path} holds files but no list of versions, so it is not a usable table"
            )
        return n_versions

    def _version(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{_VERSIONS}/{version:010}.json")

    def _layers(self, versions_back: int = 0) -> list[_Layer]:
        """Return the layers of the latest version, or of the one ``versions_back`` commits earlier."""
        version = self._n_versions() - 1 - versions_back
        return (
            [_Layer(*layer) for layer in json.loads(self._version(version).read_text())]
            if version >= 0
            else []
        )

    def _publish(self, layers: Sequence[_Layer]) -> None:
        self._version(self._n_versions()).write_text(json.dumps(layers))
