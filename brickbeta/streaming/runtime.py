"""Utilities for starting streaming queries and replaying stored data as a stream."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brickbeta.frames import create_empty_df
from brickbeta.storage.partitioned import PartitionedTable, Partitioning
from brickbeta.storage.paths import HadoopPath
from brickbeta.storage.scratch import Checkpoint, create_scratch_folder, scratch_scope

REPLAY_BATCHES = 3

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_STATE_PARTITIONS = 200
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder. Restart with the same folder to resume.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped; otherwise it processes the available
    data and exits. ``partitioning`` overrides the default table partitioning and must not change between restarts.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    partitioning: Partitioning | None = None

    # Job-specific config defaults, applied only to keys that are not set on the session.
    state_settings: ClassVar[Mapping[str, str]] = {}

    @abstractmethod
    def start(self, *inputs: DataFrame) -> StreamingQuery:
        """Start or resume the job on its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def path(self, table_name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table_name}"

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], partitioning: Partitioning
    ) -> PartitionedTable:
        """Return a table in the job's folder that supports upserts."""
        return PartitionedTable(
            self.spark, self.path(name), schema, key, self.partitioning or partitioning
        )

    def append(self, df: DataFrame, table_name: str) -> StreamingQuery:
        """Append a stream to a Parquet table whose commit log provides exactly-once semantics."""
        return self._start(
            df.writeStream.format("parquet").option("path", self.path(table_name))
        )

    def read_appended(self, table_name: str, schema: str) -> DataFrame:
        """Read the rows appended to a table so far."""
        if not HadoopPath(self.spark, self.path(table_name)).exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    def upsert(
        self,
        changes: DataFrame,
        table: PartitionedTable,
        delete_flag: str | None = None,
    ) -> StreamingQuery:
        """Merge the changed rows of a streaming aggregate into a table."""
        return self.for_each_batch(
            changes, lambda batch_df, _: table.merge(batch_df, delete_flag)
        )

    def for_each_batch(
        self,
        changes: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Materialize each micro-batch after an optional ``reduce`` and pass it to ``process_batch`` at least once."""

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # AQE is disabled in the micro-batch's session, so continue processing in the main session.
                process_batch(
                    Checkpoint.of(
                        reduce(batch_df) if reduce else batch_df, reader=self.spark
                    ).rows,
                    batch_id,
                )

        return self._start(
            changes.writeStream.outputMode("update").foreachBatch(
                materialize_and_process
            )
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": _get_state_partition_count(self.spark),
        }
        # A query snapshots the session config when it starts.
        with _START_LOCK, session_defaults(
            self.spark, {**defaults, **self.state_settings}
        ):
            return (
                writer.option("checkpointLocation", self.path("progress"))
                .trigger(**trigger)
                .start()
            )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return one state partition per core, subject to a minimum on clusters.

    The count is fixed when a job first starts, at which point a cluster may have few executors running.
    """
    sc = spark.sparkContext
    return max(
        sc.defaultParallelism,
        1 if sc.master.startswith("local") else _MIN_CLUSTER_STATE_PARTITIONS,
    )


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not set on the session."""
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def files_per_batch(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    """Return a batch size in files that yields about ``n_batches`` batches, and no fewer given enough files."""
    batch_size = math.ceil(n_files / n_batches)
    return max(
        batch_size if batch_size * (n_batches - 1) < n_files else batch_size - 1, 1
    )


def replay(df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    landing_path = create_scratch_folder(spark, "landing")
    # Target at least two files per batch to keep batch sizes roughly even.
    rows_per_file = math.ceil(df.count() / (2 * n_batches))
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        landing_path
    )
    n_files = len(spark.read.schema(df.schema).parquet(landing_path).inputFiles())
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch(n_files, n_batches)
    )
    return reader.parquet(landing_path)
