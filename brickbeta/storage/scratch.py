"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brickbeta.errors import JobError
from brickbeta.storage.paths import ManagedFolder, HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a warehouse subfolder in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise JobError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the current ``scratch_scope`` (or else the application) exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark), f"brickbeta-{purpose}")
    if not register_scope_cleanup(folder.remove):
        folder.remove_at_exit()
    return str(folder)


def register_scope_cleanup(callback: Callable[[], object]) -> bool:
    """Register a callback to run when the current ``scratch_scope`` exits. Return False if no scope is active."""
    if (scope := _scope.get()) is not None:
        scope.callback(callback)
    return scope is not None


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame materialized as Parquet in scratch space."""

    rows: DataFrame
    folder: str

    @classmethod
    def of(
        cls, df: DataFrame, reader: SparkSession | None = None, **options: str
    ) -> Checkpoint:
        """Write ``df`` and read it back with ``reader`` or its own session. ``options`` go to the Parquet writer."""
        folder = create_scratch_folder(df.sparkSession, "checkpoint")
        df.write.mode("append").options(**options).parquet(folder)
        return cls(
            (reader or df.sparkSession).read.schema(df.schema).parquet(folder), folder
        )

    def size_in_bytes(self) -> int:
        return HadoopPath(self.rows.sparkSession, self.folder).size_in_bytes()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and return the saved copy.

    Besides truncating the lineage, this enables column pruning in later scans and gives the planner size statistics.
    """
    return Checkpoint.of(df).rows


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core before a write, unless AQE partition coalescing is enabled.

    This avoids writing one small file per shuffle partition. Round-robin partitioning requires deterministic input
    across task retries: sort collected arrays before this call, and assign row numbers after it.
    """
    spark = df.sparkSession
    if all(spark.conf.get(name).lower() == "true" for name in _AQE_COALESCE_SETTINGS):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)
