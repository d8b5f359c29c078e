"""Stage manifests that let a pipeline resume after its last completed stage."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from brickbeta.storage.paths import HadoopPath

log = logging.getLogger(__name__)

MANIFEST_FILE = "_RECEIPT"

StageMetrics = dict[str, Any]


@dataclass(frozen=True)
class Stage:
    """A single pipeline stage.

    ``build`` overwrites the output folder called ``name`` and returns its metrics. ``depends_on`` holds the stage's
    parameters and the fingerprints of any inputs other than the previous stage.
    """

    name: str
    build: Callable[[], StageMetrics]
    depends_on: Any = None


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the DataFrame's rows."""
    return str(df.agg(F.sum(xxhash64("*").cast("decimal(38,0)"))).first()[0])


def run_stages(
    spark: SparkSession, output: str, stages: Sequence[Stage]
) -> Iterator[StageMetrics]:
    """Run stages in order under ``output`` and yield their metrics, reusing those that are up to date.

    A stage is up to date when its output is complete and its manifest matches both the current dependencies and the
    previous stage's run ID. Rerunning a stage therefore reruns all downstream stages. All affected outputs are
    invalidated first, so an interrupted run cannot leave stale output that looks complete.
    """
    upstream_run_id = None
    for index, stage in enumerate(stages):
        folder = HadoopPath(spark, output) / stage.name
        inputs = json.dumps([upstream_run_id, stage.depends_on])
        manifest = _read_manifest(folder)
        if manifest and manifest["inputs"] == inputs:
            log.info(
                "Stage %s is kept from an earlier run, where it took %.2f s",
                stage.name,
                manifest["seconds"],
            )
        else:
            for stale_stage in reversed(stages[index:]):
                (HadoopPath(spark, output) / stale_stage.name).withdraw()
            start_time = time.perf_counter()
            metrics = stage.build()
            elapsed_seconds = time.perf_counter() - start_time
            manifest = {
                "inputs": inputs,
                "run": uuid.uuid4().hex,
                "seconds": elapsed_seconds,
                "figures": metrics,
            }
            (folder / MANIFEST_FILE).write_text(json.dumps(manifest))
            log.info("Stage %s took %.2f s: %s", stage.name, elapsed_seconds, metrics)
        upstream_run_id = manifest["run"]
        yield manifest["figures"]


def _read_manifest(folder: HadoopPath) -> dict[str, Any] | None:
    has_valid_manifest = folder.is_complete() and (folder / MANIFEST_FILE).exists()
    return (
        json.loads((folder / MANIFEST_FILE).read_text()) if has_valid_manifest else None
    )
