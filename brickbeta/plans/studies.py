"""Resumable end-to-end pipelines for the relational and market index studies.

To resume a pipeline, call it again with the same arguments: completed stages are skipped and an incomplete stage is
overwritten. If an input or parameter has changed, the pipeline reruns from the first stage that depends on it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from brickbeta.defaults import BASE_MONTH, IQR_MULTIPLIER, MIN_PAIRS
from brickbeta.errors import MissingBaseMonthError
from brickbeta.frames import create_local_df
from brickbeta.functions.months import month_label
from brickbeta.plans.correlation import build_table_stages
from brickbeta.plans.ingest import combine_price_files
from brickbeta.plans.market_index import (
    read_file_prices,
    write_comparison,
    write_market_index,
    write_returns,
)
from brickbeta.sources.deliveries import FolderDelivery
from brickbeta.storage.catalog import Database, create_price_table, materialize
from brickbeta.storage.stages import StageMetrics, Stage, fingerprint, run_stages

log = logging.getLogger(__name__)

_RELATIONAL_LOG_SCHEMA = "step_no int, stage string, n_rows bigint"
_INDEX_LOG_SCHEMA = f"{_RELATIONAL_LOG_SCHEMA}, first_month string, last_month string"


def run_relational_pipeline(
    spark: SparkSession,
    price_folder: str,
    index: DataFrame,
    output: str,
    min_obs: int = MIN_PAIRS,
) -> DataFrame:
    """Combine and load the price files, materialize each correlation stage as a table, and return the execution log."""
    database = Database.open(spark, output)
    transforms = build_table_stages(index, min_obs)

    def load_prices() -> StageMetrics:
        combined = combine_price_files(spark, price_folder, f"{output}/combined_csv")
        create_price_table(database, "prices")
        return {"n_rows": database.insert(combined, "prices", replace=True).count()}

    def create_derived_stage(
        table: str, source: str, depends_on: object = None
    ) -> Stage:
        def build_table() -> StageMetrics:
            return {
                "n_rows": materialize(
                    transforms[table](database.read(source)), database, table
                ).count()
            }

        return Stage(table, build_table, depends_on)

    stages = [
        Stage(
            "prices", load_prices, depends_on=_fingerprint_files(spark, price_folder)
        ),
        create_derived_stage("monthly_means", source="prices"),
        create_derived_stage(
            "joined", source="monthly_means", depends_on=fingerprint(index)
        ),
        create_derived_stage("changes", source="joined"),
        create_derived_stage("correlations", source="changes", depends_on=min_obs),
    ]
    log_entries = []
    for stage, metrics in zip(stages, run_stages(spark, output, stages)):
        database.declare(stage.name)
        log_entries.append(
            {"step_no": len(log_entries), "stage": stage.name, **metrics}
        )
    return create_local_df(spark, log_entries, _RELATIONAL_LOG_SCHEMA)


def run_index_pipeline(
    spark: SparkSession,
    price_folder: str,
    index_file: str,
    output: str,
    base: str = BASE_MONTH,
    k: float = IQR_MULTIPLIER,
    date_format: str | None = None,
) -> DataFrame:
    """Write the cleaned returns, market index and comparison as CSV folders, and return the execution log.

    If a stage is missing the base month, a warning is logged and neither it nor any downstream stage is written.
    """
    returns_path, market_path, comparison_path = (
        f"{output}/{stage}" for stage in ("returns", "market_index", "comparison")
    )

    def clean_returns() -> StageMetrics:
        return _compute_stage_stats(
            write_returns(
                read_file_prices(FolderDelivery(spark, price_folder)), returns_path, k
            )
        )

    def build_index() -> StageMetrics:
        return _compute_stage_stats(
            write_market_index(spark, returns_path, market_path, base)
        )

    def build_comparison() -> StageMetrics:
        return _compute_stage_stats(
            write_comparison(
                spark, market_path, index_file, comparison_path, base, date_format
            )
        )

    stages = [
        Stage(
            "returns",
            clean_returns,
            depends_on=[_fingerprint_files(spark, price_folder), k],
        ),
        Stage("market_index", build_index, depends_on=base),
        Stage(
            "comparison",
            build_comparison,
            depends_on=[_fingerprint_files(spark, index_file), date_format],
        ),
    ]
    log_entries = [
        {"step_no": step_no, "stage": stage.name, "n_rows": 0}
        for step_no, stage in enumerate(stages, 1)
    ]
    try:
        for entry, metrics in zip(log_entries, run_stages(spark, output, stages)):
            entry.update(metrics)
    except MissingBaseMonthError as error:
        log.warning("The study ends early. %s", error)
    return create_local_df(spark, log_entries, _INDEX_LOG_SCHEMA)


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    return fingerprint(FolderDelivery(spark, path).listing())


def _compute_stage_stats(df: DataFrame) -> StageMetrics:
    first_month = month_label(F.min("month")).alias("first_month")
    last_month = month_label(F.max("month")).alias("last_month")
    return df.agg(count("*").alias("n_rows"), first_month, last_month).first().asDict()
