"""CSV, TSV and Parquet writers, and a reader for CSV stage output."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from brickbeta.errors import UnrecognizedOutputError, MissingInputError
from brickbeta.functions.text import format_fixed
from brickbeta.storage.paths import INVALIDATED_MARKER, HadoopPath

# Standard CSV that round-trips text: quotes are escaped by doubling and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Name prefixes of the entries that Spark and this library create in an output folder.
_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    ".spark-staging",
    "_RECEIPT",
    INVALIDATED_MARKER,
)


def check_replaceable(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> None:
    """Raise if ``path`` contains anything other than previous output, e.g. an input folder passed by mistake."""
    folder = HadoopPath(spark, path)
    allowed_prefixes = (
        (*_OUTPUT_PREFIXES, f"{partition_column}=")
        if partition_column
        else _OUTPUT_PREFIXES
    )
    if folder.count_children() > folder.count_children(
        f"{{{','.join(allowed_prefixes)}}}*"
    ):
        unexpected = next(
            name
            for name in folder.child_names()
            if not name.startswith(allowed_prefixes)
        )
        raise UnrecognizedOutputError(
            f"Will not replace {path}: {unexpected!r} is not the output of an earlier run"
        )


def _get_overwrite_writer(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrameWriter:
    check_replaceable(df.sparkSession, path, partition_column)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with headers, overwriting previous output. Use ``single_file`` only for small datasets."""
    _get_overwrite_writer(df.coalesce(1) if single_file else df, path).options(
        **CSV_OPTIONS
    ).csv(path)


def write_correlation_tsv(
    correlations: DataFrame, path: str, overwrite: bool = False
) -> None:
    """Write ticker, pair count and correlation (six decimals) as headerless TSV, sorted by ticker."""
    correlation = coalesce(format_fixed(col("pearson_r")), lit(""))
    lines = correlations.orderBy("ticker").select(
        concat_ws("\t", "ticker", "n_months", correlation)
    )
    (_get_overwrite_writer(lines, path) if overwrite else lines.write).text(path)


def write_parquet(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrame:
    """Write Parquet, overwriting previous output, and return a DataFrame that reads it back."""
    writer = _get_overwrite_writer(df, path, partition_column)
    (writer.partitionBy(partition_column) if partition_column else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_stage(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an upstream stage's CSV output with an explicit schema, so that month labels remain strings."""
    folder = HadoopPath(spark, path)
    if not folder.count_children("*.csv"):
        raise MissingInputError(
            f"No CSV files in {path}; run the stage that writes this folder first"
        )
    if not folder.is_complete():
        raise MissingInputError(
            f"{path} was not written to the end or is outdated; run the stage that writes it again"
        )
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, pathGlobFilter="*.csv", mode="FAILFAST")
        .csv(path)
    )
