"""Attach exact source file names to rows. A price file identifies its asset only through its file name."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when

from brickbeta.functions.text import file_stem
from brickbeta.storage.paths import HadoopPath

# Marker file indicating that a folder's file names were encoded with ``escape_name``.
ESCAPED_NAMES_MARKER = "_ESCAPED_NAMES"

# Matches characters that would make Hadoop hide a file, reject its name, treat it as a glob or try to decompress it.
_UNSAFE_NAME_PATTERN = re.compile(
    r"^[_.]|[%/:\x00-\x1f]|[*?\[\]{}\\]|\.(?=(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)$)",
    re.IGNORECASE,
)


def escape_name(name: str) -> str:
    """Percent-encode unsafe characters so that Spark reads the file as plain text. Safe names are unchanged."""
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def _unescape_name(name: Column) -> Column:
    # Escape plus signs first, because url_decode would turn them into spaces.
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)


def has_escaped_names(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder was restored from an archive and therefore has escaped file names."""
    path = HadoopPath(spark, folder)
    return path.is_folder() and (path / ESCAPED_NAMES_MARKER).exists()


def source_file_name(escaped: bool = False) -> Column:
    """Return each row's source file name with Spark's URL encoding removed."""
    name = _unescape_name(col("_metadata.file_name"))
    return _unescape_name(name) if escaped else name


def with_source_key(
    scan: DataFrame, ticker_rule: str = "stem", escaped: bool = False
) -> DataFrame:
    """Prepend a ``ticker`` column to a file scan. Pass a ``file_stem`` rule, or ``path`` to use the full path."""
    ticker = (
        col("_metadata.file_path")
        if ticker_rule == "path"
        else file_stem(source_file_name(escaped), ticker_rule)
    )
    return scan.select(ticker.alias("ticker"), "*")
