"""Parsing helpers and filters shared by the lenient line readers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, substring_index

from brickbeta.functions.text import is_blank, matches_token, split_fields
from brickbeta.operators.relational import drop_incomplete, select_without_pushdown


def with_fields(lines: DataFrame, limit: int = -1) -> DataFrame:
    """Split each line on commas into a ``fields`` column. With a ``limit``, the last field holds the remainder."""
    return select_without_pushdown(
        lines, lines.columns, {"fields": split_fields(col("line_text"), limit=limit)}
    )


def get_field(position: int | Column) -> Column:
    """Return the field at a 0-based position, or null if the position is out of range."""
    return get("fields", position)


def drop_header_lines(
    lines: DataFrame, tokens: Iterable[str], ignore_case: bool = False
) -> DataFrame:
    """Drop blank lines and lines whose first field matches one of ``tokens``, anywhere in the input."""
    line = col("line_text")
    return lines.filter(
        ~is_blank(line)
        & ~matches_token(substring_index(line, ",", 1), tokens, ignore_case)
    )


def drop_malformed(
    lines: DataFrame,
    parse_exprs: Mapping[str, Column],
    passthrough_columns: Sequence[str] = (),
    min_fields: int = 3,
) -> DataFrame:
    """Parse values from ``fields`` and drop lines with too few fields or any invalid value."""
    candidate_lines = lines.filter(size("fields") >= min_fields)
    return drop_incomplete(
        select_without_pushdown(candidate_lines, passthrough_columns, parse_exprs),
        list(parse_exprs),
    )
