"""Expressions for splitting raw lines into fields and parsing fields into typed values.

Parsers return null for invalid input, so a malformed field never fails a job. Spark's casts are too lenient for
validation: they accept ``2000`` as a date and ``NaN`` or ``1d`` as a number. Each parser therefore validates the
format before casting. All parsers allow leading and trailing whitespace.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    concat,
    format_string,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring,
    substring_index,
    try_to_date,
    when,
    year,
)

from brickbeta.functions.numeric import finite

_WHITESPACE = " \t\n\x0b\x0c\r"

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_ZERO = r"[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?\d++)?"
# The common volume format: an integer small enough for a double to represent exactly.
_SHORT_INTEGER = r"-?+\d{1,15}+(?:\.0*+)?+"

_FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+")*+)'
_QUOTED_FIELD = r'(?s)^\s*+"(.*)"\s*+\z'


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(_WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return ltrim(text, lit(_WHITESPACE)) == ""


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the text fully matches a regex, ignoring surrounding whitespace."""
    return text.rlike(rf"^\s*+{pattern}\s*+\z")


def matches_token(
    text: Column,
    tokens: Iterable[str],
    ignore_case: bool = False,
    contains: bool = False,
) -> Column:
    """Return whether the trimmed text equals any token, or contains one if ``contains`` is set."""
    text = trimmed(text)
    if ignore_case:
        text, tokens = lower(text), [token.lower() for token in tokens]
    if contains:
        return reduce(or_, (text.contains(token) for token in tokens))
    return text.isin(*tokens)


def split_fields(line: Column, sep: str = ",", limit: int = -1) -> Column:
    """Split a line on a delimiter, keeping empty fields and treating quotes as ordinary characters."""
    return split(line, sep if sep == "," else rf"\Q{sep}\E", limit)


def has_balanced_quotes(line: Column) -> Column:
    """Return whether the line contains an even number of double quotes."""
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    return ~line.contains('"') | (n_quotes % 2 == 0)


def split_quoted_fields(line: Column) -> Column:
    """Split a CSV line with balanced quotes on unquoted commas. Fields keep their quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), fields).otherwise(split_fields(line))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing double quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(field.contains('"') & field.rlike(_QUOTED_FIELD), unescaped).otherwise(
        field
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line, keeping any quotes. Fall back to splitting on every comma if the quotes are unbalanced."""
    return when(has_balanced_quotes(line), split_quoted_fields(line)).otherwise(
        split_fields(line)
    )


def strip_bom(text: Column) -> Column:
    """Strip the leading byte order mark (BOM) that spreadsheet exports add."""
    return regexp_replace(text, r"^\uFEFF", "")


def parse_date(text: Column, fmt: str | None = None) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, or parse the text with ``fmt`` if given.

    Any trailing time or UTC offset is ignored, so a late-evening price never shifts into the next month.
    """
    if fmt is not None:
        parsed_date = try_to_date(trimmed(text), fmt)
        return when(year(parsed_date).between(1, 9999), parsed_date)
    date_prefix = regexp_substr(trimmed(text), lit(f"^{DATE_PATTERN}"))
    return when(_is_plain_date(text), text).otherwise(date_prefix).try_cast("date")


def _is_plain_date(text: Column) -> Column:
    """Check for the common ``yyyy-MM-dd`` format without a regex. Text that passes casts only if it is such a date."""
    has_hyphens = (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    return (
        (octet_length(text) == 10)
        & (text >= "0001")
        & has_hyphens
        & text.substr(10, 1).between("0", "9")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a leading date and optional ``HH:mm:ss`` time, defaulting to midnight. UTC offsets are ignored."""
    timestamp_prefix = regexp_substr(
        trimmed(text), lit(f"^{DATE_PATTERN}(?: {TIME_PATTERN})?")
    )
    return (
        when(_is_plain_date(text), text)
        .otherwise(timestamp_prefix)
        .try_cast("timestamp_ntz")
    )


def parse_double(text: Column) -> Column:
    """Parse a finite number written in ASCII digits, with optional sign, decimal point and exponent."""
    return when(matches_pattern(text, _NUMBER), finite(text.try_cast("double")))


def parse_volume(text: Column) -> Column:
    """Parse an integer that fits in a ``bigint``, accepting forms such as ``100.0`` and ``1e3``."""
    significant_digits = btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    # A number is an integer if and only if rounding preserves its significant digits.
    is_integer = btrim(rounded.cast("string"), lit("-0")) == significant_digits
    return (
        when(
            matches_pattern(text, _SHORT_INTEGER),
            text.try_cast("double").try_cast("bigint"),
        )
        .when(F.abs(parse_double(text)) >= 1, when(is_integer, rounded))
        .when(matches_pattern(text, _ZERO), 0)
    )


def month_prefix(text: Column) -> Column:
    """Return the first seven characters of a trimmed date field without validation, or null if it is shorter."""
    text = trimmed(text)
    return when(length(text) >= 7, substring(text, 1, 7))


def file_stem(name: Column, rule: str = "stem") -> Column:
    """Extract the ticker from a file name.

    ``stem`` removes every ``.csv``, keeping share classes such as ``ABC.A`` and ``ABC.B`` distinct. ``first_dot``
    truncates the name at its first dot, which merges them.
    """
    if rule == "stem":
        return replace(name, lit(".csv"))
    if rule == "first_dot":
        return substring_index(name, ".", 1)
    raise ValueError(f"Unknown ticker rule {rule!r}; use 'stem' or 'first_dot'")


def format_fixed(value: Column, places: int = 6) -> Column:
    """Format a number as a fixed-point string, preserving nulls."""
    return when(value.isNotNull(), format_string(f"%.{places}f", value))


def code_point_sum(text: Column) -> Column:
    """Sum the text's Unicode code points to give a checksum that other tools can reproduce."""
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return aggregate(
        characters, lit(0).cast("bigint"), lambda acc, char: acc + F.ascii(char)
    )
