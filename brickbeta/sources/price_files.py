"""Read per-asset price files by header name, by position, with strict header validation or with schema inference."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

from brickbeta.functions.text import (
    file_stem,
    parse_date,
    parse_double,
    parse_volume,
    split_csv_fields,
    split_fields,
    trimmed,
    unquoted,
    strip_bom,
)
from brickbeta.operators.lookups import join_lookup
from brickbeta.operators.relational import select_without_pushdown
from brickbeta.schemas import PRICE_COLUMNS, PRICE_FILE_HEADER
from brickbeta.sources.deliveries import ArchivedDelivery, Delivery, FolderDelivery
from brickbeta.sources.file_names import has_escaped_names, with_source_key
from brickbeta.sources.lines import drop_malformed, get_field, with_fields

PARSERS: dict[str, Callable[[Column], Column]] = {
    "trade_date": parse_date,
    **dict.fromkeys(PRICE_COLUMNS, parse_double),
    "volume": parse_volume,
}


def is_csv_file() -> Column:
    """Return a predicate matching ``.csv`` files, used to exclude backups and notes from a delivery."""
    return col("file_name").endswith(".csv")


def header_names(quoted: bool = False) -> Column:
    """Return the trimmed column names from a file's ``header`` line."""
    if quoted:
        names = split_csv_fields(strip_bom(col("header")))
        return transform(names, lambda name: trimmed(unquoted(name)))
    return transform(split_fields(col("header")), trimmed)


def header_position(column: str, quoted: bool = False) -> Column:
    """Return the 0-based position of a price column's first occurrence in ``header``, or -1 if it is missing."""
    return (array_position(header_names(quoted), PRICE_FILE_HEADER[column]) - 1).cast(
        "int"
    )


def read_raw_named_columns(
    delivery: Delivery, ticker: Column, columns: Sequence[str], quoted: bool = False
) -> DataFrame:
    """Read the same fields as ``read_named_columns``, as unparsed strings."""
    positions = {
        f"{column}_position": header_position(column, quoted) for column in columns
    }
    lines = delivery.select_files(is_csv_file()).data_lines(ticker=ticker, **positions)
    raw_exprs = {
        column: get_field(col(pos_col)) for column, pos_col in zip(columns, positions)
    }
    if not quoted:
        return with_fields(lines).withColumns(raw_exprs).select("ticker", *columns)
    lines = select_without_pushdown(
        lines, lines.columns, {"fields": split_csv_fields(col("line_text"))}
    )
    return select_without_pushdown(
        lines,
        ["ticker"],
        {column: unquoted(expr) for column, expr in raw_exprs.items()},
    )


def parse_columns(lines: DataFrame, raw_exprs: Mapping[str, Column]) -> DataFrame:
    """Parse string expressions into typed price columns and return them with ``ticker``."""
    return select_without_pushdown(
        lines,
        ["ticker"],
        {column: PARSERS[column](expr) for column, expr in raw_exprs.items()},
    )


def read_named_columns(
    delivery: Delivery,
    ticker: Column,
    columns: Sequence[str] = tuple(PRICE_FILE_HEADER),
    quoted: bool = False,
) -> DataFrame:
    """Return one typed row per data line of the ``.csv`` files, resolving columns by each file's own header.

    All files are read in a single scan, even if their layouts differ. Missing columns and invalid values become null.
    ``ticker`` is an expression over ``file_name``. Set ``quoted`` to also accept spreadsheet exports with a byte-order
    mark and double-quoted fields. Quoted fields may contain commas or doubled quotes, but not line feeds.
    """
    raw_df = read_raw_named_columns(delivery, ticker, columns, quoted)
    return parse_columns(raw_df, {column: col(column) for column in columns})


def parse_closes(lines: DataFrame, date_pos: int = 0, price_pos: int = 2) -> DataFrame:
    """Parse ``trade_date`` and ``close_price`` by position, ignoring header names. ``ticker`` is the file stem.

    Headers, blank lines and malformed lines have no valid date or price and are dropped. Supports streaming DataFrames.
    """
    n_fields = max(date_pos, price_pos) + 1
    passthrough_columns = [column for column in lines.columns if column != "line_text"]
    parse_exprs = {
        "ticker": file_stem(col("file_name")),
        "trade_date": parse_date(get_field(date_pos)),
        "close_price": parse_double(get_field(price_pos)),
    }
    return drop_malformed(
        with_fields(lines, n_fields + 1), parse_exprs, passthrough_columns, n_fields
    )


def parse_closes_by_position_and_name(delivery: ArchivedDelivery) -> DataFrame:
    """Parse each line's close price both by position and by header name, sharing a single scan and split.

    Rows where ``by_name`` is true hold the values that combining the files would produce.
    """
    positions = {
        f"{column}_position": header_position(column)
        for column in ("trade_date", "close_price")
    }
    files = (
        delivery.select_files(is_csv_file())
        .headers()
        .withColumns(positions)
        .drop("header")
    )
    lines = with_fields(join_lookup(delivery.lines(), files, ["file_name"], "left"))

    def build_record(
        by_name: bool, ticker_rule: str, date: Column, close: Column
    ) -> Column:
        ticker = file_stem(col("file_name"), ticker_rule).alias("ticker")
        return struct(
            lit(by_name).alias("by_name"),
            ticker,
            date.alias("date"),
            close.alias("close"),
        )

    date, close = (
        get_field(when(col("line_no") > col("header_line_no"), col(pos_col)))
        for pos_col in positions
    )
    records = array(
        build_record(True, "first_dot", date, close),
        build_record(False, "stem", get_field(0), get_field(2)),
    )
    parse_exprs = {
        "trade_date": parse_date(col("date")),
        "close_price": parse_double(col("close")),
    }
    closes = select_without_pushdown(
        lines.select(inline(records)), ["by_name", "ticker"], parse_exprs
    )
    return closes.filter(col("by_name") | col("close_price").isNotNull())


def read_price_lines(
    spark: SparkSession, path: str, date_pos: int = 0, price_pos: int = 2
) -> DataFrame:
    """Apply ``parse_closes`` to every file in a folder."""
    return parse_closes(FolderDelivery(spark, path).lines(), date_pos, price_pos).drop(
        "file_name", "line_no"
    )


def read_standard_files(delivery: Delivery, ticker_rule: str = "stem") -> DataFrame:
    """Read ``.csv`` files that must all have the standard header. The scan fails on any other file and names it."""
    is_standard = header_names() == lit(list(PRICE_FILE_HEADER.values()))
    error = raise_error(
        format_string("%s does not have the standard header: %s", "file_name", "header")
    )
    return read_named_columns(
        delivery,
        when(is_standard, file_stem(col("file_name"), ticker_rule)).otherwise(error),
    )


def scan_price_files(
    spark: SparkSession, path: str, ticker_rule: str = "stem"
) -> DataFrame:
    """Apply ``read_standard_files`` to a folder or a glob."""
    return read_standard_files(FolderDelivery(spark, path), ticker_rule)


def scan_csv_inferred(
    spark: SparkSession, path: str, ticker_rule: str | None = None
) -> DataFrame:
    """Read CSV files that share an unknown schema, taking names from the header and inferring types in an extra pass.

    If ``ticker_rule`` is given, prepend a ``ticker`` column derived from each file's name or path.
    """
    scan = spark.read.options(
        header=True, inferSchema=True, enforceSchema=False, escape='"'
    ).csv(path)
    return (
        with_source_key(scan, ticker_rule, has_escaped_names(spark, path))
        if ticker_rule
        else scan
    )
