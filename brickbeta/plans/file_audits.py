"""Data quality checks on raw price files, reporting what the readers would drop, misparse or merge."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_position,
    avg,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    nullifzero,
    posexplode,
    size,
    when,
    zeroifnull,
)

from brickbeta.functions.text import (
    TIME_PATTERN,
    DATE_PATTERN,
    file_stem,
    matches_pattern,
    is_blank,
    matches_token,
    month_prefix,
    parse_date,
    parse_double,
    split_fields,
    trimmed,
)
from brickbeta.operators.lookups import join_lookup
from brickbeta.operators.relational import (
    drop_incomplete,
    select_without_pushdown,
    union_by_name,
)
from brickbeta.schemas import PRICE_FILE_HEADER
from brickbeta.sources.deliveries import ArchivedDelivery, Delivery
from brickbeta.sources.lines import drop_malformed, get_field, with_fields
from brickbeta.sources.price_files import (
    header_names,
    is_csv_file,
    parse_columns,
    read_raw_named_columns,
)
from brickbeta.storage.scratch import checkpoint
from brickbeta.storage.sinks import write_parquet

log = logging.getLogger(__name__)

# Maximum length of the ticker column in relational price tables that enforce one.
MAX_TICKER_LENGTH = 10

# Column types from narrowest to widest. A set of types is encoded as a bitmask over this tuple.
_CANDIDATE_TYPES = ("bigint", "double", "date", "timestamp", "string")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that the positional price reader rejects, each with the first ``reason`` that applies."""
    reason = (
        when(is_blank(col("line_text")), "blank")
        .when(matches_token(get_field(0), ["Date"], ignore_case=True), "header")
        .when(size("fields") < 3, "too_few_fields")
        .when(parse_double(get_field(2)).isNull(), "bad_price")
        .when(parse_date(get_field(0)).isNull(), "bad_date")
    )
    classified_lines = select_without_pushdown(
        with_fields(lines, limit=4), lines.columns, {"reason": reason}
    )
    return drop_incomplete(classified_lines, ["reason"]).select(
        "file_name", "line_no", "reason", "line_text"
    )


def _with_header_status(files: DataFrame) -> DataFrame:
    """Add columns describing how each file's header differs from the standard header."""
    expected_names = lit(list(PRICE_FILE_HEADER.values()))
    actual_names = col("names")
    missing_names = array_except(expected_names, actual_names)
    n_extra = size(actual_names) - size(array_intersect(expected_names, actual_names))
    status = (
        when(size(missing_names) > 0, "missing_columns")
        .when(n_extra > 0, "extra_columns")
        .when(actual_names != expected_names, "reordered")
        .otherwise("standard")
    )
    audit_columns = {
        "status": status,
        "missing_names": array_join(missing_names, ","),
        "n_extra": n_extra.cast("bigint"),
        "close_position": nullifzero(
            array_position(actual_names, PRICE_FILE_HEADER["close_price"])
        ).cast("int"),
    }
    return (
        files.withColumn("names", header_names())
        .withColumns(audit_columns)
        .drop("names")
    )


class StrictScanResult(NamedTuple):
    """The typed rows written from ``.csv`` files with the standard header, and a header report for all files."""

    prices: DataFrame
    report: DataFrame


def run_strict_scan(delivery: ArchivedDelivery, output_dir: str) -> StrictScanResult:
    """Read a delivery with the standard schema, rejecting files whose header does not match.

    Under ``output_dir``, write the parsed rows to ``prices`` and each rejected file's name, status and header to
    ``refused``.
    """
    files = checkpoint(_with_header_status(delivery.files()))
    is_standard = col("status") == "standard"
    rejected_files = write_parquet(
        files.filter(~is_standard).select("file_name", "status", "header"),
        f"{output_dir}/refused",
    )
    if n_rejected := rejected_files.count():
        log.warning(
            "Refused %d files without the standard header; they are named in %s/refused",
            n_rejected,
            output_dir,
        )
    valid_files = files.filter(is_standard & is_csv_file()).withColumn(
        "ticker", file_stem(col("file_name"))
    )
    lines = with_fields(
        delivery.data_lines_of(
            valid_files.select("file_name", "header_line_no", "ticker")
        )
    )
    prices = parse_columns(
        lines,
        {
            column: get_field(position)
            for position, column in enumerate(PRICE_FILE_HEADER)
        },
    )
    report = files.select(
        "file_name",
        "status",
        "missing_names",
        "n_extra",
        "close_position",
        "n_data_lines",
    )
    return StrictScanResult(write_parquet(prices, f"{output_dir}/prices"), report)


def _type_mask(*type_names: str) -> int:
    return sum(1 << _CANDIDATE_TYPES.index(name) for name in type_names)


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types that can represent a value.

    The first two branches classify common numeric formats by regex alone, without parsing.
    """
    integer_mask = _type_mask("bigint", "double", "string")
    double_mask = _type_mask("double", "string")
    date_mask = _type_mask("date", "timestamp", "string")
    timestamp_mask = _type_mask("timestamp", "string")
    is_valid_date = parse_date(value).isNotNull()
    return (
        when(matches_pattern(value, r"-?\d{1,18}+\.\d*+"), double_mask)
        .when(matches_pattern(value, r"-?\d{1,18}+"), integer_mask)
        .when(matches_pattern(value, DATE_PATTERN) & is_valid_date, date_mask)
        .when(
            matches_pattern(value, rf"{DATE_PATTERN} {TIME_PATTERN}(?:[+-]\d\d:\d\d)?")
            & is_valid_date,
            timestamp_mask,
        )
        .when(
            matches_pattern(value, r"[+-]?\d++")
            & trimmed(value).try_cast("bigint").isNotNull(),
            integer_mask,
        )
        .when(parse_double(value).isNotNull(), double_mask)
        .otherwise(_type_mask("string"))
    )


def _select_narrowest_type(mask: Column) -> Column:
    return coalesce(
        *(
            when(mask.bitwiseAND(_type_mask(name)) != 0, name)
            for name in _CANDIDATE_TYPES
        ),
        lit("string"),
    )


def infer_schemas(delivery: ArchivedDelivery) -> DataFrame:
    """Infer the narrowest type compatible with all non-blank values in each column of each ``.csv`` file."""
    csv_files = delivery.select_files(is_csv_file())
    values = csv_files.data_lines(source=col("file_name")).select(
        col("source").alias("file_name"),
        posexplode(split_fields(col("line_text"))).alias("position", "value"),
    )
    column_stats = (
        values.filter(~is_blank(col("value")))
        .groupBy("file_name", "position")
        .agg(
            bit_and(_compatible_type_mask(col("value"))).alias("fits"),
            count("*").alias("n_values"),
        )
    )
    header_columns = csv_files.files().select(
        "file_name", posexplode(header_names()).alias("position", "column_name")
    )
    return header_columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        _select_narrowest_type(col("fits")).alias("inferred_type"),
        zeroifnull("n_values").alias("n_values"),
    )


def read_prices_with_inferred_schema(delivery: Delivery) -> DataFrame:
    """Read positive adjusted closes with valid dates from each ``.csv`` file, with both columns' inferred types.

    Each file is treated as a separate asset, identified by ``stock_id``. Types are inferred from all values in the
    file, as in ``infer_schemas``, but values are parsed independently, so a malformed value can change the inferred
    type without affecting how other rows are parsed.
    """
    raw_prices = read_raw_named_columns(
        delivery, col("file_name"), ["trade_date", "adj_close"]
    )
    source_columns = {"date_type": col("trade_date"), "price_type": col("adj_close")}
    parsed_columns = {
        "trade_date": parse_date(col("trade_date")),
        "price": parse_double(col("adj_close")),
    }
    type_masks = {
        name: when(~is_blank(raw_value), _compatible_type_mask(raw_value))
        for name, raw_value in source_columns.items()
    }
    prices = checkpoint(
        select_without_pushdown(
            raw_prices.withColumnRenamed("ticker", "stock_id"),
            ["stock_id"],
            parsed_columns | type_masks,
        )
    )
    inferred_types = prices.groupBy("stock_id").agg(
        *(_select_narrowest_type(bit_and(name)).alias(name) for name in type_masks)
    )
    return join_lookup(
        drop_incomplete(prices, ["trade_date"])
        .filter(col("price") > 0)
        .drop(*type_masks),
        inferred_types,
        ["stock_id"],
    )


def audit_ticker_keys(delivery: Delivery) -> DataFrame:
    """Derive each file's ticker under both naming rules, and report ``first_dot`` tickers that collide or are too long."""
    files = delivery.lines().groupBy("file_name").agg(count("*").alias("n_lines"))
    ticker_columns = {
        f"{rule}_ticker": file_stem(col("file_name"), rule)
        for rule in ("stem", "first_dot")
    }
    files = checkpoint(files.withColumns(ticker_columns))
    files_per_ticker = files.groupBy("first_dot_ticker").agg(
        count("*").alias("n_sharing")
    )
    is_too_long = length("first_dot_ticker") > MAX_TICKER_LENGTH
    return join_lookup(files, files_per_ticker, ["first_dot_ticker"]).select(
        "file_name",
        *ticker_columns,
        "n_sharing",
        is_too_long.alias("too_long"),
        "n_lines",
    )


def compute_delivery_counts(delivery: ArchivedDelivery) -> DataFrame:
    """Return one row of control totals with a delivery's file, line and data row counts."""
    return delivery.files().agg(
        count("*").alias("n_files"),
        zeroifnull(F.sum("n_lines")).alias("n_lines"),
        zeroifnull(F.sum("n_data_lines")).alias("n_data_rows"),
        count_if(col("n_data_lines") == 0).alias("n_empty_files"),
        zeroifnull(F.max("n_data_lines")).alias("max_file_rows"),
    )


def compute_control_totals(deliveries: Mapping[str, ArchivedDelivery]) -> DataFrame:
    """Return one row of ``compute_delivery_counts`` for each named delivery."""
    return union_by_name(
        compute_delivery_counts(delivery).select(lit(name).alias("delivery"), "*")
        for name, delivery in deliveries.items()
    )


def compute_month_prefix_means(lines: DataFrame) -> DataFrame:
    """Average closes per ticker and unvalidated month prefix, counting invalid dates and flagging invalid months.

    This reproduces the output of a reader that slices date strings instead of validating them.
    """
    parsed_columns = {
        "month_prefix": month_prefix(get_field(0)),
        "close_price": parse_double(get_field(2)),
        "has_bad_date": parse_date(get_field(0)).isNull(),
    }
    closes = drop_malformed(with_fields(lines, limit=4), parsed_columns, ["file_name"])
    monthly_means = closes.groupBy(
        file_stem(col("file_name")).alias("ticker"), "month_prefix"
    ).agg(
        count("*").alias("n_lines"),
        avg("close_price").alias("avg_close"),
        count_if("has_bad_date").alias("n_bad_dates"),
    )
    return monthly_means.withColumn(
        "is_calendar_month", col("month_prefix").rlike(r"^\d{4}-(?:0[1-9]|1[0-2])")
    )
