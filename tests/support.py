"""Shared test data builders and assertion helpers."""

import datetime
import io
import itertools
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from brickbeta import schemas
from brickbeta.frames import create_local_df
from brickbeta.operators import lookups, ordering, quantiles, skew

NAN, INF = math.nan, math.inf
HEADER = "Date,Adj Close,Close,High,Low,Open,Volume"


def day(text):
    return datetime.date.fromisoformat(text)


def parse_timestamp(text):
    return None if text is None else datetime.datetime.fromisoformat(text)


def month_after(first, offset):
    """Return the first day of the month ``offset`` months after ``first`` (``yyyy-MM``)."""
    year, month = divmod(int(first[:4]) * 12 + int(first[5:]) - 1 + offset, 12)
    return datetime.date(year, month + 1, 1)


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def make_quote(ticker, timestamp, price, volume=100):
    """Build a price table row with all five price columns set to ``price``."""
    return (
        ticker,
        parse_timestamp(timestamp),
        *[None if price is None else float(price)] * 5,
        volume,
    )


def update(update_id, issued_at, ticker, timestamp, price, is_delete=False):
    return (
        update_id,
        parse_timestamp(issued_at),
        is_delete,
        *make_quote(ticker, timestamp, price),
    )


def make_monthly_quotes(prices_by_ticker, first="2000-01"):
    """Build one mid-month quote per ticker and month, skipping months whose price is None."""
    return [
        make_quote(ticker, str(month_after(first, offset).replace(day=15)), price)
        for ticker, prices in prices_by_ticker.items()
        for offset, price in enumerate(prices)
        if price is not None
    ]


def make_prices_df(spark, prices_by_ticker, first="2000-01"):
    return frame(
        spark, make_monthly_quotes(prices_by_ticker, first), schemas.PRICES_SCHEMA
    )


def make_index_df(spark, levels, first="2000-01"):
    rows = [
        (month_after(first, offset), float(level))
        for offset, level in enumerate(levels)
        if level is not None
    ]
    return frame(spark, rows, "month date, index_value double")


def make_archive_rows(files):
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_archive_df(spark, files):
    return frame(spark, make_archive_rows(files), schemas.FILE_LINES_SCHEMA)


def write_files(output_dir, files):
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(output_dir)


def read_output_lines(output_dir):
    """Read the lines of all part files in an output directory, in filename order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark):
    """Force large-data code paths on small inputs: no size-based broadcasts, multiple blocks and multiple passes."""
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, shuffle_conf):
        patch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(lookups, "HOT_KEY_SAMPLE", 0.5)
        patch.setattr(lookups, "ROWS_PER_SALT", 3)
        patch.setattr(ordering, "SINGLE_BLOCK_BYTES", 0)
        patch.setattr(quantiles, "MAX_EXACT_VALUES", 5)
        patch.setattr(skew, "SIZE_SAMPLE", 0.5)
        patch.setattr(skew, "HOT_KEY_ROWS", 3)
        yield


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_call(owner, name, call_no=1, afterwards=False):
    """Raise ``Stopped`` before the ``call_no``-th call to a function, or after it if ``afterwards`` is set."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield


def get_physical_plan(df, mode="simple"):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [
        tuple(row) for row in (result if isinstance(result, list) else result.collect())
    ]


def _sort_key(row):
    """Build a sort key with non-float values first, so floating-point error does not affect row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ):
            raise AssertionError(
                f"got {actual_row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
            )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
