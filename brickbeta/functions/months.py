"""Calendar month expressions. Months are first-of-month dates internally and ``yyyy-MM`` labels in output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_format, lit, to_date, trunc, year


def month_start(time_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time_col), "MM")


def month_label(month: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(month, "yyyy-MM")


def parse_month(label: Column) -> Column:
    """Parse a ``yyyy-MM`` label into the first day of that month."""
    return concat(label, lit("-01")).try_cast("date")


def month_number(month: Column | str) -> Column:
    """Return ``12 * year + month``, so subtracting two results gives the difference in calendar months."""
    return year(month) * 12 + F.month(month)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` columns, unaffected by daylight saving time."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)")
