"""Date and timestamp helpers that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, any_of, as_column
from offerlake.functions.text import trim


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd or dd/MM/yyyy date from ``text``; return null for anything else."""
    normalized = F.regexp_replace(trim(text), r"^(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")
    return F.regexp_substr(normalized, F.lit(r"^(?!0000)\d{4}-\d\d-\d\d")).try_cast(
        "date"
    )


def _to_utc_timestamp_ntz(instant: ColumnOrName) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(instant).cast("date")


def is_on_utc_dates(instant: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls on any of the UTC ``dates``. Uses ranges to allow Parquet predicate pushdown."""
    bounds = (
        (datetime.combine(day, time.min, UTC), datetime.combine(day, time.max, UTC))
        for day in dates
    )
    return any_of(
        as_column(instant).between(F.lit(start), F.lit(end)) for start, end in bounds
    )


def utc_week_start(instant: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.date_sub(F.next_day(utc_date(instant), "Monday"), 7)


def iso_text(instant: ColumnOrName) -> Column:
    """An instant as '2026-04-01T08:00:00+00:00'."""
    return F.concat(
        F.translate(_to_utc_timestamp_ntz(instant).cast("string"), " ", "T"),
        F.lit("+00:00"),
    )


def run_stamp(instant: ColumnOrName) -> Column:
    """Format a timestamp in UTC for directory names, e.g. '20260401_080000'. Fractional seconds are preserved."""
    return F.translate(_to_utc_timestamp_ntz(instant).cast("string"), " .-:", "__")
