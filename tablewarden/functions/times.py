"""``TIMESTAMP_NTZ`` helpers that do not depend on the session time zone.

``date_format``, ``date_trunc`` and ``timestamp_diff`` use that zone, so they shift timestamps in a DST gap.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, not {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day(value: date) -> Column:
    """Create a ``DATE`` literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return ``end - start`` in whole units, truncated toward zero."""
    return F.call_function("div", end - start, F.lit(unit))


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def micros_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    fraction = F.split_part(time.cast("string"), F.lit("."), F.lit(2))
    return F.concat(format_timestamp(time), F.lit("."), F.rpad(fraction, 6, "0"))


def format_time_of_day(time: Column) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return F.substring_index(format_timestamp(time), " ", -1)


def format_compact_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` for use in names."""
    return F.translate(format_timestamp(time), " -:", "_")


def format_year_month(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(time.cast("date").cast("string"), "-", 2)
