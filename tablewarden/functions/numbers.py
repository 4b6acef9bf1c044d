"""Exact arithmetic for reports: totals, rounded ratios and human-readable sizes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Size units in ascending powers of 1024. A size moves to the next unit when it reaches the threshold.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
SIZE_UNIT_THRESHOLD = 10240


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def rounded_ratio(numerator: Column, count: Column, result_type: DecimalType) -> Column:
    """Divide an integer by ``count``, rounding half away from zero. Return null if ``count`` is 0.

    Uses integer arithmetic to avoid the double rounding that decimal division would introduce.
    """
    halves = F.call_function(
        "div",
        numerator.cast("decimal(30,0)") * (2 * 10**result_type.scale),
        F.nullif(count, F.lit(0)),
    )
    return (_round_halves(halves) * F.lit(Decimal(1).scaleb(-result_type.scale))).cast(
        result_type
    )


def pretty_size(size_bytes: Column) -> Column:
    """Format a byte count, e.g. ``221 MB``, in the smallest unit that keeps it below ``SIZE_UNIT_THRESHOLD``."""
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        amount = (
            _round_halves(F.call_function("div", size_bytes, F.lit(1024**power // 2)))
            if power
            else size_bytes
        )
        formatted = F.concat(amount.cast("string"), F.lit(f" {unit}"))
        below_threshold = amount.between(
            1 - SIZE_UNIT_THRESHOLD, SIZE_UNIT_THRESHOLD - 1
        )
        candidates.append(
            formatted if unit == SIZE_UNITS[-1] else F.when(below_threshold, formatted)
        )
    return F.coalesce(*candidates)


def _round_halves(halves: Column) -> Column:
    """Round ``halves / 2`` to the nearest integer, with ties away from zero."""
    return halves - F.call_function("div", halves, F.lit(2))
