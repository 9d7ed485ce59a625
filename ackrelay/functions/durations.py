"""Elapsed-time expressions for sync requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond digits dropped."""
    return F.unix_millis(ts)


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding towards negative infinity (exact below 2**53)."""
    return _div(numerator - F.pmod(numerator, F.lit(denominator)), denominator)


def _div(exact_multiple: Column, denominator: int) -> Column:
    # The numerator is an exact multiple, so the double quotient is exact below 2**53;
    # a long cast keeps it integral.
    return (exact_multiple / F.lit(denominator)).cast("long")


def duration_seconds(start: Column, end: Column) -> Column:
    """Unsigned whole seconds between start and end, as the ack job computes them.

    The job subtracts the end from the start and floors to whole seconds before
    dropping the sign, so an end 1.5 s after the start gives 2 and an end 1.5 s
    before it gives 1. Null when either time is null.
    """
    return F.abs(floor_div(epoch_ms(start) - epoch_ms(end), 1000))


def duration_text(seconds: Column) -> Column:
    """Seconds as H:MM:SS text with at least two hour digits and no cap on hours."""
    return F.when(seconds.isNotNull(), F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("long"),
        F.pmod((seconds / 60).cast("long"), F.lit(60)),
        F.pmod(seconds, F.lit(60))))


def duration_interval(text: Column) -> Column:
    """Parse H:MM:SS text (any number of hour digits) into a day-time interval."""
    parts = F.split(text, ":")
    total = (F.try_element_at(parts, F.lit(1)).try_cast("long") * 3600
             + F.try_element_at(parts, F.lit(2)).try_cast("long") * 60
             + F.try_element_at(parts, F.lit(3)).try_cast("long"))
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), total.cast("decimal(18,6)"))
