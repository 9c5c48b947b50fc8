"""Date and time helpers: wall-clock dates, form dates, epochs, ages."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_ts(text: Column) -> Column:
    """ISO text with any offset to its zone-less wall-clock time (the offset is ignored)."""
    bare = F.regexp_replace(text, F.lit("(Z|[+-][0-9]{2}:?[0-9]{2})$"), F.lit(""))
    return bare.try_cast("timestamp_ntz")


def wall_clock_date(text: Column) -> Column:
    """ISO text with any offset to its wall-clock date (NULL when unreadable)."""
    return wall_clock_ts(text).cast("date")


def form_date(text: Column) -> Column:
    """Day-first (dd-MM-yyyy) or ISO text to a date; NULL when unreadable or the year is below 1900."""
    d = F.coalesce(
        F.try_to_date(text, "d-M-yyyy"),
        F.substring(text, 1, 10).try_cast("date"),
    )
    return F.when(F.year(d) >= 1900, d)


def epoch_ms_to_local(ms: Column, zone: str) -> Column:
    """Epoch milliseconds, truncated to whole seconds, as zone-less wall-clock time in ``zone``."""
    seconds = (ms / 1000).cast("long")
    utc = F.timestamp_add("SECOND", seconds, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def completed_months(birth: Column, as_of: Column) -> Column:
    """Completed months from ``birth`` to ``as_of`` (12*Δyear + Δmonth, less one if the day is not reached)."""
    b = birth.cast("date")
    a = as_of.cast("date")
    months = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    return (months - F.when(F.dayofmonth(a) < F.dayofmonth(b), 1).otherwise(0)).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
