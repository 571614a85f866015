"""Time arithmetic on timestamps, in seconds as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, with its sign; exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as epoch seconds (double)."""
    return F.unix_micros(ts).cast("double") / F.lit(1_000_000.0)


def local_time(ts: Column, tz: str) -> Column:
    """Clock time in ``tz`` of a timestamp, whatever the session's time zone is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))
