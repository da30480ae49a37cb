"""Time expressions: epoch milliseconds, UTC text and window starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Formats of UTC text: this one, or its date alone.
UTC_SECONDS = "yyyy-MM-dd HH:mm:ss"


def epoch_ms(ts: Column) -> Column:
    """A TIMESTAMP as epoch milliseconds (truncating microseconds)."""
    return F.unix_millis(ts)


def utc_text(ts: Column, fmt: str = UTC_SECONDS) -> Column:
    """Format a TIMESTAMP as UTC wall-clock text whatever the session zone is.

    Counts from the epoch in a type without a zone, so hours that a clock
    change skips or repeats in the session zone are right.
    """
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(10,0)")
    since = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
    return F.substring(text, 1, len(fmt))


def utc_text_to_ms(text: Column, fmt: str = UTC_SECONDS) -> Column:
    """Parse UTC wall-clock text into epoch milliseconds; unreadable text gives null."""
    wall = F.when(F.length(text) == len(fmt), text.try_cast("timestamp_ntz"))
    days = F.unix_date(wall.cast("date")).cast("bigint")
    return (days * 86_400 + F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)) * 1000


def window_starts(t_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Starts ``s`` (multiples of ``slide_ms``) of every window ``[s, s + size_ms)`` holding ``t_ms``.

    Integer arithmetic throughout, so negative times and large epochs are exact.
    Windows with a bound outside 64 bits are left out.
    """
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    last = F.try_subtract(t_ms, F.pmod(t_ms, F.lit(slide_ms)))
    count = -(-size_ms // slide_ms)
    back = F.array(*(F.lit(k * slide_ms).cast("bigint") for k in range(count - 1, -1, -1)))
    starts = F.transform(back, lambda before: F.try_subtract(last, before))
    # A window counts if both bounds fit 64 bits and it holds the time.
    return F.filter(starts, lambda s: F.coalesce(F.try_add(s, F.lit(size_ms)) > t_ms, F.lit(False)))
