"""Clock-time and epoch helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schedule clock text: H:MM:SS or HH:MM:SS; hours may pass 23 for trips after midnight.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def clock_seconds(c) -> Column:
    """Seconds after the service day's midnight of a schedule clock text, or null if malformed."""
    c = F.col(c) if isinstance(c, str) else c
    ok = c.rlike(CLOCK_PATTERN)
    h = F.regexp_extract(c, CLOCK_PATTERN, 1).cast("bigint")
    m = F.regexp_extract(c, CLOCK_PATTERN, 2).cast("bigint")
    s = F.regexp_extract(c, CLOCK_PATTERN, 3).cast("bigint")
    return F.when(ok, h * 3600 + m * 60 + s)


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def epoch_hour(ts) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)
