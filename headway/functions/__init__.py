"""Column expressions shared by the jobs."""

from headway.functions.parse import parse_int, parse_float, parse_long, feed_prefixed, day_letters
from headway.functions.clock import clock_seconds, epoch_hour

__all__ = [
    "parse_int",
    "parse_long",
    "parse_float",
    "feed_prefixed",
    "day_letters",
    "clock_seconds",
    "epoch_hour",
]
