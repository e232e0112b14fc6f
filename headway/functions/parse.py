"""Strict text-to-number parsing and small text builders.

Landed feed values are text. A typed column reads the text as a decimal number: an optional sign and
digits (plus a fraction for floats), surrounding white space ignored. Anything else – empty, null,
words, exponents, values outside the type's range – becomes null, so a bad value can be reported by
the integrity checks instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.schemas import WEEKDAY_LETTERS

# Decimal integer with optional sign, surrounded by optional white space.
INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Decimal number with optional sign and fraction, surrounded by optional white space.
FLOAT_PATTERN = r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_integral(c, type_name: str) -> Column:
    digits = F.regexp_extract(_col(c), INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(type_name))


def parse_int(c) -> Column:
    """Text to 32-bit integer; null when not a decimal integer in range."""
    return _parse_integral(c, "int")


def parse_long(c) -> Column:
    """Text to 64-bit integer; null when not a decimal integer in range."""
    return _parse_integral(c, "bigint")


def _parse_fractional(c, type_name: str) -> Column:
    number = F.regexp_extract(_col(c), FLOAT_PATTERN, 1)
    value = number.try_cast(type_name)
    return F.when((number != "") & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_float(c) -> Column:
    """Text to 32-bit float; null when not a decimal number or outside the float range."""
    return _parse_fractional(c, "float")


def parse_double(c) -> Column:
    """Text to 64-bit float; null when not a decimal number or outside the range."""
    return _parse_fractional(c, "double")


def feed_prefixed(feed, raw) -> Column:
    """``<feed>-<id>``; null when the id is null (``concat`` propagates null)."""
    return F.concat(_col(feed), F.lit("-"), _col(raw))


def day_letters(prefix: str = "") -> Column:
    """Pack the seven weekday flags into letters, Monday first; only the exact text ``1`` counts."""
    return F.concat(
        *[F.when(F.col(prefix + day) == "1", F.lit(letter)).otherwise(F.lit("")) for day, letter in WEEKDAY_LETTERS]
    )
