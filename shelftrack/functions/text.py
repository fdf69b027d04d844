"""Column expressions for the lenient text rules of shop listing pages.

Listing pages are read by a crawler written for a JavaScript runtime, and the
published numbers follow that runtime's rules: ``String.prototype.trim`` for
white space and ``Number(text)`` for conversion. Both are restated here as
native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trim: any Unicode space separator (category Z,
# which includes U+00A0, U+3000, U+2028 and U+2029), the ASCII controls
# tab, line feed, vertical tab, form feed and carriage return, and U+FEFF.
_WS = r"[\s\p{Z}\x{FEFF}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+\z"

# Decimal literal: optional sign, digits with an optional fraction (either
# side of the point may be empty, not both) and an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITY = r"^[+-]?Infinity\z"
_HEX = r"^0[xX][0-9a-fA-F]+\z"
_OCT = r"^0[oO][0-7]+\z"
_BIN = r"^0[bB][01]+\z"


def js_trim(col: Column) -> Column:
    """Remove leading and trailing white space, keeping inner spacing."""
    return F.regexp_replace(col, _EDGE_WS, "")


def _radix(s: Column, base: int) -> Column:
    """Value of the digits after the two-character prefix, however many there are."""
    digits = F.substring(s, F.lit(3), F.length(s))
    one_by_one = F.aggregate(F.split(digits, ""), F.lit(0.0),
                             lambda value, d: value * base + F.when(d == "", 0.0).otherwise(F.conv(d, base, 10).cast("double")))
    return F.when(F.length(digits) <= 12, F.conv(digits, base, 10).cast("double")).otherwise(one_by_one)


def js_number(col: Column) -> Column:
    """Convert text to a double the way ``Number(text)`` does.

    Empty or blank text gives 0; decimal literals, signed ``Infinity`` and
    unsigned ``0x``/``0o``/``0b`` integers give their value; anything else
    (``12원``, ``1d``, ``inf``) gives NaN. NULL input gives NULL.
    """
    s = js_trim(col)
    return (
        F.when(s.isNull(), F.lit(None).cast("double"))
        .when(s == "", F.lit(0.0))
        .when(s.rlike(_DECIMAL), s.try_cast("double"))
        .when(s.rlike(_INFINITY), F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .when(s.rlike(_HEX), _radix(s, 16))
        .when(s.rlike(_OCT), _radix(s, 8))
        .when(s.rlike(_BIN), _radix(s, 2))
        .otherwise(F.lit(float("nan")))
    )


def finite_or_null(col: Column) -> Column:
    """NULL for NaN and infinite values, the value otherwise."""
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(col)


def whole_or_null(col: Column) -> Column:
    """A finite whole double as a long; NULL for fractions, NaN and infinities."""
    f = finite_or_null(col)
    return F.when(f == F.floor(f), f.cast("long"))


def floor_div_micros(later: Column, earlier: Column, unit_micros: int) -> Column:
    """Whole units from ``earlier`` to ``later``, rounded down (negative when earlier is later)."""
    diff = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(diff / F.lit(unit_micros)).cast("long")


def wall_clock(value: datetime | None) -> Column:
    """A timestamp without zone as written, whatever time zone this machine or the session has."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
