"""Number parsing for raw text fields.

Raw fields hold junk next to numbers (``面议``, ``¥59``, ``1.2万``, full-width
digits, ``NaN``).  A value is accepted only if it matches a strict pattern; a
rejected value becomes NULL and the caller decides whether the row stays.
Gating with a pattern before the cast keeps the result independent of the
session's ANSI setting and of engine-specific cast leniency (Spark's cast
accepts ``1.5d``, other engines round ``12.5`` to an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace allowed around a number: Java's \s set (space, tab, LF, VT, FF, CR).
_WS = "[ \\t\\n\\x0B\\f\\r]*"

#: Decimal number with optional sign, fraction and exponent, surrounded by whitespace.
DECIMAL_PATTERN = "^" + _WS + "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?" + _WS + "\\z"

#: Signed base-10 integer surrounded by whitespace.
INTEGER_PATTERN = "^" + _WS + "[+-]?[0-9]+" + _WS + "\\z"


def parse_price(col: Column) -> Column:
    """A DOUBLE, or NULL for anything that is not a plain number; see :func:`finite_price`."""
    return F.when(col.rlike(DECIMAL_PATTERN), F.trim(col, F.lit(" \t\n\x0b\f\r")).try_cast("double"))


def finite_price(price: Column) -> Column:
    """NULL for a number too large for a DOUBLE, which the cast reads as infinite.

    Apply it to a finished column: it names its input twice, and would parse an expression twice.
    """
    return F.when(F.abs(price) < float("inf"), price)


def parse_count(col: Column) -> Column:
    """A signed BIGINT, or NULL for non-integers and values out of range."""
    return F.when(col.rlike(INTEGER_PATTERN), F.trim(col, F.lit(" \t\n\x0b\f\r")).try_cast("bigint"))


def parse_decimal_text(col: Column, precision: int = 28, scale: int = 6) -> Column:
    """Stored decimal text (plain or exponent notation) as DECIMAL, NULL if not a number.

    ``1.2345E7`` is 12345000.  The cast rounds half-up to ``scale`` digits; a
    value too large for the precision becomes NULL.
    """
    return F.when(
        col.rlike(DECIMAL_PATTERN),
        F.trim(col, F.lit(" \t\n\x0b\f\r")).try_cast(f"decimal({precision},{scale})"),
    )


def truncated_revenue(price: Column, sales: Column) -> Column:
    """``trunc(price) * sales`` as an exact BIGINT; NULL when either input is NULL.

    The cast truncates toward zero.  A price or product beyond BIGINT is NULL.
    """
    return F.try_multiply(price.try_cast("bigint"), sales)
