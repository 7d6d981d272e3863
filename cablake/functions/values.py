"""Conversions and predicates for numbers and codes. None of them raises on invalid values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnull, regexp_extract, trim, upper, when
from pyspark.sql.types import IntegralType, NumericType

from cablake.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def is_true(condition: Column) -> Column:
    """Treat a null ``condition`` as false so that it can be safely negated."""
    return condition.eqNullSafe(True)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a number is null or NaN."""
    return isnull(value) | isnan(value)


def parse_number(text: ColumnOrName, data_type: NumericType) -> Column:
    """Parse a number in ASCII digits, ignoring surrounding whitespace. Return null if invalid.

    Stricter than a cast, which would also accept ``NaN``, ``Infinity`` or ``2.5f``.
    """
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return regexp_extract(text, rf"\A\s*({pattern})\s*\z", 1).try_cast(data_type)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding its decimal form half away from zero."""
    return (as_column(amount).try_cast("decimal(18, 2)") * 100).cast("long")


def normalize_code(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and uppercase. Tabs and non-breaking spaces are preserved."""
    return upper(trim(text))
