"""Helpers for finite numbers and simple returns. They never raise, with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

# Stricter than a cast, which would also accept 'NaN', '1d' and '0x1p3'.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: Column) -> Column:
    """Check whether `value` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a finite double, or return null. Allows a sign, exponent and padding."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def simple_return(current: Column, previous: Column) -> Column:
    """Compute the relative change from `previous` to `current`, or null if it is not finite."""
    return finite_or_null(try_divide(current - previous, previous))
