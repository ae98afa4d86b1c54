"""Parse numbers from strings. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate, trim, when

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_AMOUNT_PATTERN = r"\A[+-]?\d++(?:\.\d++)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def whole_number(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer without floating-point precision loss."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def decimal_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def dollar_amount(text: Column) -> Column:
    """Parse a price such as ``$1,234.50``; return null for ranges, words and other currencies."""
    amount = trim(translate(text, "$,", ""))
    return when(amount.rlike(_AMOUNT_PATTERN), amount.try_cast("double"))
