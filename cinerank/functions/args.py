"""Argument rules for logged lookup requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.functions.text import trim_control

# An id argument is an optional minus sign and decimal digits, nothing else.
_INT_ARG = r"^-?[0-9]+\z"
# A score argument, after trimming, is a plain decimal number.
_DECIMAL_ARG = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def int_arg(col: Column) -> Column:
    """The id an argument names, or null when it breaks the rule or overflows int."""
    return F.when(col.rlike(_INT_ARG), col.try_cast("int"))


def decimal_arg(col: Column) -> Column:
    """The number a score argument names, or null when it is not a decimal number."""
    text = trim_control(col)
    return F.when(text.rlike(_DECIMAL_ARG), text.try_cast("double"))
