"""Type coercion for loosely typed JSON values. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import schema_of_variant, when

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_integer(text: Column) -> Column:
    """Parse a string of digits with an optional minus sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(value: Column) -> Column:
    """Cast a VARIANT holding a JSON number or a plain decimal string to a finite double.

    A plain cast would also accept ``true``, ``"NaN"`` and ``"12d"``.
    """
    text = value.cast("string")
    number = text.try_cast("double")
    is_number = text.rlike(_DECIMAL_PATTERN) | (schema_of_variant(value) == "DOUBLE")
    return when(is_number & (F.abs(number) < float("inf")), number)


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
