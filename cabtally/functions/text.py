"""Column expressions that parse timestamps and numbers from text, returning null for invalid input.

Spark's casts are lenient: they accept `2016` as a timestamp and `NaN` or `1f` as numbers. Input
is therefore validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format `yyyy-MM-dd HH:mm:ss`."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse an ASCII decimal, allowing a sign, an exponent, `.5`, `5.` and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def parse_count(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
