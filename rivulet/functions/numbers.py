"""Strict text-to-number parsing that yields null instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and decimal digits, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# A JSON number: optional minus, digits, optional fraction and exponent.
NUMBER_TEXT = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_long(text: Column) -> Column:
    """64-bit integer from exact digit text; null for anything else or on overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Double from JSON-number text; null for anything else."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
