"""``key,epoch_millis`` lines.

A line is split at every comma.  The key is the first field exactly as written
(possibly empty); the second field must be an optional minus sign and decimal
digits that fit in 64 bits.  Fields after the second are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.numbers import parse_long


def key_field(line: Column) -> Column:
    return F.split(line, ",", -1).getItem(0)


def millis_field(line: Column) -> Column:
    """Second comma-separated field, or null when the line has no comma."""
    return F.get(F.split(line, ",", -1), 1)


def parsed_millis(line: Column) -> Column:
    return parse_long(millis_field(line))


def reject_reason(line: Column) -> Column:
    """'no_second_field', 'bad_number', or null for an accepted line."""
    return (
        F.when(~line.contains(","), F.lit("no_second_field"))
        .when(parsed_millis(line).isNull(), F.lit("bad_number"))
    )
