"""Epoch-millisecond window arithmetic on BIGINT columns (floor for negatives)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(ms: Column, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` not above ``ms``."""
    return ms - F.pmod(ms, F.lit(step_ms))


# Epoch milliseconds of the first and last instant of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def millis_to_timestamp(ms: Column) -> Column:
    """The instant, or null outside the years 1 to 9999 that timestamps cover."""
    return F.when(ms.between(FIRST_MS, LAST_MS), F.timestamp_millis(ms))
