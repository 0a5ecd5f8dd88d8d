"""The hourly chart ranks every readable title and looks one hour back."""

from __future__ import annotations

from datetime import datetime

from rivulet.plans.topics import title_chart
from rivulet.schemas import BROKER_SCHEMA


def test_title_chart(spark):
    """The messages are made up for the test; one is not valid UTF-8."""
    sent = [(0, b"B"), (0, b"A "), (0, b"A"), (0, None), (0, b"\xff"), (1, b"B"), (1, b"A"), (3, b"A")]
    rows = [(None, value, "titles", 0, i, datetime(1970, 1, 1, hour, 5), 0) for i, (hour, value) in enumerate(sent)]
    chart = title_chart(spark.createDataFrame(rows, BROKER_SCHEMA)).collect()
    hour = 3_600_000
    assert sorted(tuple(row) for row in chart) == [
        (0, 1, "A", 2, None), (0, 2, "B", 1, None), (hour, 1, "A", 1, 1), (hour, 2, "B", 1, 2), (3 * hour, 1, "A", 1, None)]
