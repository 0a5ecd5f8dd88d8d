"""Streaming jobs: same rows as the batch rule whatever the batch cuts, and across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pytest

from rivulet.plans import items as item_plans
from rivulet.plans import keyed as keyed_plans
from rivulet.plans import words as word_plans
from rivulet.sources.lines import replayed_values
from rivulet.sources.tables import read_table
from rivulet.streaming import events as stream_events
from rivulet.streaming import items as stream_items
from rivulet.streaming import keyed as stream_keyed
from rivulet.streaming import lines as stream_lines
from rivulet.streaming import words as stream_words
from tests.conftest import assert_same_rows
from tests.streams import split_table

ARRIVAL_SORT = [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")]


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def order_pieces(odd_dir):
    folder, _ = split_table(os.path.join(odd_dir, "order_messages.parquet"), ARRIVAL_SORT, 4)
    return folder


def test_earliest_per_window_stream(spark, odd_dir):
    lines = read_table(spark, odd_dir, "keyed_lines")
    expected = _rows(keyed_plans.closed_earliest_per_window(lines).select(*stream_keyed.EARLIEST_COLUMNS))
    folder, _ = split_table(os.path.join(odd_dir, "keyed_lines.parquet"), [("line_no", "ascending")], 3)
    out = tempfile.mkdtemp(prefix="rivulet-out-")
    stream_keyed.run_earliest_per_window(spark, out, replay_path=folder, max_files_per_trigger=1)
    assert_same_rows(_rows(stream_keyed.earliest_output(spark, out)), expected, "earliest")


def test_word_totals_and_running_counts(spark, odd_dir):
    lines = read_table(spark, odd_dir, "text_lines")
    folder, _ = split_table(os.path.join(odd_dir, "text_lines.parquet"), [("line_no", "ascending")], 3)
    out = tempfile.mkdtemp(prefix="rivulet-out-")
    stream_words.run_word_totals(spark, out, replay_path=folder, max_files_per_trigger=1)
    assert_same_rows(_rows(stream_words.final_totals(spark, out)), _rows(word_plans.word_count_lower(lines)), "totals")
    out2 = tempfile.mkdtemp(prefix="rivulet-out-")
    stream_words.run_running_counts(spark, out2, replay_path=folder, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out2}/counts").select("line_no", "position", "word", "count")
    assert_same_rows(_rows(got), _rows(word_plans.word_count_running(lines)), "running")


@pytest.mark.parametrize("spread", [1, 3])
def test_parity_join_stream_emits_each_pair_once(spark, odd_dir, spread):
    items = read_table(spark, odd_dir, "item_events")
    folder, _ = split_table(os.path.join(odd_dir, "item_events.parquet"), [("seq", "ascending")], 3)
    out = tempfile.mkdtemp(prefix="rivulet-out-")
    stream_items.run_parity_join_stream(spark, out, replay_path=folder, max_files_per_trigger=1, spread=spread)
    assert_same_rows(_rows(stream_items.pairs_output(spark, out)), _rows(item_plans.parity_join(items)), "pairs")


def _without_numbers(spark, path, host, port, max_files_per_trigger):
    """Stands in for a socket: lines without numbers."""
    return replayed_values(spark, path, max_files_per_trigger)


def _from_zero(spark, folder, table):
    """The stored lines, numbered from 0 in order."""
    lines = read_table(spark, folder, table).select("line_no", "value").orderBy("line_no").collect()
    return spark.createDataFrame([(i, row.value) for i, row in enumerate(lines)], "line_no long, value string")


def test_lines_without_numbers_feed_the_line_jobs(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(stream_words, "line_source", _without_numbers)
    monkeypatch.setattr(stream_keyed, "line_source", _without_numbers)
    folder, _ = split_table(os.path.join(odd_dir, "text_lines.parquet"), [("line_no", "ascending")], 3)
    out = tempfile.mkdtemp(prefix="rivulet-out-")
    stream_words.run_running_counts(spark, out, replay_path=folder, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/counts").select("line_no", "position", "word", "count")
    assert_same_rows(_rows(got), _rows(word_plans.word_count_running(_from_zero(spark, odd_dir, "text_lines"))), "words")

    folder, _ = split_table(os.path.join(odd_dir, "keyed_lines.parquet"), [("line_no", "ascending")], 3)
    out = tempfile.mkdtemp(prefix="rivulet-out-")
    stream_keyed.run_earliest_per_window(spark, out, replay_path=folder, max_files_per_trigger=1)
    expected = keyed_plans.closed_earliest_per_window(_from_zero(spark, odd_dir, "keyed_lines"))
    assert_same_rows(_rows(stream_keyed.earliest_output(spark, out)), _rows(expected.select(*stream_keyed.EARLIEST_COLUMNS)), "keyed")


def test_landed_lines_are_numbered_across_a_restart(spark, odd_dir):
    staging = tempfile.mkdtemp(prefix="rivulet-split-")
    _, paths = split_table(os.path.join(odd_dir, "text_lines.parquet"), [("line_no", "ascending")], 4, staging)
    folder, out = tempfile.mkdtemp(prefix="rivulet-lines-"), tempfile.mkdtemp(prefix="rivulet-out-")
    for part in (paths[:2], paths[2:]):
        for path in part:
            shutil.copy2(path, folder)
        stream_lines.run_land_lines(spark, out, replay_path=folder, max_files_per_trigger=1)
    assert_same_rows(_rows(stream_lines.landed_lines(spark, out)), _rows(_from_zero(spark, odd_dir, "text_lines")), "landed")


def test_lines_dealt_to_partitions_in_turn_keep_their_order(spark):
    parts = [[f"line {i}" for i in range(p, 11, 3)] for p in range(3)]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(parts, 3).flatMap(lambda p: [(v,) for v in p]), "value string")
    numbered = stream_lines.number_lines(batch, 5).collect()
    assert {row.line_no: row.value for row in numbered} == {i + 5: f"line {i}" for i in range(11)}


def test_items_are_streamed_with_their_due_times(spark):
    out = tempfile.mkdtemp(prefix="rivulet-out-")
    rows = stream_items.first_items(spark, out, 600, rate=4.0, seed=3).orderBy("seq").collect()
    assert [(row.seq, row.due_ms) for row in rows] == [(i, i * 250) for i in range(600)]
    counts = [sum(row.name == name for row in rows) for name in ("HAT", "TIE", "SHOE")]
    assert sum(counts) == 600 and min(counts) > 130 and {row.id for row in rows} <= set(range(100))


def test_every_event_is_enriched_once(spark, odd_dir):
    events, customers, nations = (read_table(spark, odd_dir, name) for name in ("events", "customer", "nation"))
    folder, _ = split_table(os.path.join(odd_dir, "events.parquet"), [("event_id", "ascending")], 2)
    out = tempfile.mkdtemp(prefix="rivulet-out-")
    stream_events.run_enrich_events(spark, out, folder, customers, nations, max_files_per_trigger=1)
    known = {row.c_custkey: row for row in customers.collect()}
    names = {row.n_nationkey: row.n_name for row in nations.collect()}
    expected = []
    for row in events.collect():
        customer = known.get(row.user_id)
        added = (customer.c_name, customer.c_mktsegment, names.get(customer.c_nationkey)) if customer else (None, None, None)
        expected.append((row.event_id, row.ts, row.user_id, row.event_type, row.value, *added))
    assert_same_rows(_rows(spark.read.parquet(f"{out}/events")), expected, "events")
