"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads whole tables (``<root>/<name>.parquet``) and returns a DataFrame.
Most are lazy; jobs with running values first find the bounds of their chunks, and
streaming jobs run to the end of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans import items as items_plans
from rivulet.plans import keyed as keyed_plans
from rivulet.plans import kv as kv_plans
from rivulet.plans import leaderboards as board_plans
from rivulet.plans import orders as order_plans
from rivulet.plans import recommendations, repairs
from rivulet.plans import sessions as session_plans
from rivulet.plans import topics as topic_plans
from rivulet.plans import words as word_plans
from rivulet.session import use_utc
from rivulet.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


# ---------------------------------------------------------------- orders


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-spending users per 600 s window sliding by 20 s (event time), from raw order messages."""
    return order_plans.top_spenders(_read(spark, root, "order_messages"), on_error="drop")


def bottom_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Ten lowest-spending users per sliding window, lowest first (what an ascending bounded buffer keeps)."""
    return order_plans.bottom_spenders(_read(spark, root, "order_messages"))


def top_spenders_processing_time(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest spenders per sliding window of broker arrival time instead of order time."""
    return order_plans.top_spenders_processing_time(_read(spark, root, "order_messages"))


def processing_time_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per-user totals and order counts in sliding windows of broker arrival time."""
    return order_plans.processing_time_spend(_read(spark, root, "order_messages"))


def parse_order_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed order per message that is a JSON object, with its broker position and a validity flag."""
    return order_plans.parse_order_json(_read(spark, root, "order_messages"), on_error="drop")


def order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot feed the order jobs, with the first reason: null value, not JSON, missing field, bad number.

    They are written to a folder of their own and read back.
    """
    from rivulet.session import run_folder

    path = run_folder(spark, "order_quarantine")
    order_plans.order_quarantine(_read(spark, root, "order_messages")).write.parquet(path)
    return spark.read.parquet(path)


def purchase_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's orders grouped into sessions that end after ten minutes without one."""
    return session_plans.purchase_sessions(_read(spark, root, "order_messages"))


def bought_next(spark: SparkSession, root: str) -> DataFrame:
    """For every item, the ten items that most users ordered directly after it."""
    return recommendations.bought_next(_read(spark, root, "order_messages"))


def repair_orders(spark: SparkSession, root: str) -> DataFrame:
    """Broken orders whose field names only had the wrong case, sent back as proper messages and read from there."""
    from rivulet.session import run_folder
    from rivulet.sinks.message_log import publish, published_messages

    log = run_folder(spark, "repaired_orders")
    publish(repairs.repaired_messages(_read(spark, root, "order_messages")), log, "repair")
    return repairs.repaired_orders(published_messages(spark, log))


def window_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every ranking that the live leaderboard published per sliding window, in batches of 20 s of arrivals."""
    return board_plans.window_rank_changes(_read(spark, root, "order_messages"))


def leaderboard_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of closed windows that late orders change, also put into the hash of each window."""
    from rivulet.plans.orders import topn_hash_entries
    from rivulet.session import run_folder
    from rivulet.sinks.folder_store import FolderStore
    from rivulet.sinks.kv import write_hash_entries

    out = run_folder(spark, "leaderboard_corrections")
    board_plans.leaderboard_corrections(_read(spark, root, "order_messages")).write.parquet(f"{out}/rows")
    corrections = spark.read.parquet(f"{out}/rows")
    write_hash_entries(topn_hash_entries(corrections), FolderStore(f"{out}/store"))
    return corrections.drop("item_id", "city", "ts_ms")


def format_orders(spark: SparkSession, root: str) -> DataFrame:
    """One-line text form of every parsed order, as written to key-value stores and consoles."""
    return order_plans.format_orders(_read(spark, root, "order_messages"))


def user_window_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per user and sliding window: summed price plus item, city and time of the user's first-arriving order."""
    return order_plans.user_window_spend(_read(spark, root, "order_messages"))


def global_window_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per sliding window over all users: summed price plus the fields of the window's first-arriving order."""
    return order_plans.global_window_spend(_read(spark, root, "order_messages"))


def city_spend_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sliding window and buyer city (exact text): total, orders and distinct buyers."""
    return order_plans.city_spend_per_window(_read(spark, root, "order_messages"))


def window_leaderboard_full(spark: SparkSession, root: str) -> DataFrame:
    """Every per-user total of a window as one list, highest first, for ranking stages that need it whole."""
    return order_plans.window_leaderboard_full(_read(spark, root, "order_messages"))


def window_spend_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-user window totals regrouped into 20 s tumbling windows on their window time."""
    return order_plans.window_spend_rollup(_read(spark, root, "order_messages"))


def running_spend_per_user(spark: SparkSession, root: str) -> DataFrame:
    """After every valid order, the user's spending and order count so far in arrival order."""
    return order_plans.running_spend_per_user(_read(spark, root, "order_messages"))


def watermark_trace_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each valid order's event time and the 3 s watermark after it, in arrival order."""
    return order_plans.watermark_trace_orders(_read(spark, root, "order_messages"))


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every (order, window) pair that arrives after the window closed under the 3 s per-order watermark."""
    return order_plans.late_orders(_read(spark, root, "order_messages"))


def late_orders_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sliding window, orders the streaming ranking counted and orders it dropped as late."""
    return order_plans.late_orders_per_window(_read(spark, root, "order_messages"))


def topn_hash_state(spark: SparkSession, root: str) -> DataFrame:
    """Final key-value hash contents of the streaming ranking: key TOPN:<window end>, field rank, value the order text."""
    return order_plans.topn_hash_state(_read(spark, root, "order_messages"))


def topn_score_hash(spark: SparkSession, root: str) -> DataFrame:
    """The single-hash layout keyed by total as text, where equal totals overwrite each other."""
    return order_plans.topn_score_hash(_read(spark, root, "order_messages"))


def approx_price_quantiles_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per sliding window."""
    return order_plans.approx_price_quantiles_per_window(_read(spark, root, "order_messages"))


def approx_distinct_users_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per sliding window from mergeable Theta sketches per pane."""
    return order_plans.approx_distinct_users_per_window(_read(spark, root, "order_messages"))


def redelivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose key and value bytes repeat an earlier message, with the first copy's position."""
    return topic_plans.redelivered_orders(_read(spark, root, "order_messages"))


# ---------------------------------------------------------------- topics


def consume_topic(spark: SparkSession, root: str) -> DataFrame:
    """The title topic read as a stream from its start: every message once, decoded as UTF-8 text."""
    from rivulet.session import run_folder
    from rivulet.streaming import topics

    out = run_folder(spark, "consume_topic")
    topics.run_consume(spark, out, replay_path=_replay(spark, root, "title_messages"), interval=None)
    return topics.consumed(spark, out)


def title_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each title was published, retried repeats included."""
    return topic_plans.title_counts(_read(spark, root, "title_messages"))


def title_chart(spark: SparkSession, root: str) -> DataFrame:
    """Hourly chart of book titles by number of messages, with each title's rank in the hour before."""
    return topic_plans.title_chart(_read(spark, root, "title_messages"))


# ---------------------------------------------------------------- words


def tokenize_lower(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased non-empty words of every line, one row per occurrence with its position."""
    return word_plans.tokenize_lower(_read(spark, root, "text_lines"))


def tokenize_cased(spark: SparkSession, root: str) -> DataFrame:
    """Case-kept tokens of every line with Java's split rule for empty tokens."""
    return word_plans.tokenize_cased(_read(spark, root, "text_lines"))


def word_count_sql(spark: SparkSession, root: str) -> DataFrame:
    """Case-kept word count computed with SQL over a view of the tokens."""
    return word_plans.word_count_sql(_read(spark, root, "text_lines"))


def word_count_lower(spark: SparkSession, root: str) -> DataFrame:
    """Total occurrences of each lower-cased word over all lines."""
    return word_plans.word_count_lower(_read(spark, root, "text_lines"))


def word_count_running(spark: SparkSession, root: str) -> DataFrame:
    """For every word occurrence in arrival order, the count of that word so far."""
    return word_plans.word_count_running(_read(spark, root, "text_lines"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Approximately the hundred most frequent lower-cased words, counts over-estimated by at most 0.1% of all words."""
    return word_plans.approx_top_words(_read(spark, root, "text_lines"))


# ---------------------------------------------------------------- items


def split_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every item tagged with its route list: 'even' for ids divisible by two, else 'odd'."""
    return items_plans.split_routes(_read(spark, root, "item_events"))


def select_route(spark: SparkSession, root: str) -> DataFrame:
    """Items of one route (the odd route by default)."""
    return items_plans.select_route(_read(spark, root, "item_events"))


def parity_join(spark: SparkSession, root: str) -> DataFrame:
    """Every even item paired with every odd item of the same name, via SQL over two route views."""
    return items_plans.parity_join(_read(spark, root, "item_events"))


def parity_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per name: even and odd item counts and the number of pairs the join produces."""
    return items_plans.parity_pair_counts(_read(spark, root, "item_events"))


def format_items(spark: SparkSession, root: str) -> DataFrame:
    """One-line text form of every item."""
    return items_plans.format_items(_read(spark, root, "item_events"))


def map_key_value(spark: SparkSession, root: str) -> DataFrame:
    """Each item name as a key-value pair (name, name + '_sink2')."""
    return items_plans.map_key_value(_read(spark, root, "item_events"))


# ---------------------------------------------------------------- keyed lines


def parse_keyed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted key,epoch_millis lines as keyed events with their event time."""
    return keyed_plans.parse_keyed_lines(_read(spark, root, "keyed_lines"), on_error="drop")


def keyed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected key,millis lines with the reason, as a quarantine for the windowed job."""
    return keyed_plans.keyed_line_rejects(_read(spark, root, "keyed_lines"))


def earliest_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Earliest on-time event per key and 5 s window under a per-line 5 s watermark."""
    return keyed_plans.earliest_per_window(_read(spark, root, "keyed_lines"), on_error="drop")


def late_keyed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped as late by the windowed job, with the watermark they met."""
    return keyed_plans.late_keyed_lines(_read(spark, root, "keyed_lines"))


def late_share_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per key and hour of event time, on-time and late line counts."""
    return keyed_plans.late_share_per_hour(_read(spark, root, "keyed_lines"))


def window_contents_keyed(spark: SparkSession, root: str) -> DataFrame:
    """All on-time events of each key and 5 s window, in arrival order."""
    return keyed_plans.window_contents_keyed(_read(spark, root, "keyed_lines"))


def keyed_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per key in 5 s tumbling windows over all accepted lines, late ones included."""
    return keyed_plans.keyed_window_counts(_read(spark, root, "keyed_lines"))


def watermark_trace_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted line's event time and the 5 s watermark after it."""
    return keyed_plans.watermark_trace_keyed(_read(spark, root, "keyed_lines"))


# ---------------------------------------------------------------- key-value


def kv_upsert_state(spark: SparkSession, root: str) -> DataFrame:
    """Final key-value contents after all writes, replays included: the greatest write id per exact key wins."""
    return kv_plans.last_write_per_key(_read(spark, root, "kv_writes"))


def kv_load(spark: SparkSession, root: str) -> DataFrame:
    """Sets every item name in a store as (name, name + '_sink2') and reads the store's contents back."""
    from rivulet.session import run_folder
    from rivulet.sinks.folder_store import FolderStore
    from rivulet.sinks.kv import write_pairs

    store = FolderStore(run_folder(spark, "kv_load"))
    write_pairs(kv_plans.kv_load_pairs(_read(spark, root, "item_events")), store)
    return store.contents(spark)


# ---------------------------------------------------------------- generators and writers


def generate_items(spark: SparkSession, root: str) -> DataFrame:
    """1000 seeded items whose names come from the stored item names."""
    from rivulet.sources.generators import generate_items as generate

    return generate(spark, _read(spark, root, "item_events"), n=1000, seed=0)


def publish_titles(spark: SparkSession, root: str) -> DataFrame:
    """1000 records to publish, titles drawn from the stored title topic."""
    from rivulet.sources.generators import publish_titles as publish

    return publish(spark, _read(spark, root, "title_messages"), n=1000, seed=0)


def kv_custom_writer(spark: SparkSession, root: str) -> DataFrame:
    """The last write of each key, put into a store by the reconnecting writer and read back."""
    from rivulet.session import run_folder
    from rivulet.sinks.folder_store import FolderStore
    from rivulet.sinks.kv import write_pairs

    last = kv_plans.last_write_per_key(_read(spark, root, "kv_writes"))
    store = FolderStore(run_folder(spark, "kv_custom_writer"))
    write_pairs(last, store)
    return store.contents(spark).join(last.select("key", "write_id"), "key")


def kv_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Loads all writes into a store and reports per batch what was replayed, rejected, written and is still current."""
    from rivulet.session import run_folder
    from rivulet.sinks.folder_store import FolderStore

    out = run_folder(spark, "kv_load_report")
    return kv_plans.load_writes(_read(spark, root, "kv_writes"), FolderStore(f"{out}/store"), f"{out}/rejected")


# ---------------------------------------------------------------- streaming jobs over replayed tables


def _replay(spark: SparkSession, root: str, name: str) -> str:
    from rivulet.sources.tables import table_path

    use_utc(spark)
    return table_path(root, name)


def top_spenders_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ranking job run as a stream over the stored order topic, to its end; ranks also go to a store's hashes."""
    from rivulet.session import run_folder
    from rivulet.sinks.folder_store import FolderStore
    from rivulet.streaming import orders as stream_orders

    out = run_folder(spark, "top_spenders_stream")
    stream_orders.run_top_spenders_stream(spark, out, replay_path=_replay(spark, root, "order_messages"),
                                          kv_factory=FolderStore(f"{out}/store"))
    return stream_orders.ranked_output(spark, out)


def top_spenders_restart(spark: SparkSession, root: str) -> DataFrame:
    """The ranking stream stopped at the middle of the stored topic and started again from its checkpoint."""
    from rivulet.session import run_folder
    from rivulet.sinks.folder_store import FolderStore
    from rivulet.streaming import orders as stream_orders

    out, path = run_folder(spark, "top_spenders_restart"), _replay(spark, root, "order_messages")
    arrivals = _read(spark, root, "order_messages").select(F.unix_micros("timestamp").alias("at"))
    middle = arrivals.agg(F.percentile_approx("at", 0.5)).first()[0]
    for until in (middle, None):
        stream_orders.run_top_spenders_stream(spark, out, stored_path=path, until_us=until, kv_factory=FolderStore(f"{out}/store"))
    return stream_orders.ranked_output(spark, out)


def running_spend_stream(spark: SparkSession, root: str) -> DataFrame:
    """After every valid order, that user's spending so far, from the order topic as a stream with state per user."""
    from rivulet.session import run_folder
    from rivulet.streaming import running_spend

    out = run_folder(spark, "running_spend_stream")
    running_spend.run_running_spend(spark, out, replay_path=_replay(spark, root, "order_messages"))
    return running_spend.running_spend_output(spark, out)


def user_window_spend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-user window records emitted by the streaming ranking job when each window closes."""
    from rivulet.session import run_folder
    from rivulet.streaming import orders as stream_orders

    out = run_folder(spark, "user_window_spend_stream")
    stream_orders.run_top_spenders_stream(spark, out, replay_path=_replay(spark, root, "order_messages"))
    return stream_orders.spend_output(spark, out)


def top_spenders_update_mode(spark: SparkSession, root: str) -> DataFrame:
    """Every re-ranking the live leaderboard emitted, with the batch that emitted it."""
    from rivulet.session import run_folder
    from rivulet.streaming import orders as stream_orders

    out = run_folder(spark, "top_spenders_update_mode")
    stream_orders.run_live_leaderboard(spark, out, replay_path=_replay(spark, root, "order_messages"))
    return spark.read.parquet(f"{out}/updates")


def ingest_order_topic(spark: SparkSession, root: str) -> DataFrame:
    """The order topic landed as text by a checkpointed stream: every (partition, offset) once."""
    from rivulet.session import run_folder
    from rivulet.streaming import orders as stream_orders

    out = run_folder(spark, "ingest_order_topic")
    stream_orders.run_ingest_topic(spark, out, replay_path=_replay(spark, root, "order_messages"))
    return stream_orders.ingested(spark, out)


def earliest_per_window_stream(spark: SparkSession, root: str) -> DataFrame:
    """The earliest-event job as a stream with the per-line watermark; open windows stay unemitted."""
    from rivulet.session import run_folder
    from rivulet.streaming import keyed as stream_keyed

    out = run_folder(spark, "earliest_per_window_stream")
    stream_keyed.run_earliest_per_window(spark, out, replay_path=_replay(spark, root, "keyed_lines"))
    return stream_keyed.earliest_output(spark, out)


def earliest_per_window_native(spark: SparkSession, root: str) -> DataFrame:
    """Earliest event per key and window with Spark's own per-batch watermark."""
    from rivulet.session import run_folder
    from rivulet.streaming import keyed as stream_keyed

    out = run_folder(spark, "earliest_per_window_native")
    stream_keyed.run_earliest_native(spark, out, replay_path=_replay(spark, root, "keyed_lines"))
    return stream_keyed.earliest_output(spark, out)


def word_count_stream_final(spark: SparkSession, root: str) -> DataFrame:
    """The latest total a long-running word-count stream emitted for each word."""
    from rivulet.session import run_folder
    from rivulet.streaming import words as stream_words

    out = run_folder(spark, "word_count_stream_final")
    stream_words.run_word_totals(spark, out, replay_path=_replay(spark, root, "text_lines"))
    return stream_words.final_totals(spark, out)


def parity_join_stream(spark: SparkSession, root: str) -> DataFrame:
    """The even/odd join run as a stream-stream join; every pair appended once."""
    from rivulet.session import run_folder
    from rivulet.streaming import items as stream_items

    out = run_folder(spark, "parity_join_stream")
    stream_items.run_parity_join_stream(spark, out, replay_path=_replay(spark, root, "item_events"), spread=4)
    return stream_items.pairs_output(spark, out)


def land_socket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines landed from a stream without numbers, numbered in arrival order."""
    from rivulet.session import run_folder
    from rivulet.streaming import lines as stream_lines

    out = run_folder(spark, "land_socket_lines")
    stream_lines.run_land_lines(spark, out, replay_path=_replay(spark, root, "text_lines"))
    return stream_lines.landed_lines(spark, out)


def item_stream(spark: SparkSession, root: str) -> DataFrame:
    """As many streamed random items as the item table has rows, with the time each is due at one per second."""
    from rivulet.session import run_folder
    from rivulet.streaming import items as stream_items

    out = run_folder(spark, "item_stream")
    return stream_items.first_items(spark, out, _read(spark, root, "item_events").count())


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Events read as a stream and joined to their customer's name, segment and nation."""
    from rivulet.session import run_folder
    from rivulet.streaming import events as stream_events

    out = run_folder(spark, "enrich_events")
    stream_events.run_enrich_events(
        spark, out, _replay(spark, root, "events"), _read(spark, root, "customer"), _read(spark, root, "nation"))
    return spark.read.parquet(f"{out}/events")


def waiting_items_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Items added to and retracted from the live list of those still without a partner in the even/odd join."""
    from rivulet.session import run_folder
    from rivulet.streaming import waiting

    out = run_folder(spark, "waiting_items")
    waiting.run_waiting_items(spark, out, replay_path=_replay(spark, root, "item_events"))
    return waiting.waiting_changes(spark, out)


def spending_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Orders that lifted a user's spending within ten minutes above 1000, from the order topic as a stream."""
    from rivulet.session import run_folder
    from rivulet.streaming import alerts

    out = run_folder(spark, "spending_alerts")
    alerts.run_spending_alerts(spark, out, replay_path=_replay(spark, root, "order_messages"))
    return alerts.alerts_output(spark, out)


def hourly_bestsellers(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling items of each hour that all partitions of the order topic have passed."""
    from rivulet.session import run_folder
    from rivulet.streaming import bestsellers

    out = run_folder(spark, "hourly_bestsellers")
    senders = order_plans.valid_orders(_read(spark, root, "order_messages")).select("partition").distinct().collect()
    bestsellers.run_hourly_bestsellers(spark, out, [r.partition for r in senders], replay_path=_replay(spark, root, "order_messages"))
    return bestsellers.chart_output(spark, out)
