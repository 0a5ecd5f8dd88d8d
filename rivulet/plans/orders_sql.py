"""DuckDB statements that state what the order jobs return, over tables
registered under their own names.  Tests compare the Spark jobs with them."""

# Order messages parsed into typed fields; one row per message.
PARSED_ORDER_MESSAGES_CTE = r"""
WITH msgs AS (
  SELECT "partition" AS partition, "offset" AS "offset", epoch_ms("timestamp") AS arrival_ms,
         value IS NULL AS value_is_null, try(decode(value)) AS raw
  FROM order_messages
), obj AS (
  SELECT *, coalesce(raw IS NOT NULL AND json_valid(raw) AND try(json_type(raw)) = 'OBJECT', false) AS is_obj FROM msgs
), fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(raw, '$.userId') END AS t_user,
    CASE WHEN is_obj THEN json_extract_string(raw, '$.itemId') END AS t_item,
    CASE WHEN is_obj THEN json_extract_string(raw, '$.citeName') END AS city,
    CASE WHEN is_obj THEN json_extract_string(raw, '$.price') END AS t_price,
    CASE WHEN is_obj THEN json_extract_string(raw, '$.timeStamp') END AS t_ts
  FROM obj
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(t_user), '-?[0-9]+') THEN try_cast(trim(t_user) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(t_item), '-?[0-9]+') THEN try_cast(trim(t_item) AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(trim(t_price), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(t_price) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(t_ts), '-?[0-9]+') THEN try_cast(trim(t_ts) AS BIGINT) END AS ts_ms
  FROM fields
), reasons AS (
  SELECT partition, "offset", raw,
    CASE WHEN value_is_null THEN 'null_value'
         WHEN NOT is_obj THEN 'not_json'
         WHEN t_user IS NULL OR t_price IS NULL OR t_ts IS NULL THEN 'missing_field'
         WHEN user_id IS NULL OR price IS NULL OR ts_ms IS NULL THEN 'bad_number' END AS reason
  FROM typed
), parsed AS (
  SELECT partition, "offset", arrival_ms, user_id, item_id, city, price, ts_ms,
         user_id IS NOT NULL AND price IS NOT NULL AND ts_ms IS NOT NULL AS valid
  FROM typed WHERE is_obj
), valid_orders AS (
  SELECT *, CAST(price AS DECIMAL(27,12)) AS amount FROM parsed WHERE valid
)
"""

# Valid orders fanned out to their thirty 600 s windows sliding by 20 s.
ORDER_WINDOWS_CTE = PARSED_ORDER_MESSAGES_CTE + r""",
order_windows AS (
  SELECT o.*, (o.ts_ms - (((o.ts_ms % 20000) + 20000) % 20000)) - r.i * 20000 AS window_start_ms
  FROM valid_orders o CROSS JOIN range(30) AS r(i)
), user_totals AS (
  SELECT window_start_ms, user_id, sum(amount) AS amount, count(*) AS n_orders
  FROM order_windows GROUP BY window_start_ms, user_id
)
"""

PARSE_ORDER_JSON_SQL = PARSED_ORDER_MESSAGES_CTE + "SELECT * FROM parsed"

ORDER_QUARANTINE_SQL = PARSED_ORDER_MESSAGES_CTE + 'SELECT partition, "offset", reason, raw FROM reasons WHERE reason IS NOT NULL'

TOP_SPENDERS_SQL = ORDER_WINDOWS_CTE + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, CAST(rank AS INTEGER) AS rank, user_id,
       CAST(amount AS DOUBLE) AS total, n_orders
FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY amount DESC, user_id ASC) AS rank FROM user_totals)
WHERE rank <= 10
"""

BOTTOM_SPENDERS_SQL = ORDER_WINDOWS_CTE + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, CAST(rank AS INTEGER) AS rank, user_id,
       CAST(amount AS DOUBLE) AS total, n_orders
FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY amount ASC, user_id ASC) AS rank FROM user_totals)
WHERE rank <= 10
"""

_ARRIVAL_WINDOWS = ORDER_WINDOWS_CTE.replace(
    "(o.ts_ms - (((o.ts_ms % 20000) + 20000) % 20000))", "(o.arrival_ms - (((o.arrival_ms % 20000) + 20000) % 20000))"
)

PROCESSING_TIME_SPEND_SQL = _ARRIVAL_WINDOWS + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, user_id, CAST(amount AS DOUBLE) AS total, n_orders
FROM user_totals
"""

TOP_SPENDERS_PROCESSING_TIME_SQL = TOP_SPENDERS_SQL.replace(ORDER_WINDOWS_CTE, _ARRIVAL_WINDOWS)

USER_WINDOW_SPEND_SQL = ORDER_WINDOWS_CTE + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, user_id, CAST(sum(amount) AS DOUBLE) AS total,
       count(*) AS n_orders,
       arg_min_null(item_id, (arrival_ms, partition, "offset")) AS item_id,
       arg_min_null(city, (arrival_ms, partition, "offset")) AS city,
       arg_min_null(ts_ms, (arrival_ms, partition, "offset")) AS ts_ms
FROM order_windows GROUP BY window_start_ms, user_id
"""

GLOBAL_WINDOW_SPEND_SQL = ORDER_WINDOWS_CTE + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, CAST(sum(amount) AS DOUBLE) AS total,
       count(*) AS n_orders,
       arg_min_null(user_id, (arrival_ms, partition, "offset")) AS user_id,
       arg_min_null(item_id, (arrival_ms, partition, "offset")) AS item_id,
       arg_min_null(city, (arrival_ms, partition, "offset")) AS city,
       arg_min_null(ts_ms, (arrival_ms, partition, "offset")) AS ts_ms
FROM order_windows GROUP BY window_start_ms
"""

CITY_SPEND_PER_WINDOW_SQL = ORDER_WINDOWS_CTE + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, city, CAST(sum(amount) AS DOUBLE) AS total,
       count(*) AS n_orders, count(DISTINCT user_id) AS n_users
FROM order_windows GROUP BY window_start_ms, city
"""

WINDOW_SPEND_ROLLUP_SQL = ORDER_WINDOWS_CTE + """
, rolled AS (
  SELECT ((window_start_ms + 600000 - 1) - ((((window_start_ms + 600000 - 1) % 20000) + 20000) % 20000)) AS rollup_start_ms,
         amount FROM user_totals
)
SELECT rollup_start_ms, rollup_start_ms + 20000 AS rollup_end_ms, count(*) AS n_users,
       CAST(sum(amount) AS DOUBLE) AS grand_total, CAST(max(amount) AS DOUBLE) AS max_total
FROM rolled GROUP BY rollup_start_ms
"""

RUNNING_SPEND_PER_USER_SQL = PARSED_ORDER_MESSAGES_CTE + """
SELECT partition, "offset", user_id,
       CAST(sum(amount) OVER w AS DOUBLE) AS running_total, count(*) OVER w AS n_orders
FROM valid_orders
WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ms, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WATERMARK_TRACE_ORDERS_SQL = PARSED_ORDER_MESSAGES_CTE + """
SELECT partition, "offset", ts_ms,
       greatest(0, max(ts_ms) OVER (ORDER BY arrival_ms, partition, "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 3000 AS watermark_ms
FROM valid_orders
"""

# Valid orders with the watermark before each one (3 s delay, arrival order).
_MARKED_ORDERS = ORDER_WINDOWS_CTE + """
, marked AS (
  SELECT *, greatest(0, coalesce(max(ts_ms) OVER (ORDER BY arrival_ms, partition, "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 3000 AS watermark_ms
  FROM valid_orders
), marked_windows AS (
  SELECT m.*, (m.ts_ms - (((m.ts_ms % 20000) + 20000) % 20000)) - r.i * 20000 AS window_start_ms
  FROM marked m CROSS JOIN range(30) AS r(i)
)
"""

LATE_ORDERS_SQL = _MARKED_ORDERS + """
SELECT partition, "offset", user_id, ts_ms, window_start_ms, watermark_ms
FROM marked_windows WHERE window_start_ms + 600000 - 1 <= watermark_ms
"""

LATE_ORDERS_PER_WINDOW_SQL = _MARKED_ORDERS + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms,
       CAST(sum(CASE WHEN window_start_ms + 600000 - 1 <= watermark_ms THEN 0 ELSE 1 END) AS BIGINT) AS n_counted,
       CAST(sum(CASE WHEN window_start_ms + 600000 - 1 <= watermark_ms THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM marked_windows GROUP BY window_start_ms
"""

# Per-user totals of closed windows over counted orders: the streaming job's output.
_CLOSED_SPEND = _MARKED_ORDERS + """
, final_wm AS (SELECT greatest(0, coalesce(max(ts_ms), 0)) - 3000 AS wm FROM valid_orders)
, closed AS (
  SELECT window_start_ms, user_id, sum(amount) AS amount, count(*) AS n_orders,
         arg_min_null(item_id, (arrival_ms, partition, "offset")) AS item_id,
         arg_min_null(city, (arrival_ms, partition, "offset")) AS city,
         arg_min_null(ts_ms, (arrival_ms, partition, "offset")) AS ts_ms
  FROM marked_windows
  WHERE window_start_ms + 600000 - 1 > watermark_ms
    AND window_start_ms + 600000 - 1 <= (SELECT wm FROM final_wm)
  GROUP BY window_start_ms, user_id
)
"""

USER_WINDOW_SPEND_STREAM_SQL = _CLOSED_SPEND + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, user_id, CAST(amount AS DOUBLE) AS total, n_orders,
       item_id, city, ts_ms
FROM closed
"""

TOP_SPENDERS_STREAM_SQL = _CLOSED_SPEND + """
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, CAST(rank AS INTEGER) AS rank, user_id,
       CAST(amount AS DOUBLE) AS total, n_orders
FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY amount DESC, user_id ASC) AS rank FROM closed)
WHERE rank <= 10
"""

REDELIVERED_ORDERS_SQL = """
WITH present AS (
  SELECT "partition" AS partition, "offset", epoch_ms("timestamp") AS arrival_ms, key, value FROM order_messages
  WHERE value IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY arrival_ms, partition, "offset") AS rn,
         first_value(partition) OVER (PARTITION BY key, value ORDER BY arrival_ms, partition, "offset") AS first_partition,
         first_value("offset") OVER (PARTITION BY key, value ORDER BY arrival_ms, partition, "offset") AS first_offset
  FROM present
)
SELECT partition, "offset", first_partition, first_offset FROM numbered WHERE rn > 1
"""

# Sessions of a user's orders that end after ten minutes without one.
PURCHASE_SESSIONS_SQL = PARSED_ORDER_MESSAGES_CTE + """
, gaps AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w < 600000 THEN 0 ELSE 1 END AS starts
  FROM valid_orders WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, arrival_ms, partition, "offset")
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_ms, arrival_ms, partition, "offset") AS session FROM gaps
)
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, count(*) AS n_orders,
       count(DISTINCT item_id) AS n_items, CAST(sum(amount) AS DOUBLE) AS total
FROM numbered GROUP BY user_id, session
"""

# Ranks of closed windows that differ between counted orders and all orders.
LEADERBOARD_CORRECTIONS_SQL = _CLOSED_SPEND + """
, live AS (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY amount DESC, user_id) AS rank FROM closed
), complete AS (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY amount DESC, user_id) AS rank
  FROM user_totals WHERE window_start_ms + 600000 - 1 <= (SELECT wm FROM final_wm)
)
SELECT c.window_start_ms, c.window_start_ms + 600000 AS window_end_ms, CAST(c.rank AS INTEGER) AS rank,
       l.user_id AS live_user_id, CAST(l.amount AS DOUBLE) AS live_total, l.n_orders AS live_n_orders,
       c.user_id, CAST(c.amount AS DOUBLE) AS total, c.n_orders
FROM complete c LEFT JOIN live l ON l.window_start_ms = c.window_start_ms AND l.rank = c.rank
WHERE c.rank <= 10 AND (l.user_id IS DISTINCT FROM c.user_id OR CAST(l.amount AS DOUBLE) IS DISTINCT FROM CAST(c.amount AS DOUBLE)
                        OR l.n_orders IS DISTINCT FROM c.n_orders)
"""

# The ranking of each window after every 20 s of arrivals that changed it, by ranking all users after every batch.
WINDOW_RANK_CHANGES_SQL = _MARKED_ORDERS + """
, sums AS (
  SELECT window_start_ms, user_id, arrival_ms - arrival_ms % 20000 AS batch, sum(amount) AS amount, count(*) AS n
  FROM marked_windows WHERE window_start_ms + 600000 - 1 > watermark_ms
  GROUP BY window_start_ms, user_id, arrival_ms - arrival_ms % 20000
), batches AS (SELECT DISTINCT window_start_ms, batch FROM sums
), so_far AS (
  SELECT b.window_start_ms, b.batch, s.user_id, sum(s.amount) AS amount, sum(s.n) AS n
  FROM batches b JOIN sums s ON s.window_start_ms = b.window_start_ms AND s.batch <= b.batch
  GROUP BY b.window_start_ms, b.batch, s.user_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms, batch ORDER BY amount DESC, user_id) AS rank FROM so_far
), boards AS (
  SELECT window_start_ms, batch,
         list({'user_id': user_id, 'total': CAST(amount AS DOUBLE), 'n_orders': CAST(n AS BIGINT)} ORDER BY rank) AS board
  FROM ranked WHERE rank <= 10 GROUP BY window_start_ms, batch
), marked_boards AS (
  SELECT *, board IS DISTINCT FROM lag(board) OVER (PARTITION BY window_start_ms ORDER BY batch) AS changed FROM boards
), published AS (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY batch) AS change_no FROM marked_boards WHERE changed
), numbered AS (
  SELECT *, unnest(range(1, len(board) + 1)) AS rank FROM published
)
SELECT window_start_ms, window_start_ms + 600000 AS window_end_ms, change_no, batch AS batch_start_ms,
       CAST(rank AS INTEGER) AS rank, board[rank].user_id AS user_id, board[rank].total AS total, board[rank].n_orders AS n_orders
FROM numbered
"""

# Items by how many users ordered them directly after another item.
BOUGHT_NEXT_SQL = PARSED_ORDER_MESSAGES_CTE + """
, followed AS (
  SELECT user_id, item_id AS next_item_id,
         lag(item_id) OVER (PARTITION BY user_id ORDER BY ts_ms, arrival_ms, partition, "offset") AS item_id
  FROM valid_orders WHERE item_id IS NOT NULL
), counts AS (
  SELECT item_id, next_item_id, count(DISTINCT user_id) AS n_users FROM followed WHERE item_id <> next_item_id GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, next_item_id) AS INTEGER) AS rank, next_item_id, n_users
FROM counts QUALIFY rank <= 10
"""

# Orders that lift a user's spending within ten minutes above 1000.
SPENDING_ALERTS_SQL = PARSED_ORDER_MESSAGES_CTE + """
SELECT o.partition, o."offset", o.user_id, o.arrival_ms, CAST(sum(r.amount) AS DOUBLE) AS recent_total, count(*) AS n_recent
FROM valid_orders o JOIN valid_orders r ON r.user_id = o.user_id AND r.arrival_ms > o.arrival_ms - 600000
  AND (r.arrival_ms, r.partition, r."offset") <= (o.arrival_ms, o.partition, o."offset")
GROUP BY o.partition, o."offset", o.user_id, o.arrival_ms, o.amount
HAVING sum(r.amount) > 1000 AND sum(r.amount) - o.amount <= 1000
"""

# Ten best-selling items of every hour that all partitions have passed.
HOURLY_BESTSELLERS_SQL = PARSED_ORDER_MESSAGES_CTE + """
, marked AS (
  SELECT *, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS hour_start_ms,
         greatest(0, coalesce(max(ts_ms) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
           - 3000 AS watermark_ms
  FROM valid_orders
), passed AS (
  SELECT min(newest) AS watermark_ms FROM (SELECT greatest(0, max(ts_ms)) - 3000 AS newest FROM valid_orders GROUP BY partition)
), sold AS (
  SELECT hour_start_ms, item_id, count(*) AS n_orders, CAST(sum(amount) AS DOUBLE) AS total
  FROM marked WHERE hour_start_ms + 3599999 > watermark_ms AND item_id IS NOT NULL GROUP BY ALL
)
SELECT hour_start_ms, CAST(row_number() OVER (PARTITION BY hour_start_ms ORDER BY n_orders DESC, item_id) AS INTEGER) AS rank, item_id, n_orders, total
FROM sold WHERE hour_start_ms + 3599999 <= (SELECT watermark_ms FROM passed) QUALIFY rank <= 10
"""
