"""DuckDB statements that state what the keyed-line jobs return (tables under their own names)."""

# Accepted key,millis lines with the watermark before each (5 s delay, line order).
_PARSED = r"""
WITH split AS (
  SELECT line_no, value, string_split(value, ',') AS f FROM keyed_lines
), judged AS (
  SELECT line_no, value, f[1] AS key,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS ts_ms,
         len(f) >= 2 AS has_second
  FROM split
), accepted AS (
  SELECT line_no, key, ts_ms FROM judged WHERE ts_ms IS NOT NULL
), marked AS (
  SELECT *, greatest(0, coalesce(max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 5000
              AS watermark_ms,
         ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms
  FROM accepted
), classed AS (
  SELECT *, window_start_ms + 4999 <= watermark_ms AS late FROM marked
)
"""

PARSE_KEYED_LINES_SQL = _PARSED + "SELECT line_no, key, ts_ms, make_timestamp(ts_ms * 1000) AS event_time FROM accepted"

KEYED_LINE_REJECTS_SQL = _PARSED + """
SELECT line_no, value, CASE WHEN NOT has_second THEN 'no_second_field' ELSE 'bad_number' END AS reason
FROM judged WHERE ts_ms IS NULL
"""

WATERMARK_TRACE_KEYED_SQL = _PARSED + """
SELECT line_no, key, ts_ms,
       greatest(0, max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 5000 AS watermark_ms
FROM accepted
"""

EARLIEST_PER_WINDOW_SQL = _PARSED + """
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, key, ts_ms, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms, key ORDER BY ts_ms, line_no) AS rn
      FROM classed WHERE NOT late)
WHERE rn = 1
"""

EARLIEST_PER_WINDOW_STREAM_SQL = _PARSED + """
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, key, ts_ms, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms, key ORDER BY ts_ms, line_no) AS rn
      FROM classed WHERE NOT late)
WHERE rn = 1 AND window_start_ms + 5000 - 1 <= (SELECT greatest(0, max(ts_ms)) - 5000 FROM accepted)
"""

LATE_KEYED_LINES_SQL = _PARSED + "SELECT line_no, key, ts_ms, window_start_ms, watermark_ms FROM classed WHERE late"

LATE_SHARE_PER_HOUR_SQL = _PARSED + """
SELECT ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS hour_start_ms, key,
       CAST(sum(CASE WHEN late THEN 0 ELSE 1 END) AS BIGINT) AS n_on_time,
       CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM classed GROUP BY ALL
"""

WINDOW_CONTENTS_KEYED_SQL = _PARSED + """
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, key,
       list(line_no ORDER BY line_no) AS line_nos, list(ts_ms ORDER BY line_no) AS ts_list
FROM classed WHERE NOT late GROUP BY window_start_ms, key
"""

KEYED_WINDOW_COUNTS_SQL = _PARSED + """
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, key, count(*) AS n_lines,
       min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM marked GROUP BY window_start_ms, key
"""
