"""DuckDB statements that state what the item jobs return (tables under their own names)."""

SPLIT_ROUTES_SQL = """
SELECT seq, name, id,
       CASE WHEN id IS NULL THEN []::VARCHAR[] WHEN id % 2 = 0 THEN ['even'] ELSE ['odd'] END AS routes
FROM item_events
"""

SELECT_ROUTE_SQL = "SELECT seq, name, id FROM item_events WHERE id IS NOT NULL AND id % 2 <> 0"

EVEN_ODD_PAIRS_SQL = """
SELECT true AS is_add, e.seq AS even_seq, e.id AS even_id, e.name AS even_name,
       o.seq AS odd_seq, o.id AS odd_id, o.name AS odd_name
FROM item_events e JOIN item_events o ON e.name = o.name
WHERE e.id % 2 = 0 AND o.id % 2 <> 0
"""

PARITY_PAIR_COUNTS_SQL = """
SELECT name, CAST(sum(CASE WHEN id % 2 = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_even,
       CAST(sum(CASE WHEN id % 2 <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_odd,
       CAST(sum(CASE WHEN id % 2 = 0 THEN 1 ELSE 0 END) * sum(CASE WHEN id % 2 <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_pairs
FROM item_events WHERE name IS NOT NULL AND id IS NOT NULL GROUP BY name
"""

FORMAT_ITEMS_SQL = """
SELECT seq, 'Item{name=''' || coalesce(name, 'null') || ''', id=' || coalesce(CAST(id AS VARCHAR), 'null') || '}' AS text
FROM item_events
"""

MAP_KEY_VALUE_SQL = "SELECT seq, name AS key, name || '_sink2' AS value FROM item_events"

KV_LOAD_SQL = "SELECT DISTINCT name AS key, name || '_sink2' AS value FROM item_events WHERE name IS NOT NULL"

# Items added to and retracted from the list of those without a partner so far.
WAITING_ITEMS_SQL = """
WITH items AS (
  SELECT seq, id, name, id % 2 = 0 AS is_even FROM item_events WHERE name IS NOT NULL AND id IS NOT NULL
), firsts AS (
  SELECT name, is_even, min(seq) AS seq FROM items GROUP BY name, is_even
), waiting AS (
  SELECT i.*, f.seq AS partner FROM items i LEFT JOIN firsts f ON f.name = i.name AND f.is_even <> i.is_even
  WHERE f.seq IS NULL OR f.seq > i.seq
)
SELECT seq AS change_seq, true AS is_add, seq, id, name FROM waiting
UNION ALL
SELECT partner, false, seq, id, name FROM waiting WHERE partner IS NOT NULL
"""
