"""DuckDB statements that state what the word jobs return (tables under their own names)."""

# Lower-cased words of each line with their 1-based position.
_LOWER_TOKENS = r"""
WITH toks AS (
  SELECT line_no, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS words FROM text_lines
), lower_tokens AS (
  SELECT line_no, CAST(generate_subscripts(words, 1) AS INTEGER) AS position, unnest(words) AS word FROM toks
)
"""

TOKENIZE_LOWER_SQL = _LOWER_TOKENS + "SELECT line_no, position, word, CAST(1 AS INTEGER) AS one FROM lower_tokens"

WORD_COUNT_LOWER_SQL = _LOWER_TOKENS + "SELECT word, count(*) AS count FROM lower_tokens GROUP BY word"

WORD_COUNT_RUNNING_SQL = _LOWER_TOKENS + """
SELECT line_no, position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_no, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM lower_tokens
"""

# Case-kept tokens with the empty-token rule of a Java regex split.
_CASED_TOKENS = r"""
WITH toks AS (
  SELECT line_no, list_concat(
    CASE WHEN value = '' THEN [''::VARCHAR]
         WHEN regexp_matches(value, '^[^A-Za-z0-9_]') AND regexp_matches(value, '[A-Za-z0-9_]') THEN [''::VARCHAR]
         ELSE []::VARCHAR[] END,
    regexp_extract_all(value, '[A-Za-z0-9_]+')) AS words
  FROM text_lines
), cased_tokens AS (
  SELECT line_no, CAST(generate_subscripts(words, 1) AS INTEGER) AS position, unnest(words) AS word FROM toks
)
"""

TOKENIZE_CASED_SQL = _CASED_TOKENS + "SELECT line_no, position, word FROM cased_tokens"

CASED_WORD_COUNT_SQL = _CASED_TOKENS + "SELECT word, count(*) AS frequency FROM cased_tokens GROUP BY word"
