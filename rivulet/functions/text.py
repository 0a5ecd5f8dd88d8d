"""Word splitting.

A word character is an ASCII letter, digit or underscore; every other character,
accented and Chinese letters included, separates words.  That is the meaning of
``\\W`` in Java's default (non-Unicode) regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of word characters, and a single word / non-word character.
WORD_RUN = "[A-Za-z0-9_]+"
WORD_CHAR = "[A-Za-z0-9_]"
NON_WORD_START = "^[^A-Za-z0-9_]"


def words(line: Column, pattern: str = WORD_RUN) -> Column:
    """Array of the maximal runs of word characters, in order; no empty strings."""
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def lower_words(line: Column, pattern: str = WORD_RUN) -> Column:
    """Words of the line after Unicode lower-casing without a locale."""
    return words(F.lower(line), pattern)


def split_tokens(line: Column, pattern: str = WORD_RUN) -> Column:
    """Tokens of a regex split on non-word runs with Java ``String.split`` rules.

    Java drops trailing empty strings but keeps a leading one, so: an empty line
    gives one empty token; a line that starts with a separator and holds a word
    gives an empty token first; a line of separators only gives nothing.
    """
    leading = (
        F.when(line == "", F.array(F.lit("")))
        .when(line.rlike(NON_WORD_START) & line.rlike(WORD_CHAR), F.array(F.lit("")))
        .otherwise(F.array().cast("array<string>"))
    )
    return F.concat(leading, words(line, pattern))
