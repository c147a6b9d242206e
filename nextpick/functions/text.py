"""Tokenisation and text serialisation of vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    left,
    length,
    lit,
    split,
    substring_index,
)


def tokens(line: Column) -> Column:
    """Split on ASCII spaces and drop empty tokens. Tabs and full-width spaces are not delimiters."""
    return array_remove(split(line, " "), "")


def format_vector_line(key: Column, vector: Column) -> Column:
    """Format a vector as ``key:v1 v2 ...``, with enough precision for each float to round-trip."""
    return concat(key, lit(":"), array_join(vector.cast("array<string>"), " "))


def parse_vector_line_key(line: Column) -> Column:
    """Return the text before the last colon, so keys may themselves contain colons."""
    return left(line, length(line) - length(substring_index(line, ":", -1)) - 1)


def parse_vector_line_values(line: Column) -> Column:
    return tokens(substring_index(line, ":", -1)).cast("array<float>")
