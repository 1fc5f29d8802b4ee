"""Strict JSON parsing helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    json_array_length,
    json_object_keys,
    lit,
    when,
)

# Rejects single-quoted strings and unescaped control characters in strings, which Spark accepts.
_STRICT_QUOTING_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z"""


def member_names(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, or null for any other input."""
    # Spark ignores content after the first value. Wrapping the text in an array forces a full parse.
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    is_valid_json = text.rlike(_STRICT_QUOTING_PATTERN) & is_single_value
    return when(is_valid_json, array_distinct(json_object_keys(text)))
