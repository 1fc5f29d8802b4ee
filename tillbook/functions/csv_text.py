"""Split CSV lines whose number of fields is not known in advance.

``from_csv`` requires a fixed field count and cannot distinguish empty fields from missing ones.
Both limitations prevent detecting records that do not match their header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
# Matches a field and its trailing comma. Groups: quoted field contents, unquoted field.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^,]*+)),'


def strip_bom_and_cr(line: Column) -> Column:
    """Strip a leading byte-order mark and trailing carriage returns from a line."""
    needs_stripping = line.startswith(_BYTE_ORDER_MARK) | line.endswith("\r")
    stripped = regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}|\r+\z", "")
    return when(needs_stripping, stripped).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, unquoted but otherwise unchanged."""
    # Lines never contain a line feed, so it is safe to use as a temporary field delimiter.
    terminated = regexp_replace(concat(line, lit(",")), _FIELD_PATTERN, "$1$2\n")
    delimited = left(terminated, length(terminated) - 1)
    unquoted = split(replace(delimited, lit('""'), lit('"')), "\n")
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))
