"""Parse raw strings into typed values. Invalid input returns null instead of raising.

Spark's casts alone are too lenient for source data: they parse ``12:30:00`` as that time *today*,
skip control characters and accept non-ASCII digits. Each cast is therefore guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    trim,
    upper,
    when,
)

_MAX_PRECISION = 38
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?[\d.]+\s*\z"
# Groups: mantissa, exponent.
_SCIENTIFIC_NOTATION_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)[eE]([+-]?\d++)\s*\z"
_FULL_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
# Groups: date, hours and minutes, seconds with fraction, offset. Only the date is required.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\s*(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)? ?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"
)


def trimmed(text: Column) -> Column:
    """Trim surrounding spaces. Tabs and non-breaking spaces are treated as data and preserved."""
    return trim(text)


def lower_case(text: Column) -> Column:
    """Trim and lowercase a string, such as an email address."""
    return lower(trim(text))


def upper_case(text: Column) -> Column:
    """Trim and uppercase a string, such as a country code."""
    return upper(trim(text))


def whole_number(text: Column) -> Column:
    """Parse a signed 32-bit integer. Decimal notation such as ``2.0`` returns null."""
    return when(_matches_number_format(text, _INTEGER_PATTERN), text).try_cast("int")


def price(text: Column) -> Column:
    """Parse a price as ``decimal(10,2)``, rounding half away from zero."""
    return _parse_exact_number(text, "decimal(10,2)")


def percentage(text: Column) -> Column:
    """Parse percentage points as ``decimal(5,2)``, rounding half away from zero."""
    return _parse_exact_number(text, "decimal(5,2)")


def instant(text: Column) -> Column:
    """Parse an ISO timestamp with optional time, fractional seconds and offset (default UTC)."""

    def extract_or_default(group: int, default: str) -> Column:
        extracted = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group)
        return when(extracted == "", default).otherwise(extracted)

    normalized = concat(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1),
        lit("T"),
        extract_or_default(2, "00:00"),
        extract_or_default(3, ":00"),
        extract_or_default(4, "Z"),
    )
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def _parse_exact_number(text: Column, data_type: str) -> Column:
    # The cast rejects large exponents even for zero, and can be very slow for large negative ones.
    # Beyond the string length plus the maximum precision, an exponent must underflow or overflow.
    mantissa = regexp_extract(text, _SCIENTIFIC_NOTATION_PATTERN, 1)
    exponent = regexp_extract(text, _SCIENTIFIC_NOTATION_PATTERN, 2).try_cast("double")
    max_exponent = length(text) + _MAX_PRECISION
    return (
        when(_matches_number_format(text, _DECIMAL_PATTERN), text)
        .when(mantissa.rlike(r"\A[0.]+\z") | (exponent < -max_exponent), "0")
        .when(exponent <= max_exponent, text)
        .try_cast(data_type)
    )


def _matches_number_format(text: Column, pattern: str) -> Column:
    # Fast path: most order line numbers are one digit, and a single byte is safe to cast unchecked.
    return (octet_length(text) == 1) | text.rlike(pattern)
