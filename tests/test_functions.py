"""Tests for column expressions. All malformed input is synthetic."""

import csv
import io
import json
import re
from collections.abc import Callable
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col

from tests.comparing import rows_of
from tillbook.functions import csv_text, dates, json_text, money, parsing

# Each example is a whole column, so a few Spark jobs cover many values.
spark_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
CENT = Decimal("0.01")


def evaluate(spark, function: Callable[..., Column], *columns: list) -> list:
    """Apply a column function to the input columns and return the results in row order."""
    inputs = {f"input_{index}": values for index, values in enumerate(columns)}
    df = spark.createDataFrame(pyarrow.table({"row": range(len(columns[0])), **inputs}))
    return [
        value for _, value in rows_of(df.select("row", function(*map(col, inputs))))
    ]


def assert_parses(spark, function: Callable[[Column], Column], cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_only_plain_spaces_are_trimmed(spark):
    unchanged = ["a\t", "\N{NO-BREAK SPACE}a", None]
    cases = {"  a b ": "a b", "   ": ""} | {text: text for text in unchanged}
    assert_parses(spark, parsing.trimmed, cases)


def test_case_conversion_supports_unicode(spark):
    assert_parses(spark, parsing.lower_case, {" ZOË@Example.COM ": "zoë@example.com"})
    assert_parses(spark, parsing.upper_case, {" eur": "EUR", "straße": "STRASSE"})


def test_parses_integers(spark):
    valid = {"7": 7, " +02\t": 2, "-1": -1, "2147483647": 2**31 - 1, "0" * 30 + "5": 5}
    invalid = [
        "2.0",
        "1e2",
        "1_000",
        "two",
        "x",
        "",
        " ",
        "-",
        "2147483648",
        "\x012",
        "٢",
        None,
    ]
    assert_parses(spark, parsing.whole_number, valid | dict.fromkeys(invalid))


def test_parses_prices(spark):
    valid = {
        "9.950": "9.95",
        " 9.955 ": "9.96",
        "-0.005": "-0.01",
        "0.004": "0.00",
        ".5": "0.50",
        "5.": "5.00",
        "+1.5E2": "150.00",
        "1e-400": "0.00",
        "99999999.994": "99999999.99",
    }
    invalid = [
        "12,95",
        "99999999.995",
        "1e8",
        "1e999999999",
        "1.2.3",
        ".",
        "NaN",
        "€5",
        "",
    ]
    cases = {text: Decimal(amount) for text, amount in valid.items()}
    assert_parses(spark, parsing.price, cases | dict.fromkeys([*invalid, None]))


def test_handles_exponents_of_any_size(spark):
    zeros = [
        "1e-10000",
        "0e10000",
        "0e50",
        "-.0E+99999999999999999999",
        "9e-" + "9" * 400,
    ]
    cases = dict.fromkeys(zeros, Decimal(0))
    cases |= {
        f"25{'0' * 20_000}e-20001": Decimal("2.5"),
        f"0.{'0' * 20_000}7e20002": Decimal(70),
    }
    invalid = ["1e10000", "1e" + "9" * 400, "0.0.0e5", ".e5", "0e", "e-10000"]
    assert_parses(spark, parsing.percentage, cases | dict.fromkeys(invalid))


@spark_test_settings
@given(st.lists(st.text("0123456789.+- ", max_size=7), min_size=100, max_size=100))
def test_percentages_match_python_decimal(spark, texts):
    def parse_percentage(text: str) -> Decimal | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", text):
            return None
        rounded = Decimal(text).quantize(CENT, ROUND_HALF_UP)
        return rounded if abs(rounded) < 1000 else None

    assert evaluate(spark, parsing.percentage, texts) == list(
        map(parse_percentage, texts)
    )


def test_parses_timestamps(spark):
    noon = datetime(2026, 3, 1, 12)
    valid = {
        "2026-03-01T12:00:00Z": noon,
        "2026-03-01 12:00:00": noon,
        " 2026-03-01T12:00\t": noon,
        "2026-03-01T14:00:00+02:00": noon,
        "2026-03-01T06:30:00.000-0530": noon,
        "2026-03-01T12:00:00.25": noon.replace(microsecond=250_000),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        "2026-02-30",
        "2026-03-01T25:00:00Z",
        "31/01/2026 10:00",
        "12:30:00",
        "now",
        "",
    ]
    assert_parses(spark, parsing.instant, valid | dict.fromkeys(invalid))


def test_calendar_fields_are_utc(spark):
    timestamps = [
        "2024-03-01T00:30:00+02:00",
        "2026-01-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    days = evaluate(
        spark, lambda text: dates.utc_date(parsing.instant(text)), timestamps
    )
    hours = evaluate(
        spark, lambda text: dates.utc_hour(parsing.instant(text)), timestamps
    )
    assert days == [date(2024, 2, 29), date(2026, 1, 1), date(1969, 12, 31)]
    assert hours == [22, 0, 23]


def test_half_a_cent_rounds_away_from_zero(spark):
    columns = [1, -1], [Decimal("0.05")] * 2, [Decimal("50.00")] * 2
    assert evaluate(spark, money.net_amount, *columns) == [
        Decimal("0.03"),
        Decimal("-0.03"),
    ]


_PRICED_LINES = st.tuples(
    st.integers(-(2**31), 2**31 - 1),
    st.decimals("-99999999.99", "99999999.99", places=2),
    st.decimals("-999.99", "999.99", places=2),
)


@spark_test_settings
@given(st.lists(_PRICED_LINES, min_size=50, max_size=50))
def test_net_amounts_are_exact_over_full_input_range(spark, lines):
    def compute_net_amount(quantity: Column, price: Column, discount: Column) -> Column:
        return money.net_amount(
            parsing.whole_number(quantity),
            parsing.price(price),
            parsing.percentage(discount),
        )

    with localcontext(prec=60):
        expected = [
            (q * p * (1 - d / 100)).quantize(CENT, ROUND_HALF_UP) for q, p, d in lines
        ]
    assert (
        evaluate(
            spark,
            compute_net_amount,
            *(list(map(str, column)) for column in zip(*lines)),
        )
        == expected
    )


_RECORDS = st.lists(st.text('a ,"\\é$', max_size=5), min_size=1, max_size=5)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@spark_test_settings
@given(records=st.lists(_RECORDS, min_size=40, max_size=40))
def test_csv_fields_round_trip(spark, quoting, records):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, csv_text.split_fields, lines) == list(map(tuple, records))


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a "b", ' * 50_000
    csv_line = '1,"' + name.replace('"', '""') + '",'
    assert evaluate(spark, csv_text.split_fields, [csv_line]) == [("1", name, "")]


def test_member_names_requires_single_valid_json_object(spark):
    valid = {
        '{"a": 1, "b": {"c": 2}, "a": 3}': ("a", "b"),
        ' {"\\u00e9": "it\'s"} ': ("é",),
        "{}": (),
        json.dumps({"long": '"x' * 50_000}): ("long",),
    }
    invalid = [
        '{"a": "cut',
        '{"a": 1} more',
        '{"a": 1}, 2',
        "{'a': 1}",
        "[1]",
        "1",
        "",
        None,
    ]
    assert_parses(spark, json_text.member_names, valid | dict.fromkeys(invalid))
