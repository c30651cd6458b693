"""Tests for column expressions and argument validation."""

import calendar
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicmart.functions import dates
from clinicmart.functions.arguments import (
    resolve_as_of_date,
    parse_date,
    validate_row_limit,
)
from clinicmart.functions.money import line_sale, safe_divide, revenue
from clinicmart.functions.text import has_keyword
from tests.builders import make_dataframe
from tests.compare import to_tuples


@pytest.mark.parametrize(
    "value",
    [
        "2023-07-01",
        " 2023-7-1 ",
        "20230701",
        "2023-07-01 13:45:00",
        "2023/07/01",
        "01-Jul-2023",
        "1 July 2023",
        "July 1, 2023",
        date(2023, 7, 1),
        datetime(2023, 7, 1, 23, 59),
    ],
)
def test_parse_date_accepts_supported_formats(value):
    assert parse_date(value, "start") == date(2023, 7, 1)


@pytest.mark.parametrize(
    "value", ["", "soon", "2023-02-30", "01/07/2023", None, 20230701]
)
def test_parse_date_rejects_invalid_or_ambiguous_values(value):
    with pytest.raises(ValueError, match="end is not a date"):
        parse_date(value, "end")


def test_as_of_date_defaults_to_today(monkeypatch):
    monkeypatch.setenv("CLINICMART_AS_OF", "2024-02-29")
    assert (resolve_as_of_date(None), resolve_as_of_date("2020-01-01")) == (
        date(2024, 2, 29),
        date(2020, 1, 1),
    )
    monkeypatch.delenv("CLINICMART_AS_OF")
    assert abs((resolve_as_of_date(None) - date.today()).days) <= 1


@pytest.mark.parametrize("limit", [-1, 2.5, 10.0, "10", True])
def test_row_limit_must_be_non_negative_integer(limit):
    with pytest.raises(ValueError, match="limit must be a whole number"):
        validate_row_limit(limit)


def test_month_arithmetic_matches_calendar(spark):
    months = [
        (year, month) for year in (1900, 2000, 2023, 2024) for month in range(1, 13)
    ]
    year, month = F.col("year"), F.col("month")
    first_day, last_day = dates.month_bounds(year, month)
    month_index = dates.month_index(last_day)
    df = make_dataframe(spark, "year int, month int", months).select(
        year,
        month,
        first_day,
        last_day,
        dates.days_in_month(year, month),
        dates.month_start(month_index),
        dates.month_end(month_index),
    )
    for year, month, first_day, last_day, num_days, start, end in to_tuples(
        df.toDF(*"abcdefg")
    ):
        assert num_days == calendar.monthrange(year, month)[1]
        assert (
            first_day
            == start
            == dates.month_start_date(dates.date_to_month_index(last_day))
            == date(year, month, 1)
        )
        assert (
            last_day
            == end
            == dates.month_end_date(dates.date_to_month_index(first_day))
            == date(year, month, num_days)
        )


@pytest.mark.parametrize("month", [0, 13])
def test_days_in_month_rejects_out_of_range_month(month):
    with pytest.raises(ValueError, match="from 1 to 12"):
        dates.days_in_month(2024, month)


def test_explode_range_skips_empty_ranges(spark):
    ranges_df = make_dataframe(
        spark, "first int, last int", [(1, 2), (5, 5), (9, 7), (None, 3)]
    )
    assert sorted(
        to_tuples(ranges_df.select(dates.explode_range(F.col("first"), F.col("last"))))
    ) == [(1,), (2,), (5,)]


@pytest.mark.parametrize(
    ("keyword", "expected"),
    [
        ("DenTal", {"Accidental", "DENTAL x-ray"}),
        ("%", {"2% cream"}),
        ("_", {"a_b"}),
        (".", set()),
        ("", {"Accidental", "DENTAL x-ray", "Ｄｅｎｔａｌ", "2% cream", "a_b", ""}),
    ],
)
def test_keyword_match_is_literal_and_case_insensitive(spark, keyword, expected):
    names = ["Accidental", "DENTAL x-ray", "Ｄｅｎｔａｌ", "2% cream", "a_b", "", None]
    matched_df = make_dataframe(
        spark, "name string", [(name,) for name in names]
    ).filter(has_keyword("name", keyword))
    assert {name for (name,) in to_tuples(matched_df)} == expected


def test_revenue_skips_lines_with_null_amounts(spark):
    lines_df = make_dataframe(
        spark,
        "unit_sale decimal(12,2), fixed_sale decimal(12,2)",
        [(10, 1.5), (7, None), (-4, 0)],
    )
    totals_df = lines_df.agg(
        revenue(),
        revenue(line_sale() > 100),
        safe_divide(revenue(), revenue(line_sale() > 100)),
    )
    assert to_tuples(totals_df) == [(Decimal("7.50"), Decimal("0.00"), None)]
