"""Test the four customer analyses with hand-written edge cases and random histories checked against brute force."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicmart import (
    active_customer_lines,
    customers_in_both,
    customers_only_in,
    dental_visits_after_consult,
    follow_up_lines,
    lapsed_customer_lines,
)
from tests.builders import make_dataframe
from tests.compare import to_multiset, to_tuples

LINES_SCHEMA = "sale_id bigint, customer_tk bigint, invoice_date date, product_name string, clinic_tk bigint"


def test_follow_ups(spark):
    cases = [
        (1, 1, "2023-01-01", "Consultation", False),
        (2, 1, "2023-01-15", "Repeat CONSULT", True),  # Exactly 14 days.
        (3, 1, "2023-01-29", "consult", True),  # Follow-up to the previous follow-up.
        (4, 1, "2023-02-13", "consult", False),  # 15 days.
        (5, 1, "2023-02-14", None, False),
        (6, 1, None, "consult", False),
        (7, 2, "2023-01-01", "Vaccine", False),
        (8, 2, "2023-01-05", "consult", False),
        (
            None,
            2,
            "2023-01-10",
            "consult",
            False,
        ),  # Null sale_id: never returned, but counts as a previous consult.
        (9, 2, "2023-01-22", "consult", True),
        (
            10,
            3,
            "2023-03-01",
            "consult",
            False,
        ),  # Ties are broken by ascending sale_id.
        (11, 3, "2023-03-01", "consult", True),
        (12, 4, "2023-04-01", "consult", True),  # Shares its sale_id with a follow-up.
        (12, 4, "2023-04-01", "consult fee", True),
        (12, 4, "2023-04-01", "Vaccine", False),
        (12, None, None, "consult", True),
        (13, None, "2023-05-01", "consult", False),
        (
            14,
            None,
            "2023-05-02",
            "consult",
            False,
        ),  # Null customer keys are not grouped as one customer.
    ]
    sales = make_dataframe(
        spark, LINES_SCHEMA.replace("clinic_tk bigint", "expected boolean"), cases
    )
    assert to_multiset(follow_up_lines(sales)) == to_multiset(sales.filter("expected"))


def test_dental_visits(spark):
    cases = [
        (10, 1, "2022-12-31", "Dental scale", False),  # Before the consult.
        (10, 1, "2023-01-01", "Consultation", False),
        (
            20,
            1,
            "2023-01-10",
            "Dental scale",
            True,
        ),  # A visit to a different clinic qualifies.
        (10, 1, "2023-01-15", "Dental scale", True),  # Exactly 14 days.
        (
            10,
            1,
            "2023-01-15",
            "DENTAL x-ray",
            False,
        ),  # Same visit, so it is deduplicated.
        (10, 1, "2023-01-16", "Dental scale", False),
        (
            10,
            2,
            "2023-02-01",
            "Dental consult",
            True,
        ),  # Matches as both the consult and the dental line.
        (None, 3, "2023-03-01", "Dental scale", True),
        (10, 3, "2023-03-01", "consult", False),
        (10, None, "2023-04-01", "Dental consult", False),
    ]
    schema = "clinic_tk bigint, customer_tk bigint, invoice_date date, product_name string, expected boolean"
    sales = make_dataframe(spark, schema, cases)
    assert to_multiset(dental_visits_after_consult(sales)) == to_multiset(
        sales.filter("expected").select(sales.columns[:3])
    )


@pytest.mark.parametrize(
    ("as_of", "last_period"),
    [("2021-06-15", 24), ("2020-12-15", 18), ("2019-06-30", 0)],
)
def test_lapsed_lines(spark, as_of, last_period):
    periods_by_line = {
        (1, 1, "2019-01-15"): range(
            7, 19
        ),  # A customer's only sale appears in twelve periods.
        (2, 2, "2019-01-15"): (),  # The customer returns on the period's last day.
        (3, 2, "2020-01-31"): range(19, 31),
        (4, 3, "2019-01-31"): [7],  # Exactly twelve months without a sale.
        (5, 3, "2020-02-01"): range(20, 32),
        (6, 4, "2017-08-01"): [1],
        (7, 5, "2017-07-31"): (),
        (8, 6, "2018-10-10"): range(
            7, 16
        ),  # Lapsed only in periods that start after the next sale.
        (9, 6, "2019-01-10"): range(7, 19),
        (10, None, "2019-01-15"): range(
            7, 19
        ),  # Null customer key: always lapsed, regardless of the next line.
        (11, None, "2019-06-15"): range(12, 24),
        (12, 7, None): (),
    }
    sales = make_dataframe(
        spark, "sale_id bigint, customer_tk bigint, invoice_date date", periods_by_line
    )
    actual = to_tuples(
        lapsed_customer_lines(sales, as_of=as_of).select("sale_id", "l_period")
    )
    assert sorted((sale_id, int(label.split(".")[0])) for sale_id, label in actual) == [
        (line[0], period)
        for line, periods in periods_by_line.items()
        for period in periods
        if period <= last_period
    ]
    assert last_period == 0 or (4, "7. 01-Feb-2019 to 31-Jan-2020") in actual


def test_active_lines(spark):
    cases = [
        (1, "2018-07-01", False),
        (
            1,
            "2020-01-31",
            True,
        ),  # The lookback window starts on the previous row's date.
        (2, "2018-06-30", False),
        (
            2,
            "2020-01-01",
            False,
        ),  # The previous visit is one day outside the lookback window.
        (3, "2020-03-01", False),
        (3, "2020-03-31", False),  # Visits in the same month do not count.
        (3, "2020-04-01", True),
        (3, "2020-04-01", True),
        (3, "2021-01-10", True),
        (3, "2021-12-31", True),  # After the as-of date, but in the same year.
        (3, "2022-01-01", False),
        (3, None, False),
        (None, "2020-05-01", False),
        (None, "2020-06-01", False),
    ]
    visits = make_dataframe(
        spark, "customer_tk bigint, date_field date, expected boolean", cases
    )
    assert to_multiset(
        active_customer_lines(visits, as_of="2021-06-15")
    ) == to_multiset(visits.filter("expected"))


def test_preserves_extra_columns_string_keys_and_timestamps(spark):
    lines = [
        ("a", "ann", "2023-01-31 08:00:00", "consult"),
        ("b", "ann", "2023-02-14 20:00:00", "consult"),
    ]
    sales = make_dataframe(
        spark,
        "sale_id string, customer_tk string, invoice_date timestamp_ntz, product_name string",
        lines,
    )
    sales = sales.withColumns(
        {"odd.name": F.lit(1), "month_index": F.lit("mine"), "gap_days": F.lit(-1)}
    )
    expected = to_multiset(sales.filter("sale_id = 'b'"))

    assert to_multiset(follow_up_lines(sales)) == expected
    assert (
        to_multiset(
            active_customer_lines(sales, as_of="2023-06-01", date_column="invoice_date")
        )
        == expected
    )
    lapsed_df = lapsed_customer_lines(sales, as_of="2024-02-01")
    assert lapsed_df.columns == [*sales.columns, "l_period"]
    assert to_multiset(lapsed_df.drop("l_period")) == to_multiset(sales)


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="sale_id, product_name"):
        follow_up_lines(
            make_dataframe(spark, "customer_tk bigint, invoice_date date", [])
        )


def test_customer_set_difference_and_intersection(spark):
    earlier_df = make_dataframe(
        spark, "customer_tk bigint", [(1,), (1,), (2,), (None,)]
    )
    later_df = make_dataframe(spark, "customer_tk bigint", [(2,), (2,), (3,), (None,)])
    assert to_tuples(customers_only_in(earlier_df, later_df)) == [(1,)]
    assert to_tuples(customers_in_both(earlier_df, later_df)) == [(2,)]


def to_month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


@st.composite
def histories(draw, days: int) -> list[tuple]:
    """Generate 40 sales lines for a few customers over ``days`` days, with nulls, shared sale IDs and duplicates."""
    rng = draw(st.randoms(use_true_random=True))

    def generate_line() -> tuple:
        day = date(2019, 1, 1) + timedelta(days=rng.randrange(days))
        product = rng.choice(["Consult", "consult", "DENTAL", "dental consult", "food"])
        values = (rng.randrange(30), rng.randrange(6), day, product, rng.randrange(2))
        return tuple(None if rng.random() < 0.08 else value for value in values)

    lines = [generate_line() for _ in range(37)]
    return lines + lines[:3]


def few_examples(test):
    return settings(
        max_examples=8,
        deadline=None,
        database=None,
        suppress_health_check=list(HealthCheck),
    )(test)


@few_examples
@given(lines=histories(days=90), days=st.integers(0, 30))
def test_follow_ups_match_brute_force(spark, lines, days):
    consults = [line for line in lines if "consult" in (line[3] or "").lower()]
    valid_lines = [line for line in consults if None not in line[1:3]]
    valid_lines.sort(key=lambda line: (line[1], line[2], line[0] is None, line[0] or 0))
    follow_up_ids = {
        line[0]
        for prev, line in pairwise(valid_lines)
        if prev[1] == line[1] and (line[2] - prev[2]).days <= days
    }
    expected = Counter(line for line in consults if line[0] in follow_up_ids - {None})
    assert (
        to_multiset(follow_up_lines(make_dataframe(spark, LINES_SCHEMA, lines), days))
        == expected
    )


@few_examples
@given(lines=histories(days=90), days=st.integers(0, 30))
def test_dental_visits_match_brute_force(spark, lines, days):
    valid_lines = [
        (clinic, customer, day, product.lower())
        for _, customer, day, product, clinic in lines
        if None not in (customer, day, product)
    ]
    expected = {
        dental[:3]
        for dental in valid_lines
        for consult in valid_lines
        if "dental" in dental[3] and "consult" in consult[3]
        if dental[1] == consult[1] and 0 <= (dental[2] - consult[2]).days <= days
    }
    assert to_multiset(
        dental_visits_after_consult(make_dataframe(spark, LINES_SCHEMA, lines), days)
    ) == Counter(expected)


@few_examples
@given(
    lines=histories(days=2_500),
    start_year=st.integers(2018, 2022),
    as_of=st.dates(date(2023, 1, 1), date(2027, 12, 31)),
)
def test_lapsed_lines_match_brute_force(spark, lines, start_year, as_of):
    dated_lines = [line for line in lines if line[2]]
    expected = Counter()
    for period, start_month in enumerate(
        range(start_year * 12 + 7, to_month_index(as_of) - 10), start=1
    ):
        active_customers = {
            line[1]
            for line in dated_lines
            if 0 <= to_month_index(line[2]) - start_month < 12
        } - {None}
        expected.update(
            (*line, period)
            for line in dated_lines
            if 1 <= start_month - to_month_index(line[2]) <= 12
            and line[1] not in active_customers
        )
    actual = to_tuples(
        lapsed_customer_lines(
            make_dataframe(spark, LINES_SCHEMA, lines), start_year, as_of
        )
    )
    assert (
        Counter((*line, int(label.split(".")[0])) for *line, label in actual)
        == expected
    )


@few_examples
@given(
    lines=histories(days=2_500),
    start_year=st.integers(2018, 2022),
    months=st.integers(0, 24),
)
def test_active_lines_match_brute_force(spark, lines, start_year, months):
    valid_lines = [line for line in lines if None not in line[1:3]]
    expected = Counter(
        line
        for line in valid_lines
        if start_year <= line[2].year <= 2024
        if any(
            other[1] == line[1]
            and 1 <= to_month_index(line[2]) - to_month_index(other[2]) <= months
            for other in valid_lines
        )
    )
    sales = make_dataframe(spark, LINES_SCHEMA, lines)
    assert (
        to_multiset(
            active_customer_lines(
                sales, start_year, months, "2024-03-01", date_column="invoice_date"
            )
        )
        == expected
    )
