"""Tests that dashboard datasets shuffle few sale lines when the joined tables are too large to broadcast."""

from datetime import date

import pytest

from clinicmart import plans
from clinicmart.operators.retention import (
    collect_lapses_per_customer,
    filter_lapse_candidates,
)
from clinicmart.operators.sequences import follow_up_lines
from clinicmart.plans.definitions import load_sql_definitions
from tests.builders import make_dataframe
from tests.compare import assert_same_result, run_sql, to_tuples
from tests.shuffles import count_shuffled_rows


@pytest.mark.parametrize("name", ["visit_lines", "active_customers"])
def test_visit_lines_are_shuffled_once_for_customer_and_patient_joins(
    spark, awkward, many_customers, name
):
    lines_df = getattr(plans, name)(spark, many_customers)
    assert (
        0
        < count_shuffled_rows(lines_df, "unit_sale")
        <= many_customers["f_sales"].count()
    )
    assert_same_result(lines_df, run_sql(awkward, load_sql_definitions()[name]))


def test_non_follow_up_consults_are_not_shuffled(spark, as_if_huge):
    initial_consults = [
        (key, key, date(2024, 1, 1), "Consult", "first") for key in range(1_000)
    ]
    follow_up = (1_000, 7, date(2024, 1, 5), "Consult", "again")
    schema = "sale_id BIGINT, customer_tk BIGINT, invoice_date DATE, product_name STRING, note STRING"
    follow_ups_df = follow_up_lines(
        make_dataframe(spark, schema, [*initial_consults, follow_up])
    )
    assert count_shuffled_rows(follow_ups_df, "note") < 10
    assert to_tuples(follow_ups_df) == [follow_up]


def test_lines_outside_lapse_lookback_are_filtered_before_shuffle(spark):
    monthly_rows = [
        (1, date(year, month, 1))
        for year in range(2018, 2023)
        for month in range(1, 13)
    ]
    null_customer_row = (None, date(2018, 1, 1))
    lines_df = make_dataframe(
        spark,
        "customer_tk BIGINT, invoice_date DATE",
        [*monthly_rows, null_customer_row],
    )
    assert set(
        to_tuples(
            filter_lapse_candidates(lines_df, collect_lapses_per_customer(lines_df))
        )
    ) == {*monthly_rows[-12:], null_customer_row}
