"""Tests for auditing unmatched sale line keys when the customer and patient dimensions are too large to broadcast."""

from pyspark.sql import functions as F

from clinicmart import Warehouse, plans
from clinicmart.plans.audits.keys import _with_missing_dimensions
from clinicmart.plans.definitions import load_sql_definitions
from tests.compare import assert_same_result, run_sql
from tests.shuffles import count_shuffled_rows


def test_dropped_visit_lines_does_not_shuffle_matched_lines(
    spark, awkward, many_customers
):
    expected = run_sql(awkward, load_sql_definitions()["dropped_visit_lines"])
    lines_df = _with_missing_dimensions(Warehouse(spark, many_customers))
    assert (
        count_shuffled_rows(lines_df.filter(F.col("missing") != ""), "unit_sale")
        <= expected.num_rows
    )
    assert_same_result(plans.dropped_visit_lines(spark, many_customers), expected)


def test_attribution_gap_is_independent_of_customer_count(
    spark, awkward, many_customers
):
    expected = run_sql(awkward, load_sql_definitions()["practice_attribution_gap"])
    assert_same_result(plans.practice_attribution_gap(spark, many_customers), expected)
