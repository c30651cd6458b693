"""Verify that every job with an SQL definition returns exactly the same result as that SQL."""

from functools import partial

import pytest

from clinicmart import plans
from clinicmart.plans.definitions import load_sql_definitions
from tests.builders import session_settings
from tests.compare import assert_same_result, run_sql

DEFINITIONS = load_sql_definitions()

# The SQL for these jobs hardcodes which empty columns are dropped. On input with no rows, the jobs keep all columns.
DROPS_EMPTY_COLUMNS = {"journals_union", "warehouse_query_extract"}

SIZE_DEPENDENT_JOBS = [
    "active_customer_counts",
    "active_customers",
    "consult_gaps",
    "customer_households",
    "dropped_visit_lines",
    "follow_up_consults",
    "frequent_product_bundles",
    "lapsed_clients",
    "lapsed_recall_list",
    "lost_customers",
    "overdue_patients",
    "repeated_sale_ids",
    "sales_correction_upsert",
    "unbalanced_journals",
]

USES_ARRIVAL_TIMES = [
    "incremental_sales_refresh",
    "lapse_period_summary",
    "late_arrival_profile",
]


def check(spark, folder, name):
    expected = run_sql(folder, DEFINITIONS[name])
    assert_same_result(getattr(plans, name)(spark, folder), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_sample_warehouse(spark, small, side_by_side, name):
    assert side_by_side(partial(check, spark, small)) > 0


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_edge_case_rows(spark, awkward, side_by_side, name):
    assert side_by_side(partial(check, spark, awkward)) > 0


@pytest.mark.parametrize("name", sorted(DEFINITIONS.keys() - DROPS_EMPTY_COLUMNS))
def test_matches_sql_on_empty_tables(spark, empty, side_by_side, name):
    side_by_side(partial(check, spark, empty))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_matches_sql_on_large_table_code_paths(
    spark, awkward, as_if_huge, side_by_side, name
):
    side_by_side(partial(check, spark, awkward))


@pytest.mark.parametrize("name", USES_ARRIVAL_TIMES)
def test_matches_sql_in_different_session_time_zone(spark, awkward, side_by_side, name):
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        side_by_side(partial(check, spark, awkward))
