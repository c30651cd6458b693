"""Tests that the physical plans scale to large datasets."""

import re

import pytest

from clinicmart import plans
from clinicmart.operators.joins import BROADCAST_BYTES_SETTING
from tests.builders import session_settings

CORE_JOBS = [
    "sales_enriched",
    "follow_up_consults",
    "dental_after_consult",
    "lapsed_clients",
    "active_customers",
]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [*CORE_JOBS, "consult_gaps", "trailing_customer_base", "lapsed_revenue_by_clinic"],
)
def test_plan_avoids_nested_loops_python_udfs_and_single_partition(
    spark, small, explain, name
):
    plan = explain(getattr(plans, name)(spark, small))
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)


@pytest.mark.parametrize("name", CORE_JOBS[1:])
def test_window_functions_run_only_on_aggregated_rows(spark, small, explain, name):
    nodes = re.findall(
        r"Window|HashAggregate|FileScan|Join",
        explain(getattr(plans, name)(spark, small)),
    )
    assert "Window" in nodes
    assert all(
        child in ("Window", "HashAggregate")
        for node, child in zip(nodes, nodes[1:])
        if node == "Window"
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small, explain):
    plan = explain(plans.dental_after_consult(spark, small))
    assert (
        "ReadSchema: struct<clinic_tk:bigint,customer_tk:bigint,product_tk:bigint,invoice_date_tk:bigint>"
        in plan
    )
    assert "GreaterThanOrEqual(date_field,2023-07-01)" in explain(
        plans.visit_lines_in_date_range(spark, small)
    )
    assert "EqualTo(active,1)" in explain(plans.customer_roster(spark, small))


def test_date_range_is_pushed_down_to_large_fact_table_scan(spark, medium, explain):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000000"}):
        plan = explain(
            plans.visit_lines_in_date_range(
                spark, medium, start="2024-02-28", end="2024-03-01"
            )
        )
    assert re.search(
        r"PushedFilters: \[In\(invoice_date_tk, \[20240228,20240229,20240301\]\)", plan
    )


def test_small_dimensions_are_broadcast_and_large_ones_are_shuffled(
    spark, medium, explain
):
    assert "hashpartitioning" not in explain(plans.sales_enriched(spark, medium))
    with session_settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "1000000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        shuffle_keys = re.findall(
            r"hashpartitioning\((\w+)", explain(plans.sales_enriched(spark, medium))
        )
    assert len(shuffle_keys) == 2 and all(
        key.endswith("customer_tk") for key in shuffle_keys
    )


def test_lapsed_lines_are_filtered_by_date_and_shuffled_without_text_columns(
    spark, medium, explain
):
    with session_settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "1000000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        plan = explain(plans.lapsed_clients(spark, medium))
    shuffle_subplan = re.search(
        r"(?s)Exchange hashpartitioning\(customer_tk.*?FileScan parquet \[sale_id.*?\n",
        plan,
    )[0]
    assert "In(invoice_date_tk, [20170801," in shuffle_subplan
    assert "product_name" not in shuffle_subplan and "month_desc" not in shuffle_subplan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("follow_up_consults", 1),
        ("consult_gaps", 0),
        ("follow_up_threshold_sweep", 0),
        ("revenue_overstatement", 2),
    ],
)
def test_plan_avoids_redundant_sales_scans(spark, small, explain, name, scans):
    """The counts exclude the one scan each of the three consult reports has already run to materialize its summary."""
    assert explain(getattr(plans, name)(spark, small)).count("f_sales.parquet") == scans
