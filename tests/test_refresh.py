"""Tests for the refresh jobs: published output, crash recovery and idempotency."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clinicmart import (
    SourceError,
    Warehouse,
    plans,
    published_dataset,
    refresh_dashboard,
)
from clinicmart.operators.joins import BROADCAST_BYTES_SETTING
from clinicmart.plans.definitions import load_sql_definitions
from clinicmart.plans.refresh.full import DATASETS, EXTRACTS, _build_extract
from clinicmart.plans.refresh.incremental import (
    LapseTable,
    append_new_sales,
    enriched_sales_table,
)
from clinicmart.plans.refresh.upserts import CurrentSales
from clinicmart.storage.releases import get_current_release
from clinicmart.storage.tables import StoredTable
from tests.builders import (
    SimulatedCrash,
    make_dataframe,
    session_settings,
    stopping_before_commit,
)
from tests.compare import assert_same_result, to_multiset, run_sql, to_tuples
from tests.shuffles import count_shuffled_rows

DEFINITIONS = load_sql_definitions()


def test_full_refresh_replaces_all_published_datasets(spark, empty, awkward, tmp_path):
    empty_report = to_tuples(plans.full_refresh(spark, empty, output=tmp_path))
    assert {row_count for _, row_count, _ in empty_report} == {0} and (
        "journals_union",
        0,
        11,
    ) in empty_report
    report_df = plans.full_refresh(spark, awkward, output=tmp_path)

    expected = {name: run_sql(awkward, DEFINITIONS[name]) for name in DATASETS}
    assert to_multiset(report_df) == Counter(
        (name, table.num_rows, table.num_columns) for name, table in expected.items()
    )
    for name, table in expected.items():
        assert_same_result(published_dataset(spark, tmp_path, name), table)

    release = get_current_release(spark, tmp_path)
    with pytest.raises(SourceError, match="journal_z"):
        plans.full_refresh(spark, awkward, output=tmp_path, ledgers=["journal_z"])
    assert get_current_release(spark, tmp_path) == release


def test_refresh_with_high_limit_matches_full_refresh_and_also_stores_visit_lines(
    spark, awkward
):
    full, limited = (
        refresh_dashboard(spark, awkward, limit=limit).stored
        for limit in (None, 100_000)
    )
    assert full.keys() == DATASETS.keys() == limited.keys() - {"visit_lines"}
    assert all(
        to_multiset(full[name].rows) == to_multiset(limited[name].rows)
        for name in DATASETS
    )


def test_limited_refresh_applies_limit_to_each_extract_and_ledger(spark, tiny, awkward):
    extracts = {
        **EXTRACTS,
        "customer_roster": "SELECT * FROM d_customer ORDER BY customer_tk LIMIT 3",
    }
    report_df = plans.limited_refresh(
        spark, tiny, limit=150, extracts=extracts, ledger_source=awkward
    )
    counts = {
        name: (fetched_count, row_count)
        for name, fetched_count, row_count in to_tuples(report_df)
    }
    assert counts.pop("sales_enriched") == (150, 150)
    assert counts.pop("customer_roster") == (3, 3)
    assert counts.pop("journals_union") == (450, 450)
    assert counts.keys() == {
        "follow_up_consults",
        "dental_after_consult",
        "lapsed_clients",
        "active_customers",
    }
    for name, (fetched_count, row_count) in counts.items():
        assert (
            fetched_count == 150
            and row_count <= (12 if name == "lapsed_clients" else 1) * fetched_count
        )


@pytest.mark.parametrize("limit", [40, 100_000])
def test_limited_refresh_reaches_limit_on_large_warehouse(spark, awkward, limit):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "40000"}):
        fetched_counts = {
            name: count
            for name, count, _ in to_tuples(
                plans.limited_refresh(spark, awkward, limit=limit)
            )
        }
    for dataset in ("sales_enriched", "active_customers"):
        assert fetched_counts[dataset] == min(
            limit, run_sql(awkward, DEFINITIONS[DATASETS[dataset]]).num_rows
        )


@pytest.mark.parametrize("name", ["sales_enriched", "visit_lines"])
def test_limited_extract_does_not_join_all_sale_lines(
    spark, many_customers, monkeypatch, name
):
    join_input_counts = set()
    original_attach = Warehouse.attach

    def attach_spy(warehouse, *args, **kwargs):
        join_input_counts.add(warehouse.sales.count())
        return original_attach(warehouse, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "attach", attach_spy)
    extract_df = _build_extract(Warehouse(spark, many_customers), EXTRACTS[name], 10)
    assert (
        max(join_input_counts) <= 160
        and count_shuffled_rows(extract_df, "unit_sale") <= 160
    )
    assert extract_df.count() == 10


@pytest.mark.parametrize("most_lines", [100, 1_000_000])
def test_extract_reaches_limit_when_leading_lines_have_null_keys(
    spark, awkward, monkeypatch, most_lines
):
    monkeypatch.setattr(
        "clinicmart.plans.refresh.full._MOST_GATHERED_LINES", most_lines
    )
    warehouse = Warehouse(spark, awkward)
    sales_df = (
        warehouse.sales.withColumn("patient_tk", F.lit(None).cast("long"))
        .union(warehouse.sales)
        .coalesce(1)
    )
    assert (
        _build_extract(
            warehouse.replacing(f_sales=sales_df), EXTRACTS["visit_lines"], 50
        ).count()
        == 50
    )


def test_settings_are_validated_before_reading_sources(spark, tmp_path):
    with pytest.raises(
        ValueError,
        match="extract customer_roster.*extract visit_lines.*list of ledgers",
    ):
        refresh_dashboard(
            spark,
            "nowhere",
            tmp_path,
            extracts={"sales_enriched": "SELECT 1"},
            ledgers=[],
        )
    with pytest.raises(ValueError, match="limit must be a whole number"):
        refresh_dashboard(spark, "nowhere", tmp_path, limit=1.5)
    with pytest.raises(ValueError, match="as_of is not a date"):
        refresh_dashboard(spark, "nowhere", tmp_path, as_of="June")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("name", "stop"),
    [
        ("incremental_sales_refresh", 2),
        ("incremental_lapse_refresh", 2),
        ("incremental_lapse_refresh", 4),
        ("sales_correction_upsert", 4),
        ("journal_sync_upsert", 3),
    ],
)
def test_crashed_job_completes_on_restart(spark, awkward, tmp_path, name, stop):
    job = getattr(plans, name)
    with pytest.raises(SimulatedCrash), stopping_before_commit(stop):
        job(spark, awkward, output=tmp_path)
    assert_same_result(
        job(spark, awkward, output=tmp_path), run_sql(awkward, DEFINITIONS[name])
    )


def test_remainder_of_partial_load_is_appended_exactly_once(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, awkward)
    load_df = warehouse.sales.withColumn(
        "loaded_at", F.lit(str(datetime(2024, 5, 1, 3))).cast("timestamp_ntz")
    )
    table = enriched_sales_table(spark, tmp_path)
    for snapshot_df in (load_df.distinct().filter("product_tk < 4"), load_df, load_df):
        append_new_sales(warehouse.replacing(f_sales=snapshot_df), table)
    assert to_multiset(table.read().select(load_df.columns)) == to_multiset(load_df)
    assert table.last_change()[1].count() == 0


def test_late_arriving_load_is_not_lost(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, awkward)
    sales_table = enriched_sales_table(spark, tmp_path / "sales")
    lapse_table = LapseTable(spark, tmp_path / "updated")
    on_time_df = warehouse.sales.filter(
        "NOT (clinic_tk <=> 1 AND year(loaded_at) < 2023)"
    )
    for snapshot in (warehouse.replacing(f_sales=on_time_df), warehouse):
        append_new_sales(snapshot, sales_table)
        changes_df = lapse_table.update(snapshot, "2025-06-15")
    assert_same_result(
        sales_table.read().drop("run_no"),
        run_sql(awkward, DEFINITIONS["sales_enriched"]),
    )
    assert changes_df.count() > 0
    rebuilt_df = LapseTable(spark, tmp_path / "fresh").update(warehouse, "2025-06-15")
    assert to_multiset(lapse_table.lapses.read()) == to_multiset(
        rebuilt_df.drop("change")
    )


def test_incremental_lapse_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward, tmp_path
):
    plans.incremental_lapse_refresh(spark, awkward, output=tmp_path / "updated")
    rebuilt_table = LapseTable(spark, tmp_path / "fresh")
    rebuilt_table.update(Warehouse(spark, awkward), "2025-06-15")
    updated_df = LapseTable(spark, tmp_path / "updated").lapses.read()
    assert to_multiset(updated_df) == to_multiset(rebuilt_table.lapses.read())

    assert (
        plans.incremental_lapse_refresh(
            spark, awkward, output=tmp_path / "updated"
        ).count()
        == 0
    )
    assert set(
        LapseTable(spark, tmp_path / "updated").lapses.read().inputFiles()
    ) == set(updated_df.inputFiles())


def test_lapse_update_with_earlier_as_of_date_removes_out_of_range_rows(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, awkward)
    lapse_table = LapseTable(spark, tmp_path)
    all_lapses_df = lapse_table.update(warehouse, "2025-06-15").drop("change")
    changes_df = lapse_table.update(warehouse, "2023-11-15", start_year=2020)
    in_range = "anchor_month BETWEEN '2020-08-01' AND '2022-12-01'"
    assert to_multiset(lapse_table.lapses.read()) == to_multiset(
        all_lapses_df.filter(in_range)
    )
    assert to_multiset(changes_df) == to_multiset(
        all_lapses_df.filter(f"NOT {in_range}").withColumn("change", F.lit("removed"))
    )


def test_correction_upsert_is_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    sales_df = Warehouse(spark, awkward).sales
    target = CurrentSales(spark, tmp_path)
    for year_filter in ("> 2022", "<= 2020", "BETWEEN 2019 AND 2023"):
        target.merge(sales_df.filter(f"year(loaded_at) {year_filter}"))
    assert_same_result(
        target.lines.read(), run_sql(awkward, DEFINITIONS["sales_correction_upsert"])
    )
    quarantined_df = target.quarantine.read().select("line.*", "copies")
    assert to_multiset(quarantined_df) == to_multiset(
        sales_df.filter("sale_id IS NULL").groupBy(sales_df.columns).count()
    )


def test_correction_upsert_writes_only_changed_rows(spark, tmp_path):
    schema = "sale_id bigint, visit_id bigint, loaded_at timestamp_ntz"
    target = CurrentSales(spark, tmp_path)
    target.merge(
        make_dataframe(
            spark,
            schema,
            [(10**12 + offset, None, "2024-01-01") for offset in range(1_000)],
        )
    )
    original_files = target.lines.read().inputFiles()
    target.merge(make_dataframe(spark, schema, [(10**12 + 5, None, "2024-01-02")]))
    assert [df.count() for df in target.lines.last_change()] == [0, 1]
    assert set(original_files) < set(target.lines.read().inputFiles())
    assert to_multiset(target.lines.read().select(F.day("loaded_at"))) == Counter(
        {(1,): 999, (2,): 1}
    )


def test_journal_upsert_evolves_schema_for_new_ledger(spark, awkward, tmp_path):
    plans.journal_sync_upsert(
        spark,
        awkward,
        output=tmp_path,
        ledgers=["journal_a"],
        since="2022-01-01",
        cutoffs=[],
    )
    merged_df = plans.journal_sync_upsert(spark, awkward, output=tmp_path, cutoffs=[])
    assert_same_result(merged_df, run_sql(awkward, DEFINITIONS["journal_sync_upsert"]))


def test_reconciliation_stores_invoices_with_discrepancies(spark, awkward, tmp_path):
    report_df = plans.ledger_sales_reconciliation(spark, awkward, output=tmp_path)
    grouped = StoredTable(spark, tmp_path).read().groupBy("practice_tk", "outcome")
    totals_df = grouped.agg(
        F.count_distinct("invoice_no"), F.sum("sold"), F.sum("booked")
    )
    assert (
        to_multiset(totals_df)
        == to_multiset(report_df.filter("outcome IN ('differs', 'no_sale')"))
        != Counter()
    )
