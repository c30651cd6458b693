"""Tests that streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clinicmart import Warehouse, plans, streaming
from clinicmart.defaults import AS_OF_ENV_VAR, LEDGERS
from clinicmart.functions.money import revenue, total
from clinicmart.sources.ledgers import (
    read_current_journal_lines,
    union_ledgers,
    read_ledgers,
)
from tests.builders import make_dataframe, stopping_before_commit, write_tables
from tests.compare import to_multiset


def split_into_random_thirds(path: str) -> list[pa.Table]:
    """Randomly split a table into three batches to spread duplicates, record versions and adjacent days across them."""
    table = pq.read_table(path)
    indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[offset::3]) for offset in range(3)]


def write_input_batch(batch: pa.Table, folder: Path) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(batch, folder / f"delivery-{len(list(folder.iterdir()))}.parquet")


def daily_revenue(spark, folder):
    lines = Warehouse(spark, folder).lines().distinct()
    return lines.groupBy("clinic_tk", "invoice_date").agg(F.count("*"), revenue())


def follow_up_days(spark, folder):
    return (
        plans.consult_gaps(spark, folder)
        .filter("gap_days <= 14")
        .groupBy("customer_tk", "invoice_date")
        .count()
    )


def active_months(spark, folder):
    return (
        plans.active_customers(spark, folder)
        .groupBy("customer_tk", F.trunc("date_field", "month"))
        .count()
    )


def customer_status(spark, folder):
    lines = (
        Warehouse(spark, folder)
        .customer_lines()
        .filter(F.col("invoice_date") < date(2025, 7, 1))
    )
    last_date = F.max("invoice_date")
    return lines.groupBy("customer_tk").agg(
        F.min("invoice_date"), last_date, revenue(), last_date < date(2024, 7, 1)
    )


# Job name -> (stream class, settings, equivalent batch query, number of the last commit in its second micro-batch).
SALES_JOBS = {
    "enriched": (streaming.EnrichedSalesStream, {}, plans.sales_enriched, 2),
    "daily": (streaming.DailyRevenueStream, {}, daily_revenue, 4),
    "follow-up": (streaming.FollowUpStream, {}, follow_up_days, 2),
    "dental": (streaming.DentalAfterConsultStream, {}, plans.dental_after_consult, 4),
    "active": (
        streaming.ActiveCustomersStream,
        {"as_of": "2025-06-15"},
        active_months,
        2,
    ),
    "lapse": (streaming.LapseWatchStream, {"as_of": "2025-06-15"}, customer_status, 2),
}


@pytest.mark.parametrize("name", SALES_JOBS)
def test_sales_stream_handles_out_of_order_input_and_restart(
    spark, awkward, tmp_path, name
):
    job_cls, settings, batch_query, failing_commit = SALES_JOBS[name]
    first, second, third = split_into_random_thirds(f"{awkward}/f_sales.parquet")

    def run_stream():
        stream = streaming.arriving_files(spark, tmp_path / "in", files_per_batch=1)
        return job_cls(
            Warehouse(spark, awkward), tmp_path / "out", **settings
        ).catch_up(stream)

    write_input_batch(pa.concat_tables([first, third.slice(12)]), tmp_path / "in")
    write_input_batch(second, tmp_path / "in")
    with pytest.raises(StreamingQueryException), stopping_before_commit(failing_commit):
        run_stream()
    # This batch is small enough to affect only some partitions of the stored tables.
    write_input_batch(third.slice(0, 12), tmp_path / "in")
    assert (
        to_multiset(run_stream())
        == to_multiset(batch_query(spark, awkward))
        != Counter()
    )


@pytest.mark.parametrize("name", SALES_JOBS)
def test_empty_stream_returns_empty_result(spark, empty, tmp_path, name):
    job_cls, settings, _, _ = SALES_JOBS[name]
    (tmp_path / "in").mkdir()
    job = job_cls(Warehouse(spark, empty), tmp_path / "out", **settings)
    assert job.catch_up(streaming.arriving_files(spark, tmp_path / "in")).count() == 0
    write_input_batch(pq.read_table(f"{empty}/f_sales.parquet"), tmp_path / "in")
    assert job.catch_up(streaming.arriving_files(spark, tmp_path / "in")).count() == 0


def test_late_arriving_sale_updates_results_in_later_quarters(spark, tmp_path):
    days = [
        date(2020, 10, 20),
        date(2022, 4, 2),
        date(2023, 10, 14),
        date(2023, 9, 30),
        date(2020, 9, 30),
    ]
    keys = dict.fromkeys(
        (
            "practice_tk",
            "clinic_tk",
            "customer_tk",
            "patient_tk",
            "user_tk",
            "product_tk",
        ),
        1,
    )
    tables = {
        **{
            f"d_{key.removesuffix('_tk')}": [{**keys, "product_name": "Consult"}]
            for key in keys
        },
        "d_date": [{"date_tk": key, "date_field": day} for key, day in enumerate(days)],
        "f_sales": [
            {**keys, "invoice_date_tk": key, "loaded_at": datetime.now()}
            for key in range(len(days))
        ],
    }
    warehouse = Warehouse(spark, write_tables(tmp_path, tables))
    follow_up_job = streaming.FollowUpStream(warehouse, tmp_path / "follow-ups")
    active_customers_job = streaming.ActiveCustomersStream(
        warehouse, tmp_path / "active"
    )
    for batch_id, condition in enumerate(["< 3", "= 3", "= 4"]):
        for job in (follow_up_job, active_customers_job):
            job.apply(warehouse.sales.filter(f"invoice_date_tk {condition}"), batch_id)

    assert to_multiset(follow_up_job.result()) == Counter([(1, date(2023, 10, 14), 1)])
    assert to_multiset(active_customers_job.result()) == Counter(
        (1, day.replace(day=1), 1) for day in days[:4]
    )
    assert [df.count() for df in active_customers_job.table.last_change()] == [0, 2]


def test_running_stream_processes_file_with_old_modification_time(
    spark, awkward, tmp_path
):
    recent, restored, _ = split_into_random_thirds(f"{awkward}/f_sales.parquet")
    write_input_batch(recent, tmp_path / "in")
    pq.write_table(restored, tmp_path / "restored.parquet")
    os.utime(tmp_path / "restored.parquet", (10**9, 10**9))

    job = streaming.EnrichedSalesStream(Warehouse(spark, awkward), tmp_path / "out")
    query = job.start(
        streaming.arriving_files(spark, tmp_path / "in"), every="1 second"
    )
    try:
        query.processAllAvailable()
        os.link(tmp_path / "restored.parquet", tmp_path / "in" / "restored.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == recent.num_rows + restored.num_rows


def test_lapse_watch_without_as_of_tracks_current_date(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    days = [date.today() + timedelta(days=offset) for offset in (-400, -300, 60)]
    tables = {
        "d_date": [{"date_tk": key, "date_field": day} for key, day in enumerate(days)],
        "f_sales": [
            {"customer_tk": key, "invoice_date_tk": key, "loaded_at": datetime.now()}
            for key in range(3)
        ],
    }
    folder = write_tables(tmp_path, tables)
    job = streaming.LapseWatchStream(Warehouse(spark, folder), tmp_path / "out")
    status = job.catch_up(streaming.arriving_files(spark, f"{folder}/f_sales.parquet"))
    assert to_multiset(status.select("customer_tk", "lapsed")) == Counter(
        [(0, True), (1, False)]
    )
    monkeypatch.setenv(AS_OF_ENV_VAR, str(days[2] + timedelta(days=40)))
    assert to_multiset(job.result().select("customer_tk", "lapsed")) == Counter(
        [(0, True), (1, True), (2, False)]
    )


def test_stream_compacts_folders_and_cleans_up_scratch_space(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("clinicmart.storage.tables.CROWDED_FOLDERS", 3)
    job = streaming.JournalBalancesStream(spark, tmp_path / "out")
    scratch = tmp_path / "scratch"
    schema = "ledger string, journal_line_id bigint, account_code string, amount decimal(12,2), synced_at timestamp_ntz"
    monkeypatch.setattr(
        "clinicmart.storage.scratch.shared_folder", lambda spark: str(scratch)
    )
    for day in range(1, 8):
        job.apply(
            make_dataframe(
                spark, schema, [("a", 10**12 + day % 3, "100", day, f"2024-01-0{day}")]
            ),
            day,
        )
    assert list(scratch.iterdir()) == []
    assert len({Path(file).parent for file in job.table.read().inputFiles()}) <= 3
    assert to_multiset(job.result()) == Counter([("a", "100", 3, 5 + 6 + 7)])


def test_batch_replay_is_idempotent(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, awkward)
    for _ in range(2):
        job = streaming.FollowUpStream(warehouse, tmp_path)
        job.apply(warehouse.sales, batch_id=0)
    assert to_multiset(job.result()) == to_multiset(follow_up_days(spark, awkward))
    with pytest.raises(ValueError, match="use a new folder"):
        streaming.FollowUpStream(warehouse, tmp_path, days=7)


def test_balances_use_latest_version_of_resynced_lines(spark, awkward, tmp_path):
    for ledger in LEDGERS:
        for batch in split_into_random_thirds(f"{awkward}/{ledger}.parquet"):
            write_input_batch(batch, tmp_path / ledger)

    def run_stream():
        streams = {
            name: streaming.arriving_files(
                spark, tmp_path / name, df.schema, files_per_batch=1
            )
            for name, df in read_ledgers(spark, awkward, LEDGERS).items()
        }
        return streaming.JournalBalancesStream(spark, tmp_path / "out").catch_up(
            union_ledgers(streams)
        )

    with pytest.raises(StreamingQueryException), stopping_before_commit(4):
        run_stream()
    accounts = read_current_journal_lines(spark, awkward, LEDGERS).groupBy(
        "ledger", "account_code"
    )
    assert to_multiset(run_stream()) == to_multiset(
        accounts.agg(F.count("*"), total("amount"))
    )
