"""Tests for erasing PII from published datasets. All customer data is synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinicmart import published_dataset
from clinicmart.cli import main
from clinicmart.plans.refresh.erasure import (
    IncompleteErasureError,
    erase_customers,
    summarize_stored_pii,
    redact_pii,
)
from clinicmart.plans.refresh.full import DATASETS
from clinicmart.storage import releases
from clinicmart.storage.releases import get_current_release, new_release
from tests.builders import SimulatedCrash, make_dataframe, stopping_before_commit
from tests.compare import to_multiset
from tests.shuffles import count_shuffled_rows

SCHEMA = (
    "customer_tk BIGINT, customer_id STRING, name STRING, patient_id STRING, total INT"
)
NAMESAKE = (2, "C1", "Ada", "P2", 7)
STRAY = (None, "C9", "Walk-in", None, 9)
PUBLISHED_ROWS = [(1, "C1", "Ada", "P1", 5), (1, "C1", "Ada", "P1", 5), NAMESAKE, STRAY]
ERASED_ROWS = [(1, None, None, None, 5), (1, None, None, None, 5), NAMESAKE, STRAY]


@pytest.fixture
def dashboard(spark, tmp_path) -> Path:
    lines_df = make_dataframe(spark, SCHEMA, PUBLISHED_ROWS).coalesce(1)
    overrides = {
        "sales_enriched": lines_df,
        "active_customers": lines_df.drop("name"),
        "journals_union": lines_df.select("name"),
    }
    with new_release(spark, tmp_path) as release:
        for name in DATASETS:
            overrides.get(name, lines_df.select("customer_tk")).write.parquet(
                f"{release}/{name}"
            )
    return tmp_path


@pytest.fixture
def leavers(spark):
    return make_dataframe(spark, "customer_tk BIGINT", [(1,), (1,), (None,), (404,)])


def read_all_patient_ids(folder: Path) -> set[str | None]:
    return {
        row.get("patient_id")
        for path in folder.rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    }


def test_erases_pii_from_all_files_for_requested_customers_only(
    spark, dashboard, leavers
):
    erase_customers(spark, dashboard, leavers)
    assert to_multiset(
        published_dataset(spark, dashboard, "sales_enriched")
    ) == Counter(ERASED_ROWS)
    assert to_multiset(published_dataset(spark, dashboard, "journals_union")) == {
        ("Ada",): 3,
        ("Walk-in",): 1,
    }
    assert read_all_patient_ids(dashboard) == {"P2", None}
    assert set(to_multiset(summarize_stored_pii(spark, dashboard))) == {
        ("sales_enriched", 1, None, None, 2, 0),
        ("sales_enriched", 2, "C1", "Ada", 1, 1),
        ("sales_enriched", None, "C9", "Walk-in", 1, 0),
        ("active_customers", 1, None, None, 2, 0),
        ("active_customers", 2, "C1", None, 1, 1),
        ("active_customers", None, "C9", None, 1, 0),
    }

    files_before_rerun = set(dashboard.rglob("*.parquet"))
    erase_customers(spark, f"{dashboard}/", leavers)
    assert set(dashboard.rglob("*.parquet")) == files_before_rerun


@pytest.mark.parametrize(
    ("commit", "meanwhile"), [(1, PUBLISHED_ROWS), (2, ERASED_ROWS)]
)
def test_interrupted_erasure_completes_on_retry(
    spark, dashboard, leavers, commit, meanwhile
):
    with stopping_before_commit(commit), pytest.raises(SimulatedCrash):
        erase_customers(spark, dashboard, leavers)
    assert to_multiset(
        published_dataset(spark, dashboard, "sales_enriched")
    ) == Counter(meanwhile)

    erase_customers(spark, dashboard, leavers)
    assert to_multiset(
        published_dataset(spark, dashboard, "sales_enriched")
    ) == Counter(ERASED_ROWS)
    assert [str(path) for path in dashboard.glob("v*")] == [
        get_current_release(spark, dashboard)
    ]


def test_releases_from_another_run_are_reported_and_not_deleted(
    spark, dashboard, leavers, monkeypatch
):
    previous_release = get_current_release(spark, dashboard)
    monkeypatch.setattr(releases, "_own_releases", {})
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_customers(spark, dashboard, leavers)
    assert exc_info.value.folders == [
        previous_release
    ] and "P1" in read_all_patient_ids(Path(previous_release))
    assert to_multiset(
        published_dataset(spark, dashboard, "sales_enriched")
    ) == Counter(ERASED_ROWS)


def test_erases_pii_left_by_interrupted_refresh(spark, dashboard, leavers):
    erase_customers(spark, dashboard, leavers)
    with pytest.raises(SimulatedCrash), new_release(
        spark, dashboard
    ) as uncommitted_release:
        make_dataframe(spark, SCHEMA, PUBLISHED_ROWS).write.parquet(
            f"{uncommitted_release}/sales_enriched"
        )
        raise SimulatedCrash
    erase_customers(spark, dashboard, leavers)
    assert "P1" not in read_all_patient_ids(dashboard)


def test_rejects_release_based_on_stale_version(spark, tmp_path):
    with new_release(spark, tmp_path) as first_release:
        pass
    with new_release(spark, tmp_path, successor_of=first_release) as second_release:
        pass
    with pytest.raises(FileExistsError), new_release(
        spark, tmp_path, successor_of=first_release
    ):
        pass
    assert get_current_release(spark, tmp_path) == second_release


def test_redaction_handles_large_erasure_list_and_skewed_customer_key(
    spark, as_if_huge
):
    lines_df = make_dataframe(
        spark, SCHEMA, [(max(key, 0), "C", "N", "P", key) for key in range(-200, 100)]
    )
    keys_df = spark.range(0, 100, 2).toDF("customer_tk")
    pii_by_erasure_flag = {True: (None, None, None), False: ("C", "N", "P")}
    expected = [
        (max(key, 0), *pii_by_erasure_flag[max(key, 0) % 2 == 0], key)
        for key in range(-200, 100)
    ]
    assert to_multiset(redact_pii(lines_df, keys_df)) == Counter(expected)


def test_erasure_command_requires_published_datasets(spark, tiny, tmp_path, capsys):
    assert main(["customer_erasure", tiny, "--output", str(tmp_path)], spark) == 1
    assert "nothing has been stored" in capsys.readouterr().err


def test_large_erasure_list_avoids_shuffling_unaffected_rows(spark, as_if_huge):
    rows = [(key, f"C{key}", "Ada", "P1", 5) for key in range(2_000)]
    redacted_df = redact_pii(
        make_dataframe(spark, SCHEMA, [*rows, STRAY]),
        spark.range(50).toDF("customer_tk"),
    )
    assert count_shuffled_rows(redacted_df, "total") < 100
    assert to_multiset(redacted_df) == Counter(
        [*((key, None, None, None, 5) for key in range(50)), *rows[50:], STRAY]
    )
