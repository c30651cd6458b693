"""Tests for scratch space, releases and stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clinicmart.storage.commits import list_superseded_folders
from clinicmart.storage.releases import get_current_release, new_release
from clinicmart.storage.scratch import materialize, scratch_scope, shared_folder
from clinicmart.storage.tables import StoredTable, partition_by_period
from clinicmart.storage.versioned import VersionedTable
from tests.builders import SimulatedCrash, make_dataframe, stopping_before_commit
from tests.compare import to_tuples

ROW_SCHEMA = "day date, value int"


def values(df):
    return sorted(value for (value,) in to_tuples(df.select("value")))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(
        spark, tmp_path, partition_by_period("month", "day", "month")
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(3), "test")
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized.inputFiles()
    )
    assert materialized.count() == 3


def test_scratch_scope_cleans_up_intermediates_and_retains_result(spark):
    with scratch_scope() as retain:
        intermediate = materialize(spark.range(3), "test")
        result = retain(intermediate.filter("id > 0"), "test")
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate.inputFiles()
    )
    assert result.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_failed_release_leaves_previous_release_current(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_current_release(spark, tmp_path)
    with new_release(spark, tmp_path) as first:
        Path(first).mkdir()
    with pytest.raises(SimulatedCrash), new_release(spark, tmp_path) as second:
        Path(second).mkdir()
        raise SimulatedCrash
    assert get_current_release(spark, tmp_path) == first
    assert list_superseded_folders(spark, tmp_path) == []
    with new_release(spark, tmp_path) as third:
        Path(third).mkdir()
    assert list_superseded_folders(spark, tmp_path) == [first, second]


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, reopen):
    reopen().append(
        make_dataframe(
            spark, ROW_SCHEMA, [("2024-01-31", 1), ("2024-02-01", 2), (None, 3)]
        ),
        step=1,
        kept=True,
    )
    february_files = reopen().read(["2024-02-01"]).inputFiles()
    reopen().replace(
        make_dataframe(spark, ROW_SCHEMA, [("2024-01-05", 4)]),
        ["2024-01-01", "none"],
        step=2,
    )

    table = reopen()
    assert values(table.read()) == [2, 4]
    assert table.read(["2024-02-01"]).inputFiles() == february_files
    assert values(table.read(["1999-01-01"])) == []
    assert [values(df) for df in table.last_change()] == [[1, 3], [4]]
    assert table.progress == {"step": 2, "kept": True}


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, reopen, tmp_path
):
    reopen().append(
        make_dataframe(spark, ROW_SCHEMA, [("2024-01-01", 1), ("2024-02-01", 2)])
    )
    reopen().append(make_dataframe(spark, ROW_SCHEMA, [("2024-01-02", 3)]), step=2)
    StoredTable(spark, tmp_path).compact()
    assert (values(reopen().read()), reopen().progress) == ([1, 2, 3], {"step": 2})
    assert [values(df) for df in reopen().last_change()] == [[], [3]]
    assert len(reopen().read().inputFiles()) == 2
    reopen().append(make_dataframe(spark, ROW_SCHEMA, [("2024-03-01", 4)]))
    unused = list_superseded_folders(spark, tmp_path)
    assert len(unused) == 2 and not any(
        folder in file for folder in unused for file in reopen().read().inputFiles()
    )


def test_uncommitted_write_is_not_visible(spark, reopen):
    reopen().append(make_dataframe(spark, ROW_SCHEMA, [("2024-01-01", 1)]), step=1)
    with pytest.raises(SimulatedCrash), stopping_before_commit(1):
        reopen().append(make_dataframe(spark, ROW_SCHEMA, [("2024-01-01", 2)]), step=2)
    assert (values(reopen().read()), reopen().progress) == ([1], {"step": 1})


def test_concurrent_writer_cannot_overwrite_commit(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(make_dataframe(spark, ROW_SCHEMA, [("2024-01-01", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.append(make_dataframe(spark, ROW_SCHEMA, [("2024-01-01", 2)]))
    assert values(reopen().read()) == [1]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, reopen):
    reopen().append(make_dataframe(spark, ROW_SCHEMA, [("2024-01-01", 1)]))
    reopen().append(
        make_dataframe(
            spark, "note string, value int, day date", [("new", 2, "2024-03-01")]
        )
    )
    assert sorted(to_tuples(reopen().read().drop("day"))) == [(1, None), (2, "new")]
    with pytest.raises(ValueError, match="value is stored as int"):
        reopen().append(make_dataframe(spark, "day date, value string", []))


def test_reopened_table_preserves_partitioning(spark, reopen, tmp_path):
    reopen().append(make_dataframe(spark, ROW_SCHEMA, [("2024-01-01", 1)]))
    StoredTable(spark, tmp_path).append(
        make_dataframe(spark, ROW_SCHEMA, [("2024-01-31", 2), ("2024-02-01", 3)])
    )
    assert values(reopen().read(["2024-01-01"])) == [1, 2]


def test_compaction_skips_large_existing_folder(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ["id"], "version")
    table.append(spark.range(50_000).withColumn("version", F.lit(0)))
    base_files = set(table.read().inputFiles())
    for version in (2, 3, 1):
        table.append(make_dataframe(spark, "id bigint, version int", [(7, version)]))
    table.compact()
    (compacted_file,) = set(table.read().inputFiles()) - base_files
    assert to_tuples(spark.read.parquet(compacted_file)) == [(7, 3)]
    assert to_tuples(table.read().agg(F.count("*"), F.sum("version"))) == [(50_000, 3)]


def test_read_records_supports_full_bigint_id_range(spark, tmp_path):
    ids = [-(2**63), -1, 0, 5, 10**12, 2**63 - 1]
    table = VersionedTable(spark, tmp_path, ["id"], "version")
    table.append(
        make_dataframe(
            spark,
            "id bigint, version int",
            [(key, version) for key in ids for version in (1, 2)],
        )
    )
    for lookup_ids in ([], [5], [-(2**63), 0, 2**63 - 1]):
        batch = make_dataframe(spark, "id bigint", [(key,) for key in lookup_ids])
        assert sorted(to_tuples(table.read_records(batch, "id"))) == [
            (key, 2) for key in lookup_ids
        ]
