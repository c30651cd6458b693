"""Tests for reading tables and queries from files, DataFrames, the catalog, JDBC and CSV sources."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clinicmart import Catalog, Database, Folder, SourceError, Warehouse, plans
from clinicmart.plans.definitions import load_sql_definitions
from clinicmart.plans.ledgers.ingest import ingest_journal_files
from clinicmart.plans.refresh.incremental import append_new_sales, enriched_sales_table
from clinicmart.sources import jdbc
from clinicmart.sources.csv_files import read_csv, write_csv
from clinicmart.storage.releases import get_current_release
from clinicmart.storage.scratch import materialize
from clinicmart.storage.tables import StoredTable
from tests.builders import EDGE_CASE_TEXTS, SCHEMAS, make_dataframe, session_settings
from tests.compare import assert_same_result, to_multiset, run_sql, to_tuples


def test_query_supports_joins_ctes_and_literal_braces(spark, tiny):
    query = """
        WITH named AS (SELECT clinic_tk, '{name}' AS label, CAST(NULL AS INT) AS nothing FROM D_CLINIC)
        SELECT label, nothing, NULL AS untyped, count(*) FROM f_sales JOIN named USING (clinic_tk) GROUP BY ALL -- all
        ;
    """
    views = spark.catalog.listTables()
    expected = run_sql(
        tiny, "SELECT '{name}', count(*) FROM f_sales JOIN d_clinic USING (clinic_tk)"
    )
    assert to_tuples(
        plans.warehouse_query_extract(spark, tiny, query=query)
    ) == to_tuples(expected)
    assert spark.catalog.listTables() == views


@pytest.mark.parametrize("ending", ["", "; -- all", " ;; /* that's; it */\n"])
def test_query_supports_trailing_comments_and_any_result_type(spark, tiny, ending):
    query = f"SELECT count(*) AS n, '; -- kept' AS text, make_interval(1) AS span FROM d_practice{ending}"
    result = plans.warehouse_query_extract(spark, tiny, query=query)
    assert to_tuples(result.selectExpr("n", "text", "CAST(span AS STRING)")) == [
        (12, "; -- kept", "1 years")
    ]


def test_query_supports_duplicate_column_names(spark, tiny):
    query = (
        "SELECT * FROM d_clinic c JOIN d_practice p ON c.practice_tk = p.practice_tk"
    )
    result = plans.warehouse_query_extract(spark, tiny, query=query)
    assert result.columns == [
        "clinic_tk",
        "practice_tk",
        "clinic_name",
        "practice_tk",
        "practice_name",
    ]
    assert Counter(map(tuple, result.collect())) == to_multiset(run_sql(tiny, query))


def test_empty_result_preserves_columns(spark, tiny):
    assert plans.warehouse_query_extract(spark, tiny, limit=0).columns == list(
        SCHEMAS["f_sales"]
    )
    assert (
        plans.journals_union(spark, tiny, limit=0).columns
        == spark.read.parquet(f"{tiny}/journal_c.parquet").columns
    )
    assert "note" in plans.journals_union(spark, tiny, keep_empty_columns=True).columns


@pytest.mark.parametrize(
    "query",
    ["SELECT * FROM lost", "DROP TABLE f_sales", "SELECT raise_error('x') FROM d_user"],
)
def test_failed_query_raises_source_error(spark, tiny, query):
    with pytest.raises(SourceError, match="cannot read the query's result"):
        plans.warehouse_query_extract(spark, tiny, query=query)


def test_missing_tables_raise_descriptive_errors(spark, tiny):
    with pytest.raises(SourceError, match="journal_z"):
        plans.journals_union(spark, tiny, ledgers=["journal_a", "journal_z"])
    with pytest.raises(SourceError, match="f_sales"):
        plans.repeated_sale_ids(spark, {})
    with pytest.raises(ValueError, match="at least one table name"):
        plans.journals_union(spark, tiny, ledgers=[])


@pytest.mark.parametrize("limit", [0, 100, 400, None])
def test_preview_applies_limit_per_ledger(spark, tiny, limit):
    preview = plans.journals_limited(spark, tiny, limit=limit)
    preview_rows = to_multiset(preview)
    for ledger in ("journal_a", "journal_b", "journal_c"):
        source_rows = to_multiset(
            run_sql(
                tiny,
                f"SELECT '{ledger}', {', '.join(preview.columns[1:])} FROM {ledger}",
            )
        )
        limited_rows = Counter(
            {row: count for row, count in preview_rows.items() if row[0] == ledger}
        )
        assert limited_rows <= source_rows
        assert limited_rows.total() == (
            source_rows.total() if limit is None else min(limit, source_rows.total())
        )


def test_extracts_preserve_extra_columns(spark, tiny):
    tables = {
        name: spark.read.parquet(f"{tiny}/{name}.parquet")
        for name in SCHEMAS
        if not name.startswith("journal")
    }
    tables["f_sales"] = tables["f_sales"].withColumn("till.no", F.lit(4))
    tables["d_customer"] = tables["d_customer"].withColumn("postcode", F.lit("0800"))
    assert plans.sales_enriched(spark, tables).columns[13:16] == [
        "loaded_at",
        "till.no",
        "practice_name",
    ]
    assert plans.customer_roster(spark, tables).columns[7:10] == [
        "remarks",
        "postcode",
        "date_field",
    ]


def test_reads_orc_and_catalog_tables(spark, tmp_path):
    df = make_dataframe(spark, "id int, text string", [(1, "a"), (2, None)])
    df.write.orc(str(tmp_path / "things.orc"))
    spark.sql(f"CREATE DATABASE listed LOCATION '{tmp_path}/listed'")
    df.write.saveAsTable("listed.things")
    for source in (Folder(str(tmp_path), "orc"), Catalog("listed")):
        assert to_multiset(source.table(spark, "things")) == to_multiset(df)
        assert to_tuples(source.query(spark, "SELECT max(id) FROM things")) == [(2,)]


@pytest.fixture(scope="module")
def database(spark, tiny):
    """Load the tiny warehouse into embedded Derby, which ships with Spark and runs in-process without a port."""
    url = "jdbc:derby:memory:warehouse"
    for name in SCHEMAS:
        spark.read.parquet(f"{tiny}/{name}.parquet").write.jdbc(
            f"{url};create=true", name
        )
    return Database(url, fetch_size=50, connections=3)


@pytest.mark.parametrize(
    "name", ["journals_union", "follow_up_consults", "visit_lines"]
)
def test_jobs_match_reference_sql_over_jdbc(spark, database, tiny, name):
    assert_same_result(
        getattr(plans, name)(spark, database),
        run_sql(tiny, load_sql_definitions()[name]),
    )


def test_partitioned_jdbc_read_preserves_null_keys(spark, database, tiny):
    sales = database.table(spark, "f_sales")
    assert len(sales.inputFiles()) == 3
    assert to_multiset(sales) == to_multiset(run_sql(tiny, "SELECT * FROM f_sales"))


@pytest.mark.parametrize("split", [None, '"visit_id"'])
def test_query_is_pushed_down_to_database(spark, database, tiny, split):
    source = Database(
        database.url, fetch_size=7, connections=4, query_split_column=split
    )
    result = plans.warehouse_query_extract(
        spark, source, query='SELECT * FROM f_sales WHERE "patient_tk" IS NULL;'
    )
    assert_same_result(
        result, run_sql(tiny, load_sql_definitions()["warehouse_query_extract"])
    )


def test_incremental_run_pushes_down_loaded_at_filter(
    spark, database, tiny, tmp_path, monkeypatch
):
    table = enriched_sales_table(spark, tmp_path)
    fetched_dfs = []
    append_new_sales(Warehouse(spark, database), table, "2025-06-01")

    def spy_materialize(df, purpose):
        fetched_dfs.append(df)
        return materialize(df, purpose)

    monkeypatch.setattr(jdbc, "materialize", spy_materialize)
    append_new_sales(Warehouse(spark, database), table)
    (sales,) = (df for df in fetched_dfs if "sale_id" in df.columns)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert (
            "*GreaterThanOrEqual(loaded_at,2025-06-0"
            in sales._jdf.queryExecution().executedPlan().toString()
        )
    assert to_multiset(sales) == to_multiset(
        run_sql(tiny, "SELECT * FROM f_sales WHERE loaded_at >= '2025-06-01'")
    )
    assert_same_result(
        table.read().drop("run_no"),
        run_sql(tiny, load_sql_definitions()["sales_enriched"]),
    )


def test_limits_and_failures_over_jdbc(spark, database):
    assert database.table(spark, "journal_a", limit=5).count() == 5
    assert database.query(spark, "SELECT * FROM journal_a", limit=0).count() == 0
    with pytest.raises(SourceError, match="journal_z"):
        database.table(spark, "journal_z")
    with pytest.raises(ValueError, match="not a table or column name"):
        database.table(spark, "journal_a; DROP TABLE journal_b")


def test_mysql_and_sql_server_settings():
    # The hosts and credentials are dummy test values.
    mysql = Database.mysql(
        "db.example", "sales", "reader", "made-up-secret", fetch_size=500
    )
    sql_server = Database.sql_server("db.example", "books", "reader", "made-up-secret")
    assert mysql.url == "jdbc:mysql://db.example:3306/sales"
    assert sql_server.url == "jdbc:sqlserver://db.example:1433;databaseName=books"
    assert (
        mysql.reader_options().items()
        >= {"fetchsize": "500", "useCursorFetch": "true", "user": "reader"}.items()
    )
    assert mysql.limited("journal", 9) == "SELECT * FROM journal LIMIT 9"
    assert sql_server.limited("journal", 9) == "SELECT TOP 9 * FROM journal"
    assert "made-up-secret" not in repr(mysql)
    with pytest.raises(ValueError, match="host, password"):
        Database.mysql(None, "sales", "reader", None)


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    df = make_dataframe(
        spark,
        "first string, number int, last string",
        [(text, None, text) for text in EDGE_CASE_TEXTS],
    )
    write_csv(df, str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(df)


def test_export_partitions_by_practice_and_replaces_previous_release(
    spark, tiny, awkward, tmp_path
):
    plans.roster_file_export(spark, tiny, output=tmp_path)
    roster = plans.roster_file_export(spark, awkward, output=tmp_path)
    assert_same_result(
        roster, run_sql(awkward, load_sql_definitions()["customer_roster"])
    )
    practices = {
        "none" if key is None else str(key)
        for (key,) in to_tuples(roster.select("practice_tk"))
    }
    files = list(Path(get_current_release(spark, tmp_path)).glob("*/*.csv"))
    assert {file.parent.name for file in files} == {
        f"practice={key}" for key in practices
    }
    assert {file.read_text().split("\n")[0] for file in files} == {
        ",".join(roster.columns)
    }


def test_ingest_matches_columns_by_name_and_quarantines_invalid_rows(spark, tmp_path):
    # The input is synthetic, with some deliberately malformed values.
    header = "amount,journal_date,account_code,invoice_no,description,journal_line_id,journal_id,"
    header += "source_type,account_name,account_type,synced_at,branch"
    lines = [
        '10.00,2024-01-05,0100,7,"two\r\nlines, ""quoted"""',
        "ten,2024-01-05,0100,7,",
        "1.00,soon,0100,7,",
        "2.00,2024-01-05,  ,7,",
        "3.00,2024-01-05,0100,seven,",
    ]
    (tmp_path / "in").mkdir()
    records = [
        header,
        *(
            f"{line},1,1,BILL,Bank,ASSET,2024-01-06 03:00:00.000120,east"
            for line in lines
        ),
    ]
    (tmp_path / "in" / "night.csv").write_bytes("\r\n".join(records).encode())

    report = ingest_journal_files(
        spark, {"east": tmp_path / "in"}, output=tmp_path / "out"
    )
    totals = {
        "accepted": (2, 13),
        "no_amount": (1, 0),
        "no_date": (1, 1),
        "no_account": (1, 2),
    }
    assert to_multiset(report) == Counter(
        ("east", outcome, *metrics) for outcome, metrics in totals.items()
    )
    malformed, valid = (
        StoredTable(spark, tmp_path / "out" / "journal")
        .read()
        .orderBy("amount")
        .collect()
    )
    assert (malformed.invoice_no, valid.unparsed_record) == (
        None,
        None,
    ) and "seven" in malformed.unparsed_record
    assert (valid.account_code, valid.branch, valid.synced_at.microsecond) == (
        "0100",
        "east",
        120,
    )
    assert valid.description.splitlines() == ["two", 'lines, "quoted"']
    rejected = StoredTable(spark, tmp_path / "out" / "quarantine").read()
    assert rejected.filter(F.col("unparsed_record").startswith("ten,")).count() == 1


def test_ingest_round_trips_ledger_with_mixed_column_orders(spark, awkward, tmp_path):
    ledger = spark.read.parquet(f"{awkward}/journal_c.parquet")
    write_csv(ledger.filter("journal_id % 2 = 0"), str(tmp_path / "in" / "monday"))
    write_csv(
        ledger.filter("journal_id % 2 != 0").select(sorted(ledger.columns)),
        str(tmp_path / "in" / "late [2]"),
    )
    ingest_journal_files(spark, {"c": tmp_path / "in"}, output=tmp_path)
    accepted, rejected = (
        StoredTable(spark, tmp_path / name).read() for name in ("journal", "quarantine")
    )
    assert to_multiset(accepted.select(ledger.columns)) + to_multiset(
        rejected.select(ledger.columns)
    ) == to_multiset(ledger)


def test_ingest_rejects_files_missing_required_columns(spark, tmp_path):
    (tmp_path / "night.csv").write_text("journal_line_id,journal_id\n1,1\n")
    with pytest.raises(ValueError, match="lack the columns journal_date"):
        ingest_journal_files(spark, {"east": tmp_path})
