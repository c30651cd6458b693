"""Tests for the command-line interface."""

import pytest

from clinicmart import plans
from clinicmart.cli import build_parser, main, parse_options
from tests.compare import to_multiset


def test_passes_options_to_job_and_saves_result(spark, tiny, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["dental_after_consult", tiny, "--days", "3", "--save", output_path], spark
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        plans.dental_after_consult(spark, tiny, days=3)
    )


def test_streaming_job_processes_available_data_and_prints_result(
    spark, awkward, tmp_path, capsys
):
    arguments = [
        "stream_daily_clinic_revenue",
        awkward,
        f"{awkward}/f_sales.parquet",
        "--output",
        str(tmp_path),
    ]
    assert main(arguments, spark) == 0
    assert (
        "|clinic_tk|invoice_date|line_count|revenue|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_invalid_input_exits_with_error_message(spark, tiny, capsys):
    assert main(["visit_lines_in_date_range", tiny, "--end", "never"], spark) == 1
    assert "end is not a date" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["full_refresh", "tables", "--limit", "1.5"], "invalid int value"),
        (
            ["full_refresh", "tables", "--extracts", "missing.json"],
            "cannot read the extract definitions",
        ),
        (
            ["full_refresh", "jdbc:mysql://db.example/sales"],
            "CLINICMART_WAREHOUSE_USER, CLINICMART_WAREHOUSE_PASSWORD",
        ),
    ],
)
def test_invalid_config_exits_before_spark_starts(
    arguments, message, capsys, monkeypatch
):
    for env_var in ("CLINICMART_WAREHOUSE_USER", "CLINICMART_WAREHOUSE_PASSWORD"):
        monkeypatch.delenv(env_var, raising=False)
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err


def test_parses_lists_and_credentials_and_leaves_as_of_unset(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("CLINICMART_LEDGER_USER", "reader")
    monkeypatch.setenv("CLINICMART_LEDGER_PASSWORD", "made-up-secret")
    arguments = "full_refresh catalog:sales --ledgers a b --ledger-source jdbc:sqlserver://db.example"
    options = build_parser().parse_args(arguments.split())
    assert (options.source.database, options.as_of, options.ledgers) == (
        "sales",
        None,
        ["a", "b"],
    )
    assert options.ledger_source.user == "reader"
    assert "lapsed_clients" in build_parser().format_help()


def test_passes_jdbc_options_to_source(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("CLINICMART_WAREHOUSE_USER", "reader")
    monkeypatch.setenv("CLINICMART_WAREHOUSE_PASSWORD", "made-up-secret")
    arguments = "warehouse_query_extract jdbc:mysql://db.example --fetch-size 9 --connections 3 --query-split-column id"
    source = parse_options(arguments.split())["source"]
    assert (source.fetch_size, source.connections, source.query_split_column) == (
        9,
        3,
        "id",
    )
