"""Tests for appending enriched sales to the month-partitioned table."""

from pyspark.sql import DataFrameWriter

from clinicmart import Warehouse
from clinicmart.plans.definitions import load_sql_definitions
from clinicmart.streaming import EnrichedSalesStream
from tests.compare import assert_same_result, run_sql
from tests.shuffles import count_shuffled_rows


def test_batch_is_repartitioned_by_month_before_enrichment(
    spark, awkward, many_customers, tmp_path, monkeypatch
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    job = EnrichedSalesStream(Warehouse(spark, many_customers), tmp_path)
    job.apply(many_customers["f_sales"], 0)
    assert [count_shuffled_rows(df, "product_name") for df in written_dfs] == [0]
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.rglob("invoice_month=*")
    } == {1}
    assert_same_result(
        job.result(), run_sql(awkward, load_sql_definitions()["sales_enriched"])
    )
