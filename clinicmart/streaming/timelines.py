"""Incremental line counts per customer and day or month, for metrics that depend on the customer's other periods.

A late-arriving line can change results far in the past. Rewriting every affected quarter partition would cause write
amplification, so each batch appends only its count deltas.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.functions.dates import month_start_date, date_to_month_index
from clinicmart.operators.retention import get_distinct_customers
from clinicmart.storage.tables import StoredTable


def get_nearby_quarter_partitions(
    partitions: Iterable[str], before: int, after: int
) -> list[str]:
    """Return the partitions from ``before`` quarters before to ``after`` quarters after each given partition."""
    month_indices = [
        date_to_month_index(date.fromisoformat(partition)) for partition in partitions
    ]
    return sorted(
        {
            str(month_start_date(month + 3 * offset))
            for month in month_indices
            for offset in range(-before, after + 1)
        }
    )


def append_line_counts(
    table: StoredTable,
    counts_df: DataFrame,
    lookback_quarters: int,
    qualifying_count: Column,
    progress: dict,
) -> None:
    """Append a batch's ``line_count`` and ``qualifying_lines`` deltas per key to a quarter-partitioned table.

    Args:
        qualifying_count: number of a key's ``line_count`` lines that qualify, as a window expression over the
            customer's keys.
        lookback_quarters: number of quarters the window looks back. New lines can affect this many subsequent
            quarters, and recomputing the counts also requires this many preceding quarters.
    """
    key_cols = counts_df.drop("line_count").columns
    batch_partitions = table.parts_of(counts_df)
    combined_df = counts_df.withColumns(
        {"new_lines": F.col("line_count"), "qualifying_lines": F.lit(0)}
    )
    if table.exists:
        existing_df = table.read(
            get_nearby_quarter_partitions(
                batch_partitions, lookback_quarters, lookback_quarters
            )
        ).join(get_distinct_customers(counts_df), "customer_tk")
        combined_df = combined_df.unionByName(
            existing_df.withColumn("new_lines", F.lit(0))
        )
    deltas_df = (
        combined_df.groupBy(*key_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "new_lines", "qualifying_lines")
            )
        )
        .select(
            *key_cols,
            "new_lines",
            (qualifying_count - F.col("qualifying_lines")).alias("change")
        )
        .filter(
            table.part.isin(
                get_nearby_quarter_partitions(batch_partitions, 0, lookback_quarters)
            )
        )
        .filter((F.col("new_lines") > 0) | (F.col("change") != 0))
    )
    table.append(
        deltas_df.toDF(*key_cols, "line_count", "qualifying_lines"), **progress
    )


def read_qualifying_line_counts(table: StoredTable, output_col: str) -> DataFrame:
    """Return the keys that have qualifying lines, with the count in ``output_col``."""
    deltas_df = table.read().filter(F.col("qualifying_lines") != 0)
    key_cols = deltas_df.drop("line_count", "qualifying_lines").columns
    return (
        deltas_df.groupBy(*key_cols)
        .agg(F.sum("qualifying_lines").alias(output_col))
        .filter(F.col(output_col) > 0)
    )
