"""Running totals over groups too large for one task, used to compute exact ranks and positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.storage.scratch import materialize


def add_exclusive_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the column ``name``: the sum of ``weight`` over the preceding rows of the group, sorted by ``order_by``.

    A window over the group would put all its rows in one task. Instead, rows are range-partitioned into similar sizes,
    each range is summed independently, and only the per-range subtotals are accumulated across the group. ``order_by``
    must be unique within a group. Null keys form their own group.
    """
    # Range boundaries are sampled, so materialize the partition assignment before anything depends on it.
    ranged_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    range_key = F.struct(*group_by, "_range").alias("_piece")

    def sum_preceding(
        amount: Column, partition_by: Sequence[str], sort_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    offsets_df = (
        ranged_df.groupBy(*group_by, "_range")
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            range_key,
            sum_preceding(F.col("_subtotal"), group_by, ["_range"]).alias("_offset"),
        )
    )
    return (
        ranged_df.select("*", range_key)
        .join(offsets_df, "_piece")
        .withColumn(
            name, F.col("_offset") + sum_preceding(weight, ["_piece"], order_by)
        )
        .select(*df.columns, name)
    )
