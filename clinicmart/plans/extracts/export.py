"""Extracts delivered as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.sources.base import SourceLike
from clinicmart.sources.csv_files import read_csv, write_csv
from clinicmart.sources.views import roster_view
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.releases import get_current_release, new_release
from clinicmart.storage.scratch import Location, resolve_output_folder


def roster_file_export(
    spark: SparkSession, source: SourceLike, *, output: Location | None = None
) -> DataFrame:
    """Export the customer roster as CSV files partitioned by practice, then read them back and return the result.

    Each file has all columns, so a partition can be delivered on its own. Customers without a practice are in
    ``practice=none``. The export replaces any earlier one as the current release of ``output``.
    """
    roster = roster_view(Warehouse(spark, source))
    folder = resolve_output_folder(spark, output, "roster")
    practice = F.coalesce(F.col("practice_tk").cast("string"), F.lit("none"))
    with new_release(spark, folder) as release:
        write_csv(
            roster.withColumn("practice", practice), release, partition_by="practice"
        )
    return read_csv(spark, get_current_release(spark, folder), roster.schema)
