"""Stored tables with upsert semantics: a newer version of a record supersedes its older rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.operators.joins import lookup_join
from clinicmart.operators.versions import get_latest_versions
from clinicmart.storage.scratch import Location, materialize
from clinicmart.storage.tables import StoredTable

_MAX_ID_RANGES = 64


class VersionedTable(StoredTable):
    """A merge-on-read table that returns the distinct rows with the highest ``version`` for each ``key``.

    Upserts are written as appends, so their cost is proportional to the batch size, and they are idempotent and may
    arrive out of order. Older versions are filtered out on read and dropped during compaction.
    """

    def __init__(
        self, spark: SparkSession, folder: Location, key: Sequence[str], version: str
    ):
        super().__init__(spark, folder)
        self.key, self.version = key, version

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version of each record."""
        return self._condensed(super().read(parts))

    def read_records(self, batch: DataFrame, id_column: str) -> DataFrame:
        """Read the latest stored version of each record whose key appears in ``batch``.

        ``id_column`` must be a non-null integer column of the key. IDs are sequential, so filtering on a few ranges
        that cover the batch's IDs lets the scan skip most files and row groups.
        """
        min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
        width = 1 if min_id is None else (max_id - min_id) // _MAX_ID_RANGES + 1
        ranges = (
            batch.groupBy(F.expr(f"{id_column} DIV {width}"))
            .agg(F.min(id_column), F.max(id_column))
            .collect()
        )
        id_filter = (
            " OR ".join(
                f"{id_column} >= {low} AND {id_column} <= {high}"
                for _, low, high in ranges
            )
            or "false"
        )
        record_key = F.struct(*self.key).alias("_record")
        candidates = super().read().filter(id_filter).select("*", record_key)
        matched = lookup_join(
            candidates, batch.select(record_key).distinct(), "_record", "inner"
        )
        return self._condensed(materialize(matched.drop("_record"), "records"))

    def _condensed(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, self.key, self.version)
