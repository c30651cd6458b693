"""Parquet tables maintained by incremental and streaming jobs.

A table may be partitioned so that an update reads only the affected partitions. A job's progress is committed
atomically with its data, which lets it restart without losing or duplicating rows.
"""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicmart.storage.commits import CommitLog
from clinicmart.storage.files import get_folder_size, list_names
from clinicmart.storage.scratch import Location
from clinicmart.storage.sizes import estimate_source_bytes

# Partition value for rows with a null date.
NULL_PARTITION = "none"

_SMALL_WRITE_BYTES = 16 * 1024 * 1024

# Partitions with at least this many folders are compacted before an append.
CROWDED_FOLDERS = 16


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning scheme: rows are split by the SQL expression ``label`` into folders named ``<name>=<value>``."""

    name: str
    label: str


UNPARTITIONED = PartitionSpec("part", "'all'")


def partition_by_period(period: str, date_column: str, name: str) -> PartitionSpec:
    """Return a spec that partitions by ``date_column`` truncated to the ``month``, ``quarter`` or ``year``."""
    return PartitionSpec(name, f"trunc(CAST({date_column} AS DATE), '{period}')")


class StoredTable:
    """A table in ``folder``, as of its latest commit. Supports a single writer and any number of readers.

    ``layout`` applies only to a new table. An existing table keeps the partitioning it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        layout: PartitionSpec = UNPARTITIONED,
    ):
        self.spark = spark
        self._log = CommitLog(spark, folder)
        self.layout = (
            PartitionSpec(**self._log.record["layout"]) if self.exists else layout
        )

    @property
    def exists(self) -> bool:
        return bool(self._log.record)

    @property
    def progress(self) -> dict:
        """Progress metadata committed by the writer, such as the last batch it applied."""
        return self._log.record.get("progress", {})

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self._log.record.get("parts", {})

    @property
    def part(self) -> Column:
        """Column expression for a row's partition value."""
        return F.coalesce(
            F.expr(self.layout.label).cast("string"), F.lit(NULL_PARTITION)
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the sorted, distinct partition values of ``df``. Every layout has a bounded number of them."""
        return sorted(
            partition for (partition,) in df.select(self.part).distinct().collect()
        )

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``parts``."""
        return self._open(self._folders_of(self._folders if parts is None else parts))

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added by the latest commit."""
        record = self._log.current()
        return self._open(record["removed"]), self._open(record["added"])

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by partition value ahead of a write, so wide columns can be added after the shuffle."""
        if self.layout == UNPARTITIONED:
            return df
        return _repartition_for_write(df.withColumn("_part", self.part), "_part").drop(
            "_part"
        )

    def append(self, df: DataFrame, *, gathered: bool = False, **progress) -> None:
        """Append ``df``, first compacting the small folders from earlier appends if enough have accumulated.

        Args:
            gathered: whether ``df`` was already repartitioned by ``gather`` and needs no further shuffle.
        """
        self.compact(CROWDED_FOLDERS)
        self.replace(df, parts=(), gathered=gathered, **progress)

    def merge(
        self, df: DataFrame, resolve: Callable[[DataFrame], DataFrame], **progress
    ) -> None:
        """Overwrite the affected partitions with ``resolve`` applied to the union of their stored rows and ``df``."""
        if not self.exists:
            self.replace(resolve(df), **progress)
            return
        parts = self.parts_of(df)
        self.replace(
            resolve(self.read(parts).unionByName(df, allowMissingColumns=True)),
            parts,
            **progress,
        )

    def replace(
        self,
        df: DataFrame,
        parts: Iterable[str] | None = None,
        *,
        gathered: bool = False,
        **progress,
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``parts``, with ``df``."""
        self._log.commit(
            {
                **self._stage(df, parts, gathered),
                "progress": {**self.progress, **progress},
            }
        )

    def compact(self, min_folders: int = 2) -> None:
        """Merge the recent folders of each partition that has at least ``min_folders``. ``last_change`` is unaffected.

        A folder larger than all later ones combined is not rewritten, so the folder count and write amplification
        grow only logarithmically with table size.
        """
        recent = {
            partition: self._recent(names)
            for partition, names in self._folders.items()
            if len(names) >= min_folders
        }
        if to_merge := sorted(name for names in recent.values() for name in names):
            folders = {
                partition: [name for name in names if name not in to_merge]
                for partition, names in self._folders.items()
            }
            for partition, name in self._write(
                self._condensed(self._open(to_merge))
            ).items():
                folders[partition].append(name)
            self._log.commit({**self._log.record, "parts": folders})

    def _recent(self, folders: list[str]) -> list[str]:
        sizes = [
            get_folder_size(self.spark, f"{self._log.folder}/{name}")
            for name in folders
        ]
        return next(
            (
                folders[i:]
                for i, size in enumerate(sizes)
                if size <= sum(sizes[i + 1 :])
            ),
            [],
        )

    def _condensed(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction. Keeps all rows by default."""
        return df

    def _stage(
        self, df: DataFrame, parts: Iterable[str] | None, gathered: bool = False
    ) -> dict:
        """Write ``df`` without committing, and return the commit record that would replace ``parts`` with it."""
        is_full_overwrite = parts is None or not self.exists
        schema = df.schema if is_full_overwrite else self._widened(df.schema)
        dropped = set(self._folders if is_full_overwrite else parts)
        added = self._write(df, gathered)

        folders = {
            partition: list(names)
            for partition, names in self._folders.items()
            if partition not in dropped
        }
        for partition, name in added.items():
            folders.setdefault(partition, []).append(name)
        return {
            "layout": asdict(self.layout),
            "schema": schema.jsonValue(),
            "parts": folders,
            "removed": self._folders_of(dropped),
            "added": list(added.values()),
        }

    def _folders_of(self, parts: Iterable[str]) -> list[str]:
        return [
            name
            for partition in sorted(set(parts))
            for name in self._folders.get(partition, ())
        ]

    def _open(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._log.current()["schema"])
        if not folders:
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self._log.folder}/{name}" for name in folders)
        )

    def _widened(self, incoming_schema: StructType) -> StructType:
        """Merge new columns into the stored schema, rejecting type changes. New columns read as null in older files."""
        fields = {
            field.name: field
            for field in StructType.fromJson(self._log.record["schema"])
        }
        for field in incoming_schema:
            stored_type = fields.setdefault(field.name, field).dataType.simpleString()
            if stored_type != field.dataType.simpleString():
                raise ValueError(
                    f"{field.name} is stored as {stored_type}, not {field.dataType.simpleString()}"
                )
        return StructType(list(fields.values()))

    def _write(self, df: DataFrame, gathered: bool = False) -> dict[str, str]:
        """Write ``df`` to a new folder and return a mapping from partition value to subfolder."""
        name = self._log.fresh_name()
        key = self.layout.name
        output_df = df.withColumn(key, self.part)
        if self.layout != UNPARTITIONED and not gathered:
            output_df = _repartition_for_write(output_df, key)
        output_df.write.partitionBy(key).parquet(f"{self._log.folder}/{name}")
        entries = list_names(self.spark, f"{self._log.folder}/{name}")
        return {
            entry.removeprefix(f"{key}="): f"{name}/{entry}"
            for entry in entries
            if entry.startswith(f"{key}=")
        }


def _repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition by ``partition_column`` to avoid every task writing a small file to every partition."""
    if estimate_source_bytes(df) <= _SMALL_WRITE_BYTES:
        # Opening files dominates the cost of a small write, so spread it across all cores.
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    # Rebalancing splits large partitions across tasks and coalesces small ones.
    return df.hint("rebalance", partition_column)
