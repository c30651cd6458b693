"""Shared streaming infrastructure: a file source and exactly-once micro-batch processing."""

import os
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clinicmart.sources.warehouse import SALES_SCHEMA
from clinicmart.storage.scratch import Location, scratch_scope
from clinicmart.storage.tables import StoredTable


def arriving_files(
    spark: SparkSession,
    source_dir: Location,
    schema: StructType | str = SALES_SCHEMA,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream, using the sales schema by default."""
    # With the default maxFileAge, Spark skips files whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(os.fspath(source_dir))


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch has yet to be applied to a table. Spark may replay the last batch after a restart."""
    return "batch_id" not in table.progress or table.progress["batch_id"] < batch_id


class StreamingJob(ABC):
    """Base class for streaming jobs that maintain the stored table ``table``.

    The tables and the Spark checkpoint share a directory, so they are retained or deleted together. Each batch ID is
    committed with its rows, and ``table`` is committed last, so a job can be stopped at any point and resumed.
    """

    output_mode = "append"

    def __init__(self, base_dir: Location, table: StoredTable, **settings):
        """``settings`` are the parameters that the stored rows depend on. They cannot change once rows are stored."""
        self.folder = os.fspath(base_dir)
        self.table = table
        self.settings = settings
        stored_settings = table.progress.get("settings", settings)
        if stored_settings != settings:
            raise ValueError(
                f"{self.folder} was built with {stored_settings}; use a new folder for {settings}"
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, progress: dict) -> None:
        """Apply a batch to the stored tables, committing ``progress`` with each."""

    def result(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently and release its scratch space immediately afterwards."""
        if is_batch_pending(self.table, batch_id):
            with scratch_scope():
                self.update(batch_df, {"batch_id": batch_id, "settings": self.settings})
        else:
            # Spark commits a batch's state store updates only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If omitted, process available input and stop."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.apply)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        if not self.table.exists:
            empty_df = self.prepare(
                stream_df.sparkSession.createDataFrame([], stream_df.schema)
            )
            self.update(empty_df, {"batch_id": -1, "settings": self.settings})
        return self.result()
