"""Scratch space in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from clinicmart.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Location = str | os.PathLike

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinicmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the active ``scratch_scope`` or, if none, the application exits."""
    folder = TemporaryFolder(spark, shared_folder(spark), f"clinicmart-{purpose}")
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Track the scratch folders that this thread creates inside the block, and delete them on exit.

    Yields a ``materialize`` function bound to the enclosing scope, for results that must outlive the block.
    """
    outer_context, scope_folders = copy_context(), []
    token = _scope.set(scope_folders)
    try:
        yield lambda rows, purpose: outer_context.run(materialize, rows, purpose)
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def resolve_output_folder(
    spark: SparkSession, output: Location | None, purpose: str
) -> str:
    """Return the folder for a job's tables: ``output``, or a new scratch folder for a trial run without one."""
    return (
        create_scratch_folder(spark, purpose)
        if output is None
        else os.fspath(output).rstrip("/")
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch space as Parquet and read the result back.

    This truncates the lineage, avoids recomputation downstream, and gives Spark accurate size statistics.
    """
    spark, columns = rows.sparkSession, rows.columns
    if len({name.lower() for name in columns}) < len(columns):
        # DataFrames allow duplicate column names, but Parquet files do not.
        return materialize(
            rows.toDF(*(f"column{i}" for i in range(len(columns)))), purpose
        ).toDF(*columns)
    folder = create_scratch_folder(spark, purpose)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
