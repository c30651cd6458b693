"""Helpers for running NumPy code over text columns on the executors, in size-bounded slices."""

import functools
import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clinicmart.storage.files import create_file
from clinicmart.storage.scratch import create_scratch_folder

# Sized so that the arrays built from one slice fit in the CPU cache.
_SLICE_BYTES = 1024 * 1024
# Buffers for one Arrow batch stay allocated in the JVM and in every worker, and larger batches bring no benefit.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _SLICE_BYTES
_PACKAGE = Path(__file__).resolve().parents[1]


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they can import it without installing it.

    Also limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    # Replacement executors fetch the archive again, so it must be created outside any scratch scope.
    Context().run(_add_package_archive, spark.sparkContext.applicationId, spark)


@functools.cache
def _add_package_archive(application: str, spark: SparkSession) -> None:
    if not _PACKAGE.is_dir():
        # The library was loaded from an archive (e.g. via --py-files), which the executors already have.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    folder = create_scratch_folder(spark, "code")
    path = f"{folder}/{os.path.basename(folder)}.zip"
    create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def release_memory() -> None:
    """Release unused memory to the OS. The Arrow and NumPy allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def encode_utf8(text_col: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def iter_text_slices(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield consecutive slices of about 1 MB. Texts are never split, so a long text can make a slice larger."""
    text_slice, size_bytes = [], 0
    for text in texts:
        text_slice.append(text)
        size_bytes += len(text) + 1
        if size_bytes >= _SLICE_BYTES:
            yield text_slice
            text_slice, size_bytes = [], 0
    if text_slice:
        yield text_slice


def apply_text_udf(
    text_col: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It receives slices of UTF-8 texts, with null as empty."""
    distribute_library(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts.to_pylist())]
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from inlining it into every filter on it.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        encode_utf8(text_col)
    )


def record(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
