"""Small-file and folder operations that the DataFrame API lacks. Paths may be on any Hadoop file system."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an optionally compressed UTF-8 file, or ``None`` if the file is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    jvm, stream = spark._jvm, fs.open(hadoop_path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            fs.getConf()
        ).getCodec(hadoop_path)
        decompressed = stream if codec is None else codec.createInputStream(stream)
        return jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(decompressed, "UTF-8")
        ).readLine()
    finally:
        stream.close()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


class RunOwnedFolder:
    """A uniquely named folder under ``parent``, created on first write. A run only ever deletes folders it owns."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, random_digits: int = 32
    ):
        self.name = f"{prefix}-{uuid.uuid4().hex[:random_digits]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{self.path} was made by another run")

    def remove(self) -> None:
        self._system.delete(self._location, True)


class TemporaryFolder(RunOwnedFolder):
    """A folder that is deleted on application exit, unless it has already been removed."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._location)
