"""CSV reading and writing with lossless round trips.

Files are UTF-8 with a header and RFC 4180 quoting. Null is an empty field and an empty string is ``""``.
"""

import csv
import re
import uuid
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from clinicmart.operators.columns import stack
from clinicmart.session import run_concurrently
from clinicmart.storage.files import read_first_line

# The corrupt record column, which holds the raw text of records that do not match the schema.
UNPARSED_COLUMN = "unparsed_record"

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}

# Multiline CSV files cannot be split across tasks, so cap their size.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as CSV to a new folder, optionally partitioned by the ``partition_by`` column."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )
    (writer if partition_by is None else writer.partitionBy(partition_by)).csv(folder)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read the given CSV files, or a folder recursively. Each file's header must match the schema.

    Malformed records raise an error unless the schema includes ``UNPARSED_COLUMN`` to capture them.

    Args:
        line_end: the line separator, or ``None`` to detect it per file.
    """
    return spark.read.csv(
        paths,
        schema=schema,
        **_CSV_OPTIONS,
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        recursiveFileLookup=True,
        # Spark replaces empty fields with the null marker, then converts any string equal to it to null. A random
        # marker that cannot appear in the data preserves every string, including the empty string.
        nullValue=uuid.uuid4().hex,
        mode="PERMISSIVE" if UNPARSED_COLUMN in schema.names else "FAILFAST",
        columnNameOfCorruptRecord=UNPARSED_COLUMN,
    )


def read_csv_by_name(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read incoming CSV files, matching columns by name so their order can differ between files.

    Columns in ``schema`` are required and use their declared types. Extra columns are read as strings. Values that
    fail to parse become null, and the raw record is kept in ``UNPARSED_COLUMN``.
    """
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    headers = run_concurrently(
        spark,
        lambda file: read_first_line(spark, file),
        map(unquote, listing.inputFiles()),
    )
    files_by_header = defaultdict(list)
    for file, line in headers.items():
        if line is not None:
            # Escape glob characters so Spark treats the file path literally.
            files_by_header[line].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
    if not files_by_header:
        raise ValueError(f"{folder} holds no file with a header")
    return stack(
        _read_files_with_same_header(spark, files, line, schema)
        for line, files in sorted(files_by_header.items())
    )


def _read_files_with_same_header(
    spark: SparkSession, files: list[str], header_line: str, schema: StructType
) -> DataFrame:
    header = next(csv.reader([header_line.removeprefix("\ufeff")]))
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(
            f"files such as {files[0]} lack the columns {', '.join(missing_columns)}"
        )
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    return read_csv(
        spark,
        files,
        StructType([*fields, StructField(UNPARSED_COLUMN, StringType())]),
        line_end=None,
    )
