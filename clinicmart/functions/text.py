"""String expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_keyword(name: Column | str, keyword: str) -> Column:
    """Return whether ``name`` contains ``keyword`` as a case-insensitive literal substring, or null for null input."""
    return F.lower(name).contains(F.lower(F.lit(keyword)))


def quoted(name: str) -> str:
    """Quote a column name so that any dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"
