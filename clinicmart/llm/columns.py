"""Helpers for adding operator results to DataFrames with arbitrary column names."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.operators.joins import lookup_join


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def text_key() -> Column:
    """Return a 128-bit hash of the text, for use as a shuffle and join key independent of the document id."""
    return F.unhex(F.md5(text_or_empty()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def attach(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, matching the ``key`` expression to the lookup's unique ``key`` column.

    The other columns of ``lookup_df`` replace those with the same name. See ``lookup_join`` for the values of ``how``.
    """
    added_cols = (
        [name for name in lookup_df.columns if name != "key"]
        if how in ("left", "inner")
        else []
    )
    aliases = {f"_column{index}": name for index, name in enumerate(df.columns)}
    joined = lookup_join(
        df.select("*", key).toDF(*aliases, "key"), lookup_df, "key", how
    )
    original_cols = (
        F.col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in added_cols
    )
    return joined.select(*original_cols, *added_cols)
