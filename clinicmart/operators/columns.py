"""Operations on DataFrames whose schema is not known in advance."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from clinicmart.functions.text import quoted

_PROBE_ROWS = 200


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def has_value(field: StructField) -> Column:
    """Return a predicate that is true where the column is neither null nor NaN. 0 and empty strings count as values."""
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, FloatType | DoubleType):
        return column.isNotNull() & ~F.isnan(column)
    return column.isNotNull()


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null or NaN in every row. An empty DataFrame keeps all its columns.

    A small sample shows that most columns are populated. Only the remaining columns need a full scan, which reads very
    little data from columnar files.
    """
    # Use positional aliases, because a query result may have duplicate column names.
    original_names = {f"column{i}": name for i, name in enumerate(df.columns)}
    aliased_df = df.toDF(*original_names)
    flags_df = aliased_df.select(
        *(has_value(field).alias(field.name) for field in aliased_df.schema)
    )
    sample_rows = flags_df.take(_PROBE_ROWS)
    cols_to_scan = [
        column
        for column in original_names
        if not any(row[column] for row in sample_rows)
    ]
    if not sample_rows or not cols_to_scan:
        return df
    is_populated = dict(
        zip(cols_to_scan, flags_df.agg(*map(F.bool_or, cols_to_scan)).first())
    )
    populated_cols = [
        column for column in original_names if is_populated.get(column, True)
    ]
    return aliased_df.select(*populated_cols).toDF(
        *map(original_names.get, populated_cols)
    )
