"""Column helpers that control predicate pushdown."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, [F.col(name).isNotNull() for name in names])


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst pushes a filter through a projection by inlining the column's expression, so text
    would be reparsed for every condition. Wrapping the columns in a generator prevents this.
    Filters on the other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(values)))
