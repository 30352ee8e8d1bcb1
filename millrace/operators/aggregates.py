"""Running aggregates over a stream or a table.

In complete mode a streaming aggregate re-emits its whole result after each micro-batch, so
its final output equals the same aggregate over all rows seen; these operators are written
once and run either way. Spark splits each of them into a partial aggregate before the
shuffle and a final one after it, so a key that holds a large share of the rows is reduced
on the map side first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def running(df: DataFrame, aggs: dict[str, Column], by: Sequence[str | Column] = ()) -> DataFrame:
    """Aggregate all rows so far, per ``by`` keys when given (NULL keys form a group)."""
    named = [c.alias(name) for name, c in aggs.items()]
    return df.groupBy(*by).agg(*named) if by else df.agg(*named)


def running_with(df: DataFrame, column: str, fn: Callable[[Column], Column], name: str = "agg_so_far") -> DataFrame:
    """A caller-chosen aggregate of one column (``F.sum``, ``F.avg``, ``F.min`` ...)."""
    return df.agg(fn(F.col(column)).alias(name))


def value_counts(df: DataFrame, column: str, name: str = "name") -> DataFrame:
    """How often each distinct value occurs, compared exactly."""
    return df.groupBy(F.col(column).alias(name)).count()


def storage_ratio(storage: Column, count: Column) -> Column:
    """Total storage over total count as a double; NULL when the count total is 0."""
    return F.try_divide(storage.cast("bigint"), count.cast("bigint")).cast("double")


def ratio_of_sums(df: DataFrame, key: str, numerator: str, denominator: str, name: str,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Per key, ``sum(numerator) / sum(denominator)`` with 64-bit sums (not a mean of rows)."""
    aggs = [F.sum(F.col(numerator).cast("bigint")).alias("_num"), F.sum(F.col(denominator).cast("bigint")).alias("_den")]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(key).agg(*aggs).select(
        key, *(extra or {}).keys(), storage_ratio(F.col("_num"), F.col("_den")).alias(name)
    )
