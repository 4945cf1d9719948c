"""Exact quantiles from counts per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts_quantiles(counts: DataFrame, by: Sequence[str], value: str, count: str) -> DataFrame:
    """``total``, ``missing`` (NULL values), ``sum``, ``median`` and ``p90`` of each group.

    ``counts`` has one row per group and value, so a group's size is its number of different values, however many rows they stand for. The median is the
    mean of the middle two for an even number; ``p90`` is the smallest value that at least 90 % of the others don't exceed.
    """
    group = Window.partitionBy(*by)
    known = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(0)
    # NULL sorts first and counts nothing, so running counts cover known values only
    rows = counts.withColumn("_n", F.sum(known).over(group)).withColumn(
        "_upto", F.sum(known).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    there = F.col(value).isNotNull()
    reached = lambda place: F.min(F.when(there & (F.col("_upto") >= place), F.col(value)))
    return rows.groupBy(*by).agg(
        F.sum(count).alias("total"), F.coalesce(F.sum(F.when(~there, F.col(count))), F.lit(0)).alias("missing"),
        F.sum(F.col(value).cast("long") * F.col(count)).alias("sum"),
        ((reached(F.expr("(_n + 1) div 2")) + reached(F.expr("_n div 2 + 1"))) / 2).alias("median"),
        reached(F.expr("(9 * _n + 9) div 10")).alias("p90"))
