"""Aggregates per inclusive numeric band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_label(column: str | Column, bands: Sequence[tuple[int, int, str]], default: str) -> Column:
    """Label of the first (low, high, label) band holding the value (both ends inclusive).

    Values in no band, and NULL, get ``default``.
    """
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for low, high, label in bands:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def band_summary(df: DataFrame, column: str, bands: Sequence[tuple[int, int, str]], default: str,
                 by: Sequence[str], aggs: Sequence[Column], band: str = "band") -> DataFrame:
    """Group by the band of ``column`` and ``by``, then apply ``aggs``."""
    return df.withColumn(band, band_label(column, bands, default)).groupBy(band, *by).agg(*aggs)
