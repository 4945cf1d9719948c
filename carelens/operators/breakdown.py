"""Counts or sums per named class of a status column, with the total, in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_aggregates(status: str | Column, classes: Mapping[str, Sequence[str]],
                     value: str | Column | None = None, total: str | None = "total",
                     empty: object = None) -> list[Column]:
    """Aggregate expressions: a row count named ``total`` and one count per class.

    With ``value``, each class sums that column instead of counting rows; ``empty``
    (for example 0) replaces the NULL sum of a class with no non-NULL value.
    Rows whose status belongs to no class count only in the total.
    """
    s = F.col(status) if isinstance(status, str) else status
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    for name, statuses in classes.items():
        cond = s.isin(list(statuses))
        if value is None:
            agg = F.count_if(cond)
        else:
            v = F.col(value) if isinstance(value, str) else value
            agg = F.sum(F.when(cond, v))
            if empty is not None:
                agg = F.coalesce(agg, F.lit(empty))
        aggs.append(agg.alias(name))
    return aggs


def status_breakdown(df: DataFrame, by: Sequence[str | Column], status: str | Column,
                     classes: Mapping[str, Sequence[str]], value: str | Column | None = None,
                     total: str | None = "total", empty: object = None,
                     extra: Sequence[Column] = ()) -> DataFrame:
    """Group by ``by`` and compute ``class_aggregates`` plus any ``extra`` aggregates."""
    return df.groupBy(*by).agg(*class_aggregates(status, classes, value, total, empty), *extra)
