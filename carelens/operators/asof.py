"""As-of joins: the row of a history that was in force at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_force(history: DataFrame, key: str, valid_from: str, until: str = "valid_until") -> DataFrame:
    """Give each row of a history the start of the next one as its end, NULL for the latest.

    Rows that share key and start are copies; one of them stays.
    """
    order = Window.partitionBy(key).orderBy(valid_from)
    return history.dropDuplicates([key, valid_from]).withColumn(until, F.lead(valid_from).over(order))


def join_as_of(events: DataFrame, history: DataFrame, key: str, at: Column, valid_from: str, columns: Sequence[str]) -> DataFrame:
    """Keep events that have a row in force and add its ``columns``.

    ``at`` is the time of an event. The validity intervals of a key don't overlap, so no event is repeated, and
    the interval is part of the join condition, so rows not in force never leave the join.
    """
    steps = in_force(history, key, valid_from).select(F.col(key).alias("_key"), F.col(valid_from).alias("_from"), F.col("valid_until").alias("_until"),
                                                     *[F.col(c).alias(f"_{c}") for c in columns])
    joined = events.join(steps, (events[key] == F.col("_key")) & (at >= F.col("_from")) & (F.col("_until").isNull() | (at < F.col("_until"))))
    return joined.select(*[events[c] for c in events.columns], *[F.col(f"_{c}").alias(c) for c in columns])
