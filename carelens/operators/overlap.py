"""Pairs of intervals that overlap within one group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(df: DataFrame, group: str, item: str, start: str, end: str, slot: int) -> DataFrame:
    """Every pair of a group's intervals that share some time, once: ``first``, ``second`` and the length ``shared``.

    ``start`` and ``end`` are numbers on one scale, and an interval ends before its end. Time is cut into slots
    of `slot` units. An interval waits in all slots that it touches and is met by the ones that begin there, so a busy group is spread over
    its slots and only neighbours are compared. ``first`` begins earlier or, at equal starts, has the lower ``item``.
    """
    some = df.where(F.col(end) > F.col(start))
    begins = F.floor(F.col(start) / slot)
    waiting = some.select(group, F.explode(F.sequence(begins, F.floor((F.col(end) - 1) / slot))).alias("slot"),
                          F.col(item).alias("first"), F.col(start).alias("first_start"), F.col(end).alias("first_end"))
    arriving = some.select(group, begins.alias("slot"), F.col(item).alias("second"), F.col(start).alias("second_start"), F.col(end).alias("second_end"))
    earlier = (F.col("first_start") < F.col("second_start")) | ((F.col("first_start") == F.col("second_start")) & (F.col("first") < F.col("second")))
    met = waiting.alias("w").join(arriving.alias("a"), (F.col(f"w.{group}") == F.col(f"a.{group}")) & (F.col("w.slot") == F.col("a.slot"))
                                  & earlier & (F.col("second_start") < F.col("first_end")))
    return met.select(F.col(f"w.{group}").alias(group), "first", "second", "first_start", "second_start",
                      (F.least("first_end", "second_end") - F.col("second_start")).alias("shared"))
