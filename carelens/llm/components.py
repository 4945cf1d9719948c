"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as ``id`` and ``component``.

    ``links`` has ``a`` and ``b``. In each round every id takes the smallest label among its neighbours and itself and
    then the label of that label, so chains shorten by more than half. Rounds go on until no label changes; each one is written
    to the shared folder, so lost executors cost no more than the round.
    """
    both = links.select("a", "b").where("a <> b")
    edges = stored(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = edges.join(labels.select(F.col("id").alias("b"), F.col("component").alias("near")), "b").groupBy(
            F.col("a").alias("id")).agg(F.min("near").alias("near"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        heads = labels.select(F.col("id").alias("lower"), F.col("component").alias("head"))
        moved = stored(lower.join(heads, "lower").select("id", "component", F.least("lower", "head").alias("next")), "labels")
        labels = moved.select("id", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return labels
