"""Latest version per key, and version histories with validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_version(df: DataFrame, key: str | Sequence[str], version: str,
                   versions_col: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows that share key and version must be identical (exact re-deliveries), so the
    choice among them does not matter. The maximum is taken over a struct led by the
    version, which aggregates partially before the shuffle. With ``versions_col`` the
    number of distinct versions per key is added.
    """
    keys = _names(key)
    others = [c for c in df.columns if c not in keys and c != version]
    aggs = [F.max(F.struct(version, *others)).alias("_latest")]
    if versions_col:
        aggs.append(F.count_distinct(version).alias(versions_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in [version, *others]]
    if versions_col:
        cols.append(F.col(versions_col))
    return out.select(*cols)


def version_history(df: DataFrame, key: str, version: str, number_col: str = "version_number",
                    valid_from: str = "valid_from", valid_to: str = "valid_to",
                    current_col: str = "is_current") -> DataFrame:
    """Slowly changing history: one row per distinct (key, version).

    Versions are numbered from 1 in version order; each is valid from its own version
    value until the next version's (NULL for the latest, which is the current one).
    Exact repeats collapse. The input is hash-partitioned on the key once, and both the
    de-duplication and the numbering window reuse that partitioning.
    """
    versions = df.repartition(key).dropDuplicates([key, version])
    w = Window.partitionBy(key).orderBy(version)
    return (versions
            .withColumn(number_col, F.row_number().over(w))
            .withColumn(valid_from, F.col(version))
            .withColumn(valid_to, F.lead(version).over(w))
            .withColumn(current_col, F.col(valid_to).isNull()))


def merge_history(history: DataFrame, new_rows: DataFrame, key: str, version: str,
                  number_col: str = "version_number", valid_from: str = "valid_from",
                  valid_to: str = "valid_to", current_col: str = "is_current") -> DataFrame:
    """Merge new feed rows into a history built by ``version_history``.

    Only keys touched by the new rows are renumbered; a new version closes the
    previously current one (its ``valid_to`` becomes the new version's start), and a
    late version lands in its place in version order. Untouched keys pass through.
    """
    base_cols = [c for c in history.columns if c not in (number_col, valid_from, valid_to, current_col)]
    touched = new_rows.select(key).distinct()
    untouched = history.join(touched, key, "left_anti")
    reopened = history.join(touched, key, "left_semi").select(*base_cols)
    rebuilt = version_history(reopened.unionByName(new_rows.select(*base_cols)), key, version,
                              number_col, valid_from, valid_to, current_col)
    return untouched.unionByName(rebuilt.select(*history.columns))
