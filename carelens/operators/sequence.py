"""Ordered per-entity sequences without putting a whole entity into one task.

A plain ``Window.partitionBy(entity)`` sends all rows of an entity to one task. In
the clinic data one pseudo-patient (walk-in visits) holds a large share of all
appointments, so the per-entity operators here split every entity's sequence into
buckets: a coarse, order-preserving prefix of the ordering, such as the minute of
a timestamp or the day and id range of a date. Rows are numbered inside each
(entity, bucket) partition, and a per-bucket summary (one row per entity and
bucket) supplies each bucket's offset and the last values of the preceding bucket.
Results are exact; only the work is distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.columns import day_number

_EPOCH = "1970-01-01 00:00:00"


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join in which null keys equal each other; the keys appear once."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = [left[key].eqNullSafe(renamed[f"_right_{key}"]) for key in keys]
    return left.join(renamed, reduce(and_, same)).drop(*[f"_right_{key}" for key in keys])


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def sequence_context(df: DataFrame, entity: str | Sequence[str], bucket: Sequence[Column],
                     order: Sequence[Column | str], running: Mapping[str, Column] | None = None,
                     previous: Mapping[str, str] | None = None,
                     position: str = "position", total: str | None = None, parts: int | None = None,
                     ends: int | None = None, only: Column | None = None) -> DataFrame:
    """Add each row's place in its entity's sequence.

    The ascending order of ``bucket``, NULLs first, agrees with the sequence order
    (every row of an earlier bucket comes first), and ``order`` orders rows within a
    bucket without ties. Adds ``position`` (1-based, int), for each
    ``running`` entry the inclusive running count of rows meeting its condition
    (bigint), and for each ``previous`` entry the named column's value on the
    preceding row of the entity (NULL on the first row). With ``total``, each row also
    gets its entity's row count, summed from the per-bucket summary; ``ends`` then
    returns only the first and last so many rows of each entity. ``only`` returns the
    rows meeting it, with their places among all rows. ``parts`` sets in how many
    partitions the buckets are dealt, for tables whose size is known.
    """
    running = dict(running or {})
    previous = dict(previous or {})
    ent = _names(entity)
    steps = [f"_bucket{i}" for i in range(len(bucket))]

    def deal(rows: DataFrame, by: Column | str) -> DataFrame:
        return rows.repartition(parts, by) if parts else rows

    # One column for entity and bucket, so that numbering, summary and join share a shuffle. It is never
    # NULL itself, and NULLs inside it equal each other. Dealt rows get it after their shuffle, which is
    # narrower so. Without ``parts``, adaptive execution would put more of such rows into one task.
    at = F.struct(*ent, *[value.alias(step) for step, value in zip(steps, bucket, strict=True)])
    df = deal(df, at).withColumn("_at", at)
    w = Window.partitionBy("_at").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = df.withColumn("_p", F.row_number().over(w))
    for i, cond in enumerate(running.values()):
        local = local.withColumn(f"_r{i}", F.sum(F.when(cond, 1).otherwise(0)).over(upto))
    for i, src in enumerate(previous.values()):
        local = local.withColumn(f"_v{i}", F.lag(src).over(w))

    # Per (entity, bucket): row count, condition counts and the last row's values.
    aggs = [F.max("_p").alias("_n")]
    aggs += [F.max(f"_r{i}").alias(f"_rn{i}") for i in range(len(running))]
    aggs += [F.max_by(src, "_p").alias(f"_last{i}") for i, src in enumerate(previous.values())]
    aggs += [F.max(only).alias("_any")] if only is not None else []
    summary = local.groupBy("_at").agg(*aggs).select("*", "_at.*")

    wb = Window.partitionBy(*ent).orderBy(*steps)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *ent, *steps,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_rn{i}").over(before), F.lit(0)).alias(f"_roff{i}") for i in range(len(running))],
        *[F.lag(f"_last{i}").over(wb).alias(f"_bprev{i}") for i in range(len(previous))],
        *([F.sum("_n").over(Window.partitionBy(*ent)).alias(total)] if total else []),
        *(["_n"] if ends is not None else []),
        *(["_any"] if only is not None else []),
    )
    # Buckets without a row to return need not travel to the join.
    if only is not None:
        local, offsets = local.filter(only), offsets.filter("_any").drop("_any")
    if ends is not None:
        offsets = offsets.filter((F.col("_off") < ends) | (F.col("_off") + F.col("_n") > F.col(total) - ends)).drop("_n")

    offsets = offsets.withColumn("_at", F.struct(*ent, *steps)).drop(*ent, *steps)
    out = local.join(deal(offsets, "_at"), "_at")
    out = out.withColumn(position, (F.col("_off") + F.col("_p")).cast("int"))
    if ends is not None:
        out = out.filter((F.col(position) <= ends) | (F.col(position) > F.col(total) - ends))
    for i, name in enumerate(running):
        out = out.withColumn(name, F.col(f"_roff{i}") + F.col(f"_r{i}"))
    for i, name in enumerate(previous):
        out = out.withColumn(name, F.when(F.col("_p") == 1, F.col(f"_bprev{i}")).otherwise(F.col(f"_v{i}")))
    internal = {"_at", "_p", "_off", *[f"_{k}{i}" for k in ("r", "roff") for i in range(len(running))],
                *[f"_{k}{i}" for k in ("v", "bprev") for i in range(len(previous))]}
    return out.drop(*[c for c in out.columns if c in internal and c not in df.columns])


# Width of the id ranges that split one entity's day when the ordering is a date: ids
# are shifted right by this many bits, so one bucket holds at most 1024 distinct ids.
ID_RANGE_BITS = 10


def order_bucket(df: DataFrame, day_of: str, tiebreak: Sequence[str]) -> list[Column]:
    """Order-preserving buckets for the ordering (``day_of`` NULLs first, *tiebreak).

    A timestamp is bucketed by its minute. A date is bucketed by the day and, when the
    first tie-break column is integral, by a range of that column's values, since rows
    of one day are ordered by it. A busy entity-day (walk-in visits, say) is then
    spread over many buckets instead of one task.
    """
    day = day_number(day_of)
    c = F.col(day_of)
    if isinstance(df.schema[day_of].dataType, T.TimestampType):
        # minutes since the epoch: local ones run backwards when clocks change
        return [F.floor(F.unix_seconds(c) / 60)]
    if isinstance(df.schema[day_of].dataType, T.TimestampNTZType):
        return [F.unix_date(F.to_date(c)).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)]
    if tiebreak and isinstance(df.schema[tiebreak[0]].dataType, T.IntegralType):
        ids = F.shiftright(F.col(tiebreak[0]).cast("long"), ID_RANGE_BITS)
        return [day, ids]
    return [day]


def daily_sequence(df: DataFrame, entity: str | Sequence[str], day_of: str, tiebreak: Sequence[str],
                   running: Mapping[str, Column] | None = None,
                   previous: Mapping[str, str] | None = None, position: str = "position",
                   total: str | None = None, parts: int | None = None, ends: int | None = None,
                   only: Column | None = None) -> DataFrame:
    """``sequence_context`` ordered by (``day_of`` with NULLs first, *tiebreak).

    ``day_of`` may be a date or a timestamp; rows of one calendar day are ordered by
    the column itself, then by ``tiebreak``. Buckets come from ``order_bucket``.
    """
    order = [F.col(day_of).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    return sequence_context(df, entity, order_bucket(df, day_of, tiebreak), order, running, previous, position, total,
                            parts, ends, only)


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (no zone applied)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), t)


def next_later(df: DataFrame, entity: str | Sequence[str], ts: str, name: str = "next_time") -> DataFrame:
    """Add the entity's earliest ``ts`` strictly later than the row's own ``ts``.

    Inside a minute a range frame finds the next later time; across minutes, a
    per-(entity, minute) summary supplies the first time of the next minute present.
    """
    ent = _names(entity)
    t = F.col(ts)
    minute = F.struct(day_number(ts), F.coalesce(F.hour(t) * 60 + F.minute(t), F.lit(-1)))
    x = df.withColumn("_day", minute).withColumn("_us", micros(ts))
    w = Window.partitionBy(*ent, "_day").orderBy("_us").rangeBetween(1, Window.unboundedFollowing)
    x = x.withColumn("_in_day", F.min(ts).over(w))
    firsts = x.groupBy(*ent, "_day").agg(F.min(ts).alias("_first"))
    firsts = firsts.select(*ent, "_day", F.lead("_first").over(Window.partitionBy(*ent).orderBy("_day")).alias("_next_day"))
    out = join_null_safe(x, firsts, [*ent, "_day"])
    return out.withColumn(name, F.coalesce("_in_day", "_next_day")).drop("_day", "_us", "_in_day", "_next_day")


def condition_runs(df: DataFrame, entity: str | Sequence[str], day_of: str, tiebreak: Sequence[str],
                   condition: Column, start_value: str, length: str = "length",
                   start: str = "start", first_position: str = "first_position", parts: int | None = None) -> DataFrame:
    """Maximal runs of consecutive rows meeting ``condition`` in each entity's sequence.

    One row per run: the entity, ``length``, the run's first position and the
    ``start_value`` of its first row. Rows meeting the condition share a run exactly
    when their position minus the running count of such rows is equal.
    """
    ent = _names(entity)
    seq = daily_sequence(df, ent, day_of, tiebreak, running={"_hits": condition}, position="_pos", parts=parts,
                         only=condition)
    hits = seq.withColumn("_run", F.col("_pos") - F.col("_hits"))
    return hits.groupBy(*ent, "_run").agg(
        F.count(F.lit(1)).alias(length),
        F.min("_pos").alias(first_position),
        F.min_by(start_value, "_pos").alias(start),
    ).drop("_run")


def gap_episodes(df: DataFrame, entity: str | Sequence[str], day: str, gap_days: int,
                 episode: str = "episode_number", start: str = "start_date", end: str = "end_date",
                 events: str = "events") -> DataFrame:
    """Split each entity's dated events into episodes separated by gaps over ``gap_days``.

    Events are first counted per (entity, day), so the per-entity window sees at most
    one row per calendar day. A new episode starts at the first day and at every day
    more than ``gap_days`` after the previous day present.
    """
    ent = _names(entity)
    days = df.groupBy(*ent, day).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*ent).orderBy(day)
    prev = F.lag(day).over(w)
    days = days.withColumn("_new", F.when(prev.isNull() | (F.datediff(F.col(day), prev) > gap_days), 1).otherwise(0))
    days = days.withColumn(episode, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return days.groupBy(*ent, episode).agg(
        F.min(day).alias(start), F.max(day).alias(end), F.sum("_n").alias(events))


def first_last(df: DataFrame, entity: str | Sequence[str], order: Sequence[str], value: str,
               first: str = "first_value", last: str = "last_value") -> DataFrame:
    """Per entity, ``value`` on the first and last row by ``order`` (even when NULL).

    An aggregate (``min_by``/``max_by`` on a struct of the order columns), so it
    combines partially before the shuffle and a large entity costs no single task.
    """
    ent = _names(entity)
    key = F.struct(*order)
    return df.groupBy(*ent).agg(F.min_by(value, key).alias(first), F.max_by(value, key).alias(last))


def first_last_change(df: DataFrame, entity: str | Sequence[str], day_of: str, tiebreak: Sequence[str],
                      value: str, n: int = 1, first: str = "first_mean", last: str = "last_mean",
                      change: str = "change") -> DataFrame:
    """Per entity: mean ``value`` over its first ``n`` and last ``n`` rows, and last minus first.

    Rows are ordered as in ``daily_sequence``. Means skip NULL values (NULL when all
    ``n`` are NULL); with ``n`` rows or fewer both means cover every row. Positions and
    the entity's row count both come from the bucketed sequence, so a large entity is
    never numbered or counted in a single task.
    """
    ent = _names(entity)
    seq = daily_sequence(df.select(*ent, day_of, *[c for c in tiebreak if c not in (*ent, day_of)],
                                   *([value] if value not in (*ent, day_of, *tiebreak) else [])),
                         ent, day_of, tiebreak, position="_pos", total="_total")
    head = F.col("_pos") <= n
    tail = F.col("_pos") > F.col("_total") - n
    ends = seq.filter(head | tail).groupBy(*ent).agg(
        F.avg(F.when(head, F.col(value))).alias(first), F.avg(F.when(tail, F.col(value))).alias(last))
    return ends.withColumn(change, F.col(last) - F.col(first))


def steps_to_milestone(df: DataFrame, entity: str | Sequence[str], day_of: str, tiebreak: Sequence[str],
                       condition: Column, by: Sequence[str] = (), name: str = "milestone") -> DataFrame:
    """Per entity (and ``by`` group): position of the first row meeting ``condition``.

    Positions count every row of the entity, before the condition filters any.
    """
    ent = _names(entity)
    seq = daily_sequence(df, ent, day_of, tiebreak, position="_pos")
    return seq.filter(condition).groupBy(*ent, *by).agg(F.min("_pos").alias(name))
