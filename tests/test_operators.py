"""The generic operators against brute-force Python on small tables built here.

Each table has one hot entity holding a large share of the rows, NULLs in the
ordering and value columns, and exact repeated rows, so the skew-safe rewrites are
checked where they differ from a plain per-entity window.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.columns import percent
from carelens.operators.breakdown import status_breakdown
from carelens.operators.sequence import (
    condition_runs,
    daily_sequence,
    first_last,
    first_last_change,
    gap_episodes,
    next_later,
    steps_to_milestone,
)
from carelens.operators.versions import latest_version, merge_history, version_history

HOT = 0


def half_up(num, den, places=2):
    if den in (0, None) or num is None:
        return None
    q = (Decimal(num) * 100 / Decimal(den)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


def event_rows(seed=7, n=400):
    """(entity, day, ts, seq, value, kind): entity 0 holds about a third of the rows."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        ent = HOT if rnd.random() < 0.35 else rnd.randint(1, 12)
        ts = None if rnd.random() < 0.03 else base + dt.timedelta(days=rnd.randint(0, 60), minutes=rnd.randint(0, 3) * 30)
        value = None if rnd.random() < 0.05 else rnd.randint(1, 10)
        kind = rnd.choice(["hit", "miss", "miss", "other", None])
        rows.append((ent, ts.date() if ts else None, ts, i, value, kind))
    return rows


EVENT_SCHEMA = T.StructType([
    T.StructField("entity", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("kind", T.StringType()),
])


@pytest.fixture(scope="module")
def events(spark):
    rows = event_rows()
    return rows, spark.createDataFrame(rows, EVENT_SCHEMA)


def python_sequences(rows):
    """Per entity, rows ordered by (ts NULL first, seq)."""
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    for ent in by:
        by[ent].sort(key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[3]))
    return by


def test_percent_is_exact_half_up(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (1, 0), (None, 3), (-23, 160)], "a long, b long")
    got = [r.p for r in df.select(percent("a", "b").alias("p")).collect()]
    assert got == [14.38, 12.5, None, None, -14.38]


def test_status_breakdown(events):
    rows, df = events
    classes = {"hits": ["hit"], "misses": ["miss", "other"]}
    got = {r.entity: (r.total, r.hits, r.misses, r.value_hits)
           for r in status_breakdown(df, ["entity"], "kind", classes,
                                     extra=[F.sum(F.when(F.col("kind") == "hit", F.col("value"))).alias("value_hits")]).collect()}
    want = {}
    for ent in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == ent]
        hit_values = [r[4] for r in mine if r[5] == "hit" and r[4] is not None]
        want[ent] = (len(mine), sum(r[5] == "hit" for r in mine), sum(r[5] in ("miss", "other") for r in mine),
                     sum(hit_values) if hit_values else None)
    assert got == want


def test_daily_sequence_matches_a_full_sort(events):
    rows, df = events
    seq = daily_sequence(df, "entity", "ts", ["seq"], running={"hits": F.col("kind") == "hit"},
                         previous={"prev_value": "value"})
    got = {r.seq: (r.position, r.hits, r.prev_value) for r in seq.collect()}
    want = {}
    for ent, mine in python_sequences(rows).items():
        hits = 0
        for pos, r in enumerate(mine, start=1):
            hits += r[5] == "hit"
            want[r[3]] = (pos, hits, mine[pos - 2][4] if pos > 1 else None)
    assert got == want
    assert sum(1 for r in rows if r[0] == HOT) > len(rows) // 4


def test_condition_runs(events):
    rows, df = events
    cond = F.col("kind") == "miss"
    got = sorted((r.entity, r.first_position, r.length, r.start)
                 for r in condition_runs(df, "entity", "ts", ["seq"], cond, "seq").collect())
    want = []
    for ent, mine in python_sequences(rows).items():
        for is_miss, group in itertools.groupby(enumerate(mine, start=1), key=lambda pr: pr[1][5] == "miss"):
            group = list(group)
            if is_miss:
                want.append((ent, group[0][0], len(group), group[0][1][3]))
    assert got == sorted(want)


def test_gap_episodes(events):
    rows, df = events
    got = sorted((r.entity, r.episode_number, r.start_date, r.end_date, r.events)
                 for r in gap_episodes(df.filter(F.col("day").isNotNull()), "entity", "day", 7).collect())
    want = []
    for ent in sorted({r[0] for r in rows}):
        days = Counter(r[1] for r in rows if r[0] == ent and r[1] is not None)
        ep, start, prev, count = 0, None, None, 0
        for d in sorted(days):
            if prev is None or (d - prev).days > 7:
                if prev is not None:
                    want.append((ent, ep, start, prev, count))
                ep, start, count = ep + 1, d, 0
            count += days[d]
            prev = d
        if prev is not None:
            want.append((ent, ep, start, prev, count))
    assert got == sorted(want)


def test_first_last_and_steps_to_milestone(events):
    rows, df = events
    fl = {r.entity: (r.first_value, r.last_value) for r in first_last(df, "entity", ["ts", "seq"], "value").collect()}
    steps = {r.entity: r.milestone
             for r in steps_to_milestone(df, "entity", "ts", ["seq"], F.col("value") >= 9).collect()}
    want_fl, want_steps = {}, {}
    for ent, mine in python_sequences(rows).items():
        # struct ordering puts a NULL time first, as the sequence does
        want_fl[ent] = (mine[0][4], mine[-1][4])
        firsts = [pos for pos, r in enumerate(mine, start=1) if r[4] is not None and r[4] >= 9]
        if firsts:
            want_steps[ent] = firsts[0]
    assert fl == want_fl
    assert steps == want_steps


def test_next_later(events):
    rows, df = events
    got = {r.seq: r.next_time for r in next_later(df.filter(F.col("ts").isNotNull()), "entity", "ts").collect()}
    want = {}
    for r in rows:
        if r[2] is None:
            continue
        later = [o[2] for o in rows if o[0] == r[0] and o[2] is not None and o[2] > r[2]]
        want[r[3]] = min(later) if later else None
    assert got == want


def test_latest_version_and_history(spark):
    rnd = random.Random(11)
    rows = []
    for key in range(40):
        for v in rnd.sample(range(1, 30), rnd.randint(1, 5)):
            rows.append((key, v, f"s{key}-{v}"))
    rows += rows[:10]  # exact re-deliveries
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "key long, version long, payload string")

    latest = {r.key: (r.version, r.payload, r.n) for r in latest_version(df, "key", "version", "n").collect()}
    by = defaultdict(set)
    for k, v, _ in rows:
        by[k].add(v)
    assert latest == {k: (max(vs), f"s{k}-{max(vs)}", len(vs)) for k, vs in by.items()}

    hist = version_history(df, "key", "version")
    got = sorted((r.key, r.version_number, r.valid_from, r.valid_to, r.is_current) for r in hist.collect())
    want = []
    for k, vs in by.items():
        vs = sorted(vs)
        for i, v in enumerate(vs):
            nxt = vs[i + 1] if i + 1 < len(vs) else None
            want.append((k, i + 1, v, nxt, nxt is None))
    assert got == sorted(want)

    # merging late and new versions equals rebuilding the history from all rows
    extra = spark.createDataFrame([(3, 100, "late-new"), (3, 0, "early"), (77, 5, "new-key")],
                                  "key long, version long, payload string")
    merged = merge_history(hist, extra, "key", "version")
    rebuilt = version_history(df.unionByName(extra), "key", "version")
    cols = ["key", "version", "payload", "version_number", "valid_to", "is_current"]
    assert sorted(merged.select(*cols).collect()) == sorted(rebuilt.select(*cols).collect())


@pytest.mark.parametrize("n", [1, 3])
def test_first_last_change(events, n):
    rows, df = events
    got = {r.entity: (r.first_mean, r.last_mean, r.change)
           for r in first_last_change(df, "entity", "ts", ["seq"], "value", n).collect()}

    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else None

    want = {}
    for ent, mine in python_sequences(rows).items():
        a, b = mean([r[4] for r in mine[:n]]), mean([r[4] for r in mine[-n:]])
        want[ent] = (a, b, None if a is None or b is None else b - a)
    assert got.keys() == want.keys()
    for ent, expected in want.items():
        for g, w in zip(got[ent], expected):
            assert (g is None and w is None) or g == pytest.approx(w)


def test_daily_sequence_by_date_with_spread_ids(spark):
    """A date ordering splits one entity's day by id range; positions stay exact."""
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        ent = HOT if rnd.random() < 0.5 else rnd.randint(1, 4)
        day = None if rnd.random() < 0.03 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 3))
        rows.append((ent, day, rnd.randint(-5000, 50000) if rnd.random() > 0.02 else None, i))
    df = spark.createDataFrame(rows, "entity long, day date, sid long, seq long")
    got = {r.seq: (r.position, r.prev_seq)
           for r in daily_sequence(df, "entity", "day", ["sid", "seq"], previous={"prev_seq": "seq"}).collect()}
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    want = {}
    for mine in by.values():
        mine.sort(key=lambda r: (r[1] is not None, r[1] or dt.date.min, r[2] is not None, r[2] or 0, r[3]))
        for pos, r in enumerate(mine, start=1):
            want[r[3]] = (pos, mine[pos - 2][3] if pos > 1 else None)
    assert got == want


@pytest.mark.parametrize("n", [1, 3])
def test_daily_sequence_returns_the_ends_only(spark, n):
    """Also of entities with few rows, and of rows without an entity, day or id."""
    rnd = random.Random(8)
    rows = [(rnd.choice([HOT, HOT, None, *range(1, 30)]),
             None if rnd.random() < 0.1 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 9)),
             rnd.randint(0, 3000) if rnd.random() > 0.05 else None, i) for i in range(300)]
    df = spark.createDataFrame(rows, "entity long, day date, sid long, seq long")
    found = daily_sequence(df, "entity", "day", ["sid", "seq"], total="total", ends=n).collect()
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    want = {}
    for mine in by.values():
        mine.sort(key=lambda r: (r[1] is not None, r[1] or dt.date.min, r[2] is not None, r[2] or 0, r[3]))
        want |= {r[3]: (pos, len(mine)) for pos, r in enumerate(mine, start=1) if pos <= n or pos > len(mine) - n}
    assert {r.seq: (r.position, r.total) for r in found} == want
    assert len(found) == len(want)


def test_daily_sequence_returns_chosen_rows_in_their_places(events):
    """Rows that are left out still count; a condition that is unknown leaves a row out."""
    _, df = events
    chosen = F.when(F.col("value") != 5, F.col("kind") == "hit")
    rows = daily_sequence(df, "entity", "ts", ["seq"], running={"hits": F.col("kind") == "hit"}, previous={"prev_value": "value"})
    some = daily_sequence(df, "entity", "ts", ["seq"], running={"hits": F.col("kind") == "hit"}, previous={"prev_value": "value"},
                          only=chosen)
    want = sorted(((r.seq, r.position, r.hits, r.prev_value) for r in rows.filter(chosen).collect()), key=str)
    assert want and sorted(((r.seq, r.position, r.hits, r.prev_value) for r in some.collect()), key=str) == want
