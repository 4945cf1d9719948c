"""Interval overlaps, as-of joins, exact quantiles, CSV deliveries, released data and forecasts on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import statistics

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carelens.operators.asof import join_as_of
from carelens.operators.overlap import overlapping_pairs
from carelens.operators.quantiles import value_counts_quantiles
from carelens.plans import forecast, release
from carelens.schema import ALL_TABLE_SCHEMAS
from carelens.session import output_path
from carelens.sources.tables import load_tables


def test_overlaps_once_per_pair_across_slots(spark):
    # three at once, one that only touches, an empty one, one that spans many slots, another group
    rows = [("a", 1, 0, 30), ("a", 2, 10, 40), ("a", 3, 20, 25), ("a", 4, 40, 50), ("a", 5, 20, 20), ("a", 6, 45, 400), ("a", 7, 300, 310),
            ("a", 8, 300, 310), ("b", 9, 0, 500), (None, 10, 0, 500), (None, 11, 0, 500)]
    df = spark.createDataFrame(rows, "who string, id long, s long, e long")
    found = [tuple(r)[1:3] + (r["shared"],) for r in overlapping_pairs(df, "who", "id", "s", "e", 15).collect()]
    want = []
    for x, y in itertools.combinations(sorted(rows, key=lambda r: (r[2], r[1])), 2):
        if x[0] == y[0] is not None and (shared := min(x[3], y[3]) - y[2]) > 0:
            want.append((x[1], y[1], shared))
    assert sorted(found) == sorted(want)


def test_as_of_join_takes_the_row_in_force(spark):
    history = spark.createDataFrame([(1, dt.date(2025, 1, 5), "a"), (1, dt.date(2025, 1, 5), "a"), (1, dt.date(2025, 2, 1), None), (2, dt.date(2025, 1, 1), "c")],
                                    "k long, since date, v string")
    events = spark.createDataFrame([(1, dt.date(2025, 1, d)) for d in (4, 5, 31)] + [(1, dt.date(2025, 2, 1)), (3, dt.date(2025, 2, 1)), (None, dt.date(2025, 2, 1))],
                                   "k long, day date")
    rows = join_as_of(events, history, "k", F.col("day"), "since", ["v"]).collect()
    assert sorted((r.day.isoformat(), r.v) for r in rows) == [("2025-01-05", "a"), ("2025-01-31", "a"), ("2025-02-01", None)]


@pytest.mark.parametrize("values", [[3], [1, 2], [5, 1, 1, 9, None], [None], list(range(10)), [2, 2, 2, 7, 7, 8, 8, 8, 8, 100, None, None]])
def test_quantiles_from_counts(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v int").groupBy("g", "v").agg(F.count("*").alias("n"))
    row = value_counts_quantiles(df, ["g"], "v", "n").first()
    known = sorted(v for v in values if v is not None)
    assert (row.total, row.missing) == (len(values), len(values) - len(known))
    assert row.median == (statistics.median(known) if known else None)
    assert row.p90 == (known[-(-9 * len(known) // 10) - 1] if known else None)


THERAPISTS = ALL_TABLE_SCHEMAS["therapists"]


def test_release_withholds_small_groups_and_hides_the_secret(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    secret = b"made up for this test"
    released = release.deidentified_sessions(t, secret)
    rows = released.collect()
    groups: dict[tuple, set] = {}
    for r in rows:
        groups.setdefault(tuple(r[1:4]), set()).add(r.patient_token)
    assert rows and min(map(len, groups.values())) >= 10
    assert secret.decode() not in released._jdf.queryExecution().toString()
    again, other = (release.deidentified_sessions(t, s).select("patient_token").distinct() for s in (secret, b"another"))
    tokens = {r.patient_token for r in rows}
    assert {r[0] for r in again.collect()} == tokens and not {r[0] for r in other.collect()} & tokens


def test_miss_risk_beats_the_constant_and_ignores_later_rows(spark, data_dir):
    location, at = f"{data_dir}/odd", dt.date(2025, 4, 1)
    t = load_tables(spark, location)
    rows = forecast.forecast_missed_appointments(spark, location, at)
    assert rows.where("miss_probability is null or miss_probability not between 0 and 1").isEmpty()
    error = forecast.forecast_error(rows, forecast.known_outcomes(t, at)).first()
    assert error.model_error < error.constant_error
    # the saved model scores without the outcomes that became known later
    model = PipelineModel.load(output_path(spark, location, "models", f"miss-risk-{at}"))
    assert forecast.miss_risk_forecast(t, model, at).count() == rows.count()
    assert forecast.known_outcomes(t, at).where(F.col("appointment_date") >= F.lit(at)).isEmpty()
