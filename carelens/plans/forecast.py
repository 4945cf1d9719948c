"""Forecasts learned from past attendance, as it was known at a past date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import canonical_status
from carelens.operators.versions import latest_version
from carelens.plans.common import current_appointments
from carelens.schema import COMPLETED, MISSED_STATUSES
from carelens.session import output_path, shared_dir
from carelens.sources.sinks import write_extract
from carelens.sources.tables import ClinicTables, load_tables

#: Appointments of this many days before the date are what the model learns from; their features come from the time before them.
LEARNING_DAYS = 180
#: Weight of the average in a rate, in appointments, so that a single visit says little.
PRIOR = 5
FEATURES = ("patient_rate", "patient_visits", "recent_rate", "therapist_rate", "hour_rate", "weekday_rate")


def _missed(status: str = "status") -> Column:
    """1 if missed, 0 if completed, else NULL."""
    return F.when(F.col(status).isin(*MISSED_STATUSES), 1).when(F.col(status) == COMPLETED, 0)


def known_outcomes(t: ClinicTables, before: dt.date) -> DataFrame:
    """Appointments dated before a day with their outcome, from feed rows recorded before that day only."""
    feed = t.appointments.where(F.col("recorded_at") < F.lit(before))
    known = latest_version(feed, "appointment_id", "recorded_at").withColumn("missed", _missed()).where(F.col("appointment_date") < F.lit(before))
    return known.select("patient_id", "therapist_id", "appointment_date", "missed").where("missed is not null")


def _share(mean: float, missed: str | Column, n: str | Column) -> Column:
    """A miss rate as log-odds, drawn towards the mean where there is little to go by."""
    rate = (F.coalesce(missed, F.lit(0)) + PRIOR * mean) / (F.coalesce(n, F.lit(0)) + PRIOR)
    return F.log(rate / (1 - rate))


def with_attendance(visits: DataFrame, history: DataFrame, at: dt.date) -> DataFrame:
    """Add what earlier outcomes say about the patient, therapist and time of each visit.

    History is reduced to a row per patient, therapist, hour and weekday before it is joined.
    """
    total = history.agg(F.avg("missed")).first()[0]
    mean = min(max(0.5 if total is None else total, 0.01), 0.99)
    recent = F.col("appointment_date") >= F.lit(at - dt.timedelta(days=LEARNING_DAYS))
    history = history.withColumns({"hour": F.hour("appointment_date"), "weekday": F.weekday("appointment_date")})
    out = visits.withColumns({"hour": F.hour("appointment_date"), "weekday": F.weekday("appointment_date")})
    for key, name in (("patient_id", "patient"), ("therapist_id", "therapist"), ("hour", "hour"), ("weekday", "weekday")):
        seen = [F.sum("missed").alias("_m"), F.count("missed").alias("_n")]
        if name == "patient":
            seen += [F.sum(F.when(recent, F.col("missed"))).alias("_rm"), F.count_if(recent).alias("_rn")]
        out = out.join(history.groupBy(key).agg(*seen), key, "left").withColumn(f"{name}_rate", _share(mean, "_m", "_n"))
        if name == "patient":
            out = out.withColumns({"patient_visits": F.log1p(F.coalesce("_n", F.lit(0))), "recent_rate": _share(mean, "_rm", "_rn")}).drop("_rm", "_rn")
        out = out.drop("_m", "_n")
    return out


def learn_miss_risk(t: ClinicTables, at: dt.date) -> PipelineModel:
    """A logistic model of missed appointments from what was known on a date.

    Learns from outcomes of the last `LEARNING_DAYS` before the date; each one's features rest on the time before those days, as they will when the model is used.
    """
    start = at - dt.timedelta(days=LEARNING_DAYS)
    outcomes = known_outcomes(t, at)
    rows = with_attendance(outcomes.where(F.col("appointment_date") >= F.lit(start)), outcomes.where(F.col("appointment_date") < F.lit(start)), start)
    # every step of the fit reads the features again, so they are worked out once
    shared_dir(rows.sparkSession)
    rows = rows.select("missed", *FEATURES).checkpoint()
    model = LogisticRegression(labelCol="missed", regParam=0.001, maxIter=15)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), model]).fit(rows)


def miss_risk_forecast(t: ClinicTables, model: PipelineModel, at: dt.date) -> DataFrame:
    """Chance that each current appointment from a date on is missed, and whether it was, if that is known by now."""
    coming = current_appointments(t).where(F.col("appointment_date") >= F.lit(at))
    scored = model.transform(with_attendance(coming, known_outcomes(t, at), at))
    return scored.select("appointment_id", "patient_id", "therapist_id", "appointment_date", _missed().cast("boolean").alias("missed"),
                         vector_to_array("probability")[1].alias("miss_probability"))


def forecast_error(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Mean squared error where the outcome is known, next to that of giving everyone the share missed in the ``history``."""
    rate = history.agg(F.avg("missed")).scalar()
    known = forecast.where("missed is not null").withColumn("outcome", F.col("missed").cast("int"))
    return known.agg(F.count(F.lit(1)).alias("appointments"), F.avg(F.pow(F.col("miss_probability") - F.col("outcome"), 2)).alias("model_error"),
                     F.avg(F.pow(rate - F.col("outcome"), 2)).alias("constant_error"))


def forecast_missed_appointments(spark: SparkSession, location: str, at: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Learn from what was known on a date, save the model, and write the forecast and its error under the shared folder."""
    t = load_tables(spark, location)
    saved = output_path(spark, location, "models", f"miss-risk-{at}")
    learn_miss_risk(t, at).write().overwrite().save(saved)
    forecast = write_extract(miss_risk_forecast(t, PipelineModel.load(saved), at), output_path(spark, location, "extracts", "miss_risk_forecast"))
    write_extract(forecast_error(forecast, known_outcomes(t, at)), output_path(spark, location, "extracts", "miss_risk_error"))
    return forecast
