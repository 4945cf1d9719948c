"""Flat extracts for the dashboard tool and the standing patient-sessions view."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import month_label, percent, rounded_mean, valid_score
from carelens.operators.recency import recency_label
from carelens.plans.common import (
    ACTIVE,
    AS_OF,
    RETENTION_THRESHOLDS,
    current_appointments,
    distinct_assignments,
    report,
)
from carelens.plans.sql_fragments import CURRENT_CTE, SCORE_SQL, mean, pct
from carelens.schema import COMPLETED, MISSED_STATUSES
from carelens.session import output_path
from carelens.sources.sinks import write_extract
from carelens.sources.tables import ClinicTables, load_tables


def _assigned(t: ClinicTables) -> DataFrame:
    """Distinct assignments with their patient's and therapist's attributes (both must exist)."""
    pats = t.patients.select("patient_id", F.col("name").alias("patient_name"), "age", "gender",
                             "insurance_type", "referral_source", "enrollment_date")
    ther = t.therapists.select("therapist_id", F.col("name").alias("therapist_name"), "specialty", "session_fee")
    return distinct_assignments(t).join(pats, "patient_id").join(ther, "therapist_id")


PATIENT_SESSIONS_COLUMNS = ["patient_id", "patient_name", "age", "gender", "insurance_type", "referral_source",
                            "enrollment_date", "therapist_id", "therapist_name", "specialty", "session_fee",
                            "appointment_id", "appointment_date", "status", "session_id", "date_completed",
                            "progress_score", "frequency"]


@report
def patient_sessions(t: ClinicTables) -> DataFrame:
    """Every assignment with all of its patient's appointments (any therapist) and their notes.

    Assigned patients without appointments keep one row with NULL appointment and
    session columns; a patient with two assignments repeats each appointment.
    """
    cur = current_appointments(t, ("patient_id", "appointment_date", "status")).drop("recorded_at")
    notes = t.therapy_sessions.select("session_id", "appointment_id", "date_completed", "progress_score")
    visits = cur.join(notes, "appointment_id", "left")
    return _assigned(t).join(visits, "patient_id", "left").select(*PATIENT_SESSIONS_COLUMNS)


SESSION_EXTRACT_COLUMNS = ["patient_id", "patient_name", "age", "gender", "insurance_type", "referral_source",
                           "enrollment_date", "therapist_id", "therapist_name", "specialty", "session_fee",
                           "frequency", "appointment_id", "appointment_date", "appointment_status", "session_id",
                           "date_completed", "progress_score", "billing_id", "billed_amount", "insurance_covered",
                           "patient_copay", "payment_status"]


@report
def session_extract(t: ClinicTables) -> DataFrame:
    """A flat row per appointment of an assigned (patient, therapist) pair, with notes and bills."""
    cur = (current_appointments(t).drop("recorded_at")
           .withColumnRenamed("status", "appointment_status"))
    notes = t.therapy_sessions.select("session_id", "appointment_id", "date_completed", "progress_score")
    bills = t.invoices.select("billing_id", "session_id", F.col("amount").alias("billed_amount"),
                              "insurance_covered", "patient_copay", "payment_status")
    # Bills are joined to notes first: appointments without a note have no session_id and would all meet in one task.
    billed = notes.join(t.spread("invoices", bills, "session_id"), "session_id", "left")
    # Names and other attributes come last, so that the shuffles before carry narrow rows. Assignments are few beside
    # the appointments and differ in these keys, so a task looks them up by hash and need not sort its appointments.
    rows = cur.join(billed, "appointment_id", "left").join(_assigned(t).hint("shuffle_hash"), ["patient_id", "therapist_id"])
    return rows.select(*SESSION_EXTRACT_COLUMNS)


RETENTION_COLUMNS = ["patient_id", "name", "age", "gender", "insurance_type", "referral_source", "therapist_name",
                     "specialty", "frequency", "total_appointments", "completed", "missed", "miss_rate",
                     "last_appointment", "days_inactive", "retention_status", "avg_progress_score"]


@report
def retention_extract(t: ClinicTables, as_of: dt.date = AS_OF,
                      thresholds: Sequence[tuple[int, str]] = RETENTION_THRESHOLDS) -> DataFrame:
    """Retention measures per patient, assigned therapist name, specialty and frequency.

    Every assignment pairs with all of its patient's appointments and their notes, so
    the appointment-and-note rows are summarised per patient first and the summary is
    then repeated per assignment row.
    """
    cur = current_appointments(t, ("patient_id", "appointment_date", "status"))
    notes = t.therapy_sessions.select("appointment_id", valid_score("progress_score").alias("score"))
    rows = cur.join(notes, "appointment_id", "left")
    per = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") == COMPLETED).alias("_completed"),
        F.count_if(F.col("status").isin(list(MISSED_STATUSES))).alias("_missed"),
        F.max("appointment_date").alias("_last"),
        F.sum("score").alias("_sum"), F.count("score").alias("_cnt"))
    paired = _assigned(t).join(per, "patient_id")
    out = paired.groupBy(F.col("patient_id"), F.col("patient_name").alias("name"), "age", "gender",
                         "insurance_type", "referral_source", "therapist_name", "specialty", "frequency").agg(
        F.sum("_rows").cast("long").alias("total_appointments"),
        F.sum("_completed").cast("long").alias("completed"),
        F.sum("_missed").cast("long").alias("missed"),
        F.max("_last").alias("last_appointment"),
        F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    days = F.datediff(F.lit(as_of), F.to_date("last_appointment"))
    out = (out.withColumn("miss_rate", percent("missed", "total_appointments"))
           .withColumn("days_inactive", days)
           .withColumn("retention_status", recency_label("days_inactive", thresholds, ACTIVE))
           .withColumn("avg_progress_score", rounded_mean("_sum", "_cnt")))
    return out.select(*RETENTION_COLUMNS)


def export_session_extract(t: ClinicTables, path: str) -> DataFrame:
    """Write the session extract as Parquet with one folder per appointment month; return it read back."""
    df = session_extract(t).withColumn("appointment_month", month_label("appointment_date"))
    back = write_extract(df, path, partition_by=["appointment_month"])
    return back.select(*SESSION_EXTRACT_COLUMNS)


def export_retention_extract(t: ClinicTables, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Write the retention extract as one Parquet table; return it read back."""
    return write_extract(retention_extract(t, as_of), path)


def session_extract_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the session extract under the shared folder, partitioned by appointment month."""
    return export_session_extract(load_tables(spark, location), output_path(spark, location, "exports", "session_extract"))


def retention_extract_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the retention extract for 2025-06-30 under the shared folder."""
    return export_retention_extract(load_tables(spark, location), output_path(spark, location, "exports", "retention_extract"))


# Reference SQL (DuckDB, tables registered under their own names) stating what the
# reports above return; the tests compare each report with it.
_ASSIGNED = """patients p JOIN (SELECT DISTINCT patient_id, therapist_id, frequency FROM care_assignments) ca
     ON p.patient_id = ca.patient_id JOIN therapists t ON ca.therapist_id = t.therapist_id"""

RETENTION_EXTRACT_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT p.patient_id, p.name, p.age, p.gender, p.insurance_type, p.referral_source, t.name AS therapist_name,
             t.specialty, ca.frequency, a.appointment_date, a.status, {SCORE_SQL} AS score
      FROM {_ASSIGNED}
           JOIN cur a ON a.patient_id = p.patient_id
           LEFT JOIN therapy_sessions s ON s.appointment_id = a.appointment_id),
g AS (SELECT patient_id, name, age, gender, insurance_type, referral_source, therapist_name, specialty, frequency,
             count(*) AS total_appointments, count(*) FILTER (WHERE status = 'Completed') AS completed,
             count(*) FILTER (WHERE status IN ('Canceled', 'No-show')) AS missed,
             max(appointment_date) AS last_appointment, sum(score) AS ss, count(score) AS sn
      FROM r GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9)
SELECT patient_id, name, age, gender, insurance_type, referral_source, therapist_name, specialty, frequency,
       total_appointments, completed, missed, {pct('missed', 'total_appointments')} AS miss_rate, last_appointment,
       CAST(date_diff('day', CAST(last_appointment AS DATE), DATE '2025-06-30') AS INTEGER) AS days_inactive,
       CASE WHEN date_diff('day', CAST(last_appointment AS DATE), DATE '2025-06-30') > 90 THEN 'Churned'
            WHEN date_diff('day', CAST(last_appointment AS DATE), DATE '2025-06-30') > 45 THEN 'At Risk'
            ELSE 'Active' END AS retention_status,
       {mean('ss', 'sn')} AS avg_progress_score
FROM g
"""
