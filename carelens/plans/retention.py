"""Attendance, churn and retention reports over current appointments.

Appointment counts are aggregated to the patient (or patient and weekday) grain
before joining patients or assignments, so the walk-in pseudo-patient, which holds
a large share of all appointments, reaches every join as a handful of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import month_label, percent, rounded_mean, weekday_name
from carelens.operators.breakdown import status_breakdown
from carelens.operators.recency import recency_label
from carelens.operators.sequence import condition_runs, gap_episodes, next_later
from carelens.plans.common import (
    ACTIVE,
    AS_OF,
    AT_RISK,
    CHURNED,
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    RETENTION_THRESHOLDS,
    current_appointments,
    distinct_assignments,
    report,
)
from carelens.plans.sql_fragments import CURRENT_CTE, mean, pct
from carelens.schema import CANCELED, COMPLETED, MISSED_STATUSES, NO_SHOW, SCHEDULED
from carelens.sources.tables import ClinicTables

OUTCOME_CLASSES = {"completed": (COMPLETED,), "canceled": (CANCELED,), "no_shows": (NO_SHOW,)}
MISSED_CLASS = {"missed": MISSED_STATUSES}


def outcome_counts(df: DataFrame, by: list, total: str = "total_appointments",
                   extra: tuple[Column, ...] = ()) -> DataFrame:
    """Per ``by`` group: all appointments, Completed, Canceled and No-show counts."""
    return status_breakdown(df, by, "status", OUTCOME_CLASSES, total=total, extra=extra)


def _sum_counts(names: list[str]) -> list[Column]:
    return [F.sum(n).cast("long").alias(n) for n in names]


@report
def patient_churn(t: ClinicTables, as_of: dt.date = AS_OF,
                  thresholds: Sequence[tuple[int, str]] = RETENTION_THRESHOLDS) -> DataFrame:
    """Per patient with an appointment: last visit, attendance, miss rate, idle days and label."""
    cur = current_appointments(t, ("patient_id", "appointment_date", "status"))
    per = status_breakdown(cur, ["patient_id"], "status",
                           {"completed": (COMPLETED,), "missed": MISSED_STATUSES}, total="total_appointments",
                           extra=[F.to_date(F.max("appointment_date")).alias("last_appointment")])
    out = per.join(t.patients.select("patient_id", "name", "insurance_type", "referral_source", "enrollment_date"),
                   "patient_id")
    days = F.datediff(F.lit(as_of), F.col("last_appointment"))
    out = out.withColumn("miss_rate", percent("missed", "total_appointments"))
    out = out.withColumn("days_since_last_visit", days)
    out = out.withColumn("retention_status", recency_label("days_since_last_visit", thresholds, ACTIVE))
    return out.select("patient_id", "name", "insurance_type", "referral_source", "enrollment_date",
                      "last_appointment", "total_appointments", "completed", "missed", "miss_rate",
                      "days_since_last_visit", "retention_status")


def _churn_counts(churn: DataFrame, by: list[str]) -> DataFrame:
    out = status_breakdown(churn, by, "retention_status",
                           {"active": (ACTIVE,), "at_risk": (AT_RISK,), "churned": (CHURNED,)},
                           total="total_patients")
    return out.withColumn("churn_rate", percent("churned", "total_patients"))


@report
def churn_by_insurance(t: ClinicTables, as_of: dt.date = AS_OF,
                       thresholds: Sequence[tuple[int, str]] = RETENTION_THRESHOLDS) -> DataFrame:
    """Active, at-risk and churned patients and churn rate per insurance type."""
    out = _churn_counts(patient_churn(t, as_of, thresholds), ["insurance_type"])
    return out.select("insurance_type", "total_patients", "active", "at_risk", "churned", "churn_rate")


@report
def churn_by_insurance_referral(t: ClinicTables, as_of: dt.date = AS_OF,
                                thresholds: Sequence[tuple[int, str]] = RETENTION_THRESHOLDS) -> DataFrame:
    """Retention label counts and churn rate per insurance type and referral source."""
    out = _churn_counts(patient_churn(t, as_of, thresholds), ["insurance_type", "referral_source"])
    return out.select("insurance_type", "referral_source", "total_patients", "active", "at_risk",
                      "churned", "churn_rate")


@report
def weekday_volume(t: ClinicTables) -> DataFrame:
    """Appointment volume and completion rate per weekday, over all current appointments."""
    cur = current_appointments(t, ("appointment_date", "status"))
    out = outcome_counts(cur, [weekday_name("appointment_date").alias("day_of_week")])
    out = out.withColumn("completion_rate", percent("completed", "total_appointments"))
    return out.select("day_of_week", "total_appointments", "completed", "canceled", "no_shows", "completion_rate")


@report
def miss_rate_by_weekday(t: ClinicTables) -> DataFrame:
    """Outcomes and miss rate by weekday and assigned frequency, pairing on patient only.

    Each appointment counts once per distinct assignment row of its patient. Counts
    are taken per (patient, weekday) first, then multiplied out by the join.
    """
    cur = current_appointments(t, ("patient_id", "appointment_date", "status"))
    per = outcome_counts(cur, ["patient_id", weekday_name("appointment_date").alias("day_of_week")])
    paired = per.join(distinct_assignments(t).select("patient_id", "frequency"), "patient_id")
    counts = ["total_appointments", "completed", "canceled", "no_shows"]
    out = paired.groupBy("day_of_week", "frequency").agg(*_sum_counts(counts))
    out = out.withColumn("miss_rate", percent(F.col("canceled") + F.col("no_shows"), "total_appointments"))
    return out.select("day_of_week", "frequency", *counts, "miss_rate")


@report
def miss_rate_by_weekday_insurance(t: ClinicTables) -> DataFrame:
    """Miss rate by weekday, insurance type and the frequency of the matching assignment.

    Each appointment counts once; the frequency comes from the assignment with the
    same patient and therapist (NULL when there is none).
    """
    cur = current_appointments(t, ("patient_id", "therapist_id", "appointment_date", "status"))
    per = outcome_counts(cur, ["patient_id", "therapist_id", weekday_name("appointment_date").alias("day_of_week")])
    per = per.join(t.patients.select("patient_id", "insurance_type"), "patient_id")
    freq = distinct_assignments(t).dropDuplicates(["patient_id", "therapist_id"])
    per = per.join(freq, ["patient_id", "therapist_id"], "left")
    counts = ["total_appointments", "completed", "canceled", "no_shows"]
    out = per.groupBy("day_of_week", "insurance_type", "frequency").agg(*_sum_counts(counts))
    out = out.withColumn("miss_rate", percent(F.col("canceled") + F.col("no_shows"), "total_appointments"))
    return out.select("day_of_week", "insurance_type", "frequency", *counts, "miss_rate")


@report
def attendance_risk(t: ClinicTables, high: float = 25, medium: float = 15) -> DataFrame:
    """Per patient: missed share of appointments and a risk level from the rounded rate."""
    cur = current_appointments(t, ("patient_id", "status"))
    per = status_breakdown(cur, ["patient_id"], "status", MISSED_CLASS, total="total_appointments")
    per = per.join(t.patients.select("patient_id"), "patient_id", "left_semi")
    rate = percent("missed", "total_appointments")
    per = per.withColumn("miss_rate", rate)
    level = (F.when(F.col("miss_rate") > high, HIGH_RISK)
             .when(F.col("miss_rate") > medium, MEDIUM_RISK).otherwise(LOW_RISK))
    return per.select("patient_id", "total_appointments", "missed", "miss_rate", level.alias("risk_level"))


@report
def attendance_risk_breakdown(t: ClinicTables) -> DataFrame:
    """Patients per attendance risk level by insurance type, referral source and therapist."""
    risk = attendance_risk(t).select("patient_id", "risk_level")
    pats = risk.join(t.patients.select("patient_id", "insurance_type", "referral_source"), "patient_id")
    by_type = pats.select(F.lit("insurance_type").alias("dimension"), F.col("insurance_type").alias("value"),
                          "patient_id", "risk_level")
    by_ref = pats.select(F.lit("referral_source").alias("dimension"), F.col("referral_source").alias("value"),
                         "patient_id", "risk_level")
    names = (distinct_assignments(t).select("patient_id", "therapist_id")
             .join(t.therapists.select("therapist_id", "name"), "therapist_id")
             .select("patient_id", "name").distinct())
    by_ther = (risk.join(names, "patient_id", "left")
               .select(F.lit("therapist").alias("dimension"), F.col("name").alias("value"),
                       "patient_id", "risk_level"))
    long = reduce(DataFrame.unionByName, [by_type, by_ref, by_ther])
    out = long.groupBy("dimension", "value", "risk_level").agg(F.count_distinct("patient_id").alias("patients"))
    total = F.sum("patients").over(Window.partitionBy("dimension", "value"))
    return out.select("dimension", "value", "risk_level", "patients",
                      percent(F.col("patients"), total).alias("patient_share"))


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


@report
def enrollment_cohort_retention(t: ClinicTables, as_of: dt.date = AS_OF, horizon: int = 12) -> DataFrame:
    """Share of each enrollment-month cohort with a completed visit k months later (k = 0..12)."""
    pats = t.patients.filter(F.col("enrollment_date").isNotNull()).select(
        "patient_id", _month_index(F.col("enrollment_date")).alias("_cohort"))
    sizes = pats.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    limit = as_of.year * 12 + as_of.month - 1
    grid = (sizes.withColumn("month_offset", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
            .filter(F.col("_cohort") + F.col("month_offset") <= limit))
    cur = current_appointments(t, ("patient_id", "appointment_date", "status"))
    seen = (cur.filter(F.col("status") == COMPLETED)
            .select("patient_id", _month_index(F.col("appointment_date")).alias("_m")).distinct())
    retained = (seen.join(pats, "patient_id")
                .withColumn("month_offset", (F.col("_m") - F.col("_cohort")).cast("int"))
                .filter(F.col("month_offset").between(0, horizon))
                .groupBy("_cohort", "month_offset").agg(F.count(F.lit(1)).alias("retained")))
    out = grid.join(retained, ["_cohort", "month_offset"], "left")
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_cohort") / 12), F.col("_cohort") % 12 + 1)
    return out.select(cohort.alias("cohort"), F.col("month_offset").cast("int").alias("month_offset"),
                      "cohort_size", F.coalesce("retained", F.lit(0)).alias("retained"),
                      percent(F.coalesce("retained", F.lit(0)), "cohort_size").alias("retention_pct"))


@report
def rebooking_after_miss(t: ClinicTables, as_of: dt.date = AS_OF, within_days: int = 14) -> DataFrame:
    """Share of missed appointments followed by another booking within 14 days, per month."""
    cur = current_appointments(t, ("patient_id", "appointment_date", "status"))
    with_next = next_later(cur.select("patient_id", "appointment_date", "status"), "patient_id",
                           "appointment_date", "next_booking")
    missed = with_next.filter(F.col("status").isin(list(MISSED_STATUSES))
                              & (F.to_date("appointment_date") <= F.lit(as_of)))
    rebooked = F.col("next_booking") <= F.col("appointment_date") + F.make_interval(days=F.lit(within_days))
    out = missed.groupBy(month_label("appointment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("missed"), F.count_if(rebooked).alias("rebooked"))
    return out.withColumn("rebook_rate", percent("rebooked", "missed"))


@report
def no_show_streaks(t: ClinicTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Longest run of consecutive missed appointments per patient, its start and runs of 2+."""
    cur = current_appointments(t, ("patient_id", "appointment_date", "status"))
    past = cur.filter(F.col("status").isin([COMPLETED, CANCELED, NO_SHOW])
                      & (F.to_date("appointment_date") <= F.lit(as_of)))
    runs = condition_runs(past, "patient_id", "appointment_date", ["appointment_id"],
                          F.col("status").isin(list(MISSED_STATUSES)), "appointment_date", parts=t.parts("appointments"))
    best = F.max(F.struct(F.col("length"), -F.col("first_position"), F.col("start")))
    out = runs.groupBy("patient_id").agg(best.alias("_best"), F.count_if(F.col("length") >= 2).alias("streaks"))
    return out.select("patient_id", F.col("_best.length").cast("int").alias("longest_streak"),
                      F.col("_best.start").alias("streak_start"), "streaks")


@report
def treatment_episodes(t: ClinicTables, gap_days: int = 90) -> DataFrame:
    """Completed appointments split into episodes separated by gaps over 90 days."""
    cur = current_appointments(t, ("patient_id", "appointment_date", "status"))
    done = cur.filter(F.col("status") == COMPLETED).select("patient_id", F.to_date("appointment_date").alias("_day"))
    ep = gap_episodes(done, "patient_id", "_day", gap_days, events="visits")
    return ep.select("patient_id", "episode_number", "start_date", "end_date", "visits",
                     F.datediff("end_date", "start_date").alias("span_days"))


@report
def referral_outcomes(t: ClinicTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Per referral source: patients, mean completed visits, mean score change, churned share."""
    from carelens.plans.progress import patient_progress_change

    churn = patient_churn(t, as_of).select("patient_id", "referral_source", "completed", "retention_status")
    change = patient_progress_change(t).select("patient_id", "change")
    joined = churn.join(change, "patient_id", "left")
    out = joined.groupBy("referral_source").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("completed").alias("_completed"),
        F.sum("change").alias("_change"),
        F.count("change").alias("_changes"),
        F.count_if(F.col("retention_status") == CHURNED).alias("_churned"))
    return out.select("referral_source", "patients",
                      rounded_mean("_completed", "patients").alias("avg_completed"),
                      rounded_mean("_change", "_changes").alias("avg_change"),
                      percent("_churned", "patients").alias("churned_pct"))


# Reference SQL (DuckDB, tables registered under their own names) stating what the
# reports above return; the tests compare each report with it.
_MISSED = "status IN ('Canceled', 'No-show')"

_CHURN = f"""
WITH {CURRENT_CTE},
g AS (SELECT patient_id, CAST(max(appointment_date) AS DATE) AS last_appointment, count(*) AS total,
             count(*) FILTER (WHERE status = 'Completed') AS completed, count(*) FILTER (WHERE {_MISSED}) AS missed
      FROM cur GROUP BY 1),
churn AS (
    SELECT p.patient_id, p.name, p.insurance_type, p.referral_source, p.enrollment_date, g.last_appointment,
           g.total AS total_appointments, g.completed, g.missed, {pct('g.missed', 'g.total')} AS miss_rate,
           CAST(date_diff('day', g.last_appointment, DATE '2025-06-30') AS INTEGER) AS days_since_last_visit,
           CASE WHEN date_diff('day', g.last_appointment, DATE '2025-06-30') > 90 THEN 'Churned'
                WHEN date_diff('day', g.last_appointment, DATE '2025-06-30') > 45 THEN 'At Risk'
                ELSE 'Active' END AS retention_status
    FROM g JOIN patients p ON g.patient_id = p.patient_id)"""

PATIENT_CHURN_SQL = f"{_CHURN}\nSELECT * FROM churn\n"


def _churn_counts_sql(keys: str) -> str:
    return f"""{_CHURN}
SELECT {keys}, count(*) AS total_patients,
       count(*) FILTER (WHERE retention_status = 'Active') AS active,
       count(*) FILTER (WHERE retention_status = 'At Risk') AS at_risk,
       count(*) FILTER (WHERE retention_status = 'Churned') AS churned,
       {pct("count(*) FILTER (WHERE retention_status = 'Churned')", 'count(*)')} AS churn_rate
FROM churn GROUP BY {keys}
"""


CHURN_BY_INSURANCE_SQL = _churn_counts_sql("insurance_type")
CHURN_BY_INSURANCE_REFERRAL_SQL = _churn_counts_sql("insurance_type, referral_source")

_OUTCOMES = """count(*) AS total_appointments, count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Canceled') AS canceled, count(*) FILTER (WHERE status = 'No-show') AS no_shows"""

WEEKDAY_VOLUME_SQL = f"""
WITH {CURRENT_CTE}
SELECT dayname(appointment_date) AS day_of_week, {_OUTCOMES},
       {pct("count(*) FILTER (WHERE status = 'Completed')", 'count(*)')} AS completion_rate
FROM cur GROUP BY 1
"""

MISS_RATE_BY_WEEKDAY_SQL = f"""
WITH {CURRENT_CTE}
SELECT dayname(a.appointment_date) AS day_of_week, c.frequency, {_OUTCOMES},
       {pct(f'count(*) FILTER (WHERE {_MISSED})', 'count(*)')} AS miss_rate
FROM cur a JOIN (SELECT DISTINCT patient_id, therapist_id, frequency FROM care_assignments) c
     ON a.patient_id = c.patient_id
GROUP BY 1, 2
"""

MISS_RATE_BY_WEEKDAY_INSURANCE_SQL = f"""
WITH {CURRENT_CTE}
SELECT dayname(a.appointment_date) AS day_of_week, p.insurance_type, c.frequency, {_OUTCOMES},
       {pct(f'count(*) FILTER (WHERE {_MISSED})', 'count(*)')} AS miss_rate
FROM cur a JOIN patients p ON a.patient_id = p.patient_id
     LEFT JOIN (SELECT DISTINCT patient_id, therapist_id, frequency FROM care_assignments) c
     ON a.patient_id = c.patient_id AND a.therapist_id = c.therapist_id
GROUP BY 1, 2, 3
"""

_RISK = f"""
WITH {CURRENT_CTE},
g AS (SELECT patient_id, count(*) AS total_appointments, count(*) FILTER (WHERE {_MISSED}) AS missed
      FROM cur WHERE patient_id IN (SELECT patient_id FROM patients) GROUP BY 1),
risk AS (SELECT patient_id, total_appointments, missed, {pct('missed', 'total_appointments')} AS miss_rate FROM g),
r AS (SELECT *, CASE WHEN miss_rate > 25 THEN 'High Risk' WHEN miss_rate > 15 THEN 'Medium Risk'
                     ELSE 'Low Risk' END AS risk_level FROM risk)"""

ATTENDANCE_RISK_SQL = f"{_RISK}\nSELECT * FROM r\n"

ATTENDANCE_RISK_BREAKDOWN_SQL = f"""{_RISK},
pr AS (SELECT r.patient_id, r.risk_level, p.insurance_type, p.referral_source
       FROM r JOIN patients p ON r.patient_id = p.patient_id),
names AS (SELECT DISTINCT c.patient_id, t.name FROM care_assignments c JOIN therapists t ON c.therapist_id = t.therapist_id),
l AS (SELECT 'insurance_type' AS dimension, insurance_type AS value, patient_id, risk_level FROM pr
      UNION ALL SELECT 'referral_source', referral_source, patient_id, risk_level FROM pr
      UNION ALL SELECT 'therapist', n.name, r.patient_id, r.risk_level FROM r LEFT JOIN names n ON n.patient_id = r.patient_id),
g2 AS (SELECT dimension, value, risk_level, count(DISTINCT patient_id) AS patients FROM l GROUP BY 1, 2, 3)
SELECT dimension, value, risk_level, patients,
       {pct('patients', 'sum(patients) OVER (PARTITION BY dimension, value)')} AS patient_share
FROM g2
"""

ENROLLMENT_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_CTE},
pc AS (SELECT patient_id, year(enrollment_date) * 12 + month(enrollment_date) - 1 AS ci
       FROM patients WHERE enrollment_date IS NOT NULL),
sz AS (SELECT ci, count(*) AS n FROM pc GROUP BY 1),
grid AS (SELECT ci, k, n FROM sz, range(0, 13) r(k) WHERE ci + k <= 2025 * 12 + 6 - 1),
ret AS (SELECT pc.ci, year(a.appointment_date) * 12 + month(a.appointment_date) - 1 - pc.ci AS k,
               count(DISTINCT a.patient_id) AS retained
        FROM cur a JOIN pc ON a.patient_id = pc.patient_id WHERE a.status = 'Completed' GROUP BY 1, 2)
SELECT printf('%04d-%02d', grid.ci // 12, grid.ci % 12 + 1) AS cohort, CAST(grid.k AS INTEGER) AS month_offset,
       grid.n AS cohort_size, coalesce(ret.retained, 0) AS retained,
       {pct('coalesce(ret.retained, 0)', 'grid.n')} AS retention_pct
FROM grid LEFT JOIN ret ON grid.ci = ret.ci AND grid.k = ret.k
"""

REBOOKING_AFTER_MISS_SQL = f"""
WITH {CURRENT_CTE},
m AS (SELECT m.*, EXISTS (SELECT 1 FROM cur o WHERE o.patient_id = m.patient_id
                                AND o.appointment_date > m.appointment_date
                                AND o.appointment_date <= m.appointment_date + INTERVAL 14 DAY) AS rebooked
      FROM cur m WHERE {_MISSED} AND CAST(appointment_date AS DATE) <= DATE '2025-06-30')
SELECT strftime(appointment_date, '%Y-%m') AS month, count(*) AS missed, count(*) FILTER (WHERE rebooked) AS rebooked,
       {pct('count(*) FILTER (WHERE rebooked)', 'count(*)')} AS rebook_rate
FROM m GROUP BY 1
"""

NO_SHOW_STREAKS_SQL = f"""
WITH {CURRENT_CTE},
x AS (SELECT patient_id, appointment_date, {_MISSED} AS miss,
             row_number() OVER w AS rn,
             sum(CASE WHEN {_MISSED} THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS kept_before
      FROM cur WHERE status IN ('Completed', 'Canceled', 'No-show') AND CAST(appointment_date AS DATE) <= DATE '2025-06-30'
      WINDOW w AS (PARTITION BY patient_id ORDER BY appointment_date, appointment_id)),
runs AS (SELECT patient_id, kept_before, count(*) AS len, min(rn) AS first_rn FROM x WHERE miss GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY len DESC, first_rn) AS k FROM runs)
SELECT b.patient_id, CAST(b.len AS INTEGER) AS longest_streak, x.appointment_date AS streak_start,
       (SELECT count(*) FROM runs r WHERE r.patient_id = b.patient_id AND r.len >= 2) AS streaks
FROM best b JOIN x ON x.patient_id = b.patient_id AND x.rn = b.first_rn
WHERE b.k = 1
"""

TREATMENT_EPISODES_SQL = f"""
WITH {CURRENT_CTE},
d AS (SELECT patient_id, appointment_id, CAST(appointment_date AS DATE) AS day FROM cur WHERE status = 'Completed'),
x AS (SELECT *, lag(day) OVER (PARTITION BY patient_id ORDER BY day, appointment_id) AS prev FROM d),
y AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('day', prev, day) > 90 THEN 1 ELSE 0 END)
                OVER (PARTITION BY patient_id ORDER BY day, appointment_id ROWS UNBOUNDED PRECEDING) AS ep FROM x)
SELECT patient_id, CAST(ep AS INTEGER) AS episode_number, min(day) AS start_date, max(day) AS end_date,
       count(*) AS visits, CAST(date_diff('day', min(day), max(day)) AS INTEGER) AS span_days
FROM y GROUP BY 1, 2
"""


def _referral_sql() -> str:
    from carelens.plans.progress import PROGRESS_CHANGE_CTE

    return f"""{_CHURN}, {PROGRESS_CHANGE_CTE}
SELECT c.referral_source, count(*) AS patients,
       {mean('sum(c.completed)', 'count(*)')} AS avg_completed,
       {mean('sum(pc.change)', 'count(pc.change)')} AS avg_change,
       {pct("count(*) FILTER (WHERE c.retention_status = 'Churned')", 'count(*)')} AS churned_pct
FROM churn c LEFT JOIN progress_change pc ON pc.patient_id = c.patient_id
GROUP BY 1
"""

REFERRAL_OUTCOMES_SQL = _referral_sql()


#: Days between the visits that each assignment frequency plans.
VISIT_INTERVALS = {"Weekly": 7, "Biweekly": 14, "Monthly": 31}


@report
def recall_list(t: ClinicTables, as_of: dt.date = AS_OF, churned_after: int = 90) -> DataFrame:
    """Patients overdue for their planned visit with nothing booked, to be called before they drop out.

    One row per assignment whose last completed visit lies further back than planned, but at most ``churned_after`` days.
    """
    day = F.to_date("appointment_date")
    visits = current_appointments(t, ("patient_id", "therapist_id", "appointment_date", "status")).groupBy(
        "patient_id", "therapist_id").agg(
        F.max(F.when((F.col("status") == COMPLETED) & (day <= F.lit(as_of)), day)).alias("last_visit"),
        F.count_if((F.col("status") == SCHEDULED) & (day > F.lit(as_of))).alias("booked"))
    booked = visits.filter("booked > 0").select("patient_id").distinct()
    planned = F.create_map(*[F.lit(x) for pair in VISIT_INTERVALS.items() for x in pair])[F.col("frequency")]
    plans = t.care_assignments.filter(F.col("frequency").isin(list(VISIT_INTERVALS))).distinct()
    out = plans.join(visits, ["patient_id", "therapist_id"]).withColumn(
        "days_since_visit", F.datediff(F.lit(as_of), "last_visit"))
    out = out.withColumn("days_overdue", F.col("days_since_visit") - planned)
    out = out.filter((F.col("days_overdue") > 0) & (F.col("days_since_visit") <= churned_after))
    out = out.join(booked, "patient_id", "left_anti").join(t.patients.select("patient_id", "name"), "patient_id")
    return out.select("patient_id", "therapist_id", "name", "frequency", "last_visit", "days_since_visit", "days_overdue")


RECALL_LIST_SQL = f"""
WITH {CURRENT_CTE},
x AS (SELECT DISTINCT patient_id, therapist_id, frequency,
             CASE frequency WHEN 'Weekly' THEN 7 WHEN 'Biweekly' THEN 14 WHEN 'Monthly' THEN 31 END AS every,
             (SELECT max(CAST(appointment_date AS DATE)) FROM cur
              WHERE cur.patient_id = c.patient_id AND cur.therapist_id = c.therapist_id AND status = 'Completed'
                AND CAST(appointment_date AS DATE) <= DATE '2025-06-30') AS last_visit
      FROM care_assignments c),
d AS (SELECT *, CAST(date_diff('day', last_visit, DATE '2025-06-30') AS INTEGER) AS days_since_visit FROM x)
SELECT d.patient_id, therapist_id, name, frequency, last_visit, days_since_visit, days_since_visit - every AS days_overdue
FROM d JOIN patients p ON p.patient_id = d.patient_id
WHERE days_since_visit > every AND days_since_visit <= 90
  AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.patient_id = d.patient_id AND status = 'Scheduled'
                  AND CAST(appointment_date AS DATE) > DATE '2025-06-30')
"""
