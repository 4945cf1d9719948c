"""Progress-score reports: trajectories, risk, effectiveness and milestones.

A patient's sessions are the notes whose current appointment has that patient_id,
ordered by date_completed (NULL first) and then session_id. Scores outside 1-10
count as unknown. Per-patient ordering uses the day-bucketed sequence operator, so
a patient with a very large history is never numbered inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import (
    day_number,
    half_up_quotient,
    month_label,
    percent,
    rounded_mean,
    valid_score,
)
from carelens.operators.bands import band_label
from carelens.operators.ranking import leaderboard
from carelens.operators.sequence import daily_sequence, first_last, steps_to_milestone
from carelens.operators.breakdown import status_breakdown
from carelens.plans.common import (
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    current_appointments,
    report,
    sessions_with_appointments,
)
from carelens.plans.sql_fragments import CURRENT_CTE, SCORE_SQL, half_up, mean, pct
from carelens.schema import MISSED_STATUSES
from carelens.sources.tables import ClinicTables

FIRST_SESSION = "First Session"
IMPROVING = "Improving"
STABLE = "Stable"
DECLINING = "Declining"


def _scored_sessions(t: ClinicTables, columns: tuple[str, ...] = ("patient_id",)) -> DataFrame:
    s = sessions_with_appointments(t, columns)
    return s.withColumn("progress_score", valid_score("progress_score"))


def _session_order() -> Column:
    return F.struct(day_number("date_completed"), F.col("session_id"))


@report
def progress_trajectory(t: ClinicTables) -> DataFrame:
    """Each session with its number in the patient's history, the previous score and a trend."""
    s = _scored_sessions(t)
    seq = daily_sequence(s, "patient_id", "date_completed", ["session_id"],
                         previous={"prev_score": "progress_score"}, position="session_number")
    seq = seq.join(t.patients.select("patient_id", "name"), "patient_id")
    score, prev = F.col("progress_score"), F.col("prev_score")
    trend = (F.when(prev.isNull(), FIRST_SESSION).when(score > prev, IMPROVING)
             .when(score == prev, STABLE).otherwise(DECLINING))
    return seq.select("patient_id", "name", "session_id", "session_number", "date_completed",
                      "progress_score", "prev_score", trend.alias("trend"))


@report
def specialty_progress(t: ClinicTables) -> DataFrame:
    """Monthly sessions and mean score per specialty, with the change from its previous month."""
    from pyspark.sql import Window

    s = _scored_sessions(t, ("therapist_id",)).filter(F.col("date_completed").isNotNull())
    per = s.groupBy("therapist_id", month_label("date_completed").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("progress_score").alias("_sum"),
        F.count("progress_score").alias("_cnt"))
    per = per.join(t.therapists.select("therapist_id", "specialty"), "therapist_id")
    out = per.groupBy("month", "specialty").agg(
        F.sum("sessions").cast("long").alias("sessions"), F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    w = Window.partitionBy("specialty").orderBy("month")
    s0, c0 = F.lag("_sum").over(w).cast("decimal(38,0)"), F.lag("_cnt").over(w).cast("decimal(38,0)")
    s1, c1 = F.col("_sum").cast("decimal(38,0)"), F.col("_cnt").cast("decimal(38,0)")
    diff = F.when((c0 > 0) & (c1 > 0), half_up_quotient((s1 * c0 - s0 * c1) * 100, c1 * c0) / F.lit(100))
    return out.select("month", "specialty", "sessions",
                      rounded_mean("_sum", "_cnt").alias("avg_progress_score"), diff.alias("score_change"))


@report
def patient_progress_change(t: ClinicTables) -> DataFrame:
    """Per patient with a session: first and last known score, their difference, sessions, dates."""
    s = _scored_sessions(t)
    known = F.when(F.col("progress_score").isNotNull(), _session_order())
    per = s.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("date_completed").alias("first_date"), F.max("date_completed").alias("last_date"),
        F.min_by("progress_score", known).alias("first_score"),
        F.max_by("progress_score", known).alias("last_score"))
    per = per.join(t.patients.select("patient_id"), "patient_id", "left_semi")
    return per.select("patient_id", "sessions", "first_date", "last_date", "first_score", "last_score",
                      (F.col("last_score") - F.col("first_score")).alias("change"))


def _miss_rates(t: ClinicTables) -> DataFrame:
    cur = current_appointments(t, ("patient_id", "status"))
    per = status_breakdown(cur, ["patient_id"], "status", {"missed": MISSED_STATUSES}, total="_appts")
    return per.select("patient_id", percent("missed", "_appts").alias("miss_rate"))


def _patient_therapist_scores(t: ClinicTables, s: DataFrame) -> DataFrame:
    """Per patient, therapist name and specialty: sessions and the mean score (2 places)."""
    per = s.groupBy("patient_id", "therapist_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("progress_score").alias("_sum"), F.count("progress_score").alias("_cnt"))
    per = per.join(t.therapists.select("therapist_id", F.col("name").alias("therapist_name"), "specialty"),
                   "therapist_id")
    out = per.groupBy("patient_id", "therapist_name", "specialty").agg(
        F.sum("_n").cast("long").alias("total_sessions"), F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    return out.withColumn("avg_score", rounded_mean("_sum", "_cnt")).drop("_sum", "_cnt")


def _risk_level(flag_a: Column, flag_b: Column) -> Column:
    a = F.coalesce(flag_a, F.lit(False))
    b = F.coalesce(flag_b, F.lit(False))
    return F.when(a & b, HIGH_RISK).when(a | b, MEDIUM_RISK).otherwise(LOW_RISK)


@report
def patient_risk(t: ClinicTables, miss_threshold: float = 25) -> DataFrame:
    """Risk per patient and therapist, as the practice's original report defines it.

    Its "recent" score is the mean over all of the patient's sessions, whatever the
    therapist; flag A compares it with the pair's mean, flag B checks the miss rate.
    """
    s = _scored_sessions(t, ("patient_id", "therapist_id"))
    overall = s.groupBy("patient_id").agg(
        rounded_mean(F.sum("progress_score"), F.count("progress_score")).alias("recent_avg_score"))
    pairs = _patient_therapist_scores(t, s)
    out = (pairs.join(overall, "patient_id").join(_miss_rates(t), "patient_id", "left")
           .join(t.patients.select("patient_id", "name", "insurance_type"), "patient_id"))
    level = _risk_level(F.col("recent_avg_score") < F.col("avg_score"), F.col("miss_rate") > miss_threshold)
    return out.select("patient_id", "name", "insurance_type", "therapist_name", "specialty", "total_sessions",
                      "avg_score", "recent_avg_score", "miss_rate", level.alias("risk_level"))


@report
def patient_risk_recent(t: ClinicTables, n: int = 3, miss_threshold: float = 25) -> DataFrame:
    """Risk per patient and therapist comparing the last ``n`` session scores with the first ``n``."""
    s = _scored_sessions(t, ("patient_id", "therapist_id"))
    # with the score as last tie-break, all that the sequence does needs the same columns, and so a single shuffle
    seq = daily_sequence(s.select("patient_id", "session_id", "date_completed", "progress_score"),
                         "patient_id", "date_completed", ["session_id", "progress_score"], position="_pos", total="_total",
                         parts=t.parts("therapy_sessions"), ends=n)
    early = F.col("_pos") <= n
    late = F.col("_pos") > F.col("_total") - n
    score = F.col("progress_score")
    ends = seq.groupBy("patient_id").agg(
        rounded_mean(F.sum(F.when(early, score)), F.count(F.when(early, score))).alias("early_avg_score"),
        rounded_mean(F.sum(F.when(late, score)), F.count(F.when(late, score))).alias("recent_avg_score"))
    pairs = _patient_therapist_scores(t, s)
    out = (pairs.join(ends, "patient_id").join(_miss_rates(t), "patient_id", "left")
           .join(t.patients.select("patient_id", "name", "insurance_type"), "patient_id"))
    level = _risk_level(F.col("recent_avg_score") < F.col("early_avg_score"), F.col("miss_rate") > miss_threshold)
    return out.select("patient_id", "name", "insurance_type", "therapist_name", "specialty", "total_sessions",
                      "avg_score", "early_avg_score", "recent_avg_score", "miss_rate", level.alias("risk_level"))


@report
def therapist_effectiveness(t: ClinicTables, min_sessions: int = 3) -> DataFrame:
    """Mean first, last and gained score of qualifying patients per therapist name and specialty."""
    s = _scored_sessions(t, ("patient_id", "therapist_id"))
    ends = first_last(s.withColumn("_d", day_number("date_completed")), "patient_id", ["_d", "session_id"],
                      "progress_score", first="first_score", last="last_score")
    pairs = (s.groupBy("patient_id", "therapist_id").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= min_sessions)
             .join(t.therapists.select("therapist_id", F.col("name").alias("therapist_name"), "specialty"),
                   "therapist_id")
             .join(ends, "patient_id"))
    gain = F.col("last_score") - F.col("first_score")
    out = pairs.groupBy("therapist_name", "specialty").agg(
        F.count(F.lit(1)).alias("patients_treated"),
        F.sum("first_score").alias("_f"), F.count("first_score").alias("_fc"),
        F.sum("last_score").alias("_l"), F.count("last_score").alias("_lc"),
        F.sum(gain).alias("_g"), F.count(gain).alias("_gc"),
        F.sum("_n").alias("_n"))
    out = out.withColumn("_gain", F.col("_g").cast("double") / F.col("_gc"))
    out = leaderboard(out, {"effectiveness_rank": ("rank", F.desc_nulls_last("_gain"))})
    return out.select("therapist_name", "specialty", "patients_treated",
                      rounded_mean("_f", "_fc").alias("avg_initial_score"),
                      rounded_mean("_l", "_lc").alias("avg_final_score"),
                      rounded_mean("_g", "_gc").alias("avg_improvement"),
                      rounded_mean("_n", "patients_treated", 1).alias("avg_sessions_per_patient"),
                      "effectiveness_rank")


@report
def sessions_to_milestone(t: ClinicTables, score: int = 7) -> DataFrame:
    """Per specialty: sessions patients need before first reaching the milestone score."""
    s = _scored_sessions(t, ("patient_id", "therapist_id"))
    reached = steps_to_milestone(
        s.join(t.therapists.select("therapist_id", "specialty"), "therapist_id", "left"),
        "patient_id", "date_completed", ["session_id"],
        (F.col("progress_score") >= score) & F.col("specialty").isNotNull(), by=["specialty"])
    reached = reached.join(t.patients.select("patient_id"), "patient_id", "left_semi")
    out = reached.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("patients_reaching_7"), F.sum("milestone").alias("_sum"),
        F.min("milestone").alias("fastest"), F.max("milestone").alias("slowest"))
    return out.select("specialty", "patients_reaching_7",
                      rounded_mean("_sum", "patients_reaching_7", 1).alias("avg_sessions_to_milestone"),
                      "fastest", "slowest")


AGE_BANDS = ((18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, 55, "46-55"))
OTHER_AGES = "56+"


@report
def demographic_segments(t: ClinicTables) -> DataFrame:
    """Patients, session-weighted mean score and miss rate per age band and gender."""
    cur = current_appointments(t, ("patient_id", "status"))
    notes = t.therapy_sessions.select("appointment_id", valid_score("progress_score").alias("score"))
    rows = cur.join(notes, "appointment_id", "left")
    per = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("status").isin(list(MISSED_STATUSES))).alias("_missed"),
        F.sum("score").alias("_sum"), F.count("score").alias("_cnt"))
    per = per.join(t.patients.select("patient_id", "age", "gender"), "patient_id")
    out = per.groupBy(band_label("age", AGE_BANDS, OTHER_AGES).alias("age_group"), "gender").agg(
        F.count(F.lit(1)).alias("patient_count"), F.sum("_rows").alias("_rows"), F.sum("_missed").alias("_missed"),
        F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    return out.select("age_group", "gender", "patient_count", rounded_mean("_sum", "_cnt").alias("avg_progress"),
                      percent("_missed", "_rows").alias("miss_rate"))


# Reference SQL (DuckDB, tables registered under their own names) stating what the
# reports above return; the tests compare each report with it.
_MISSED = "status IN ('Canceled', 'No-show')"
_ORDER = "date_completed NULLS FIRST, session_id"
_ORDER_DESC = "date_completed DESC NULLS LAST, session_id DESC"

_SESSIONS = f"""sc AS (
    SELECT a.patient_id, a.therapist_id, s.session_id, s.date_completed, {SCORE_SQL} AS score
    FROM therapy_sessions s JOIN cur a ON s.appointment_id = a.appointment_id)"""

# Per patient with a session: count, first and last dates, first and last known scores.
PROGRESS_CHANGE_CTE = f"""{_SESSIONS},
known AS (SELECT patient_id, score, row_number() OVER (PARTITION BY patient_id ORDER BY {_ORDER}) AS rf,
                 row_number() OVER (PARTITION BY patient_id ORDER BY {_ORDER_DESC}) AS rl
          FROM sc WHERE score IS NOT NULL),
agg AS (SELECT sc.patient_id, count(*) AS sessions, min(date_completed) AS first_date, max(date_completed) AS last_date
        FROM sc JOIN patients p ON p.patient_id = sc.patient_id GROUP BY 1),
progress_change AS (
    SELECT agg.patient_id, agg.sessions, agg.first_date, agg.last_date, f.score AS first_score, l.score AS last_score,
           l.score - f.score AS change
    FROM agg LEFT JOIN known f ON f.patient_id = agg.patient_id AND f.rf = 1
             LEFT JOIN known l ON l.patient_id = agg.patient_id AND l.rl = 1)"""

PATIENT_PROGRESS_CHANGE_SQL = f"""
WITH {CURRENT_CTE}, {PROGRESS_CHANGE_CTE}
SELECT * FROM progress_change
"""

PROGRESS_TRAJECTORY_SQL = f"""
WITH {CURRENT_CTE}, {_SESSIONS},
o AS (SELECT sc.patient_id, p.name, sc.session_id, sc.date_completed, sc.score AS progress_score,
             CAST(row_number() OVER w AS INTEGER) AS session_number, lag(sc.score) OVER w AS prev_score
      FROM sc JOIN patients p ON p.patient_id = sc.patient_id
      WINDOW w AS (PARTITION BY sc.patient_id ORDER BY sc.date_completed NULLS FIRST, sc.session_id))
SELECT patient_id, name, session_id, session_number, date_completed, progress_score, prev_score,
       CASE WHEN prev_score IS NULL THEN 'First Session' WHEN progress_score > prev_score THEN 'Improving'
            WHEN progress_score = prev_score THEN 'Stable' ELSE 'Declining' END AS trend
FROM o
"""

SPECIALTY_PROGRESS_SQL = f"""
WITH {CURRENT_CTE}, {_SESSIONS},
g AS (SELECT strftime(sc.date_completed, '%Y-%m') AS month, t.specialty, count(*) AS sessions,
             sum(score) AS ss, count(score) AS sn
      FROM sc JOIN therapists t ON t.therapist_id = sc.therapist_id
      WHERE sc.date_completed IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(ss) OVER w AS ps, lag(sn) OVER w AS pn FROM g WINDOW w AS (PARTITION BY specialty ORDER BY month))
SELECT month, specialty, sessions, {mean('ss', 'sn')} AS avg_progress_score,
       CASE WHEN pn > 0 AND sn > 0 THEN
            CAST({half_up('(CAST(ss AS HUGEINT) * pn - CAST(ps AS HUGEINT) * sn) * 100', 'CAST(sn AS HUGEINT) * pn')} AS DOUBLE) / 100
       END AS score_change
FROM l
"""

_PAIR_SCORES = f"""
pt AS (SELECT sc.patient_id, p.name, p.insurance_type, t.name AS therapist_name, t.specialty,
              count(*) AS total_sessions, {mean('sum(score)', 'count(score)')} AS avg_score
       FROM sc JOIN patients p ON p.patient_id = sc.patient_id JOIN therapists t ON t.therapist_id = sc.therapist_id
       GROUP BY sc.patient_id, p.name, p.insurance_type, t.name, t.specialty),
pc AS (SELECT patient_id, {pct(f'count(*) FILTER (WHERE {_MISSED})', 'count(*)')} AS miss_rate FROM cur GROUP BY 1)"""


def _risk_case(flag_a: str) -> str:
    a = f"coalesce({flag_a}, false)"
    b = "coalesce(miss_rate > 25, false)"
    return (f"CASE WHEN {a} AND {b} THEN 'High Risk' WHEN {a} OR {b} THEN 'Medium Risk' "
            f"ELSE 'Low Risk' END")


PATIENT_RISK_SQL = f"""
WITH {CURRENT_CTE}, {_SESSIONS}, {_PAIR_SCORES},
rc AS (SELECT patient_id, {mean('sum(score)', 'count(score)')} AS recent_avg_score FROM sc GROUP BY 1)
SELECT pt.patient_id, name, insurance_type, therapist_name, specialty, total_sessions, avg_score, recent_avg_score,
       miss_rate, {_risk_case('recent_avg_score < avg_score')} AS risk_level
FROM pt JOIN rc ON rc.patient_id = pt.patient_id LEFT JOIN pc ON pc.patient_id = pt.patient_id
"""

PATIENT_RISK_RECENT_SQL = f"""
WITH {CURRENT_CTE}, {_SESSIONS}, {_PAIR_SCORES},
o AS (SELECT patient_id, score, row_number() OVER (PARTITION BY patient_id ORDER BY {_ORDER}) AS rf,
             row_number() OVER (PARTITION BY patient_id ORDER BY {_ORDER_DESC}) AS rl FROM sc),
er AS (SELECT patient_id,
              {mean('sum(score) FILTER (WHERE rf <= 3)', 'count(score) FILTER (WHERE rf <= 3)')} AS early_avg_score,
              {mean('sum(score) FILTER (WHERE rl <= 3)', 'count(score) FILTER (WHERE rl <= 3)')} AS recent_avg_score
       FROM o GROUP BY 1)
SELECT pt.patient_id, name, insurance_type, therapist_name, specialty, total_sessions, avg_score, early_avg_score,
       recent_avg_score, miss_rate, {_risk_case('recent_avg_score < early_avg_score')} AS risk_level
FROM pt JOIN er ON er.patient_id = pt.patient_id LEFT JOIN pc ON pc.patient_id = pt.patient_id
"""

THERAPIST_EFFECTIVENESS_SQL = f"""
WITH {CURRENT_CTE}, {_SESSIONS},
fl AS (SELECT patient_id, first(score ORDER BY {_ORDER}) AS fs, first(score ORDER BY {_ORDER_DESC}) AS ls
       FROM sc GROUP BY 1),
pairs AS (SELECT sc.patient_id, t.therapist_id, t.name AS therapist_name, t.specialty, count(*) AS n
          FROM sc JOIN therapists t ON t.therapist_id = sc.therapist_id
          GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3),
g AS (SELECT therapist_name, specialty, count(*) AS patients_treated, sum(fs) AS sf, count(fs) AS cf,
             sum(ls) AS sl, count(ls) AS cl, sum(ls - fs) AS sg, count(ls - fs) AS cg, sum(n) AS sn
      FROM pairs JOIN fl ON fl.patient_id = pairs.patient_id GROUP BY 1, 2)
SELECT therapist_name, specialty, patients_treated, {mean('sf', 'cf')} AS avg_initial_score,
       {mean('sl', 'cl')} AS avg_final_score, {mean('sg', 'cg')} AS avg_improvement,
       {mean('sn', 'patients_treated', 1)} AS avg_sessions_per_patient,
       CAST(rank() OVER (ORDER BY CASE WHEN cg > 0 THEN CAST(sg AS DOUBLE) / cg END DESC NULLS LAST) AS INTEGER)
           AS effectiveness_rank
FROM g
"""

SESSIONS_TO_MILESTONE_SQL = f"""
WITH {CURRENT_CTE}, {_SESSIONS},
n AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY {_ORDER}) AS num FROM sc),
m AS (SELECT n.patient_id, t.specialty, min(num) AS ms
      FROM n JOIN therapists t ON t.therapist_id = n.therapist_id JOIN patients p ON p.patient_id = n.patient_id
      WHERE score >= 7 GROUP BY 1, 2)
SELECT specialty, count(*) AS patients_reaching_7, {mean('sum(ms)', 'count(*)', 1)} AS avg_sessions_to_milestone,
       CAST(min(ms) AS INTEGER) AS fastest, CAST(max(ms) AS INTEGER) AS slowest
FROM m GROUP BY 1
"""

DEMOGRAPHIC_SEGMENTS_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT p.patient_id, p.age, p.gender, a.status, {SCORE_SQL} AS score
      FROM patients p JOIN cur a ON a.patient_id = p.patient_id
           LEFT JOIN therapy_sessions s ON s.appointment_id = a.appointment_id)
SELECT CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55' ELSE '56+' END AS age_group,
       gender, count(DISTINCT patient_id) AS patient_count, {mean('sum(score)', 'count(score)')} AS avg_progress,
       {pct(f'count(*) FILTER (WHERE {_MISSED})', 'count(*)')} AS miss_rate
FROM r GROUP BY 1, 2
"""
