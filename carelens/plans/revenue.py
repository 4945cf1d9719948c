"""Billing and revenue reports.

Invoices reach a therapist or patient through session -> current appointment. Sums
are taken at the narrowest grain first (per therapist, per patient) and only then
joined to the dimension table, so a patient or therapist with a very large share
of invoices never meets a join as one huge key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import (
    canonical_payment_status,
    month_label,
    percent,
    rounded_mean_decimal,
)
from carelens.operators.breakdown import class_aggregates
from carelens.operators.periods import period_change, running_total
from carelens.operators.ranking import leaderboard
from carelens.operators.shares import share_of_total
from carelens.plans.common import AS_OF, billed_sessions, current_appointments, report
from carelens.plans.sql_fragments import CURRENT_CTE, INVOICES_CTE, half_up, money, pct
from carelens.schema import DENIED, PAID, PENDING
from carelens.sources.tables import ClinicTables

MONEY = "decimal(22,2)"
PAYMENT_CLASSES = {"collected_revenue": (PAID,), "denied_revenue": (DENIED,), "pending_revenue": (PENDING,)}


def _money(c) -> F.Column:
    return c.cast(MONEY)


@report
def monthly_revenue(t: ClinicTables) -> DataFrame:
    """Billed, covered, copay, collected, denied and pending amounts per billing month."""
    inv = t.invoices.withColumn("payment_status", canonical_payment_status())
    out = inv.groupBy(month_label("billing_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_sessions_billed"),
        F.sum("amount").alias("gross_revenue"),
        F.sum("insurance_covered").alias("insurance_revenue"),
        F.sum("patient_copay").alias("copay_revenue"),
        *class_aggregates("payment_status", PAYMENT_CLASSES, value="amount", total=None, empty=0),
    )
    return out.select("month", "total_sessions_billed",
                      *[_money(F.col(c)).alias(c) for c in
                        ["gross_revenue", "insurance_revenue", "copay_revenue",
                         "collected_revenue", "denied_revenue", "pending_revenue"]])


@report
def revenue_growth(t: ClinicTables) -> DataFrame:
    """Month-over-month change in gross billed revenue (previous month present, gaps not filled)."""
    m = monthly_revenue(t).select("month", "gross_revenue", "collected_revenue")
    out = period_change(m, "month", "gross_revenue", previous="prev_month_revenue", growth_pct="mom_growth_pct")
    return out.select("month", "gross_revenue", "collected_revenue",
                      _money(F.col("prev_month_revenue")).alias("prev_month_revenue"), "mom_growth_pct")


@report
def therapist_revenue(t: ClinicTables) -> DataFrame:
    """Billed, collected and denied revenue per therapist with collection rate and rank."""
    inv = billed_sessions(t, ("therapist_id",)).withColumn("payment_status", canonical_payment_status())
    per = inv.groupBy("therapist_id").agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.sum("amount").alias("gross_revenue"),
        *class_aggregates("payment_status", {"collected_revenue": (PAID,), "denied_revenue": (DENIED,)},
                          value="amount", total=None, empty=0),
    )
    out = per.join(t.therapists.select("therapist_id", "name", "specialty"), "therapist_id")
    out = out.withColumn("collection_rate", percent("collected_revenue", "gross_revenue"))
    out = leaderboard(out, {"revenue_rank": ("rank", F.desc_nulls_last("gross_revenue"))})
    return out.select("therapist_id", "name", "specialty", "total_sessions",
                      *[_money(F.col(c)).alias(c) for c in ["gross_revenue", "collected_revenue", "denied_revenue"]],
                      "collection_rate", "revenue_rank")


@report
def missed_revenue(t: ClinicTables) -> DataFrame:
    """Appointment outcomes and list-fee revenue lost to missed appointments per therapist."""
    from carelens.plans.retention import outcome_counts

    per = outcome_counts(current_appointments(t, ("therapist_id", "status")), ["therapist_id"])
    out = per.join(t.therapists.select("therapist_id", "name", "specialty", "session_fee"), "therapist_id")
    lost = F.col("session_fee") * (F.col("canceled") + F.col("no_shows"))
    out = out.withColumn("revenue_lost", _money(lost))
    out = out.withColumn("pct_revenue_at_risk",
                         percent("revenue_lost", F.col("total_appointments") * F.col("session_fee")))
    out = leaderboard(out, {"loss_rank": ("rank", F.desc_nulls_last("revenue_lost"))})
    return out.select("therapist_id", "name", "specialty", "session_fee", "total_appointments", "completed",
                      "canceled", "no_shows", "revenue_lost", "pct_revenue_at_risk", "loss_rank")


def _invoices_by_patient(t: ClinicTables, *extra_keys: F.Column) -> DataFrame:
    """Resolved invoices aggregated per patient (and extra keys) before any patient join."""
    inv = billed_sessions(t, ("patient_id",), ("billing_id", "session_id", "billing_date", "amount",
                                               "insurance_covered", "patient_copay", "payment_status"))
    inv = inv.withColumn("payment_status", canonical_payment_status())
    return inv.groupBy("patient_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").alias("amount"),
        F.count("amount").alias("amount_count"),
        F.sum("insurance_covered").alias("covered"),
        F.sum("patient_copay").alias("copay"),
        F.sum(F.when(F.col("payment_status") == DENIED, F.col("amount"))).alias("denied"),
        F.count_if(F.col("payment_status") == DENIED).alias("denied_invoices"),
    )


@report
def insurance_revenue(t: ClinicTables) -> DataFrame:
    """Billed revenue, payer share, copay and denial rate per insurance type."""
    per_patient = _invoices_by_patient(t)
    joined = per_patient.join(t.patients.select("patient_id", "insurance_type"), "patient_id")
    out = joined.groupBy("insurance_type").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.sum("invoices").cast("long").alias("total_sessions"),
        F.sum("amount").alias("gross"),
        F.sum("amount_count").alias("n_amounts"),
        F.sum("covered").alias("covered"),
        F.sum("copay").alias("copay"),
        F.coalesce(F.sum("denied"), F.lit(0)).alias("denied"),
    )
    return out.select(
        "insurance_type", "patient_count", "total_sessions",
        _money(F.col("gross")).alias("gross_revenue"),
        rounded_mean_decimal("gross", "n_amounts", 16).alias("avg_session_revenue"),
        _money(F.col("covered")).alias("total_insurance_paid"),
        _money(F.col("copay")).alias("total_copay"),
        percent("denied", "gross").alias("denial_rate"),
    )


@report
def therapist_revenue_running(t: ClinicTables) -> DataFrame:
    """Billed revenue per therapist and billing month with the therapist's running total."""
    inv = billed_sessions(t, ("therapist_id",))
    per = inv.groupBy("therapist_id", month_label("billing_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("billed"),
    )
    per = per.join(t.therapists.select("therapist_id"), "therapist_id", "left_semi")
    out = running_total(per, "month", "billed", by=["therapist_id"], name="cumulative_billed")
    return out.select("therapist_id", "month", "invoices", _money(F.col("billed")).alias("billed"),
                      _money(F.col("cumulative_billed")).alias("cumulative_billed"))


@report
def payer_mix_monthly(t: ClinicTables) -> DataFrame:
    """Billed amount per billing month and insurance type, with the type's share of the month."""
    per_patient = _invoices_by_patient(t, month_label("billing_date").alias("month"))
    joined = per_patient.join(t.patients.select("patient_id", "insurance_type"), "patient_id")
    out = joined.groupBy("month", "insurance_type").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("billed"))
    out = share_of_total(out, "billed", by=["month"], name="month_share")
    return out.select("month", "insurance_type", _money(F.col("billed")).alias("billed"), "month_share")


@report
def payer_denial_trend(t: ClinicTables) -> DataFrame:
    """Denied share of the billed amount per insurance type and billing month, with its change since the type's previous month.

    Pending bills count as billed, so the rates of recent months may still rise.
    """
    per_patient = _invoices_by_patient(t, month_label("billing_date").alias("month"))
    joined = per_patient.join(t.patients.select("patient_id", "insurance_type"), "patient_id")
    out = joined.groupBy("insurance_type", "month").agg(
        F.sum("invoices").alias("invoices"), F.sum("denied_invoices").alias("denied"),
        _money(F.coalesce(F.sum("amount"), F.lit(0))).alias("billed"),
        _money(F.coalesce(F.sum("denied"), F.lit(0))).alias("denied_amount"))
    out = out.withColumn("denial_rate", percent("denied_amount", "billed"))
    out = period_change(out, "month", "denial_rate", by=["insurance_type"], previous="previous_rate",
                        change="rate_change", growth_pct=None)
    return out.withColumn("rate_change", F.round("rate_change", 2))


AGE_BUCKETS = ((0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"))


@report
def payer_aging(t: ClinicTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Pending invoice amounts by insurance type and days since billing at ``as_of``."""
    from carelens.operators.bands import band_label

    inv = billed_sessions(t, ("patient_id",))
    inv = inv.filter((canonical_payment_status() == PENDING) & (F.col("billing_date") <= F.lit(as_of)))
    age = F.datediff(F.lit(as_of), F.col("billing_date"))
    per_patient = inv.groupBy("patient_id", band_label(age, AGE_BUCKETS, "90+").alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount"))
    joined = per_patient.join(t.patients.select("patient_id", "insurance_type"), "patient_id")
    out = joined.groupBy("insurance_type", "age_bucket").agg(
        F.sum("invoices").cast("long").alias("invoices"), F.sum("amount").alias("pending_amount"))
    return out.select("insurance_type", "age_bucket", "invoices", _money(F.col("pending_amount")).alias("pending_amount"))


@report
def patient_lifetime_value(t: ClinicTables) -> DataFrame:
    """Per patient: completed visits, first and last, sessions, billed and collected amounts."""
    from carelens.schema import COMPLETED

    cur = current_appointments(t, ("patient_id", "appointment_date", "status"))
    completed = cur.filter(F.col("status") == COMPLETED)
    visits = completed.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("completed_visits"),
        F.min("appointment_date").alias("first_visit"),
        F.max("appointment_date").alias("last_visit"))
    inv = t.invoices.select("session_id", "amount", canonical_payment_status().alias("payment_status"))
    per_session = inv.groupBy("session_id").agg(
        F.sum("amount").alias("billed"),
        F.sum(F.when(F.col("payment_status") == PAID, F.col("amount"))).alias("collected"))
    sessions = (t.therapy_sessions.select("session_id", "appointment_id")
                .join(cur.select("appointment_id", "patient_id"), "appointment_id")
                .join(per_session, "session_id", "left"))
    money = sessions.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("billed").alias("billed"), F.sum("collected").alias("collected"))
    out = (t.patients.select("patient_id")
           .join(visits, "patient_id", "left")
           .join(money, "patient_id", "left"))
    return out.select(
        "patient_id",
        F.coalesce("completed_visits", F.lit(0)).alias("completed_visits"),
        "first_visit", "last_visit",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        _money(F.coalesce("billed", F.lit(0))).alias("billed"),
        _money(F.coalesce("collected", F.lit(0))).alias("collected"),
    )


@report
def unbilled_sessions(t: ClinicTables) -> DataFrame:
    """Session notes no invoice refers to, with the list fee that was not billed."""
    unbilled = t.therapy_sessions.select("session_id", "appointment_id", "date_completed").join(
        t.invoices.select("session_id"), "session_id", "left_anti")
    cur = current_appointments(t, ("patient_id", "therapist_id"))
    out = (unbilled.join(cur.select("appointment_id", "patient_id", "therapist_id"), "appointment_id", "left")
           .join(t.therapists.select("therapist_id", "session_fee"), "therapist_id", "left"))
    return out.select("session_id", "appointment_id", "patient_id", "therapist_id", "date_completed",
                      F.col("session_fee").alias("expected_fee"))


@report
def billing_reconciliation(t: ClinicTables) -> DataFrame:
    """Invoices that do not reconcile, one row per invoice and issue.

    Issues: unknown_session, billed_twice (every invoice of a session billed more than
    once), negative_amount and split_mismatch (covered + copay differs from amount).
    """
    inv = t.invoices.select("billing_id", "session_id", "amount", "insurance_covered", "patient_copay")
    known = t.therapy_sessions.select("session_id", F.lit(True).alias("_known"))
    repeats = (t.invoices.groupBy("session_id").agg(F.count(F.lit(1)).alias("_bills"))
               .filter(F.col("_bills") > 1))
    flagged = inv.join(known, "session_id", "left").join(repeats, "session_id", "left")
    split_off = (F.col("amount").isNotNull() & F.col("insurance_covered").isNotNull()
                 & F.col("patient_copay").isNotNull()
                 & ((F.col("insurance_covered") + F.col("patient_copay")) != F.col("amount")))
    issues = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_session")),
        F.when(F.col("_bills").isNotNull(), F.lit("billed_twice")),
        F.when(F.col("amount") < 0, F.lit("negative_amount")),
        F.when(split_off, F.lit("split_mismatch")),
    )
    out = flagged.select("billing_id", "session_id", "amount",
                         F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    return out


# Reference SQL (DuckDB, tables registered under their own names) stating what the
# reports above return; the tests compare each report with it.

_PAID = "payment_status = 'Paid'"
_DENIED = "payment_status = 'Denied'"
_PENDING = "payment_status = 'Pending'"

MONTHLY_REVENUE_SQL = f"""
WITH {INVOICES_CTE}
SELECT strftime(billing_date, '%Y-%m') AS month,
       count(*) AS total_sessions_billed,
       CAST(sum(amount) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(insurance_covered) AS DECIMAL(22,2)) AS insurance_revenue,
       CAST(sum(patient_copay) AS DECIMAL(22,2)) AS copay_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE {_PAID}), 0) AS DECIMAL(22,2)) AS collected_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE {_DENIED}), 0) AS DECIMAL(22,2)) AS denied_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE {_PENDING}), 0) AS DECIMAL(22,2)) AS pending_revenue
FROM inv GROUP BY 1
"""

REVENUE_GROWTH_SQL = f"""
WITH {INVOICES_CTE},
m AS (SELECT strftime(billing_date, '%Y-%m') AS month, sum(amount) AS gross, sum(cents) AS g,
             coalesce(sum(amount) FILTER (WHERE {_PAID}), 0) AS coll
      FROM inv GROUP BY 1),
p AS (SELECT *, lag(gross) OVER (ORDER BY month) AS pgross, lag(g) OVER (ORDER BY month) AS pg FROM m)
SELECT month, CAST(gross AS DECIMAL(22,2)) AS gross_revenue, CAST(coll AS DECIMAL(22,2)) AS collected_revenue,
       CAST(pgross AS DECIMAL(22,2)) AS prev_month_revenue, {pct('g - pg', 'pg')} AS mom_growth_pct
FROM p
"""

_BILLED = f"""
WITH {CURRENT_CTE}, {INVOICES_CTE},
b AS (SELECT i.*, a.patient_id, a.therapist_id
      FROM inv i JOIN therapy_sessions s ON i.session_id = s.session_id
                 JOIN cur a ON s.appointment_id = a.appointment_id)"""

THERAPIST_REVENUE_SQL = f"""{_BILLED},
g AS (SELECT t.therapist_id, t.name, t.specialty, count(DISTINCT b.session_id) AS total_sessions,
             sum(amount) AS gross, sum(cents) AS gc,
             coalesce(sum(amount) FILTER (WHERE {_PAID}), 0) AS coll,
             coalesce(sum(cents) FILTER (WHERE {_PAID}), 0) AS cc,
             coalesce(sum(amount) FILTER (WHERE {_DENIED}), 0) AS den
      FROM b JOIN therapists t ON b.therapist_id = t.therapist_id
      GROUP BY t.therapist_id, t.name, t.specialty)
SELECT therapist_id, name, specialty, total_sessions, CAST(gross AS DECIMAL(22,2)) AS gross_revenue,
       CAST(coll AS DECIMAL(22,2)) AS collected_revenue, CAST(den AS DECIMAL(22,2)) AS denied_revenue,
       {pct('cc', 'gc')} AS collection_rate,
       CAST(rank() OVER (ORDER BY gross DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
"""

MISSED_REVENUE_SQL = f"""
WITH {CURRENT_CTE},
g AS (SELECT t.therapist_id, t.name, t.specialty, t.session_fee, count(*) AS total_appointments,
             count(*) FILTER (WHERE a.status = 'Completed') AS completed,
             count(*) FILTER (WHERE a.status = 'Canceled') AS canceled,
             count(*) FILTER (WHERE a.status = 'No-show') AS no_shows
      FROM therapists t JOIN cur a ON a.therapist_id = t.therapist_id
      GROUP BY t.therapist_id, t.name, t.specialty, t.session_fee)
SELECT therapist_id, name, specialty, session_fee, total_appointments, completed, canceled, no_shows,
       CAST(session_fee * (canceled + no_shows) AS DECIMAL(22,2)) AS revenue_lost,
       {pct('CAST(session_fee * 100 AS HUGEINT) * (canceled + no_shows)', 'CAST(session_fee * 100 AS HUGEINT) * total_appointments')} AS pct_revenue_at_risk,
       CAST(rank() OVER (ORDER BY session_fee * (canceled + no_shows) DESC NULLS LAST) AS INTEGER) AS loss_rank
FROM g
"""

INSURANCE_REVENUE_SQL = f"""{_BILLED}
SELECT p.insurance_type, count(DISTINCT b.patient_id) AS patient_count, count(*) AS total_sessions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(CAST({half_up('sum(cents)', 'count(cents)')} AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS avg_session_revenue,
       CAST(sum(insurance_covered) AS DECIMAL(22,2)) AS total_insurance_paid,
       CAST(sum(patient_copay) AS DECIMAL(22,2)) AS total_copay,
       {pct(f'coalesce(sum(cents) FILTER (WHERE {_DENIED}), 0)', 'sum(cents)')} AS denial_rate
FROM b JOIN patients p ON b.patient_id = p.patient_id
GROUP BY p.insurance_type
"""

THERAPIST_REVENUE_RUNNING_SQL = f"""{_BILLED},
g AS (SELECT b.therapist_id, strftime(billing_date, '%Y-%m') AS month, count(*) AS invoices,
             coalesce(sum(amount), 0) AS billed
      FROM b JOIN therapists t ON b.therapist_id = t.therapist_id GROUP BY 1, 2)
SELECT therapist_id, month, invoices, CAST(billed AS DECIMAL(22,2)) AS billed,
       CAST(sum(billed) OVER (PARTITION BY therapist_id ORDER BY month) AS DECIMAL(22,2)) AS cumulative_billed
FROM g
"""

PAYER_MIX_MONTHLY_SQL = f"""{_BILLED},
g AS (SELECT strftime(billing_date, '%Y-%m') AS month, p.insurance_type, coalesce(sum(amount), 0) AS billed,
             coalesce(sum(cents), 0) AS bc
      FROM b JOIN patients p ON b.patient_id = p.patient_id GROUP BY 1, 2)
SELECT month, insurance_type, CAST(billed AS DECIMAL(22,2)) AS billed,
       {pct('bc', 'sum(bc) OVER (PARTITION BY month)')} AS month_share
FROM g
"""

PAYER_DENIAL_TREND_SQL = f"""{_BILLED},
g AS (SELECT p.insurance_type, strftime(billing_date, '%Y-%m') AS month, count(*) AS invoices,
             count(*) FILTER ({_DENIED}) AS denied, coalesce(sum(cents), 0) AS bc,
             coalesce(sum(cents) FILTER ({_DENIED}), 0) AS dc
      FROM b JOIN patients p ON b.patient_id = p.patient_id GROUP BY 1, 2),
r AS (SELECT *, {pct('dc', 'bc')} AS denial_rate FROM g),
l AS (SELECT *, lag(denial_rate) OVER (PARTITION BY insurance_type ORDER BY month) AS previous_rate FROM r)
SELECT insurance_type, month, invoices, denied, {money('bc')} AS billed, {money('dc')} AS denied_amount,
       denial_rate, previous_rate, round(denial_rate - previous_rate, 2) AS rate_change
FROM l
"""

PAYER_AGING_SQL = f"""{_BILLED},
x AS (SELECT p.insurance_type, amount, date_diff('day', billing_date, DATE '2025-06-30') AS age
      FROM b JOIN patients p ON b.patient_id = p.patient_id
      WHERE {_PENDING} AND billing_date <= DATE '2025-06-30')
SELECT insurance_type,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '90+' END AS age_bucket,
       count(*) AS invoices, CAST(sum(amount) AS DECIMAL(22,2)) AS pending_amount
FROM x GROUP BY 1, 2
"""

PATIENT_LIFETIME_VALUE_SQL = f"""
WITH {CURRENT_CTE}, {INVOICES_CTE},
v AS (SELECT patient_id, count(*) AS cv, min(appointment_date) AS fv, max(appointment_date) AS lv
      FROM cur WHERE status = 'Completed' GROUP BY 1),
s AS (SELECT a.patient_id, count(*) AS n FROM therapy_sessions s JOIN cur a ON s.appointment_id = a.appointment_id GROUP BY 1),
m AS (SELECT a.patient_id, sum(i.amount) AS billed, sum(i.amount) FILTER (WHERE i.{_PAID}) AS coll
      FROM inv i JOIN therapy_sessions s ON i.session_id = s.session_id JOIN cur a ON s.appointment_id = a.appointment_id
      GROUP BY 1)
SELECT p.patient_id, coalesce(v.cv, 0) AS completed_visits, v.fv AS first_visit, v.lv AS last_visit,
       coalesce(s.n, 0) AS sessions, CAST(coalesce(m.billed, 0) AS DECIMAL(22,2)) AS billed,
       CAST(coalesce(m.coll, 0) AS DECIMAL(22,2)) AS collected
FROM patients p LEFT JOIN v ON v.patient_id = p.patient_id LEFT JOIN s ON s.patient_id = p.patient_id
     LEFT JOIN m ON m.patient_id = p.patient_id
"""

UNBILLED_SESSIONS_SQL = f"""
WITH {CURRENT_CTE}
SELECT s.session_id, s.appointment_id, a.patient_id, a.therapist_id, s.date_completed, t.session_fee AS expected_fee
FROM therapy_sessions s LEFT JOIN cur a ON s.appointment_id = a.appointment_id
     LEFT JOIN therapists t ON a.therapist_id = t.therapist_id
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.session_id = s.session_id)
"""

BILLING_RECONCILIATION_SQL = """
SELECT billing_id, session_id, amount, 'unknown_session' AS issue FROM invoices i
WHERE NOT EXISTS (SELECT 1 FROM therapy_sessions s WHERE s.session_id = i.session_id)
UNION ALL
SELECT billing_id, session_id, amount, 'billed_twice' FROM invoices
WHERE session_id IN (SELECT session_id FROM invoices GROUP BY session_id HAVING count(*) > 1)
UNION ALL
SELECT billing_id, session_id, amount, 'negative_amount' FROM invoices WHERE amount < 0
UNION ALL
SELECT billing_id, session_id, amount, 'split_mismatch' FROM invoices
WHERE amount IS NOT NULL AND insurance_covered IS NOT NULL AND patient_copay IS NOT NULL
  AND insurance_covered + patient_copay <> amount
"""
