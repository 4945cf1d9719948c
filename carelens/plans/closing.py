"""What late and corrected feed rows changed after a month was closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import canonical_status, month_label
from carelens.plans.common import AS_OF, report
from carelens.plans.sql_fragments import STATUS_SQL
from carelens.schema import COMPLETED, MISSED_STATUSES
from carelens.sources.tables import ClinicTables

CLASSES = ("completed", "missed", "open")


@report
def monthly_close_changes(t: ClinicTables, up_to: dt.date = AS_OF) -> DataFrame:
    """Attendance per month as known when the month closed, and as known now.

    A month closes when the next one begins. Each version of an appointment is valid until the next is recorded; the one valid at the close of its own
    month counts there, the latest counts now. An appointment moved to another month is removed from one and added to the other.
    """
    versions = t.appointments.select("appointment_id", "recorded_at", "appointment_date", "status").dropDuplicates(["appointment_id", "recorded_at"])
    replaced = F.lead("recorded_at").over(Window.partitionBy("appointment_id").orderBy("recorded_at"))
    close = F.add_months(F.trunc("appointment_date", "month"), 1).cast("timestamp_ntz")
    status = canonical_status("status")
    seen = versions.withColumn("replaced", replaced).where(close <= F.add_months(F.trunc(F.lit(up_to), "month"), 1).cast("timestamp_ntz")).select(
        "appointment_id", month_label("appointment_date").alias("month"),
        F.when(status == COMPLETED, "completed").when(status.isin(*MISSED_STATUSES), "missed").otherwise("open").alias("class"),
        ((F.col("recorded_at") < close) & (F.col("replaced").isNull() | (F.col("replaced") >= close))).alias("closed"),
        F.col("replaced").isNull().alias("latest"))
    both = seen.where("closed or latest").groupBy("appointment_id", "month").agg(
        F.max(F.when(F.col("closed"), F.col("class"))).alias("at_close"), F.max(F.when(F.col("latest"), F.col("class"))).alias("now"))
    return both.groupBy("month").agg(
        *[F.count_if(F.col(view) == name).alias(f"{name}_{view}") for view in ("at_close", "now") for name in CLASSES],
        F.count_if(F.col("at_close").isNull()).alias("added"), F.count_if(F.col("now").isNull()).alias("removed"),
        F.count_if(F.col("at_close") != F.col("now")).alias("reclassified"))


MONTHLY_CLOSE_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT appointment_id, recorded_at, appointment_date,
                  CASE WHEN {STATUS_SQL} = 'Completed' THEN 'c' WHEN {STATUS_SQL} IN ('Canceled', 'No-show') THEN 'm' ELSE 'o' END AS class
           FROM appointments),
months AS (SELECT DISTINCT date_trunc('month', appointment_date) AS m FROM v WHERE appointment_date < DATE '2025-07-01'),
closed AS (SELECT m, appointment_id, class FROM months,
               LATERAL (SELECT appointment_id, max_by(appointment_date, recorded_at) AS d, max_by(class, recorded_at) AS class FROM v
                        WHERE recorded_at < m + INTERVAL 1 MONTH GROUP BY 1) WHERE date_trunc('month', d) = m),
latest AS (SELECT date_trunc('month', d) AS m, appointment_id, class FROM (
               SELECT appointment_id, max_by(appointment_date, recorded_at) AS d, max_by(class, recorded_at) AS class FROM v GROUP BY 1)
           WHERE d < DATE '2025-07-01'),
b AS (SELECT m, appointment_id, closed.class AS c, latest.class AS n FROM closed FULL JOIN latest USING (m, appointment_id))
SELECT strftime(m, '%Y-%m') AS month, count(*) FILTER (WHERE c = 'c') AS completed_at_close, count(*) FILTER (WHERE c = 'm') AS missed_at_close,
       count(*) FILTER (WHERE c = 'o') AS open_at_close, count(*) FILTER (WHERE n = 'c') AS completed_now, count(*) FILTER (WHERE n = 'm') AS missed_now,
       count(*) FILTER (WHERE n = 'o') AS open_now, count(*) FILTER (WHERE c IS NULL) AS added, count(*) FILTER (WHERE n IS NULL) AS removed,
       count(*) FILTER (WHERE c <> n) AS reclassified
FROM b GROUP BY 1
"""
