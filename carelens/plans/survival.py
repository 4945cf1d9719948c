"""How long patients stay in care."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.plans.common import AS_OF, current_appointments, report
from carelens.plans.sql_fragments import CURRENT_CTE
from carelens.schema import COMPLETED
from carelens.sources.tables import ClinicTables


@report
def retention_curve(t: ClinicTables, as_of: dt.date = AS_OF, idle_days: int = 90) -> DataFrame:
    """Share of patients still in care after each length of treatment, per insurance type (Kaplan-Meier estimate).

    A patient has left when the last completed visit is over ``idle_days`` old. Those still in care count as at risk up to the length they have reached.
    The curve is computed from counts per day of treatment, of which there are few however many patients there are.
    """
    visits = current_appointments(t, ("patient_id", "appointment_date", "status")).where(F.col("status") == COMPLETED).withColumn(
        "day", F.to_date("appointment_date")).where(F.col("day") <= F.lit(as_of))
    care = visits.groupBy("patient_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    lengths = care.join(t.patients.select("patient_id", "insurance_type"), "patient_id").groupBy(
        "insurance_type", F.datediff("last", "first").alias("treatment_days")).agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.datediff(F.lit(as_of), "last") > idle_days).alias("left"))
    order = Window.partitionBy("insurance_type").orderBy("treatment_days")
    still = F.sum("patients").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return lengths.withColumn("at_risk", still).where("left > 0").withColumn(
        "retained", F.product(1 - F.col("left") / F.col("at_risk")).over(order)).select(
        "insurance_type", "treatment_days", "at_risk", "left", "retained")


RETENTION_CURVE_SQL = f"""
WITH {CURRENT_CTE},
c AS (SELECT patient_id, min(CAST(appointment_date AS DATE)) AS a, max(CAST(appointment_date AS DATE)) AS z
      FROM cur WHERE status = 'Completed' AND appointment_date < DATE '2025-07-01' GROUP BY 1),
p AS (SELECT insurance_type, z - a AS days, DATE '2025-06-30' - z > 90 AS gone FROM c JOIN patients USING (patient_id)),
s AS (SELECT DISTINCT insurance_type, days FROM p WHERE gone),
n AS (SELECT insurance_type, days,
             (SELECT count(*) FROM p WHERE p.insurance_type IS NOT DISTINCT FROM s.insurance_type AND p.days >= s.days) AS at_risk,
             (SELECT count(*) FROM p WHERE p.insurance_type IS NOT DISTINCT FROM s.insurance_type AND p.days = s.days AND gone) AS gone
      FROM s)
SELECT insurance_type, CAST(days AS INTEGER) AS treatment_days, at_risk, gone AS left,
       product(1 - gone / at_risk) OVER (PARTITION BY insurance_type ORDER BY days) AS retained
FROM n
"""
