"""How invoices are paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import canonical_payment_status, month_label, rounded_mean
from carelens.operators.quantiles import value_counts_quantiles
from carelens.plans.common import billed_sessions, report
from carelens.plans.sql_fragments import CURRENT_CTE, INVOICES_CTE, mean
from carelens.schema import PAID
from carelens.sources.tables import ClinicTables


@report
def days_to_payment(t: ClinicTables) -> DataFrame:
    """Mean, median and 90th percentile of the days from billing to the last payment, per insurance type and billing month.

    Invoices are counted per number of days first, so no group is ever sorted as a whole.
    """
    paid = billed_sessions(t, ("patient_id",), ("billing_id", "billing_date", "session_id", "payment_status")).where(
        canonical_payment_status("payment_status") == PAID)
    last = t.payments.groupBy("billing_id").agg(F.max("payment_date").alias("last_payment"))
    per_patient = paid.join(last, "billing_id", "left").groupBy(
        "patient_id", month_label("billing_date").alias("month"), F.datediff("last_payment", "billing_date").alias("days")).agg(
        F.count(F.lit(1)).alias("invoices"))
    counts = per_patient.join(t.patients.select("patient_id", "insurance_type"), "patient_id").groupBy("insurance_type", "month", "days").agg(
        F.sum("invoices").alias("invoices"))
    group = ["insurance_type", "month"]
    out = value_counts_quantiles(counts, group, "days", "invoices")
    return out.select(*group, F.col("total").alias("paid_invoices"), F.col("missing").alias("without_payment"),
                      rounded_mean("sum", F.col("total") - F.col("missing")).alias("avg_days"),
                      F.col("median").alias("median_days"), F.col("p90").cast("int").alias("p90_days"))


DAYS_TO_PAYMENT_SQL = f"""
WITH {CURRENT_CTE}, {INVOICES_CTE},
d AS (SELECT insurance_type, strftime(billing_date, '%Y-%m') AS month,
             date_diff('day', billing_date, (SELECT max(payment_date) FROM payments p WHERE p.billing_id = inv.billing_id)) AS days
      FROM inv JOIN therapy_sessions s USING (session_id) JOIN cur USING (appointment_id) JOIN patients USING (patient_id)
      WHERE payment_status = 'Paid')
SELECT insurance_type, month, count(*) AS paid_invoices, count(*) - count(days) AS without_payment,
       {mean('sum(days)', 'count(days)')} AS avg_days, quantile_cont(days, 0.5) AS median_days,
       CAST(list_sort(list(days) FILTER (WHERE days IS NOT NULL))[(9 * count(days) + 9) // 10] AS INTEGER) AS p90_days
FROM d GROUP BY 1, 2
"""
