"""The appointment feed: current versions, version history, feed profile and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import canonical_status
from carelens.operators.versions import version_history
from carelens.plans.common import current_appointments, distinct_assignments, report
from carelens.plans.sql_fragments import CURRENT_CTE, STATUS_SQL
from carelens.schema import CANCELED, COMPLETED, NO_SHOW, TABLE_SCHEMAS
from carelens.session import output_path
from carelens.sources.sinks import write_extract
from carelens.sources.tables import ClinicTables, load_tables, read_table
from carelens.sources.views import MONTHLY_REVENUE_VIEW, PATIENT_SESSIONS_VIEW, register_views

CURRENT_COLUMNS = ["appointment_id", "patient_id", "therapist_id", "appointment_date", "status",
                   "recorded_at", "versions"]


@report
def appointment_current(t: ClinicTables) -> DataFrame:
    """One current row per appointment with canonical status and its number of versions."""
    cur = current_appointments(t, ("patient_id", "therapist_id", "appointment_date", "status"),
                               versions_col="versions")
    return cur.select(*CURRENT_COLUMNS)


def publish_current_appointments(t: ClinicTables, path: str) -> DataFrame:
    """Write the current appointments as a Parquet table at ``path`` and return it read back.

    Reports over a large feed can read this table instead of re-deriving the current
    versions each time.
    """
    return write_extract(appointment_current(t), path)


def appointment_current_table(spark: SparkSession, location: str) -> DataFrame:
    """Compute the current appointments, write them under the shared folder and read them back."""
    return publish_current_appointments(load_tables(spark, location),
                                        output_path(spark, location, "tables", "appointment_current"))


HISTORY_COLUMNS = ["appointment_id", "version_number", "status", "patient_id", "therapist_id",
                   "appointment_date", "valid_from", "valid_to", "is_current"]


@report
def appointment_status_history(t: ClinicTables) -> DataFrame:
    """Every distinct version of every appointment with its validity interval."""
    hist = version_history(t.appointments, "appointment_id", "recorded_at")
    return hist.withColumn("status", canonical_status("status")).select(*HISTORY_COLUMNS)


def appointment_status_history_table(spark: SparkSession, location: str) -> DataFrame:
    """Build the version history, write it under the shared folder and read it back."""
    hist = appointment_status_history(load_tables(spark, location))
    return write_extract(hist, output_path(spark, location, "tables", "appointment_status_history"))


@report
def feed_quality_report(t: ClinicTables, late_days: int = 14) -> DataFrame:
    """One-row profile of the feed: repeats, versions, late rows and changed outcomes.

    Rows sharing appointment_id and recorded_at are copies, so the distinct rows of an
    appointment are its versions.

    The feed is hash-partitioned on appointment_id once; counting copies of each
    distinct row and the per-appointment summary both reuse that partitioning.
    """
    a = t.appointments
    cols = a.columns
    copies = t.spread("appointments", a, "appointment_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    status = canonical_status("status")
    late = F.col("recorded_at") > F.col("appointment_date") + F.make_interval(days=F.lit(late_days))
    per_appt = copies.groupBy("appointment_id").agg(
        F.sum("_copies").alias("_raw"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(late).alias("_late"),
        (F.max(F.when(status == COMPLETED, 1).otherwise(0))
         + F.max(F.when(status == CANCELED, 1).otherwise(0))
         + F.max(F.when(status == NO_SHOW, 1).otherwise(0))).alias("_outcomes"),
    )
    return per_appt.agg(
        F.sum("_raw").cast("long").alias("raw_rows"),
        (F.sum("_raw") - F.sum("_distinct")).cast("long").alias("exact_repeats"),
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("_distinct") > 1).alias("multi_version"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late_rows"),
        F.count_if(F.col("_outcomes") >= 2).alias("outcome_changed"),
    )


@report
def unassigned_appointments(t: ClinicTables) -> DataFrame:
    """Current appointments whose patient is not assigned to the appointment's therapist."""
    cur = current_appointments(t)
    pairs = distinct_assignments(t).select("patient_id", "therapist_id").distinct()
    return (cur.join(pairs, ["patient_id", "therapist_id"], "left_anti")
            .select("appointment_id", "patient_id", "therapist_id", "appointment_date", "status"))


def load_clinic_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read each of the eight tables with its declared schema and report its row count.

    A missing column or a column stored with another type raises an error.
    """
    counts = [read_table(spark, location, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_SCHEMAS]
    return reduce(DataFrame.unionAll, counts)


def register_clinic_views(spark: SparkSession, location: str) -> DataFrame:
    """Publish the eight tables and the two standing views; report each name's SQL row count."""
    from carelens.plans.extracts import patient_sessions
    from carelens.plans.revenue import monthly_revenue

    t = load_tables(spark, location)
    names = register_views(t, {PATIENT_SESSIONS_VIEW: patient_sessions(t),
                               MONTHLY_REVENUE_VIEW: monthly_revenue(t)})
    counts = [spark.sql(f"SELECT '{n}' AS name, count(*) AS row_count FROM {n}") for n in names]
    return reduce(DataFrame.unionAll, counts)


# Reference SQL (DuckDB, tables registered under their own names) stating what the
# reports above return; the tests compare each report with it.
APPOINTMENT_CURRENT_SQL = f"""
WITH {CURRENT_CTE},
v AS (SELECT appointment_id, count(DISTINCT recorded_at) AS versions FROM appointments GROUP BY 1)
SELECT cur.appointment_id, patient_id, therapist_id, appointment_date, status, recorded_at, versions
FROM cur JOIN v ON v.appointment_id = cur.appointment_id
"""

CURRENT_APPOINTMENTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT appointment_id, patient_id, therapist_id, appointment_date, status, recorded_at FROM cur
"""

OUTCOMES_PER_DAY_SQL = f"""
WITH {CURRENT_CTE}
SELECT CAST(appointment_date AS DATE) AS appointment_day, status, count(*) AS appointments FROM cur GROUP BY 1, 2
"""

APPOINTMENT_STATUS_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM appointments)
SELECT appointment_id, CAST(row_number() OVER w AS INTEGER) AS version_number, {STATUS_SQL} AS status, patient_id,
       therapist_id, appointment_date, recorded_at AS valid_from, lead(recorded_at) OVER w AS valid_to,
       lead(recorded_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY appointment_id ORDER BY recorded_at)
"""

_OUTCOME = f"{STATUS_SQL} IN ('Completed', 'Canceled', 'No-show')"

FEED_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM appointments),
o AS (SELECT appointment_id, count(DISTINCT {STATUS_SQL}) FILTER (WHERE {_OUTCOME}) AS k FROM d GROUP BY 1)
SELECT (SELECT count(*) FROM appointments) AS raw_rows,
       (SELECT count(*) FROM appointments) - (SELECT count(*) FROM d) AS exact_repeats,
       (SELECT count(DISTINCT appointment_id) FROM appointments) AS appointments,
       (SELECT count(*) FROM (SELECT appointment_id FROM appointments GROUP BY 1
                              HAVING count(DISTINCT recorded_at) > 1)) AS multi_version,
       (SELECT count(*) FROM d WHERE recorded_at > appointment_date + INTERVAL 14 DAY) AS late_rows,
       (SELECT count(*) FROM o WHERE k >= 2) AS outcome_changed
"""

UNASSIGNED_APPOINTMENTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT appointment_id, patient_id, therapist_id, appointment_date, status FROM cur a
WHERE NOT EXISTS (SELECT 1 FROM care_assignments c WHERE c.patient_id = a.patient_id AND c.therapist_id = a.therapist_id)
"""

LOAD_CLINIC_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_SCHEMAS)
