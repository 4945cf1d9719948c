"""Building blocks shared by the reports."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import canonical_status
from carelens.operators.versions import latest_version
from carelens.sources.tables import ClinicTables, load_tables

# Reports are computed for this date unless told otherwise.
AS_OF = dt.date(2025, 6, 30)

# Default retention labels: over 90 idle days is Churned, over 45 is At Risk, otherwise Active.
CHURNED = "Churned"
AT_RISK = "At Risk"
ACTIVE = "Active"
RETENTION_THRESHOLDS = ((90, CHURNED), (45, AT_RISK))

APPOINTMENT_COLUMNS = ("patient_id", "therapist_id", "appointment_date", "status")

# Risk levels shared by the attendance and progress risk reports.
HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"


def report(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give a report of ClinicTables a ``run(spark, location)`` entry point."""

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        return fn(*args, **kwargs)

    def run(spark: SparkSession, location: str) -> DataFrame:
        return fn(load_tables(spark, location))

    run.__name__ = f"{fn.__name__}_run"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Scan the clinic tables under ``location`` and compute ``{fn.__name__}``."
    wrapper.run = run
    return wrapper


def current_appointments(t: ClinicTables, columns: tuple[str, ...] = APPOINTMENT_COLUMNS,
                         versions_col: str | None = None) -> DataFrame:
    """Current version of every appointment: the row with the latest ``recorded_at``.

    The de-duplication always runs over the same four columns, so a report that
    needs current appointments twice plans the same subtree twice and Spark reuses
    one shuffle for both; ``columns`` only selects what is returned. The status is
    canonical: trimmed and matched case-insensitively to Completed, Canceled,
    No-show, Scheduled or Rescheduled; other values stay trimmed.
    """
    if t.current is not None and not versions_col:
        return t.current.select("appointment_id", "recorded_at", *columns)
    # appointment_id is never NULL in the feed. Stating it here gives every caller the
    # same subtree (joins on appointment_id would otherwise add the filter to some
    # plans only), so Spark reuses one shuffle of the feed across a whole report.
    raw = (t.appointments.select("appointment_id", "recorded_at", *APPOINTMENT_COLUMNS)
           .filter(F.col("appointment_id").isNotNull()))
    cur = latest_version(t.spread("appointments", raw, "appointment_id"), "appointment_id", "recorded_at", versions_col)
    cur = cur.withColumn("status", canonical_status("status"))
    keep = ["appointment_id", "recorded_at", *columns] + ([versions_col] if versions_col else [])
    return cur.select(*keep)


def sessions_with_appointments(t: ClinicTables, columns: tuple[str, ...] = ("patient_id",),
                               session_columns: tuple[str, ...] = ("session_id", "appointment_id", "date_completed", "progress_score")) -> DataFrame:
    """Session notes joined (inner) to their current appointment's ``columns``."""
    cur = current_appointments(t, columns)
    return t.therapy_sessions.select(*session_columns).join(cur.select("appointment_id", *columns), "appointment_id")


def billed_sessions(t: ClinicTables, columns: tuple[str, ...] = ("patient_id",),
                    invoice_columns: tuple[str, ...] = ("billing_id", "session_id", "billing_date", "amount", "payment_status")) -> DataFrame:
    """Invoices joined (inner) to their session and its current appointment's ``columns``."""
    sessions = sessions_with_appointments(t, columns, ("session_id", "appointment_id"))
    return t.spread("invoices", t.invoices.select(*invoice_columns), "session_id").join(sessions, "session_id")


def distinct_assignments(t: ClinicTables) -> DataFrame:
    """Care assignments with exact repeats removed."""
    return t.care_assignments.select("patient_id", "therapist_id", "frequency").distinct()


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Order a small report (one row per category) without a sampled range sort.

    The rows are moved into one partition by a shuffle and sorted there. Use it only
    for outputs whose size is bounded by a fixed vocabulary, such as severities.
    """
    return df.repartition(1).sortWithinPartitions(*order)
