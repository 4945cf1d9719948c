"""Publishing the tables and standing views under SQL names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens.sources.tables import ClinicTables

PATIENT_SESSIONS_VIEW = "vw_patient_sessions"
MONTHLY_REVENUE_VIEW = "vw_monthly_revenue"


def register_views(t: ClinicTables, views: dict[str, DataFrame]) -> list[str]:
    """Register the eight tables under their own names plus the given views; return the names."""
    names = []
    for name, df in t.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
