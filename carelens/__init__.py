"""carelens: clinic operations and retention analytics on Apache Spark.

Reports over an outpatient therapy practice's raw extracts (patients, therapists,
care assignments, a versioned appointment feed, session notes, invoices and the
concerns treated in sessions), built from schema-agnostic DataFrame operators that
run as built-in Spark expressions.
"""

from carelens.sources.tables import ClinicTables, load_tables

__all__ = ["ClinicTables", "load_tables"]
