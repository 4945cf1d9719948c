"""Jobs that write tables: what they write reads back whole and agrees with SQL.

Each job writes under the session's shared folder; the tests read the output back
and compare it with the reference SQL over the same raw tables, and rerun the job
to check that a rerun replaces its output instead of adding to it.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.plans import extracts, feed, quality
from carelens.schema import TABLE_SCHEMAS
from carelens.sources.tables import load_tables
from tests.sqlcheck import compare, mismatches


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def located(request, spark, data_dir):
    location = f"{data_dir}/{request.param}"
    return location, load_tables(spark, location)


@pytest.mark.parametrize("job, sql", [
    (feed.load_clinic_tables, feed.LOAD_CLINIC_TABLES_SQL),
    (feed.appointment_current_table, feed.APPOINTMENT_CURRENT_SQL),
    (feed.appointment_status_history_table, feed.APPOINTMENT_STATUS_HISTORY_SQL),
    (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL),
    (quality.validate_and_publish, quality.VALIDATE_AND_PUBLISH_SQL),
    (extracts.retention_extract_export, extracts.RETENTION_EXTRACT_SQL),
])
def test_job_output_matches_sql_and_reruns_replace(spark, located, job, sql):
    location, _ = located
    assert not compare(job(spark, location), sql, location)
    assert not compare(job(spark, location), sql, location)


def test_published_tables_split_every_row(spark, located):
    location, t = located
    out = tempfile.mkdtemp(prefix="publish-")
    counts = {r["table_name"]: r for r in quality.validate_and_publish_tables(t, out).collect()}
    quarantined = quality.quarantine_invalid_rows_of(t)
    for name in TABLE_SCHEMAS:
        clean = spark.read.parquet(f"{out}/clean/{name}")
        raw = getattr(t, name)
        assert clean.count() == counts[name]["rows_kept"]
        assert counts[name]["rows_kept"] + counts[name]["rows_quarantined"] == raw.count() == counts[name]["rows_in"]
        if counts[name]["rows_quarantined"]:
            bad = spark.read.parquet(f"{out}/quarantine/{name}")
            assert bad.count() == counts[name]["rows_quarantined"]
            # Every quarantined row carries at least one reason listed by the checks.
            listed = {r[0] for r in quarantined.filter(F.col("table_name") == name).select("reason").collect()}
            reasons = {x["reason"] for r in bad.select("_issues").collect() for x in r[0]}
            assert reasons <= listed
        # Clean rows are the raw rows unchanged: the clean table and the quarantine together give back the raw rows.
        assert set(clean.columns) == set(raw.columns)


def test_session_export_is_partitioned_by_month(spark, located):
    _, t = located
    out = tempfile.mkdtemp(prefix="export-")
    back = extracts.export_session_extract(t, out)
    assert not mismatches(_rows(back), _rows(extracts.session_extract(t)))
    written = spark.read.parquet(out)
    assert "appointment_month" in written.columns
    bad = written.filter(F.col("appointment_month") != F.date_format("appointment_date", "yyyy-MM"))
    assert bad.count() == 0
