"""The streaming jobs end with the same tables as the batch reports.

Each test feeds a source folder in several arrivals, stops the stream between
arrivals and restarts it from its checkpoint, then compares the maintained table
with the batch report over all rows. Replaying a batch that already merged must
leave the tables unchanged.
"""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carelens.plans import feed, revenue
from carelens.schema import APPOINTMENTS, INVOICES
from carelens.sources.tables import load_tables
from carelens.streaming import appointment_status, common, monthly_revenue_stream, upsert
from carelens.streaming.common import stream_source
from tests.sqlcheck import compare, mismatches


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _arrivals(raw, order: str, parts: int):
    """Split ``raw`` into ``parts`` arrivals by ranges of ``order`` (time order of a feed)."""
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, *raw.columns)))
    return [ranked.filter(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def located(request, spark, data_dir):
    location = f"{data_dir}/{request.param}"
    return location, load_tables(spark, location)


def _append(df, folder: str) -> None:
    df.coalesce(1).write.mode("append").parquet(folder)


def test_upsert_survives_restart_and_replay(spark, located):
    location, t = located
    work = tempfile.mkdtemp(prefix="upsert-")
    source = f"{work}/src/appointments.parquet"
    raw = spark.read.schema(APPOINTMENTS).parquet(f"{location}/appointments.parquet")
    first, second, third = _arrivals(raw, "recorded_at", 3)
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"

    _append(first, source)
    _append(second, source)
    upsert.start_appointment_upsert(spark, stream_source(f"{work}/src", "appointments"), table, checkpoint,
                                    buckets=4, max_files_per_trigger=1).awaitTermination()
    _append(third, source)
    upsert.start_appointment_upsert(spark, stream_source(f"{work}/src", "appointments"), table, checkpoint,
                                    buckets=4, max_files_per_trigger=1).awaitTermination()

    expected = feed.appointment_current(t).select(*upsert.CURRENT_COLUMNS)
    got = upsert.read_current(spark, table)
    assert not mismatches(_rows(got), _rows(expected))

    # Replaying an old batch (an older version of some rows) changes nothing.
    upsert.merge_appointments(spark, first, table, buckets=4)
    assert not mismatches(_rows(upsert.read_current(spark, table)), _rows(expected))


def test_stop_during_a_write_loses_nothing(spark, monkeypatch):
    schema = T.StructType.fromDDL("id long, value long, part int")
    table = f"{tempfile.mkdtemp(prefix='stopped-')}/table"
    rows = lambda *r: spark.createDataFrame(r, schema)
    upsert_rows = lambda new: common.replace_touched(spark, new, table, schema, "part", ["id"])
    stored = lambda: sorted(_rows(common.read_newest(spark, table, schema, "part")))
    upsert_rows(rows((1, 10, 0), (2, 20, 0), (3, 30, 1)))
    upsert_rows(rows((4, 40, 0)))
    before = [(1, 10, 0), (2, 20, 0), (3, 30, 1), (4, 40, 0)]
    assert stored() == before

    def stopped(df, path, partition_by):
        """Ends where the old files of a partition are gone and the new ones have not arrived."""
        for part, slot in df.select(*partition_by).distinct().collect():
            shutil.rmtree(f"{path}/part={part}/slot={slot}", ignore_errors=True)
        raise RuntimeError("stopped")

    batch = rows((2, 21, 0), (5, 50, 1), (6, 60, 2))
    with monkeypatch.context() as patch:
        patch.setattr(common, "replace_partitions", stopped)
        with pytest.raises(RuntimeError):
            upsert_rows(batch)
    assert stored() == before
    for _ in range(2):
        upsert_rows(batch)
        assert stored() == [(1, 10, 0), (2, 21, 0), (3, 30, 1), (4, 40, 0), (5, 50, 1), (6, 60, 2)]


def test_monthly_revenue_stream_matches_batch(spark, located):
    location, t = located
    work = tempfile.mkdtemp(prefix="revenue-")
    source = f"{work}/src/invoices.parquet"
    raw = spark.read.schema(INVOICES).parquet(f"{location}/invoices.parquet")
    parts = _arrivals(raw, "billing_date", 3)
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    for part in parts:
        _append(part, source)
        monthly_revenue_stream.start_monthly_revenue_stream(
            spark, stream_source(f"{work}/src", "invoices"), table, checkpoint).awaitTermination()
    got = monthly_revenue_stream.read_monthly_revenue(spark, table)
    assert not compare(got, revenue.MONTHLY_REVENUE_SQL, location)
    assert not mismatches(_rows(got), _rows(revenue.monthly_revenue(t)))


def test_appointment_status_stream_takes_late_corrections(spark, located):
    location, _ = located
    work = tempfile.mkdtemp(prefix="status-")
    source = f"{work}/src/appointments.parquet"
    raw = spark.read.schema(APPOINTMENTS).parquet(f"{location}/appointments.parquet")
    # Newest versions arrive first and older versions after them: the older ones must not win.
    newest_first = list(reversed(_arrivals(raw, "recorded_at", 3)))
    for part in newest_first:
        _append(part, source)
        appointment_status.start_appointment_status_stream(
            spark, stream_source(f"{work}/src", "appointments"), work, buckets=4).awaitTermination()
    got = appointment_status.read_outcomes(spark, work)
    assert not compare(got, feed.OUTCOMES_PER_DAY_SQL, location)


@pytest.mark.parametrize("job, sql", [
    (monthly_revenue_stream.monthly_revenue_stream, revenue.MONTHLY_REVENUE_SQL),
    (appointment_status.appointment_status_stream, feed.OUTCOMES_PER_DAY_SQL),
    (upsert.appointment_upsert, feed.CURRENT_APPOINTMENTS_SQL),
])
def test_stream_entry_points(spark, located, job, sql):
    location, _ = located
    got = job(spark, location)
    assert not compare(got, sql, location)
    # A second run resumes from the checkpoint, finds nothing new and returns the same table.
    assert not compare(job(spark, location), sql, location)
