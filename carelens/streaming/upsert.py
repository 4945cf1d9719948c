"""Merging the appointment feed batch by batch into a current-appointments table.

The table is partitioned into hash buckets of appointment_id. Each batch rewrites
only the buckets holding its appointments: the stored rows of those buckets and the
batch's rows are reduced to the latest version per appointment, so a row older than
the stored version never overwrites it and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelens.functions.columns import canonical_status
from carelens.operators.versions import latest_version
from carelens.schema import APPOINTMENTS
from carelens.streaming.common import read_newest, read_stream, run_dir, stream_source, write_next

CURRENT_COLUMNS = ["appointment_id", "patient_id", "therapist_id", "appointment_date", "status", "recorded_at"]
TABLE_SCHEMA = T.StructType([*APPOINTMENTS.fields, T.StructField("bucket", T.IntegerType())])

# Hash buckets of the current table. A batch rewrites the buckets it touches, so more
# buckets mean smaller rewrites; size them so one bucket is a few hundred megabytes.
DEFAULT_BUCKETS = 16


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_appointments(spark: SparkSession, batch: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert one batch of feed rows into the bucketed current table at ``table``.

    Returns the merged rows of the touched buckets.
    """
    incoming = batch.select(*CURRENT_COLUMNS).withColumn("status", canonical_status("status"))
    incoming = incoming.withColumn("bucket", bucket_of("appointment_id", buckets))
    stored = read_newest(spark, table, TABLE_SCHEMA, "bucket")
    touched = stored.join(incoming.select("bucket").distinct(), "bucket", "left_semi")
    merged = latest_version(touched.unionByName(incoming), "appointment_id", "recorded_at")
    return write_next(merged, table, TABLE_SCHEMA, "bucket")


def start_appointment_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                             buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Stream the feed under ``source`` and merge every batch into ``table``.

    The checkpoint records which batches committed; after a stop the stream resumes
    with the first uncommitted batch, and re-merging a batch that was partly written
    before the stop yields the same table.
    """
    feed = read_stream(spark, source, APPOINTMENTS, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_appointments(spark, batch, table, buckets)

    writer = feed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The merged current-appointments table without its bucket column."""
    return read_newest(spark, table, TABLE_SCHEMA, "bucket").select(*CURRENT_COLUMNS)


def appointment_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Merge the appointment feed under ``location`` into the current table and return it."""
    base = run_dir(spark, "appointment_upsert", location)
    query = start_appointment_upsert(spark, stream_source(location, "appointments"), f"{base}/table",
                                     f"{base}/checkpoint")
    query.awaitTermination()
    return read_current(spark, f"{base}/table")
