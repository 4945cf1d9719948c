"""Current appointment outcomes per day, kept up to date as the feed streams in.

The streaming state keeps the latest version of every appointment (a maximum over
(recorded_at, ...), so late rows and corrections replace older versions and older
rows never replace newer ones). Each batch emits the appointments whose latest
version changed; the sink replaces them in a bucketed current table and recomputes
the per-day outcome counts of the touched buckets only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelens.functions.columns import canonical_status
from carelens.schema import APPOINTMENTS
from carelens.streaming.common import read_newest, read_stream, replace_touched, run_dir, stream_source, write_next
from carelens.streaming.upsert import DEFAULT_BUCKETS, bucket_of

CURRENT_SCHEMA = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("appointment_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("appointment_day", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("appointments", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])


def start_appointment_status_stream(spark: SparkSession, source: str, base: str,
                                    buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None,
                                    available_now: bool = True) -> StreamingQuery:
    """Stream the feed under ``source``; keep ``base``/current and ``base``/counts up to date."""
    feed = read_stream(spark, source, APPOINTMENTS, max_files_per_trigger)
    latest = feed.groupBy("appointment_id").agg(
        F.max(F.struct("recorded_at", "appointment_date", "status")).alias("v"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("appointment_id", F.col("v.recorded_at").alias("recorded_at"),
                            F.col("v.appointment_date").alias("appointment_date"),
                            canonical_status(F.col("v.status")).alias("status"),
                            bucket_of("appointment_id", buckets).alias("bucket"))
        merged = replace_touched(spark, rows, f"{base}/current", CURRENT_SCHEMA, "bucket", ["appointment_id"])
        counts = merged.groupBy("bucket", F.to_date("appointment_date").alias("appointment_day"), "status").agg(
            F.count(F.lit(1)).alias("appointments"))
        write_next(counts, f"{base}/counts", COUNTS_SCHEMA, "bucket")

    writer = (latest.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{base}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Current appointments per calendar day and canonical status."""
    counts = read_newest(spark, f"{base}/counts", COUNTS_SCHEMA, "bucket")
    return counts.groupBy("appointment_day", "status").agg(F.sum("appointments").cast("long").alias("appointments"))


def appointment_status_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the appointment feed under ``location`` and return the day-by-outcome counts."""
    base = run_dir(spark, "appointment_status", location)
    start_appointment_status_stream(spark, stream_source(location, "appointments"), base).awaitTermination()
    return read_outcomes(spark, base)
