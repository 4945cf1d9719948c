"""Monthly session volume kept up to date while session notes stream in.

Notes are joined to the current appointments (a static side recomputed for each
batch) and counted per (month, patient) in the streaming state. Each batch emits
the pairs it changed; the sink replaces them in a month-partitioned table, from
which the monthly rows (sessions, distinct patients, running total, mean score) are
derived on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelens.functions.columns import month_label, rounded_mean, valid_score
from carelens.operators.periods import running_total
from carelens.plans.common import current_appointments
from carelens.schema import THERAPY_SESSIONS
from carelens.sources.tables import ClinicTables, load_tables
from carelens.streaming.common import read_newest, read_stream, replace_touched, run_dir, stream_source

PAIRS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("score_sum", T.LongType()),
    T.StructField("score_count", T.LongType()),
    T.StructField("month", T.StringType()),
])


def start_session_volume_stream(spark: SparkSession, source: str, t: ClinicTables, base: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Stream session notes under ``source`` joined to ``t``'s current appointments."""
    notes = read_stream(spark, source, THERAPY_SESSIONS, max_files_per_trigger)
    cur = current_appointments(t, ("patient_id",)).select("appointment_id", "patient_id")
    joined = notes.filter(F.col("date_completed").isNotNull()).join(cur, "appointment_id")
    score = valid_score()
    pairs = joined.groupBy(month_label("date_completed").alias("month"), "patient_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(score).cast("long").alias("score_sum"),
        F.count(score).alias("score_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_touched(spark, batch, f"{base}/pairs", PAIRS_SCHEMA, "month", ["month", "patient_id"])

    writer = (pairs.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{base}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_volume(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rows from the maintained (month, patient) table."""
    pairs = read_newest(spark, f"{base}/pairs", PAIRS_SCHEMA, "month")
    per = pairs.groupBy("month").agg(
        F.sum("sessions").cast("long").alias("monthly_sessions"), F.count(F.lit(1)).alias("unique_patients"),
        F.sum("score_sum").alias("_sum"), F.sum("score_count").alias("_cnt"))
    per = running_total(per, "month", "monthly_sessions", name="cumulative_sessions")
    return per.select("month", "monthly_sessions", "unique_patients", "cumulative_sessions",
                      rounded_mean("_sum", "_cnt").alias("avg_progress_score"))


def session_volume_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the session notes under ``location`` and return the monthly volume rows."""
    base = run_dir(spark, "session_volume", location)
    t = load_tables(spark, location)
    start_session_volume_stream(spark, stream_source(location, "therapy_sessions"), t, base).awaitTermination()
    return read_volume(spark, base)
