"""Monthly revenue kept current while invoices stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelens.functions.columns import canonical_payment_status, month_label
from carelens.operators.breakdown import class_aggregates
from carelens.plans.revenue import PAYMENT_CLASSES
from carelens.sources.sinks import replace_partitions
from carelens.streaming.common import run_dir, stream_source, read_stream
from carelens.schema import INVOICES

MONEY = T.DecimalType(22, 2)
COLUMNS = ["month", "total_sessions_billed", "gross_revenue", "insurance_revenue", "copay_revenue",
           "collected_revenue", "denied_revenue", "pending_revenue"]
TABLE_SCHEMA = T.StructType([
    T.StructField("total_sessions_billed", T.LongType()),
    *[T.StructField(c, MONEY) for c in COLUMNS[2:]],
    T.StructField("month", T.StringType()),
])


def monthly_totals(invoices: DataFrame) -> DataFrame:
    """Streaming aggregation of invoices to running totals per billing month."""
    inv = invoices.withColumn("payment_status", canonical_payment_status())
    agg = inv.groupBy(month_label("billing_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_sessions_billed"),
        F.sum("amount").alias("gross_revenue"),
        F.sum("insurance_covered").alias("insurance_revenue"),
        F.sum("patient_copay").alias("copay_revenue"),
        *class_aggregates("payment_status", PAYMENT_CLASSES, value="amount", total=None, empty=0))
    return agg.select("month", "total_sessions_billed", *[F.col(c).cast(MONEY).alias(c) for c in COLUMNS[2:]])


def start_monthly_revenue_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the stream: invoices under ``source`` -> monthly table at ``table``.

    The streaming state holds each month's totals; every batch emits the months it
    changed (update mode) and the sink replaces exactly those month partitions, so a
    replayed batch rewrites the same totals and no invoice counts twice.
    """
    totals = monthly_totals(read_stream(spark, source, INVOICES, max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch, table, ["month"])

    writer = (totals.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_monthly_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The maintained monthly table, in monthly_revenue's column order."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*COLUMNS)


def monthly_revenue_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the invoices under ``location`` into the monthly table and return it."""
    base = run_dir(spark, "monthly_revenue", location)
    query = start_monthly_revenue_stream(spark, stream_source(location, "invoices"), f"{base}/table",
                                         f"{base}/checkpoint")
    query.awaitTermination()
    return read_monthly_revenue(spark, f"{base}/table")
