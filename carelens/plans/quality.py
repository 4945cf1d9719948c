"""Reference and domain checks on the raw tables, quarantine and clean publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import canonical_status
from carelens.plans.sql_fragments import STATUS_SQL
from carelens.schema import APPOINTMENT_STATUSES, SCORE_MAX, SCORE_MIN, TABLE_SCHEMAS
from carelens.session import shared_dir, output_path
from carelens.sources.tables import ClinicTables, load_tables


def _issue(cond: Column, reason: str, detail: Column) -> Column:
    return F.when(cond, F.struct(F.lit(reason).alias("reason"), detail.cast("string").alias("detail")))


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct values of a key column with a marker, for left joins that keep every row."""
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def _known_of(t: ClinicTables, name: str, key: str, flag: str) -> DataFrame:
    """The same for a large table: its keys are looked up by hash, so the rows that are checked needn't be sorted."""
    return _known(t.spread(name, getattr(t, name).select(key), key), key, flag).hint("shuffle_hash")


def flag_rows(t: ClinicTables) -> dict[str, tuple[DataFrame, str]]:
    """Each checked raw table with an ``_issues`` array of (reason, detail) per row.

    Returns table name -> (rows with issues, name of the row id column). Rows are
    kept exactly as they came, repeats included; the lookups are left joins on
    de-duplicated key lists, so no row is multiplied or dropped.
    """
    a = (t.appointments
         .join(_known_of(t, "patients", "patient_id", "_pk"), "patient_id", "left")
         .join(_known(t.therapists, "therapist_id", "_tk"), "therapist_id", "left"))
    status = canonical_status("status")
    a = a.withColumn("_issues", F.array(
        _issue(F.col("_pk").isNull(), "unknown_patient", F.col("patient_id")),
        _issue(F.col("_tk").isNull(), "unknown_therapist", F.col("therapist_id")),
        _issue(F.col("status").isNotNull() & ~status.isin(list(APPOINTMENT_STATUSES)), "unknown_status",
               F.col("status")),
    )).drop("_pk", "_tk")

    score = F.col("progress_score")
    s = t.therapy_sessions.withColumn("_issues", F.array(
        _issue(score.isNotNull() & ~score.between(SCORE_MIN, SCORE_MAX), "score_out_of_range", score)))

    sessions = _known_of(t, "therapy_sessions", "session_id", "_sk")
    i = t.invoices.join(sessions, "session_id", "left").withColumn("_issues", F.array(
        _issue(F.col("_sk").isNull(), "unknown_session", F.col("session_id")),
        _issue(F.col("amount").isNull(), "bad_amount", F.col("amount")),
    )).drop("_sk")

    sc = (t.session_concerns.join(sessions, "session_id", "left")
          .join(_known(t.concerns, "concern_id", "_ck"), "concern_id", "left")
          .withColumn("_issues", F.array(
              _issue(F.col("_sk").isNull(), "unknown_session", F.col("session_id")),
              _issue(F.col("_ck").isNull(), "unknown_concern", F.col("concern_id")),
          )).drop("_sk", "_ck"))

    def clean(df: DataFrame, name: str) -> DataFrame:
        issues = F.filter(F.col("_issues"), lambda x: x.isNotNull())
        return df.withColumn("_issues", issues).select(*TABLE_SCHEMAS[name].fieldNames(), "_issues")

    return {
        "appointments": (clean(a, "appointments"), "appointment_id"),
        "therapy_sessions": (clean(s, "therapy_sessions"), "session_id"),
        "invoices": (clean(i, "invoices"), "billing_id"),
        "session_concerns": (clean(sc, "session_concerns"), "session_id"),
    }


def quarantine_rows(flagged: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per failing raw row and reason: table_name, row_id, reason, detail."""
    parts = [df.filter(F.size("_issues") > 0)
             .select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
                     F.explode("_issues").alias("_i"))
             .select("table_name", "row_id", "_i.reason", "_i.detail")
             for name, (df, key) in flagged.items()]
    return reduce(DataFrame.unionAll, parts)


def quarantine_invalid_rows_of(t: ClinicTables) -> DataFrame:
    """Raw rows failing a reference or domain check, with the reason and offending value."""
    return quarantine_rows(flag_rows(t))


def quarantine_invalid_rows(spark: SparkSession, location: str) -> DataFrame:
    """Check the tables under ``location``, write the failing rows to the quarantine table
    under the shared folder and return it read back."""
    from carelens.sources.sinks import write_extract

    out = quarantine_invalid_rows_of(load_tables(spark, location))
    return write_extract(out, output_path(spark, location, "quarantine", "invalid_rows"))


def validate_and_publish_tables(t: ClinicTables, path: str) -> DataFrame:
    """Split each raw table into kept and quarantined rows and write both under ``path``.

    Kept rows go to ``path/clean/<table>`` unchanged (repeats included), failing rows
    with their reasons to ``path/quarantine/<table>``. Each write replaces the earlier
    output. Returns rows_in, rows_kept and rows_quarantined per table, counted from the
    written output.
    """
    flagged = flag_rows(t)
    spark = t.spark
    shared_dir(spark)
    counts = []
    for name, df in t.items():
        clean_path = f"{path.rstrip('/')}/clean/{name}"
        if name in flagged:
            rows, key = flagged[name]
            rows = rows.checkpoint()
            rows.filter(F.size("_issues") == 0).drop("_issues").write.mode("overwrite").parquet(clean_path)
            bad = rows.filter(F.size("_issues") > 0)
            (bad.select(*TABLE_SCHEMAS[name].fieldNames(), "_issues").write.mode("overwrite")
             .parquet(f"{path.rstrip('/')}/quarantine/{name}"))
            stats = rows.agg(F.count(F.lit(1)).alias("rows_in"),
                             F.count_if(F.size("_issues") > 0).alias("rows_quarantined"))
        else:
            df.write.mode("overwrite").parquet(clean_path)
            stats = df.agg(F.count(F.lit(1)).alias("rows_in"), F.lit(0).cast("long").alias("rows_quarantined"))
        kept = spark.read.parquet(clean_path).agg(F.count(F.lit(1))).scalar()
        counts.append(stats.select(F.lit(name).alias("table_name"), "rows_in", kept.alias("rows_kept"),
                                   "rows_quarantined"))
    return reduce(DataFrame.unionAll, counts)


def validate_and_publish(spark: SparkSession, location: str) -> DataFrame:
    """Validate the tables under ``location`` and publish them under the shared folder."""
    return validate_and_publish_tables(load_tables(spark, location), output_path(spark, location, "published"))


# Reference SQL (DuckDB, tables registered under their own names) stating what the
# checks above find; the tests compare the checks with it.
_UNKNOWN_STATUS = (f"status IS NOT NULL AND {STATUS_SQL} NOT IN "
                   "('Completed', 'Canceled', 'No-show', 'Scheduled', 'Rescheduled')")
_CHECKS = {
    "appointments": ("appointment_id", [
        ("unknown_patient", "patient_id NOT IN (SELECT patient_id FROM patients)", "patient_id"),
        ("unknown_therapist", "therapist_id IS NULL OR therapist_id NOT IN (SELECT therapist_id FROM therapists)",
         "therapist_id"),
        ("unknown_status", _UNKNOWN_STATUS, "status"),
    ]),
    "therapy_sessions": ("session_id", [
        ("score_out_of_range", "progress_score IS NOT NULL AND progress_score NOT BETWEEN 1 AND 10", "progress_score"),
    ]),
    "invoices": ("billing_id", [
        ("unknown_session", "session_id NOT IN (SELECT session_id FROM therapy_sessions)", "session_id"),
        ("bad_amount", "amount IS NULL", "amount"),
    ]),
    "session_concerns": ("session_id", [
        ("unknown_session", "session_id NOT IN (SELECT session_id FROM therapy_sessions)", "session_id"),
        ("unknown_concern", "concern_id NOT IN (SELECT concern_id FROM concerns)", "concern_id"),
    ]),
}

QUARANTINE_INVALID_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {key} AS row_id, '{reason}' AS reason, CAST({col} AS VARCHAR) AS detail "
    f"FROM {table} WHERE {cond}"
    for table, (key, checks) in _CHECKS.items() for reason, cond, col in checks)


def _validate_sql() -> str:
    parts = []
    for table in TABLE_SCHEMAS:
        if table in _CHECKS:
            bad = " OR ".join(f"({cond})" for _, cond, _ in _CHECKS[table][1])
            parts.append(f"SELECT '{table}' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT bad) AS rows_kept, "
                         f"count(*) FILTER (WHERE bad) AS rows_quarantined FROM (SELECT ({bad}) AS bad FROM {table})")
        else:
            parts.append(f"SELECT '{table}' AS table_name, count(*) AS rows_in, count(*) AS rows_kept, "
                         f"CAST(0 AS BIGINT) AS rows_quarantined FROM {table}")
    return "\nUNION ALL\n".join(parts)


VALIDATE_AND_PUBLISH_SQL = _validate_sql()
