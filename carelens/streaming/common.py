"""Stream sources, run folders and idempotent partition-replacing sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.schema import TABLE_SCHEMAS
from carelens.session import output_path
from carelens.sources.sinks import replace_partitions


def stream_source(location: str, name: str, fmt: str = "parquet") -> str:
    """Source pattern for a table stored as ``<location>/<name>.<fmt>`` (file or folder).

    The pattern is a glob with a single alternative, which the file source accepts for
    a single file as well as for a folder of files.
    """
    return f"{location.rstrip('/')}/{{{name}.{fmt}}}"


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A file stream over ``source`` with a declared schema, in file arrival order."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def table_stream(spark: SparkSession, location: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw clinic table stored under ``location``."""
    return read_stream(spark, stream_source(location, name), TABLE_SCHEMAS[name], max_files_per_trigger)


def run_dir(spark: SparkSession, job: str, location: str) -> str:
    """Stable folder under the shared folder for one job reading one source location.

    Rerunning the job on the same source resumes from its checkpoint.
    """
    return output_path(spark, location, "stream-tables", job)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or no rows when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _with_version(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("version", T.LongType()), T.StructField("slot", T.IntegerType())])


def _newest(stored: DataFrame, partition: str) -> DataFrame:
    return stored.groupBy(partition).agg(F.max("version").alias("version"))


def read_newest(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> DataFrame:
    """The newest version of every partition of a table that `write_next` maintains."""
    stored = read_table_or_empty(spark, path, _with_version(schema))
    return stored.join(_newest(stored, partition), [partition, "version"], "left_semi").select(*schema.fieldNames())


def write_next(rows: DataFrame, path: str, schema: T.StructType, partition: str) -> DataFrame:
    """Write ``rows`` as the next version of the partitions they belong to, and return them.

    Each partition has two slots that take turns, so a write only ever replaces the version before the newest one. A job stopped at
    any moment leaves every partition's newest complete version readable, and the repeated batch merges into that.
    """
    stored = read_table_or_empty(rows.sparkSession, path, _with_version(schema))
    version = F.coalesce("version", F.lit(0)) + 1
    following = (rows.select(*schema.fieldNames()).join(_newest(stored, partition), partition, "left")
                 .withColumn("version", version).withColumn("slot", (F.col("version") % 2).cast("int"))
                 .select(*_with_version(schema).fieldNames()).checkpoint())
    replace_partitions(following, path, [partition, "slot"])
    return following.select(*schema.fieldNames())


def replace_touched(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType,
                    partition: str, keys: list[str]) -> DataFrame:
    """Upsert ``rows`` into the table at ``path``, rewriting only the partitions they touch.

    Stored rows of the touched partitions whose keys reappear in ``rows`` are replaced;
    the rest are kept. Returns the merged rows of the touched partitions.
    """
    stored = read_newest(spark, path, schema, partition)
    touched = rows.select(partition).distinct()
    kept = (stored.join(touched, partition, "left_semi")
            .join(rows.select(*keys), keys, "left_anti"))
    return write_next(kept.unionByName(rows.select(*schema.fieldNames())), path, schema, partition)
