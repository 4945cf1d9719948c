"""Typed scans of the raw clinic tables.

Every table is read with its declared schema (``carelens.schema``); nothing is
inferred. Before the scan is built, the schema of each of its files (footer metadata
only) is compared with the declaration, so a missing column or a column of another
type fails loudly instead of silently reading as NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelens.schema import ALL_TABLE_SCHEMAS, TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of one table under a location: ``<location>/<name>.<fmt>``."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatchError unless every declared column is stored with its type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))


# Files whose schema already passed the check, with size and time of their last change, per Spark application.
_CHECKED: set[tuple[str, str, str, int, object]] = set()
#: Footers read at the same time.
READERS = 16
# Bytes of each table's files at its last listing, per Spark application.
_BYTES: dict[tuple[str, str], int] = {}
#: Bytes of stored rows that one task takes after a shuffle. Compressed columns grow tenfold and more in memory, and joins hold them sorted.
TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema after checking the schema of every file.

    A merged schema would hide a column that only some files lack. Files are listed on every call, and those that are new or have
    changed since their last check are read again (the footer only).
    """
    declared = ALL_TABLE_SCHEMAS[name]
    path = table_path(location, name, fmt)
    listed = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime").collect()
    keys = {row["path"]: (spark.sparkContext.applicationId, name, *row) for row in listed}
    _BYTES[spark.sparkContext.applicationId, path] = sum(row["length"] for row in listed)
    unchecked = [file for file, key in keys.items() if key not in _CHECKED]
    if unchecked:
        with ThreadPool(READERS) as readers:
            found = readers.map(lambda file: spark.read.format(fmt).load(file).schema, unchecked)
        for file, stored in zip(unchecked, found, strict=True):
            check_schema(name, stored, declared)
            _CHECKED.add(keys[file])
    return spark.read.format(fmt).schema(declared).load(path)


class ClinicTables:
    """The raw tables as lazy DataFrames; reports are functions of this bundle.

    A table is scanned (and its stored schema checked) the first time a report asks
    for it, so a report pays only for the tables it reads.
    """

    def __init__(self, loader: Callable[[str], DataFrame], spark: SparkSession, size: Callable[[str], int] = lambda name: 0):
        self._loader = loader
        self._spark = spark
        self._size = size
        self._frames: dict[str, DataFrame] = {}
        #: Current appointments worked out before, for jobs that compute many reports.
        self.current: DataFrame | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def spread(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Deal rows taken from a table to tasks by ``keys``, in as many partitions as the table's size asks for.

        What a task holds then stays the same however large the table grows. Joins and groupings on these keys keep the partitions.
        """
        return df.repartition(self.parts(name), *keys)

    def parts(self, name: str) -> int:
        """In how many partitions to deal the rows of a table, by its size."""
        getattr(self, name)
        return max(self._spark.sparkContext.defaultParallelism, -(-self._size(name) // TASK_BYTES))

    def with_current(self, appointments: DataFrame) -> ClinicTables:
        """The same tables with their current appointments already known."""
        known = ClinicTables(self._loader, self._spark, self._size)
        known.current = appointments
        return known

    def items(self) -> list[tuple[str, DataFrame]]:
        """The eight tables that every clinic delivers."""
        return [(name, getattr(self, name)) for name in TABLE_SCHEMAS]


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> ClinicTables:
    """The tables stored as ``<location>/<table>.<fmt>``, scanned on first use."""
    return ClinicTables(lambda name: read_table(spark, location, name, fmt), spark,
                        lambda name: _BYTES[spark.sparkContext.applicationId, table_path(location, name, fmt)])


def tables_from_frames(frames: dict[str, DataFrame]) -> ClinicTables:
    """Bundle already-built DataFrames (for example, in-memory test rows) as ClinicTables."""
    spark = next(iter(frames.values())).sparkSession
    return ClinicTables(lambda name: frames[name], spark)
