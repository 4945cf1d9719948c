"""Shared helpers of the corpus operators: the document columns they read and tables they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import work_path

#: White space as all operators here understand it: space and the controls from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

#: Bits of the table that tells which documents a step needs (8 MB). With more documents than bits, more are kept that it doesn't need.
MARKS = 1 << 26


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """The ``documents`` table in a folder of Parquet tables."""
    return spark.read.parquet(f"{location}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, null texts as empty ones.

    Operators start from this, so further columns of the input can have any name.
    """
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: crc32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def probably_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in `ids`, and by chance a few others.

    A table of `MARKS` bits, one per hash of an id, goes to every task, so texts are not shuffled to be left out.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    marks = ids.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("mark_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("marks"))
    place = F.bitmap_bit_position(mark).cast("int")
    octet = F.conv(F.hex(F.substring("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), F.bitmap_bucket_number(mark) == F.col("mark_bucket")).where(
        F.getbit(octet, place % 8) == 1).select(docs.columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of what came before, and
    work that several later steps use is done once.
    """
    path = work_path(df.sparkSession, "corpus", label, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
