"""Exact deduplication as a stateful stream: the first document of every text stays.

Digests of arriving documents flow through a streaming aggregation whose state lies on disk, one entry
per distinct text and never expired: digest, smallest document id, where that document's text can be read, and the number
of copies. What the state reports as a copy is then compared in full with the text that it points to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.corpus import SPACE, read_documents, stored, texts
from carelens.session import work_path

ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: str = "text") -> Column:
    """A text with every run of white space as one space."""
    return F.regexp_replace(text, f"{SPACE}+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def remembered_texts(arrivals: DataFrame, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream a written table of digests through the keyed state and return the state.

    ``folder`` is where `arrivals` is written. Returns one row per digest: ``first`` (id and file of the document with the smallest id) and
    ``group_size``. A stopped stream goes on from its checkpoint.
    """
    spark = arrivals.sparkSession
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ON_DISK)
    # many small stores: without this each would set aside megabytes of disk
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    memory = work_path(spark, "corpus", "remembered", fresh=True)
    stream = session.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    counted = stream.groupBy("digest").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "file"))).alias("first"), F.count("*").alias("group_size"))
    counted.writeStream.format("noop").outputMode("update").option("checkpointLocation", memory).trigger(
        availableNow=True).start().awaitTermination()
    state = spark.read.format("statestore").load(memory)
    first, size = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return state.select(F.col("key")["digest"].alias("digest"), first.alias("first"), size.alias("group_size"))


def deduplicate(docs: DataFrame, digest=sha256) -> DataFrame:
    """Find the copies among all documents; texts that differ only in runs of white space are equal.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id with that text), ``group_size``, ``kept`` and
    ``text_sha256``. Null texts count as empty. Rows that repeat an id with its text are that document again
    and share its verdict; rows without an id are never preferred. `digest` only has to map equal texts to
    equal values: texts that collide are told apart by their bytes.
    """
    content = texts(docs).select("doc_id", F.input_file_name().alias("file"), normalised().alias("text"))
    arrivals = stored(content.select("doc_id", "file", sha256(F.col("text")).alias("text_sha256"), digest(F.col("text")).alias("digest")), "arrivals")
    folder = arrivals.inputFiles()[0].rsplit("/", 1)[0]
    state = remembered_texts(arrivals, folder)
    judged = stored(arrivals.join(state, "digest").select("*", F.col("first.doc_id").alias("keep_id"), F.col("first.file").alias("keep_file")).drop("first"), "judged")

    hits = judged.where("group_size > 1 and doc_id is not null")
    # with the digest, as an id may stand on several texts
    full = stored(content.withColumn("digest", digest(F.col("text"))).join(
        hits.select("doc_id", "file", "digest", "keep_id", "keep_file").distinct(), ["doc_id", "file", "digest"]), "hits")
    pointed = full.where("doc_id = keep_id and file = keep_file").select("keep_id", "keep_file", "digest", F.col("text").alias("keep_text"))
    unequal = full.join(pointed, ["keep_id", "keep_file", "digest"]).where("text <> keep_text")
    # texts that merely share a digest, by their own bytes; none with a strong digest
    parted = stored(unequal.select("doc_id", "file", "digest", "text"), "collisions")
    own = parted.groupBy("digest", "text").agg(F.min("doc_id").alias("own_id"), F.count("*").alias("own_size"))
    moved = parted.join(own, ["digest", "text"]).select("doc_id", "file", "digest", "own_id", "own_size")
    left = parted.groupBy("digest").agg(F.count("*").alias("left_size"))
    keep_id = F.coalesce("own_id", "keep_id")
    return judged.join(moved, ["doc_id", "file", "digest"], "left").join(left, "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("own_size", F.col("group_size") - F.coalesce("left_size", F.lit(0))).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of each text, all columns as they are.

    An id that stands on one row tells which row to drop. Rows that repeat an id or have none are told apart by their texts.
    """
    judged = stored(deduplicate(docs).select("doc_id", "kept", "text_sha256"), "verdicts")
    per_id = judged.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept"))
    marked = stored(per_id.where("n > 1 or not kept"), "marked-ids")
    repeated = marked.where("n > 1").select("doc_id")
    plain = docs.where("doc_id is not null").join(marked.select("doc_id"), "doc_id", "left_anti")

    stays = judged.where("kept")
    stays = stays.join(repeated, "doc_id", "left_semi").union(stays.where("doc_id is null")).distinct().select(F.col("doc_id").alias("keep_id"), "text_sha256")
    unclear = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))
    # the caller's columns stay in one struct, so they can have any name
    one_each = unclear.select(F.struct("*").alias("document")).select("document", F.col("document.doc_id").alias("own_id"), sha256(
        F.regexp_replace(F.coalesce("document.text", F.lit("")), f"{SPACE}+", " ")).alias("digest")).dropDuplicates(["own_id", "digest"])
    kept = one_each.join(stays, F.col("own_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    return plain.select(docs.columns).union(kept.select("document.*"))


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Every document of the corpus with the document that stands for its text."""
    return deduplicate(read_documents(spark, location))
