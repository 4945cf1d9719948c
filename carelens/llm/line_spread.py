"""Remove lines that many sites share: menus, notices, licence lines and other boilerplate.

How many sites carry a line is first estimated with one small sketch per line, which partial aggregation merges
before the shuffle however common the line is. Only lines whose estimate lies near the threshold are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.corpus import NOT_SPACE, read_documents, stored, texts


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """Each distinct line of a document with its site; lines without a word are left out."""
    sites = docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return sites.select("doc_id", "site", F.xxhash64("text").alias("context"), F.explode(F.array_distinct(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)))).alias("line"))


def line_key(line: Column) -> Column:
    """Two hashes of a line without the white space around it."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b"))


def shared_lines(docs: DataFrame, site: str, min_sites: int, sketch_bits: int = 10) -> DataFrame:
    """Keys of the lines that stand on at least `min_sites` sites, in as many different texts.

    Counting texts as well keeps the lines of one document that was copied to many sites.
    """
    lines = _lines(docs, site).select(line_key(F.col("line")).alias("key"), "site", "context")
    sketched = lines.groupBy("key").agg(
        F.hll_sketch_agg("site", F.lit(sketch_bits)).alias("sites"), F.hll_sketch_agg("context", F.lit(sketch_bits)).alias("contexts"))
    spread = sketched.select("key", F.least(F.hll_sketch_estimate("sites"), F.hll_sketch_estimate("contexts")).alias("spread"))
    # four standard errors of the sketch on either side, and at least one site
    margin = max(1.0, 4 * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    near = spread.where(F.abs(F.col("spread") - min_sites) <= margin).select("key")
    counted = lines.join(near, "key").groupBy("key").agg(
        F.count_distinct("site").alias("sites"), F.count_distinct("context").alias("contexts"))
    return spread.where(F.col("spread") > min_sites + margin).select("key").union(
        counted.where((F.col("sites") >= min_sites) & (F.col("contexts") >= min_sites)).select("key"))


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Every document without the lines that at least `min_sites` sites share.

    Returns one row per input row: ``doc_id``, ``n_lines`` (with a word), ``n_removed`` and the remaining ``text``. Lines are equal apart
    from white space around them; a null site counts as one unnamed site. Null and empty texts stay empty. Rows that repeat
    an id lose the same lines.
    """
    shared = stored(shared_lines(docs, site, min_sites), "shared-lines")
    hits = _lines(docs, site).select("doc_id", line_key(F.col("line")).alias("key"), "line").join(shared, "key").groupBy("doc_id").agg(
        F.collect_set("line").alias("_shared"))
    lines = F.split("text", "\n")
    wordy = lambda line: line.rlike(NOT_SPACE)
    gone = lambda line: wordy(line) & F.array_contains("_shared", line)
    left = F.when(F.col("_shared").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, lambda line: ~gone(line)), "\n"))
    removed = F.when(F.col("_shared").isNull(), F.lit(0)).otherwise(F.size(F.filter(lines, gone)))
    return texts(docs).join(hits, "doc_id", "left").select(
        "doc_id", F.size(F.filter(lines, wordy)).alias("n_lines"), removed.alias("n_removed"), left.alias("text"))


def documents_without_shared_lines(spark: SparkSession, location: str) -> DataFrame:
    """The corpus without the lines that ten or more of its sources share."""
    return remove_shared_lines(read_documents(spark, location))
