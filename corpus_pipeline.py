"""From raw documents to packed training sequences, each stage written before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.llm.corpus import read_documents, stored
from carelens.llm.credential_scan import hide_credentials
from carelens.llm.exact_dedup import distinct_documents
from carelens.llm.quality_model import good_documents
from carelens.llm.sequence_packing import pack_documents
from carelens.llm.shingle_join import one_of_each_kind


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the classifier learned from ``labels`` rejects."""
    return good_documents(docs, spark.read.parquet(f"{location}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each text."""
    return distinct_documents(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_kind(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Mask passwords, tokens and keys in the texts."""
    return hide_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenise what is left and give every piece its place in a training sequence."""
    return pack_documents(docs)


#: Each stage takes the session, what its predecessor kept and the folder of tables. All but the last return documents.
STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` in a folder of tables."""
    docs = read_documents(spark, location)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
