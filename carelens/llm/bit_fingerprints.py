"""Near copies by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints are cut into segments. If two differ in few bits, at least one segment differs in very few, so each
fingerprint looks up the small Hamming ball around each of its segments in a table of all segments, and what it meets there is
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelens.llm.components import components
from carelens.llm.corpus import read_documents, stored, texts
from carelens.llm.forest import spanning_links
from carelens.llm.shingles import chunks

BITS = 64
SEED = 42
#: Lowest bit of each byte, and how many such bits can be added up within a byte.
LANES, LANE_SUM = np.uint64(0x0101010101010101), 255


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 of every run of `width` words, repeats included, A-Z as small letters; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    return [xxh64_intdigest(joined[start:end - 1], SEED) for start, end in zip([0, *ends], ends[min(width, len(words)) - 1:], strict=False)]


def majority(hashes: list[list[int]]) -> np.ndarray:
    """For each list of hashes the bits that are set in over half of them; none for an empty list."""
    sizes = np.array([len(some) for some in hashes])
    result, there = np.zeros(len(hashes), np.uint64), np.flatnonzero(sizes)
    if not len(there):
        return result
    every = np.array([h for some in hashes for h in some], np.uint64)
    n = sizes[there]
    # sums over at most 255 hashes fit the bytes of one number, so eight bits are counted at once
    parts = -(-n // LANE_SUM)
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(n) - n, parts) + LANE_SUM * (np.arange(parts.sum()) - np.repeat(first, parts))
    for bit in range(8):
        sums = np.add.reduceat(every >> np.uint64(bit) & LANES, starts).view(np.uint8).reshape(-1, 8)
        often = 2 * np.add.reduceat(sums, first, axis=0, dtype=np.int64) > n[:, None]
        result[there] |= often.astype(np.uint8).view(np.uint64).ravel() << np.uint64(bit)
    return result


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each text; null, empty and wordless texts have fingerprint zero."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [text.encode("utf-8", "replace") for text in batch["text"]]
            for start, part in chunks(raw):
                found = majority([shingle_hashes(text, width) for text in part])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:start + len(part)].astype("Int64"), "fingerprint": found.view(np.int64)})

    return texts(docs).mapInPandas(sign, "doc_id long, fingerprint long")


def _segments(distance: int, count: int) -> list[tuple[int, int, int]]:
    """Offset, width and search radius of each segment.

    Two fingerprints beyond every radius differ in at least the sum of all radii plus one bit per segment, which is more than `distance`.
    """
    cuts = [BITS * i // count for i in range(count + 1)]
    total = max(distance - count + 1, 0)
    radii = [(total + count - 1 - i) // count for i in range(count)]
    return [(start, end - start, radius) for start, end, radius in zip(cuts, cuts[1:], radii, strict=False)]


def _ball(width: int, radius: int) -> list[int]:
    """All masks that change at most `radius` of `width` bits."""
    return [sum(1 << i for i in flipped) for r in range(radius + 1) for flipped in combinations(range(width), r)]


def close_fingerprints(distinct: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links between fingerprints that differ in at most `distance` bits, as many as connect what is linked.

    ``distinct`` has each ``fingerprint`` once, with the id ``first`` that stands for it; links name these ids.
    """
    def key(segment: int, value: Column) -> Column:
        return F.lit(segment << 40) + value

    cuts = _segments(distance, segments)
    values = [F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1)) for start, width, _ in cuts]
    own = F.array(*[key(i, value) for i, value in enumerate(values)])
    near = F.array(*[key(i, value.bitwiseXOR(F.lit(mask))) for i, (value, (_, width, radius)) in enumerate(zip(values, cuts, strict=True))
                     for mask in _ball(width, radius)])
    table = distinct.select(F.explode(own).alias("key"), F.col("fingerprint").alias("other"), F.col("first").alias("b"))
    asked = distinct.select(F.explode(near).alias("key"), "fingerprint", F.col("first").alias("a"))
    met = asked.join(table, (asked["key"] == table["key"]) & (F.col("a") > F.col("b"))
                     & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance)).select("a", "b")
    return met.mapInPandas(spanning_links, "a long, b long")


def join_fingerprints(docs: DataFrame, width: int = 5, distance: int = 3, segments: int = 3) -> DataFrame:
    """Link texts whose fingerprints over runs of `width` words differ in at most `distance` of 64 bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id reachable
    by links. Equal fingerprints always link, also the zero of texts without words. Rows without an id take part in nothing and get the component of their
    fingerprint, if any other row has it. Any number of `segments` finds all links: three suit up to some hundred million different fingerprints, two beyond, where
    more lookups each meet far fewer others.
    """
    signed = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(signed.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = components(close_fingerprints(distinct, distance, segments))
    reached = distinct.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return signed.join(reached, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def close_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents of the corpus whose fingerprints over four words differ in at most four bits."""
    return join_fingerprints(read_documents(spark, location), width=4, distance=4)
