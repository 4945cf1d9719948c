"""Pack tokenised documents into training sequences by exact complements, then best fit.

What has to be decided depends only on how many pieces there are of each length. These counts are at
most `capacity` numbers whatever the size of the corpus, so the plan is made from them on the driver, and
Spark then deals the pieces to the planned places by their rank among pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.corpus import read_documents, stored, texts
from carelens.llm.tokens import TokenCache

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document, closed by `end_id`, cut into pieces of at most `capacity` ids.

    Only longer documents are cut; their first piece takes what full pieces leave over.
    """
    closing = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = TokenCache(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = cache.encode(text) + closing
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInPandas(cut, PIECES)


class _Supply:
    """How many pieces of each length are left, with an index of the sums that two of them make."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self._pair_sums: np.ndarray | None = None

    def take(self, parts: tuple[int, ...], times: int) -> None:
        for length in parts:
            self.left[length] -= times
            if not self.left[length]:
                self._pair_sums = None

    def times(self, parts: tuple[int, ...]) -> int:
        """How often this combination can be taken from what is left."""
        return min(int(self.left[length]) // n for length, n in Counter(parts).items())

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two lengths of that sum, the longer one as long as possible."""
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        for a in longer[(self.left[longer] > 0) & (self.left[total - longer] > 0)][:2]:
            if self.times((int(a), total - int(a))):
                return int(a), total - int(a)
        return None

    def triple(self, total: int) -> tuple[int, int, int] | None:
        if self._pair_sums is None:
            there = (self.left > 0).astype(np.float32)
            self._pair_sums = np.convolve(there, there) > 0.5
        longest = np.arange(total - 2, 0, -1)
        for a in map(int, longest[(self.left[longest] > 0) & self._pair_sums[total - longest]]):
            self.left[a] -= 1
            rest = self.pair(total - a)
            self.left[a] += 1
            if rest:
                return a, *rest
        return None

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available pieces that fill the gap exactly."""
        return (gap,) if self.left[gap] > 0 else self.pair(gap) or self.triple(gap)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths and how many sequences use each; every piece is used once.

    From the longest length down, sequences are closed by pieces that fill them exactly. Pieces
    without such a complement are then placed by best fit, longest first. Each step uses up a length or
    a kind of open sequence, so the number of combinations is bounded by the capacity, not by the corpus.
    """
    supply, plan, opened = _Supply(counts, capacity), [], []
    for length in range(capacity, 0, -1):
        while supply.left[length]:
            if length == capacity:
                parts = (length,)
            else:
                supply.left[length] -= 1
                rest = supply.complement(capacity - length)
                supply.left[length] += 1
                if rest is None:
                    break
                parts = (length, *rest)
            times = supply.times(parts)
            supply.take(parts, times)
            plan.append((parts, times))
    # gap -> kinds of open sequences with that much room
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        n = int(supply.left[length])
        while n:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                each = min(capacity // length, n)
                parts, times = (length,) * each, n // each
                n -= each * times
            else:
                before, open_times = gaps[gap].pop()
                each = min(gap // length, n)
                times = min(open_times, n // each)
                parts, n = before + (length,) * each, n - each * times
                if times < open_times:
                    gaps[gap].append((before, open_times - times))
                if not gaps[gap]:
                    del gaps[gap]
            gaps.setdefault(capacity - sum(parts), []).append((parts, times))
    opened = [kind for kinds in gaps.values() for kind in kinds]
    return plan + opened


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Runs of places for pieces of one length: length, first rank, rank after the last, first sequence, offset."""
    taken: Counter[int] = Counter()
    places, sequence = [], 0
    for parts, times in plan:
        offset = 0
        for length in parts:
            places.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return places


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a `sequence_id` and an `offset` there; sequences are gapless from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to `capacity`) and keeps its other columns. It is
    read several times, so pass a written table. Pieces are ranked within buckets of their length, so a
    length that many pieces share is ranked by many tasks.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        _places(packing_plan(counts, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = dealt.groupBy("length", "_bucket").count().select(
        "length", "_bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("count")).alias("_before"))
    in_bucket = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", *[
        c for c in ("start", "ids_crc32") if c in pieces.columns])
    ranked = dealt.withColumn("_rank", F.row_number().over(in_bucket) - 1).join(before, ["length", "_bucket"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before"))
    places = places.withColumnRenamed("length", "_length")
    return ranked.join(
        # at most a few runs for each possible length, whatever the corpus holds
        F.broadcast(places),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    ).select(*pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise all documents and pack them into as few sequences of at most `capacity` ids as possible.

    Returns one row per piece: its document, number, start and length there, a checksum of its ids, and
    its place. A null or empty text is one piece that holds only the closing id. Repeated rows are packed as often
    as they occur; an empty table gives no pieces. The tokenizer defaults to the file in ``TOKENIZER_DIR``.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(tokenized_pieces(docs, file, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """The whole corpus packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, location))
