"""Remove passages that an earlier document already holds, byte by byte.

Every string of `length` bytes has one anchor: the smallest hash among the shorter strings in it. Equal strings have equal anchors,
so what shares no anchor with another document needs no comparison, and what does can be dealt out by anchor. There
the strings are ordered as suffixes, which brings equal ones together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.corpus import read_documents, stored, texts
from carelens.llm.shingles import chunks, prefix_hashes, span_hashes
from carelens.llm.suffix_order import equal_classes


def anchored_runs(raw: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same anchor: anchor, text number, first start and number of starts."""
    sizes = np.array([len(text) for text in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    core = length // 2 - 1
    width = length - core + 1
    if len(data) < length:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    at = np.arange(len(data) - core + 1)
    smallest = span_hashes(prefix_hashes(data), at, at + core)
    step = 1
    while 2 * step <= width:
        smallest = np.minimum(smallest[:-step], smallest[step:])
        step *= 2
    if width > step:
        smallest = np.minimum(smallest[:step - width], smallest[width - step:])
    bounds = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(raw)), sizes)[:len(smallest)]
    inside = np.flatnonzero(np.arange(len(smallest)) + length <= bounds[owner])
    anchor, owner = smallest[inside], owner[inside]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])[:len(anchor)])
    return anchor[new], owner[new], inside[new] - (bounds - sizes)[owner[new]], np.diff([*new, len(anchor)])


def _deal(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the entries of each bucket, in their order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), order[cuts[b]:cuts[b + 1]]


def _shared_anchors(contents: DataFrame, length: int, buckets: int) -> DataFrame:
    """Anchors that different texts share, packed by text and bucket: ``content``, ``anchors``.

    Half of an anchor's bits travel; the bucket gives some more. A rare false match is settled by the later comparison.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["content"].to_numpy(np.int64)
            for start, raw in chunks([text.encode("utf-8", "replace") for text in batch["text"]]):
                anchor, owner, *_ = anchored_runs(raw, length)
                rows = []
                for b, places in _deal((anchor % np.uint64(buckets)).astype(np.int64), buckets):
                    whose, n = np.unique(owner[places], return_counts=True)
                    rows.append((b, (anchor[places] >> np.uint64(32)).astype(np.uint32).tobytes(), keys[start + whose].tobytes(), n.astype(np.uint32).tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "anchors", "contents", "counts"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        anchors = np.frombuffer(b"".join(rows["anchors"]), np.uint32)
        contents = np.repeat(np.frombuffer(b"".join(rows["contents"]), np.int64), np.frombuffer(b"".join(rows["counts"]), np.uint32))
        order = np.lexsort((contents, anchors))
        anchors, contents = anchors[order], contents[order]
        group = np.cumsum(np.concatenate([[0], anchors[1:] != anchors[:-1]])) if len(anchors) else np.zeros(0, np.int64)
        changes = np.flatnonzero((anchors[1:] == anchors[:-1]) & (contents[1:] != contents[:-1])) + 1
        several = np.zeros(len(anchors) + 1, bool)
        several[group[changes]] = True
        kept = several[group]
        full = (anchors[kept].astype(np.uint64) << np.uint64(32)) + np.uint64(rows["bucket"].iloc[0])
        contents = contents[kept]
        order = np.argsort(contents, kind="stable")
        whose, starts = np.unique(contents[order], return_index=True)
        return pd.DataFrame({"content": whose, "anchors": [part.tobytes() for part in np.split(full[order], starts[1:])] if len(whose) else []})

    return contents.mapInPandas(deal, "bucket int, anchors binary, contents binary, counts binary").groupBy("bucket").applyInPandas(
        meet, "content long, anchors binary")


def _packed(docs: DataFrame) -> DataFrame:
    """Texts as compressed UTF-8 bytes, for joins that shuffle all of them."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "body": [compress(text.encode("utf-8", "replace")) for text in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(pack, "doc_id long, body binary")


def earliest(raw: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch of text, the smallest document that holds each of its strings of `length` bytes."""
    starts = np.cumsum(sizes) - sizes
    n = sizes - length + 1
    first = np.cumsum(n) - n
    places = np.repeat(starts - first, n) + np.arange(n.sum())
    classes = equal_classes(raw, places, length)
    smallest = np.full(classes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, classes, np.repeat(ids, n))
    return np.split(smallest[classes], first[1:])


def _unequal(data: bytes, starts: np.ndarray, sizes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Numbers of the stretches whose bytes differ from those of their head."""
    others = np.flatnonzero(heads != np.arange(len(heads)))
    found = []
    for at in range(0, len(others), 1 << 16):  # bounds the lists of numbers
        some = others[at:at + (1 << 16)]
        own, head = (np.stack([starts[i], starts[i] + sizes[i]]).tolist() for i in (some, heads[some]))
        found += [i for i, a, b, c, d in zip(some.tolist(), *own, *head, strict=True) if data[a:b] != data[c:d]]
    return np.array(found, np.int64)


def _repeats(stretches: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges of documents that a smaller document holds, from all stretches of a bucket."""
    data = b"".join(stretches["bytes"])
    raw = np.frombuffer(data, np.uint8)
    column = lambda name, kind: np.frombuffer(b"".join(stretches[name]), kind)
    anchors, ids, places, sizes = column("anchors", np.uint64), column("ids", np.int64), column("places", np.int64), column("sizes", np.int64)
    starts = np.cumsum(sizes) - sizes
    # equal stretches are compared once, for the smallest document that has them
    digest = span_hashes(prefix_hashes(raw), starts, starts + sizes) ^ sizes.astype(np.uint64)
    while True:
        order = np.lexsort((ids, digest, anchors))
        new = np.concatenate([[True], (anchors[order][1:] != anchors[order][:-1]) | (digest[order][1:] != digest[order][:-1])])
        heads = order[new]
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new) - 1
        unequal = _unequal(data, starts, sizes, heads[kind])
        if not len(unequal):
            break
        digest[unequal] += np.uint64(1)  # stretches that merely share a digest part here
    alone = np.unique(anchors[heads], return_inverse=True, return_counts=True)
    several = np.flatnonzero(alone[2][alone[1]] > 1)
    mixed: dict[int, np.ndarray] = {}
    if len(several):
        some = heads[several]
        cut = np.repeat(starts[some] - (np.cumsum(sizes[some]) - sizes[some]), sizes[some]) + np.arange(sizes[some].sum())
        for k, found in zip(several.tolist(), earliest(raw[cut], sizes[some], ids[some], length), strict=True):
            mixed[k] = found
    is_mixed = np.zeros(len(heads), bool)
    is_mixed[several] = True
    whole = np.flatnonzero(~is_mixed[kind] & (ids > ids[heads][kind]))
    parts = [(ids[whole], places[whole], places[whole] + sizes[whole])]
    rest = []
    for i in np.flatnonzero(is_mixed[kind]).tolist():
        gone = np.flatnonzero(mixed[kind[i]] < ids[i])
        if len(gone):
            breaks = np.flatnonzero(np.diff(gone) > length)
            for a, b in zip([gone[0], *gone[breaks + 1]], [*gone[breaks], gone[-1]], strict=True):
                rest.append((ids[i], places[i] + a, places[i] + b + length))
    parts.append(tuple(np.array(rest, np.int64).reshape(-1, 3).T))
    return pd.DataFrame({name: np.concatenate([part[i] for part in parts]) for i, name in enumerate(("doc_id", "start", "end"))})


def _stretches(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Text around shared anchors, dealt out by anchor. ``docs`` has ``doc_id``, ``body`` and ``anchors``, a list of packed ones."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for start, raw in chunks([expand(body) for body in batch["body"]]):
                anchor, owner, first, n = anchored_runs(raw, length)
                low = (anchor >> np.uint64(32) << np.uint64(32)) + anchor % np.uint64(buckets)
                bounds = np.searchsorted(owner, np.arange(len(raw) + 1))
                wanted = np.zeros(len(anchor), bool)
                for i, packed in enumerate(batch["anchors"].iloc[start:start + len(raw)]):
                    a, b = bounds[i], bounds[i + 1]
                    wanted[a:b] = np.isin(low[a:b], np.frombuffer(b"".join(packed), np.uint64))
                anchor, owner, first, n = anchor[wanted], owner[wanted], first[wanted], n[wanted]
                sizes = n + length - 1
                rows = []
                for b, places in _deal((anchor % np.uint64(buckets)).astype(np.int64), buckets):
                    joined = b"".join([raw[o][f:f + s] for o, f, s in zip(owner[places].tolist(), first[places].tolist(), sizes[places].tolist(), strict=True)])
                    rows.append((b, anchor[places].tobytes(), ids[start + owner[places]].tobytes(), first[places].tobytes(), sizes[places].tobytes(), joined))
                yield pd.DataFrame(rows, columns=["bucket", "anchors", "ids", "places", "sizes", "bytes"])

    return docs.mapInPandas(cut, "bucket int, anchors binary, ids binary, places binary, sizes binary, bytes binary")


def repeated_ranges(docs: DataFrame, length: int = 50) -> DataFrame:
    """Byte ranges of each document covered by strings of `length` bytes that also start in a smaller document.

    Ranges (``doc_id``, ``start``, ``end``) may overlap. Copies of a whole text are settled by their digest and take no part in the rest.
    """
    # a few buckets per task of a shuffle keep each one small at any size of the corpus
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = texts(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    digests = stored(content.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.xxhash64("text").alias("content"),
                                    F.octet_length("text").alias("size")).where(F.col("size") >= length), "digests")
    first = stored(digests.groupBy("digest", "content").agg(F.min("doc_id").alias("first")), "first-copies")
    copies = digests.join(first, ["digest", "content"]).where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    shared = _shared_anchors(content.withColumn("content", F.xxhash64("text")).select("content", "text"), length, buckets)
    wanted = stored(shared.groupBy("content").agg(F.collect_list("anchors").alias("anchors")), "shared-anchors").join(
        first.select("content", F.col("first").alias("doc_id")), "content").select("doc_id", "anchors")
    ranges = _stretches(_packed(content).join(wanted, "doc_id"), length, buckets).groupBy("bucket").applyInPandas(
        lambda rows: _repeats(rows, length), "doc_id long, start long, end long")
    return stored(copies.union(ranges), "repeated-ranges")


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the bytes that repeat a smaller document.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept``, the
    remaining bytes. Null and empty texts have no bytes. Rows without an id are left whole and nothing repeats them; rows that
    repeat an id lose the ranges found in any of them.
    """
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc_id, body, ranges in zip(batch["doc_id"], batch["body"], batch["ranges"], strict=True):
                text, kept, at, spans = expand(body), [], 0, 0
                for r in ranges if ranges is not None else ():
                    start, end = r["start"], min(r["end"], len(text))
                    if end > at:
                        spans += start > at or not spans
                        kept.append(text[at:max(start, at)])
                        at = end
                left = b"".join([*kept, text[at:]])
                rows.append((doc_id, len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    content = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    raw = F.col("text").cast("binary")
    whole = content.where("doc_id is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2(raw, 256).alias("kept_sha256"), raw.alias("kept"))
    return _packed(content.where("doc_id is not null")).join(ranges, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").union(whole)


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document of the corpus after removing passages of 50 bytes or more that repeat an earlier one."""
    return remove_repeated_passages(read_documents(spark, location)).drop("kept")
