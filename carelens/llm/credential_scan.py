"""Find secrets in texts, and weak parts of credentials where their counterparts stand close by.

Strong matches (an assigned password or token, a cloud access key, a long hexadecimal run) count by
themselves. A short password, a login name or a server address means little alone, yet together they open an
account. Such weak parts are linked by an interval join on their places in the text and reported only when an
identifier, a secret and an endpoint lie within one scope.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.corpus import read_documents, stored, texts

ASSIGNED = re.compile(
    r"(?=[pstaPSTA])(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
#: Weak parts by the role that they play in a credential; group 1 is the value.
WEAK = {
    "identifier": re.compile(r"\b(?:user(?:_?name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?([\w.@+-]{3,})", re.I | re.A),
    "secret": re.compile(r"\b(?:password|passwd|secret|token|api_?key|pass|pwd)[\"']?\x20*[:=]\x20*[\"']?([^\s\"',;]{4,})", re.I | re.A),
    "endpoint": re.compile(r"\b(?:(?:host|server|endpoint|url)[\"']?\x20*[:=]\x20*[\"']?|(?:https?|ftp|jdbc:\w+|\w*sql)://)([\w.:/-]{4,})", re.I | re.A),
}
#: Kinds in the order in which spans that start together are listed, with the role of each strong kind.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}

FOUND = ("doc_id long, text_key long, n_assign long, n_access long, n_hex long, base_sha256 string, "
         "parts array<struct<start:long,kind:int,end:long>>")


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind, and end of every strong match, in order; places count code points."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(spans)


def weak_spans(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts outside the strong matches."""
    if ":" not in text and "=" not in text:
        return []
    covered = {at for start, _, end in strong for at in range(start, end)}
    return sorted((m.start(), KINDS.index(role), m.end()) for role, pattern in WEAK.items()
                  for m in pattern.finditer(text) if m.start() not in covered and m.start(1) not in covered)


def spelled(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text_key, text in zip(batch["doc_id"], batch["text_key"], batch["text"], strict=True):
            strong = strong_spans(text)
            kinds = [kind for _, kind, _ in strong]
            rows.append((doc_id, text_key, *map(kinds.count, range(3)), hashlib.sha256(spelled(strong).encode()).hexdigest(),
                         [{"start": s, "kind": k, "end": e} for s, k, e in sorted(strong + weak_spans(text, strong))]))
        yield pd.DataFrame(rows, columns=["doc_id", "text_key", "n_assign", "n_access", "n_hex", "base_sha256",
                                          "parts"]).astype({"doc_id": "Int64"})


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """Weak parts with an identifier, a secret and an endpoint among the parts within `reach` characters.

    Both sides meet in stretches of `reach` characters. Each stretch holds only the first and last place of each
    role, so a text full of logins joins as cheaply as a short one and no pairs are formed.
    """
    role = F.element_at(F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (i, ROLES.get(kind, kind))]),
                        F.col("kind"))
    parts = found.where(F.exists("parts", lambda p: p["kind"] >= len(ROLES))).select(
        "doc_id", "text_key", F.inline("parts")).distinct().withColumn("role", role)
    stretches = parts.groupBy("doc_id", "text_key", F.floor(F.col("start") / reach).alias("stretch"), "role").agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.where(F.col("kind") >= len(ROLES)).withColumn(
        "stretch", F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.floor(F.col("start") / reach) + d)))
    a, b = weak.alias("a"), stretches.alias("b")
    near = a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_key") == F.col("b.text_key"))
                  & (F.col("a.stretch") == F.col("b.stretch"))
                  & (F.col("b.last") >= F.col("a.start") - reach) & (F.col("b.first") <= F.col("a.start") + reach))
    return near.groupBy("a.doc_id", "a.text_key", "a.start", "a.kind", "a.end").agg(
        F.count_distinct("b.role").alias("roles")).where("roles = 3").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def _reported(docs: DataFrame, reach: int) -> DataFrame:
    """Counts and reported spans of each row, with a key of the text that they were found in."""
    keyed = texts(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    found = stored(keyed.mapInPandas(_scan, FOUND), "credentials")
    a, b = found.alias("a"), _linked(found, reach).alias("b")
    strong = F.filter("a.parts", lambda p: p["kind"] < len(ROLES))
    reported = F.array_sort(F.when(F.col("b.linked").isNull(), strong).otherwise(F.concat(strong, "b.linked")))
    kind = lambda part: F.element_at(F.array(*map(F.lit, KINDS)), part["kind"] + 1)
    return a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_key") == F.col("b.text_key")), "left").select(
        "a.doc_id", "a.text_key", "n_assign", "n_access", "n_hex", "base_sha256", reported.alias("reported"),
        F.array_join(F.transform(reported, lambda p: F.concat_ws(":", kind(p), p["start"], p["end"])), ",").alias("spans"))


def scan_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Secrets of every document, with the spans to hide.

    Returns one row per input row: counts of the strong kinds, a checksum of their places, and ``spans``, all
    reported places as ``kind:start:end`` in order. Null and empty texts have none. Repeated rows get equal results.
    """
    return _reported(docs, reach).drop("text_key", "reported")


def hide_credentials(docs: DataFrame, reach: int = 300, mask: str = "[hidden]") -> DataFrame:
    """The same documents with every reported span replaced by `mask`; nothing else changes.

    Spans that overlap are hidden together. ``n_chars``, where there is such a column, follows a changed text.
    """
    found = _reported(docs, reach).where("spans <> ''").select(
        F.col("doc_id").alias("found_id"), "text_key", F.col("reported").alias("spans")).distinct()
    # the caller's columns stay in one struct, so they can have any name
    document = docs.select(F.struct("*").alias("document"))
    text = F.col("document.text")

    def hide(seen: F.Column, span: F.Column) -> F.Column:
        """`seen` holds the text written so far and how far the original is used up."""
        between = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(
            F.when(span["start"] < seen["at"], seen["text"]).otherwise(F.concat(seen["text"], between, F.lit(mask))).alias("text"),
            F.greatest(seen["at"], span["end"]).alias("at"))

    hidden = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")), hide,
                         lambda seen: F.concat(seen["text"], F.substring(text, seen["at"] + 1, F.length(text))))
    changed = F.col("spans").isNotNull()
    new = {"text": F.when(changed, hidden).otherwise(text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(hidden).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("document.n_chars"))
    return document.join(found, F.col("document.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64(text) == F.col("text_key")), "left").select(
        *[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def document_credentials(spark: SparkSession, location: str) -> DataFrame:
    """Secrets found in every document of the corpus."""
    return scan_credentials(read_documents(spark, location))
