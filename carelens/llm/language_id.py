"""Language identification by sparse logistic regression on character n-grams.

Document frequencies and the slopes of the loss are summed over all training documents by Spark, so neither the order of the rows nor the
size of a language decides what is learned. Each pass makes one follow-the-regularised-leader step, whose elastic-net penalty leaves
most n-grams without weight. The weights then travel with the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.corpus import held_out, read_documents, texts

BUCKETS = 1 << 15
#: Characters read at once; a longer text is read alone.
CHUNK = 1 << 20
#: Buckets whose slopes travel in one row.
PART = 1 << 10
#: Divisors of the scores to choose from.
HEATS = np.geomspace(0.05, 20, 121)
#: Low code points as one space where they are no letters.
LETTERS = np.array([i if chr(i).isalpha() else 32 for i in range(0x250)], np.uint32)


def gram_buckets(chunk: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the two- and three-letter sequences at each place of some texts, and where each text starts.

    Each text is followed by one place in the extra bucket `BUCKETS`, which never has a weight.
    """
    joined = "".join(f" {text} " for text in chunk).lower()
    if len(joined) != sum(map(len, chunk)) + 2 * len(chunk):  # a few capitals have longer small forms
        lowered = [text.lower() for text in chunk]
        joined, chunk = "".join(f" {text} " for text in lowered), lowered
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < len(LETTERS), LETTERS[np.minimum(codes, len(LETTERS) - 1)], codes)
    two = codes.copy()
    two[:-1] += codes[1:] * np.uint32(0x9E3779B1)
    three = two.copy()
    three[:-2] += codes[2:] * np.uint32(0x85EBCA6B) + np.uint32(1)
    grams = (np.stack([two, three]) * np.uint32(0xC2B2AE35) >> np.uint32(17)).astype(np.int32)
    lengths = np.array([len(text) + 2 for text in chunk])
    ends = np.cumsum(lengths)
    grams[:, ends - 1] = BUCKETS
    grams[1, ends - 2] = BUCKETS
    return grams, ends - lengths


def chunks(all_texts: list[str]) -> Iterator[list[str]]:
    start = size = 0
    for i, text in enumerate(all_texts):
        if size and size + len(text) > CHUNK:
            yield all_texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(all_texts):
        yield all_texts[start:]


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for chunk in chunks(batch["text"].tolist()):
            grams, starts = gram_buckets(chunk)
            for begin in range(0, len(chunk), 256):  # bounds the table of what occurs where
                end = min(begin + 256, len(chunk))
                last = starts[end] if end < len(chunk) else grams.shape[1]
                seen = np.zeros((end - begin, BUCKETS + 1), bool)
                owner = np.repeat(np.arange(end - begin), np.diff([*starts[begin:end], last]))
                seen[owner, grams[:, starts[begin]:last]] = True
                total += seen.sum(0)
    there = np.flatnonzero(total[:-1])
    yield pd.DataFrame({"bucket": there, "n": total[there]})


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Weights per bucket and language, already scaled by inverse document frequency and temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of scores per text, from its `gram_buckets`."""
        lengths = np.maximum(np.diff([*starts, grams.shape[1]]) - 2, 1)
        return np.stack([np.add.reduceat(column[grams[0]] + column[grams[1]], starts) / lengths
                         for column in np.ascontiguousarray(self.weights.T)], axis=1)

    def chances(self, all_texts: list[str]) -> np.ndarray:
        """One row of chances per text."""
        return np.concatenate([softmax(self.scores(*gram_buckets(chunk))) for chunk in chunks(all_texts)])


def _labelled(model: LanguageModel, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Grams, starts and language numbers of some texts at a time."""
    number = {lang: i for i, lang in enumerate(model.languages)}
    for batch in batches:
        labels, at = batch["lang"].map(number).to_numpy(np.int64), 0
        for chunk in chunks(batch["text"].tolist()):
            yield *gram_buckets(chunk), labels[at:at + len(chunk)]
            at += len(chunk)


def _slopes(known: DataFrame, model: LanguageModel, shares: np.ndarray) -> np.ndarray:
    """Slope of the loss for each bucket and language over all rows; `shares` is the weight of one text of each language."""
    n_languages = len(model.languages)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_languages, BUCKETS + 1))
        for grams, starts, labels in _labelled(model, batches):
            slope = softmax(model.scores(grams, starts))
            slope[np.arange(len(labels)), labels] -= 1
            spans = np.diff([*starts, grams.shape[1]])
            slope *= (shares[labels] / np.maximum(spans - 2, 1))[:, None]
            two, three = grams.astype(np.intp)
            for sums, column in zip(total, slope.T, strict=True):
                each = np.repeat(column, spans)
                sums += np.bincount(two, each, BUCKETS + 1) + np.bincount(three, each, BUCKETS + 1)
        yield pd.DataFrame({"part": range(BUCKETS // PART), "slopes": [total[:, i:i + PART].tobytes() for i in range(0, BUCKETS, PART)]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "slopes": [sum(map(np.frombuffer, rows["slopes"])).tobytes()]})

    slopes = np.zeros((BUCKETS + 1, n_languages))
    for row in known.mapInPandas(add, "part int, slopes binary").groupBy("part").applyInPandas(join, "part int, slopes binary").collect():
        slopes[row.part * PART:(row.part + 1) * PART] = np.frombuffer(row.slopes).reshape(n_languages, PART).T
    return slopes


def fit_temperature(known: DataFrame, model: LanguageModel) -> float:
    """The divisor of the scores that makes the chances of unseen documents most honest."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(HEATS))
        for grams, starts, labels in _labelled(model, batches):
            scores, rows = model.scores(grams, starts), np.arange(len(labels))
            total += [-np.log(np.maximum(softmax(scores / heat)[rows, labels], 1e-12)).sum() for heat in HEATS]
        yield pd.DataFrame({"heat": range(len(HEATS)), "loss": total})

    losses = known.mapInPandas(add, "heat int, loss double").groupBy("heat").agg(F.sum("loss").alias("loss")).toPandas()
    return float(HEATS[losses["heat"][losses["loss"].argmin()]]) if losses["loss"].any() else 1.0


def fit_languages(docs: DataFrame, rate: float = 3.0, l1: float = 0.004, l2: float = 0.01, passes: int = 5) -> LanguageModel:
    """Learn every language in ``lang`` from ``text``.

    All rows with both take part, and each language has the same weight however many texts it has. A fifth of the texts, by their hash, only
    sets the temperature, unless a language has no others.
    """
    known = docs.where("text is not null and lang is not null").select("lang", "text", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("aside"))
    sizes = sorted(known.groupBy("lang").agg(F.count("*"), F.count_if(~F.col("aside"))).collect())
    if not sizes:
        return LanguageModel(("und",), np.zeros((BUCKETS + 1, 1), np.float32))
    languages, n_texts, n_learned = zip(*sizes, strict=True)
    counted = known.select("text").mapInPandas(_document_frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(BUCKETS + 1)
    for row in counted.toPandas().itertuples(index=False):
        frequencies[row.bucket] = row.n
    rarity = 10 * np.log((1 + sum(n_texts)) / (1 + frequencies))[:, None]
    rarity[BUCKETS] = 0

    aside = F.col("aside") & ~F.col("lang").isin([lang for lang, n in zip(languages, n_learned, strict=True) if not n])
    shares = 1 / np.array([learned or n for n, learned in zip(n_texts, n_learned, strict=True)])
    pull, squares, weights = np.zeros((3, BUCKETS + 1, len(languages)))
    for step in range(1, passes + 1):
        slopes = rarity * _slopes(known.where(~aside).select("lang", "text"), LanguageModel(languages, (weights * rarity).astype(np.float32)), shares)
        old, squares = squares, squares + slopes ** 2
        pull += slopes - (np.sqrt(squares) - np.sqrt(old)) / rate * weights
        weights = np.where(np.abs(pull) <= l1 * step, 0, (np.sign(pull) * l1 * step - pull) / ((1 + np.sqrt(squares)) / rate + l2))
    model = LanguageModel(languages, (weights * rarity).astype(np.float32))
    heat = fit_temperature(known.where(aside).select("lang", "text"), model)
    return LanguageModel(languages, (model.weights / heat).astype(np.float32))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside the held-out quarter and predict the language of all.

    Returns one row per input row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the calibrated chance. Texts that are
    null or have no letter are ``und`` with score 0. An empty table gives no rows; without any known language all are ``und``.
    """
    model = fit_languages(docs.where(~held_out()))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            chances = model.chances(batch["text"].tolist())
            worded = batch["worded"].to_numpy(bool)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"],
                "lang_pred": np.where(worded, np.array(model.languages, object)[chances.argmax(1)], "und"),
                "score": np.where(worded, chances.max(1), 0.0)})

    return texts(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", held_out().alias("held_out"), F.col("text").rlike(r"\p{L}").alias("worded")
    ).mapInPandas(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document of the corpus."""
    return identify_languages(read_documents(spark, location))
