"""Quality classifier learned from trusted good texts and unlabelled ones.

Bad texts are rarely collected with care, while unlabelled web text is plentiful and mostly good. Given the share
of good texts in it, the risk of calling bad texts good can be worked out from the two sets alone: the unlabelled
loss less what its good part contributes. That difference is kept from turning negative, which would mean overfitting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.corpus import held_out, read_documents, stored, texts

#: Shares of these ASCII characters in a text.
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:'\"()-?",
    "shouts": b"!", "symbols": b"#*$%&<>=+~^@_/\\{}[]", "bars": b"|", "breaks": b"\n"}
FEATURES = (*CLASSES, "words", "word_chars", "echoes", "variety", "dup_lines")


def measures(text: str) -> tuple[float, ...]:
    """What a text looks like, whatever it is about; about 0 to 1 each, a fixed point for a text without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    raw, n = text.encode("utf-8", "replace"), len(words)
    share = [math.sqrt(1 - len(raw.translate(None, chars)) / len(raw)) for chars in CLASSES.values()]
    lines = [line for line in text.split("\n") if line]
    return (*share, math.log(n + 1) / 10, min(len(raw) / n, 30) / 30, math.sqrt(sum(map(eq, words, words[1:])) / n),
            math.log(len(set(words)) + 1) / math.log(n + 1), 1 - len(set(lines)) / len(lines))


def measured(docs: DataFrame) -> DataFrame:
    """One row of features per document."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([measures(text) for text in batch["text"]]).reshape(-1, len(FEATURES))
            yield pd.concat([batch[["doc_id"]].astype("Int64"), pd.DataFrame(rows, columns=list(FEATURES))], axis=1)

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)
    return texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInPandas(measure, schema)


@dataclass(frozen=True)
class QualityModel:
    """A linear score over the features; `score` is the chance that a text is good."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self) -> Column:
        total = F.lit(self.bias)
        for name, weight in zip(FEATURES, self.weights, strict=True):
            total += F.col(name) * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def _sums(rows: DataFrame, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over all rows in one pass: of all, the loss of calling them good, its gradient and curvature; of trusted ones, that loss, the features and the gradient."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(weights)
        total = np.zeros((2, 2 + k + k * k))
        for batch in batches:
            x = np.column_stack([batch[list(FEATURES)].to_numpy(), np.ones(len(batch))])
            z = x @ weights
            p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            loss = np.logaddexp(0, z)  # of calling a text good
            for i, weight in enumerate((batch["trusted"].to_numpy(float), np.ones(len(batch)))):
                total[i, 0] += weight.sum()
                total[i, 1] += (weight * loss).sum()
                total[i, 2:2 + k] += (weight * p) @ x if i else weight @ x
                if not i:
                    total[i, 2 + k:2 + 2 * k] += (weight * p) @ x
                else:
                    total[i, 2 + k:] += (x.T @ ((p * (1 - p))[:, None] * x)).ravel()
        yield pd.DataFrame({"part": [0, 1], "sums": list(total)})

    parts = rows.select("trusted", *FEATURES).mapInPandas(partial, "part int, sums array<double>")
    # one short row of sums per task, added up before the driver sees them
    added = parts.select("part", F.posexplode("sums").alias("at", "value")).groupBy("part", "at").agg(F.sum("value").alias("value"))
    table = np.zeros((2, 2 + len(weights) + len(weights) ** 2))
    for row in added.collect():
        table[row["part"], row["at"]] = row["value"]
    return {"trusted": table[0], "all": table[1]}


def fit(rows: DataFrame, prior: float, rounds: int = 12, penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk by Newton steps over all rows of features.

    ``rows`` holds the features and ``trusted``; every row counts as unlabelled, trusted ones also as good. With the
    logistic loss the unbiased risk is convex. Its part for bad texts is a difference; where that falls below zero, the step follows the gradient of this part alone, upwards.
    """
    k = len(FEATURES) + 1
    weights = np.zeros(k)
    weights[-1] = math.log(prior / (1 - prior))
    for _ in range(rounds):
        sums = _sums(rows, weights)
        (n_good, good_loss), good_mean = sums["trusted"][:2], sums["trusted"][2:2 + k] / max(sums["trusted"][0], 1)
        n, loss = sums["all"][:2]
        if not n or not n_good:
            break
        bad_part = loss / n - prior * good_loss / n_good
        if bad_part < 0:
            gradient = prior * sums["trusted"][2 + k:2 + 2 * k] / n_good - sums["all"][2:2 + k] / n
        else:
            gradient = sums["all"][2:2 + k] / n - prior * good_mean + penalty * weights
        curvature = sums["all"][2 + k:].reshape(k, k) / n + penalty * np.eye(k)
        step = np.linalg.solve(curvature, gradient)
        step *= min(1, 5 / max(np.abs(step).max(), 1e-12))
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
    return QualityModel(tuple(map(float, weights[:-1])), float(weights[-1]), prior)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter and score every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored). Its share of good texts estimates that of the
    corpus; bad labels serve nothing else. Returns one row per input row: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from `threshold` on). Null and empty texts share one score; an empty table gives no rows, and without labels every
    score is the assumed share, one half.
    """
    features = stored(measured(docs).withColumn("held_out", held_out()), "quality-features")
    known = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    learned = stored(features.where("not held_out").join(known, "doc_id", "left"), "quality-training")
    good, bad = learned.select(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    model = fit(learned.withColumn("trusted", F.coalesce(F.col("quality") == 1, F.lit(False))), (good + 1) / (good + bad + 2))
    return features.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that the classifier accepts, all columns as they are."""
    rejected = score_quality(docs, labels, threshold).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality scores of every document of the corpus, learned from its ``labels``."""
    return score_quality(read_documents(spark, location), spark.read.parquet(f"{location}/labels.parquet"))
