"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure of a text is a built-in Spark expression, so the filter runs inside the scan
stage: no shuffle, no Python workers, and a text is only ever looked at by the task that read it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.corpus import NOT_SPACE, SPACE, read_documents, texts

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "as", "be", "by", "this", "are",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "est", "dans", "pour", "qui", "par", "avec",
    "el", "los", "las", "del", "y", "en", "una", "por", "para", "no", "se", "al", "lo", "su",
)


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; a missing bound always holds, a null measure passes."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Measures are the columns that `measured` adds. Ordinary prose of any topic lies well inside all bounds.
RULES = (
    Rule("mean_word_chars", 2, 16),
    Rule("symbols_per_word", high=0.3),
    Rule("shouts_per_word", high=0.3),
    Rule("stop_word_share", low=0.02),
    Rule("dup_line_share", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are sorted with their positions, so equal ones are neighbours: n log n in the
    length of a text. Texts without any repeat, the usual case, end at the distinct count.
    """

    def covered(windows: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(windows, a)["window"] == F.get(windows, b)["window"], F.lit(False))
        places = F.sort_array(F.transform(
            F.filter(windows, lambda w, i: same(i, i - 1) | same(i, i + 1)), lambda w: w["at"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(places, start, lambda seen, at: F.struct(
            at.alias("last"), (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words")),
            lambda seen: seen["words"])

    def counted(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _let(F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at")))), covered))

    windows = F.transform(F.slice(words, F.lit(1), F.size(words) - 2),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(_let(windows, counted))


def measured(docs: DataFrame) -> DataFrame:
    """Counts and ratios of each text: one row per document, in place.

    Words are runs without white space. Counts: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words``. Null and empty texts have no words and null ratios.
    """
    split = texts(docs).select(
        "doc_id", "text",
        F.array_remove(F.split("text", f"{SPACE}+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    counts = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"!")).alias("n_shouts"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        _repeated_window_words(F.col("words")).alias("n_repeat_words"))
    ratio = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    return counts.withColumns({
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "shouts_per_word": ratio("n_shouts", "n_words"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines")})


def passes(rules: Sequence[Rule]) -> Column:
    """The threshold table as one boolean expression over the measures."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= F.coalesce(F.col(rule.measure) >= rule.low, F.lit(True))
        if rule.high is not None:
            verdict &= F.coalesce(F.col(rule.measure) <= rule.high, F.lit(True))
    return verdict


def quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50,
                  max_repeat_share: float = 0.5) -> DataFrame:
    """Judge every document by basic limits and a threshold table.

    Returns the measures with ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated three-word windows) and ``kept`` (passes those and
    every rule). Null and empty texts fail for their length. Each input row gives one row, so repeated
    rows are judged alike and an empty table gives an empty result.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    return measured(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))


def judged_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document of the corpus with its measures and verdict."""
    return quality_rules(read_documents(spark, location))
