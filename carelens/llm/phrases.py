"""Phrases whose words occur together more often than apart, from exact counts of all word sequences.

Tasks sort the sequences of their texts into weighted automata and cut these by ranges of hashed prefixes. Per range the automata of all tasks are
united, which adds the counts. Words and pairs come first; a longer sequence can only be frequent if all its pairs are, so of
longer ones little travels. The counts of a phrase's parts are then looked up by composing the parts with the united automata.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelens.llm.corpus import read_documents, stored
from carelens.llm.count_automaton import CountAutomaton, summed
from carelens.llm.shingles import IS_SPACE, LOWER, chunks, mix
from carelens.llm.words import split_words

LONGEST = 4
#: Marks that end a phrase, and everything that ends a word.
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(10, 14)]] = True
IS_GAP = IS_SPACE | IS_BREAK
#: Words counted in one automaton, and bits of the table of frequent pairs, whose size does not grow with the corpus.
HELD, TABLE = 1 << 20, 1 << 25
FACTOR = np.uint64(0x9E3779B97F4A7C15)
COLUMNS = [f"w{i + 1}" for i in range(LONGEST)]
COUNTS = ", ".join(f"{c} long" for c in COLUMNS) + ", count long"


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * FACTOR + second)


class _Text:
    """Words of some texts in one language: symbols that differ between languages, and the number of words to the end of each one's piece."""

    def __init__(self, raw: list[bytes], lang: str) -> None:
        self.words = split_words(raw, IS_GAP, LOWER)
        self.symbols = np.maximum(mix(self.words.hashes ^ np.uint64(xxh64_intdigest(lang.encode()))), np.uint64(1))
        piece = np.cumsum(IS_BREAK[self.words.data])[self.words.starts]
        self.left = np.searchsorted(piece, piece, side="right") - np.arange(len(piece))

    def sequences(self, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The words from each position on, as many as given, filled up with zeros."""
        padded = np.append(self.symbols, np.zeros(LONGEST, np.uint64))
        return np.column_stack([np.where(lengths > i, padded[at + i], np.uint64(0)) for i in range(LONGEST)])


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, _Text]]:
    for batch in batches:
        for lang, some in batch.groupby("lang", sort=False):
            for _, raw in chunks([text.encode("utf-8", "replace") for text in some["text"]]):
                yield lang, _Text(raw, lang)


def _ranges(values: np.ndarray, ranges: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Divide hashes into ranges: those that occur, and the places of their values."""
    place = ((values >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(ranges + 1))
    there = np.flatnonzero(np.diff(cuts))
    return there, [order[cuts[i]:cuts[i + 1]] for i in there]


def _cut(sequences: np.ndarray, counts: np.ndarray, ranges: int) -> pd.DataFrame:
    """One automaton per range of prefixes. The first two words count as the prefix, as a single word can start a large part of all sequences."""
    there, parts = _ranges(_pair(sequences[:, 0], sequences[:, 1]), ranges)
    return pd.DataFrame({"range": there, "automaton": [CountAutomaton.build(sequences[x], counts[x]).packed() for x in parts]})


def _united(automata: DataFrame, lengths: list[int], at_least: int) -> DataFrame:
    """Sequences of the given lengths that occur often enough in all automata together."""

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        whole = CountAutomaton.union([CountAutomaton.unpacked(x) for x in rows["automaton"]])
        found = []
        for length in lengths:
            sequences, counts = whole.beginnings(length)
            often = (counts >= at_least) & (sequences[:, length - 1] != 0 if length > 2 else True)
            found.append(np.column_stack([np.pad(sequences[often], ((0, 0), (0, LONGEST - length))).view(np.int64), counts[often]]))
        return pd.DataFrame(np.concatenate(found), columns=[*COLUMNS, "count"])

    return automata.groupBy("range").applyInPandas(unite, COUNTS)


def _words_and_pairs(content: DataFrame, ranges: int, at_least: int) -> DataFrame:
    """Frequent words and pairs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0

        def flushed() -> pd.DataFrame:
            symbols, following = (np.concatenate(x) for x in zip(*held, strict=True))
            sequences, counts = summed(np.column_stack([symbols, following]), np.ones(len(symbols), np.int64))
            words, often = np.unique(symbols, return_counts=True)
            paired = sequences[:, 1] != 0
            singles = np.column_stack([words, np.zeros(len(words), np.uint64)])
            return _cut(*summed(np.concatenate([sequences[paired], singles]), np.concatenate([counts[paired], often])), ranges)

        for _, text in _pieces(batches):
            held.append((text.symbols, np.where(text.left > 1, np.append(text.symbols[1:], np.uint64(0))[:len(text.symbols)], np.uint64(0))))
            n += len(text.symbols)
            if n > HELD:
                yield flushed()
                held, n = [], 0
        if n:
            yield flushed()

    return _united(content.mapInPandas(count, "range int, automaton binary"), [2], at_least)


def _frequent_pairs(counted: DataFrame) -> np.ndarray:
    """A table of `TABLE` bits in which those of all frequent pairs are set."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = batch[["w1", "w2"]].to_numpy(np.int64).view(np.uint64)
            yield pd.DataFrame({"bit": (_pair(pairs[:, 0], pairs[:, 1]) % np.uint64(TABLE)).astype(np.int64)})

    bits = counted.where("w2 <> 0").mapInPandas(place, "bit long").groupBy(F.expr("bit div 64").alias("slot")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toPandas()
    table = np.zeros(TABLE // 64, np.uint64)
    table[bits["slot"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _longer(content: DataFrame, table: np.ndarray, ranges: int) -> DataFrame:
    """Three kinds of rows: automata of the sequences of three and four words whose pairs are all in the table, the
    spelling of words in such pairs, and the number of all words per language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n, totals = [], 0, {}
        spelled: dict[str, dict[int, str]] = {}

        def flushed() -> Iterator[pd.DataFrame]:
            sequences = np.concatenate(held)
            if len(sequences):
                yield _cut(*summed(sequences, np.ones(len(sequences), np.int64)), ranges).assign(lang=None, symbols=None, words=None, n=0)
            for lang, words in spelled.items():
                symbols, written = np.array(list(words), np.uint64), list(words.values())
                there, parts = _ranges(symbols, ranges)
                yield pd.DataFrame({"range": there, "automaton": None, "lang": lang, "symbols": [symbols[x].tobytes() for x in parts],
                                    "words": [" ".join([written[i] for i in x]) for x in parts], "n": 0})

        for lang, text in _pieces(batches):
            totals[lang] = totals.get(lang, 0) + len(text.symbols)
            if len(text.symbols) < 2:
                continue
            bit = _pair(text.symbols[:-1], text.symbols[1:]) % np.uint64(TABLE)
            often = np.zeros(len(text.symbols) + LONGEST, bool)
            often[:len(bit)] = (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool) & (text.left[:-1] > 1)
            used = np.flatnonzero(often[:len(text.symbols)] | np.append(False, often[:len(text.symbols) - 1]))
            if not len(used):
                continue
            symbols, index = np.unique(text.symbols[used], return_index=True)
            known = spelled.setdefault(lang, {})
            for symbol, i in zip(symbols.tolist(), used[index].tolist(), strict=True):
                if symbol not in known:
                    known[symbol] = text.words.data[text.words.starts[i]:text.words.ends[i]].tobytes().decode()
            at = np.flatnonzero(often[:-1] & often[1:])
            held.append(text.sequences(at, 3 + often[at + 2]))
            n += len(at)
            if n > HELD or sum(map(len, spelled.values())) > HELD:
                yield from flushed()
                held, n, spelled = [], 0, {}
        if held:
            yield from flushed()
        if totals:
            yield pd.DataFrame({"range": -1, "automaton": None, "lang": list(totals), "symbols": None, "words": None, "n": list(totals.values())})

    return content.mapInPandas(count, "range int, automaton binary, lang string, symbols binary, words string, n long")


def _spelled(mapped: DataFrame) -> DataFrame:
    """Language and spelling of each symbol."""

    def once(rows: pd.DataFrame) -> pd.DataFrame:
        found = {symbol: (lang, word) for lang, symbols, words in zip(rows["lang"], rows["symbols"], rows["words"], strict=True)
                 for symbol, word in zip(np.frombuffer(symbols, np.int64).tolist(), words.split(" "), strict=True)}
        return pd.DataFrame([(symbol, *of) for symbol, of in found.items()], columns=["symbol", "lang", "word"])

    return mapped.where("symbols is not null").select("range", "lang", "symbols", "words").groupBy("range").applyInPandas(
        once, "symbol long, lang string, word string")


def _part_counts(candidates: DataFrame, counted: DataFrame, ranges: int) -> DataFrame:
    """For every cut of a candidate, ``k`` words from its start, the counts ``l`` and ``r`` of both parts."""
    part = "named_struct('k', {}, 'side', '{}', 'w1', {}, 'w2', {}, 'w3', {}, 'w4', 0L)".format
    parts = F.expr("filter(array({}), x -> x.k = 1 or (x.k = 2 and w3 <> 0) or w4 <> 0)".format(", ".join([
        part(1, "l", "w1", "0L", "0L"), part(1, "r", "w2", "w3", "w4"), part(2, "l", "w1", "w2", "0L"), part(2, "r", "w3", "w4", "0L"),
        part(3, "l", "w1", "w2", "w3"), part(3, "r", "w4", "0L", "0L")])))
    asked = candidates.select(F.struct(*COLUMNS, "count").alias("candidate"), F.explode(parts).alias("part")).select(
        *[f"part.{c}" for c in COLUMNS], F.lit(0).cast("long").alias("count"), *[F.col(f"candidate.{c}").alias(f"c{c}") for c in (*COLUMNS, "count")],
        "part.k", "part.side")
    # no nulls, which would turn the symbols into floating point: counted sequences have 0 for the columns of asked ones
    known = counted.select(*COLUMNS, "count", *[F.lit(0).cast("long").alias(f"c{c}") for c in (*COLUMNS, "count")],
                           F.lit(0).alias("k"), F.lit("").alias("side"))

    def compose(rows: pd.DataFrame) -> pd.DataFrame:
        known, asked = rows[rows["k"] == 0], rows[rows["k"] > 0]
        automaton = CountAutomaton.build(*summed(known[COLUMNS].to_numpy(np.int64).view(np.uint64), known["count"].to_numpy(np.int64)))
        found = automaton.weights(asked[COLUMNS].to_numpy(np.int64).view(np.uint64))
        return asked[[f"c{c}" for c in (*COLUMNS, "count")]].set_axis([*COLUMNS, "count"], axis=1).assign(k=asked["k"], side=asked["side"], found=found)

    found = known.union(asked).groupBy(F.pmod(F.xxhash64(*COLUMNS), F.lit(ranges))).applyInPandas(compose, f"{COUNTS}, k int, side string, found long")
    return found.groupBy(*COLUMNS, "count", "k").agg(*[F.max(F.when(F.col("side") == side, F.col("found"))).alias(side) for side in "lr"])


def mine_phrases(docs: DataFrame, at_least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    Reads ``lang`` (null: `und`) and ``text`` (null: empty). Texts end phrases at ``.,;:!?`` and line ends; A-Z count as small letters. A phrase that occurs `a`
    times is cut where its parts, `l` and `r` occurrences, hold together least; ``score`` is 2,000,000 a / (l + r), rounded down. Only phrases that occur `at_least`
    times count, and those are left out of which at least `covered` percent belong to one longer phrase. Returns the `top` phrases per language by score, count and spelling
    with ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Repeated rows count as often
    as they occur. Texts without words add nothing. Counts are exact; words are told apart by 64-bit hashes.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = stored(_words_and_pairs(content, ranges, at_least), "words-and-pairs")
    mapped = stored(_longer(content, _frequent_pairs(short), ranges), "longer-sequences")
    longer = stored(_united(mapped.where("automaton is not null").select("range", "automaton"), [3, 4], at_least), "longer-counts")

    counted = short.union(longer)
    candidates = counted.where("w2 <> 0")
    inner = "named_struct('w1', {}, 'w2', {}, 'w3', {})".format
    inside = longer.select("count", F.explode(F.expr("filter(array({}), x -> x.w2 <> 0 and (x.w3 = 0 or w4 <> 0))".format(", ".join([
        inner("w1", "w2", "0L"), inner("w2", "w3", "0L"), inner("if(w4 <> 0, w3, 0L)", "w4", "0L"),
        inner("w1", "w2", "w3"), inner("w2", "w3", "w4")])))).alias("x")).groupBy("x.w1", "x.w2", "x.w3").agg(F.max("count").alias("longest"))
    stays = candidates.join(inside.withColumn("w4", F.lit(0).cast("long")), COLUMNS, "left").where(
        f"longest is null or 100 * cast(longest as decimal(20, 0)) < {covered} * cast(count as decimal(20, 0))").drop("longest")

    score = F.expr("(2000000 * cast(count as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = _part_counts(stays, counted, ranges).groupBy(*COLUMNS, "count").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    words = scored.select("*", F.posexplode(F.array(*COLUMNS)).alias("place", "symbol")).where("symbol <> 0").join(_spelled(mapped), "symbol")
    phrases = words.groupBy(*COLUMNS, "count", "cut").agg(
        F.first("lang").alias("lang"), F.expr("array_join(transform(array_sort(collect_list(struct(place, word))), x -> x.word), ' ')").alias("phrase"))
    totals = mapped.where("n > 0").groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrases.select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The strongest phrases in the documents of the corpus."""
    return mine_phrases(read_documents(spark, location))
