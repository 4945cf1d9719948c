"""Runs of repeated words, fingerprints, phrases and count automata against brute force; column names, long texts and the corrected risk."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from carelens.llm import bit_fingerprints, credential_scan, exact_dedup, periodic_runs, phrases, quality_model
from carelens.llm.corpus import probably_among
from carelens.llm.count_automaton import CountAutomaton, summed
from carelens.llm.shingles import shingle_sets

TOKEN = 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'  # made up
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at:end + period]
            if len(stretch) >= max(6, 4 * period) and not any(
                    all(x == y for x, y in zip(stretch, stretch[p:], strict=False)) for p in range(1, period)):
                found.append((at, len(stretch), period))
            at = max(end, at) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_texts() -> list[str | None]:
    draw = random.Random(11)
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    made = [None, "", " \n", "a", "a " * 6, "a b\t" * 4, "x " * 5, fibonacci[-1], " ".join("ab"[i.bit_count() % 2] for i in range(300)), "é ü\x1c " * 9]
    for _ in range(60):
        unit = [draw.choice("aaab") for _ in range(draw.randint(1, 30))]
        words = (unit * 40)[:draw.randint(1, 200)] + [draw.choice("abc") for _ in range(draw.randint(0, 60))]
        words[draw.randrange(len(words))] = "c"
        made.append(" ".join(words))
    return made


def test_runs_of_repeated_words(spark):
    made = periodic_texts()
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(made)] + [(None, "b " * 7, 1)], "doc_id long, text string, runs int")
    for row in periodic_runs.periodic_runs(docs).collect():
        words = WORD.findall("b " * 7 if row.doc_id is None else made[row.doc_id] or "")
        runs = brute_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_close_fingerprints(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(900)}" for _ in range(300)]
    made = [None, "", "One two", "one  TWO", " ".join(base)]
    for changes in (1, 1, 2, 3, 5, 8, 13, 40, 90):
        words = base.copy()
        for _ in range(changes):
            words[draw.randrange(len(words))] = "changed"
        made.append(" ".join(words))
    docs = spark.createDataFrame([(i + 3, text) for i, text in enumerate(made)] + [(3, None), (None, "")], "doc_id long, text string")

    def fingerprint(text: str | None) -> int:
        words = (text or "").lower().encode().split()
        hashes = [xxh64_intdigest(b" ".join(words[i:i + 4]), seed=42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i + 3: fingerprint(text) for i, text in enumerate(made)}
    for distance, segments in ((4, 3), (4, 2), (9, 5), (0, 1)):
        lowest = {i: i for i in prints}
        for _ in prints:
            for i, a in prints.items():
                for j, b in prints.items():
                    if (a ^ b).bit_count() <= distance:
                        lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        for row in bit_fingerprints.join_fingerprints(docs, 4, distance, segments).collect():
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id or 3]:016x}", lowest[row.doc_id or 3])


def test_phrases_against_plain_counts(spark):
    draw = random.Random(8)
    vocabulary = ["the", "of", "New", "york", "city", "hall", "red", "É", "tea"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(60)))
            for _ in range(60)] + [("en", "new york city hall " * 20), ("fr", None), ("fr", "")]
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, lang string, text string, rank int")
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    expected = []
    for lang, known in counts.items():
        candidates = {phrase: a for phrase, a in known.items() if len(phrase) > 1 and a >= 9}
        inside = {longer[i:i + k] for longer, a in candidates.items() for k in range(2, len(longer)) for i in range(len(longer) - k + 1)
                  if 100 * a >= 80 * candidates[longer[i:i + k]]}
        scored = []
        for phrase in candidates.keys() - inside:
            a = candidates[phrase]
            score, k = min((2_000_000 * a // (known[phrase[:k]] + known[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), known[phrase[:k]], known[phrase[k:]]))
        expected += [(lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
                     for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:25])]
    assert sorted(map(tuple, phrases.mine_phrases(docs, at_least=9, top=25).collect())) == sorted(expected)
    assert phrases.mine_phrases(docs.where("false")).count() == 0


def test_count_automaton():
    draw = np.random.default_rng(2)
    table = draw.integers(1, 5, (400, 3)).astype(np.uint64)
    halves = [CountAutomaton.build(*summed(part, np.ones(len(part), np.int64))) for part in (table[:150], table[150:])]
    whole = CountAutomaton.union([CountAutomaton.unpacked(half.packed()) for half in halves])
    for length in (1, 2, 3):
        expected = Counter(map(tuple, table[:, :length].tolist()))
        sequences, counts = whole.beginnings(length)
        assert dict(zip(map(tuple, sequences.tolist()), counts.tolist(), strict=True)) == expected
    asked = np.array([[1, 2, 3], [9, 9, 9], [4, 4, 4], [1, 2, 9]], np.uint64)
    assert whole.weights(asked).tolist() == [int((table == row).all(axis=1).sum()) for row in asked]


def test_texts_are_not_shuffled_to_be_left_out(spark):
    """However small the tables are that Spark broadcasts of itself."""
    docs = spark.range(1000).selectExpr("id * 7 - 3000 as doc_id", "repeat('text ', 50) as text")
    wanted = docs.where("doc_id % 5 = 0").select("doc_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = probably_among(docs, wanted)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.columns == docs.columns
        assert sorted(row.doc_id for row in found.collect()) == sorted(row.doc_id for row in wanted.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_any_column_name_survives(spark):
    names = ("spans", "_spans", "_text", "_digest", "text_key", "document", "digest", "keep_id")
    rows = [(1, f"a {TOKEN}", *names), (1, f"a {TOKEN}", *names), (2, "b", *names), (None, "b", *names), (None, "c", *names), (None, "c", *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in names))
    hidden = credential_scan.hide_credentials(docs).collect()
    assert len(hidden) == len(rows) and all(tuple(row)[2:] == names for row in hidden) and not any("04dbeb" in row.text for row in hidden)
    distinct = exact_dedup.distinct_documents(docs).collect()
    assert sorted((row.doc_id or 0, row.text[0]) for row in distinct) == [(0, "c"), (1, "a"), (2, "b")] and all(tuple(row)[2:] == names for row in distinct)


def test_negative_part_of_the_risk_is_raised(spark):
    """The assumed share of good texts is far too high, which drives the part of the risk for bad texts below zero."""
    draw = np.random.default_rng(1)
    rows = [(bool(i < 100), *(draw.normal(1.0 if i < 200 else -1.0, 0.3, len(quality_model.FEATURES)).tolist())) for i in range(1000)]
    table = spark.createDataFrame(rows, ["trusted", *quality_model.FEATURES])

    def bad_part(rounds: int) -> float:
        model = quality_model.fit(table, 0.9, rounds)
        sums = quality_model._sums(table, np.array([*model.weights, model.bias]))
        return sums["all"][1] / sums["all"][0] - 0.9 * sums["trusted"][1] / sums["trusted"][0]

    parts = [bad_part(rounds) for rounds in range(1, 6)]
    assert min(parts) < 0, "the correction is never needed"
    assert all(later > part for part, later in zip(parts, parts[1:], strict=False) if part < 0)


def test_order_of_words_in_shingles():
    """Made-up texts of two words in every order, each one shingle."""
    for width in range(2, 9):
        raw = [" ".join(words).encode() for words in itertools.product("ab", repeat=width)]
        assert len(np.unique(shingle_sets(raw, width)[0])) == 2 ** width
