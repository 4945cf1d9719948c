"""Corpus operators against plain Python on small texts made up for the test, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carelens.llm import (
    credential_scan,
    exact_dedup,
    language_id,
    line_spread,
    quality_model,
    quality_rules,
    repeated_passages,
    sequence_packing,
)
from carelens.llm.suffix_order import blind_trie_order, equal_classes

WORDS = "the of and to in stone river light over green winter paper letter window garden silver morning".split()
TOKEN = 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'  # made up


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ly"]) for _ in range(n))
    base = [prose(n) for n in (3, 5, 60, 120, 400)]
    near = base[3].split()
    near[60] = "changed"
    notice = "All rights of this notice are reserved by whoever wrote it first."
    return [None, "", " \n\t", "One.", *base, base[3], base[3].replace(" ", "  "), " ".join(near), base[4] + " tail",
            prose(80) + "\n" + notice, notice + "\n" + prose(70), "a a a a a a a a", prose(50) + " " + TOKEN, "Ünïcode 你好 \x1c é" * 9,
            "line\nline\n\nline", "x" * 5000, prose(3000)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: text or "" for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark):
    """Further columns have the names of results."""
    rows = [(i, text, f"s{i % 12}", "en", 1, True) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, kept boolean").repartition(3)


def rows(df) -> dict[int, dict]:
    return {r["doc_id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text) % 3], ids=["strong", "colliding"])
def test_exact_copies(docs, texts, digest):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text) for i, text in texts.items()}
    groups = defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    for i, r in rows(exact_dedup.deduplicate(docs, digest)).items():
        same = groups[plain[i]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), i == min(same))
        assert r["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()


def test_one_row_of_each_text(spark):
    """Repeated rows, rows without an id and an id with two texts."""
    cases = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (4, "c"), (4, "b"), (None, "d"), (None, "d"), (None, "a"), (None, None), (None, ""), (5, "e  e"), (6, "e e")]
    found = exact_dedup.distinct_documents(spark.createDataFrame([(text, i) for i, text in cases], "text string, doc_id long"))
    assert found.columns == ["text", "doc_id"]
    assert Counter((r["doc_id"], r["text"] or "") for r in found.collect()) == Counter([(1, "a"), (2, "b"), (4, "c"), (None, "d"), (None, ""), (5, "e  e")])


def test_quality_measures(docs, texts):
    found = rows(quality_rules.quality_rules(docs))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for at in range(len(words) - 2):
            places[tuple(words[at:at + 3])].append(at)
        repeated = {at + k for found_at in places.values() if len(found_at) > 1 for at in found_at for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert [found[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)]
        assert found[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_repeated_passages(docs, texts):
    earlier: set[bytes] = set()
    found = rows(repeated_passages.remove_repeated_passages(docs))
    for i, text in texts.items():
        raw, gone = text.encode(), bytearray(len(text.encode()))
        own = {raw[at:at + 50] for at in range(len(raw) - 49)}
        for at in range(len(raw) - 49):
            if raw[at:at + 50] in earlier:
                gone[at:at + 50] = b"x" * 50
        earlier |= own
        left = bytes(b for b, x in zip(raw, gone, strict=True) if not x)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["kept"]) == (len(raw), gone.count(b"x"), left)
        assert found[i]["n_spans"] == len(re.findall(b"x+", bytes(gone)))


def test_passages_without_an_id(spark):
    """Rows without an id stay whole, and no other row loses what they hold."""
    text = " ".join(WORDS)
    cases = spark.createDataFrame([(None, text), (None, text), (None, None), (2**60 + 1, text), (2**60 + 2, text)], "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(cases).collect()
    left = Counter((r["doc_id"], r["n_removed"], bytes(r["kept"]).decode(), r["kept_sha256"] == hashlib.sha256(r["kept"]).hexdigest()) for r in found)
    assert left == {(None, 0, text, True): 2, (None, 0, "", True): 1, (2**60 + 1, 0, text, True): 1, (2**60 + 2, len(text), "", True): 1}


def test_stretches_that_share_a_digest(monkeypatch):
    """Equal digests alone remove nothing: the bytes decide."""
    monkeypatch.setattr(repeated_passages, "span_hashes", lambda prefixes, starts, ends: np.zeros(len(starts), np.uint64))
    parts = [b"a" * 60, b"b" * 60, b"c" * 60, b"b" * 60]
    pack = lambda values, kind=np.int64: [np.array(values, kind).tobytes()]
    found = repeated_passages._repeats(pd.DataFrame({
        "bytes": [b"".join(parts)], "anchors": pack([7] * 4, np.uint64), "ids": pack([1, 2, 3, 4]), "places": pack([0] * 4), "sizes": pack([60] * 4)}), 50)
    assert found.to_numpy().tolist() == [[4, 0, 60]]


def test_suffix_order():
    draw = random.Random(1)
    strings = [bytes(draw.choices(b"ab", k=9)) for _ in range(300)]
    ordered = [strings[i] for group in blind_trie_order(strings) for i in group]
    assert ordered == sorted(strings)
    data = np.frombuffer(bytes(draw.choices(b"ab", k=900)), np.uint8)
    starts = np.arange(860)
    cut = [data.tobytes()[i:i + 40] for i in starts]
    assert equal_classes(data, starts, 40).tolist() == [sorted(set(cut)).index(c) for c in cut]


def test_packing(docs, texts):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4") for i, text in texts.items()}
    pieces = sequence_packing.pack_documents(docs).collect()
    assert sum(p["length"] for p in pieces) == sum(map(len, ids.values()))
    assert all(zlib.crc32(ids[p["doc_id"]][p["start"]:p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in pieces)
    ends = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= 2048


def test_packing_plan_uses_every_piece_once():
    counts = Counter(random.Random(5).choices(range(1, 101), k=5000))
    plan = sequence_packing.packing_plan(counts, 100)
    used = Counter()
    for parts, times in plan:
        assert sum(parts) <= 100
        for length in parts:
            used[length] += times
    assert used == counts
    assert sum(times for _, times in plan) <= 1.02 * sum(k * n for k, n in counts.items()) / 100


def test_credentials(spark):
    linked = "host: db.example.org user=carol pass=abc123"  # made up
    cases = spark.createDataFrame([(1, "é " + TOKEN, 0), (2, linked, 0), (3, "pass=abc123 alone", 0), (4, None, 0)], "doc_id long, text string, n_chars int")
    found = rows(credential_scan.scan_credentials(cases))
    assert found[1]["spans"] == "assign:2:51,hex:11:51" and (found[1]["n_assign"], found[1]["n_hex"]) == (1, 1)
    assert [s.split(":")[0] for s in found[2]["spans"].split(",")] == ["endpoint", "identifier", "secret"]
    assert found[3]["spans"] == found[4]["spans"] == ""
    hidden = rows(credential_scan.hide_credentials(cases))
    assert hidden[1]["text"] == 'é [hidden]"' and hidden[3]["text"] == "pass=abc123 alone" and hidden[4]["text"] is None


def test_shared_lines(spark):
    notice = "Shared notice."
    cases = spark.createDataFrame([(i, f"Own text {i}.\n{notice}\n", f"site{i}") for i in range(5)] + [(9, "Copied.", f"site{i}") for i in range(5)],
                                  "doc_id long, text string, source string")
    found = line_spread.remove_shared_lines(cases, min_sites=5)
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == {(9, "Copied."), *((i, f"Own text {i}.\n") for i in range(5))}


def test_shared_lines_in_other_white_space(spark):
    around = ["{}", "{}\r", "\t{}", " {}\f", "\v{} \r"]
    cases = spark.createDataFrame([(i, f"Own text {i}.\n{form.format('Shared notice.')}", f"site{i}") for i, form in enumerate(around)],
                                  "doc_id long, text string, source string")
    assert {i: r["text"] for i, r in rows(line_spread.remove_shared_lines(cases, min_sites=5)).items()} == {i: f"Own text {i}." for i in range(5)}


def test_held_out_accuracy(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    languages = language_id.document_languages(spark, location).where("held_out").join(spark.read.parquet(f"{location}/documents.parquet"), "doc_id")
    assert languages.where("lang = lang_pred").count() >= 0.98 * languages.count()
    quality = quality_model.document_quality(spark, location).where("held_out").join(spark.read.parquet(f"{location}/labels.parquet"), "doc_id")
    assert quality.where("quality = predicted").count() >= 0.95 * quality.count()


def test_rare_language_at_the_end(spark):
    """Every language is learned, wherever its rows lie and however few they are."""
    draw = random.Random(4)
    spanish = "una ventana pequeña junto al jardín donde crecen las flores que mi abuela plantó ayer".split()
    rows = [(i, " ".join(draw.choices(WORDS if i < 9000 else spanish, k=9)), "en" if i < 9000 else "es") for i in range(9012)]
    cases = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(cases).join(cases, "doc_id")
    assert found.groupBy("lang", "lang_pred").count().orderBy("lang").collect() == [("en", "en", 9000), ("es", "es", 12)]


def test_pipeline(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, location)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{location}/documents.parquet").count()
