"""SentencePiece encoding and decoding of whole texts, with the best path found for many words at once.

Words of equal length advance together: at each place, hashes of all substrings that end there are looked up in the sorted
piece keys, and the best of them is kept with a pointer back. Each task remembers the words it has met.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.corpus import read_documents, texts

#: How pieces write a space.
SPACE_MARK = "▁"
#: No piece holds a line break, nor a space mark after another character, so texts can be cut there.
WORD = re.compile(f"\n|{SPACE_MARK}*[^{SPACE_MARK}\n]+|{SPACE_MARK}+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def _codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le", "replace"), np.uint32)


class PieceCodec:
    """Encodes words as the pieces with the highest total score; characters outside the vocabulary become bytes.

    The scores are those stored in the model file, so for a model of the unigram kind the ids are those of its own
    library. Space marks that a text itself holds are written as bytes, so decoding always returns the text.
    """

    def __init__(self, model_file: str, max_words: int = 400_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(len(self.pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.longest = max(len(self.pieces[i]) for i in plain)
        self.powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(self.longest, BASE))])
        keys = np.array([self._prefixes(_codes(self.pieces[i])[None])[0, -1] for i in plain])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        self.scores = np.array([model.get_score(int(i)) for i in self.ids])
        self.known = {c for i in plain if len(c := self.pieces[i]) == 1}
        if any("\n" in self.pieces[i] or SPACE_MARK in self.pieces[i].lstrip(SPACE_MARK) for i in plain):
            raise ValueError("pieces that hold a line break or end in a space are not supported")
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        spelled = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.spelled = [spelled.get(i, self.pieces[i].replace(SPACE_MARK, " ").encode()) for i in range(len(self.pieces))]

    def _prefixes(self, codes: np.ndarray) -> np.ndarray:
        """Rolling hashes of all prefixes of words of one length, one word per row, from the empty one."""
        found = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        for at in range(codes.shape[1]):
            found[:, at + 1] = found[:, at] * BASE + mixed[:, at]
        return found

    def best_paths(self, codes: np.ndarray) -> list[bytes]:
        """Packed ids of the best segmentation of each row; all characters must be pieces themselves."""
        n, length = codes.shape
        prefixes = self._prefixes(codes)
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        pointer, chosen = np.zeros((2, n, length + 1), np.int64)
        rows = np.arange(n)
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)  # longest piece first: it wins ties
            probes = prefixes[:, end, None] - prefixes[:, starts] * self.powers[end - starts]
            at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
            total = np.where(self.keys[at] == probes, best[:, starts] + self.scores[at], -np.inf)
            pick = total.argmax(1)
            best[:, end], pointer[:, end], chosen[:, end] = total[rows, pick], starts[pick], self.ids[at[rows, pick]]
        # all words walk back together; those that have arrived repeat their start
        path, ends = np.zeros((n, length), np.uint32), np.full(n, length)
        steps = np.zeros(n, np.int64)
        for step in range(length):
            path[:, length - 1 - step] = chosen[rows, ends]
            steps += ends > 0
            ends = pointer[rows, ends]
            if not ends.any():
                break
        packed, width = path.tobytes(), 4 * length
        return [packed[at - size:at] for at, size in zip(range(width, width * n + 1, width), (4 * steps).tolist())]

    def learn(self, words: set[str]) -> None:
        """Encode new words, those of one length together."""
        alike: dict[int, list[str]] = defaultdict(list)
        for word in words:
            if self.known.issuperset(word):
                alike[len(word)].append(word)
            else:  # bytes stand between what can be looked up
                parts = re.findall("".join(["[^", *map(re.escape, unknown := set(word) - self.known), "]+|[", *map(re.escape, unknown), "]"]), word)
                self.words[word] = b"".join(
                    self.best_paths(_codes(part)[None])[0] if self.known.issuperset(part)
                    else array("I", [self.bytes[b] for b in part.encode("utf-8", "replace")]).tobytes() for part in parts)
        for length, group in alike.items():
            step = max(1, 1_000_000 // (length * self.longest))
            for i in range(0, len(group), step):
                some = group[i:i + step]
                self.words.update(zip(some, self.best_paths(_codes("".join(some)).reshape(len(some), length)), strict=True))

    def encode(self, all_texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers; an empty text has none."""
        if len(self.words) > self.max_words:
            self.words.clear()
        escape = b"".join(self.bytes[b].to_bytes(4, "little") for b in SPACE_MARK.encode())
        split = [[WORD.findall(part.replace(" ", SPACE_MARK)) for part in f" {text}".split(SPACE_MARK)] if text else [] for text in all_texts]
        self.learn({word for parts in split for words in parts for word in words}.difference(self.words))
        return [escape.join(b"".join(map(self.words.__getitem__, words)) for words in parts) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        return b"".join(map(self.spelled.__getitem__, memoryview(ids).cast("I")))[1:].decode("utf-8", "replace")


def _text_batches(batches: Iterator[pd.DataFrame], size: int = 1 << 21) -> Iterator[pd.DataFrame]:
    """Rows of about `size` characters together, so that long texts do not pile up."""
    for batch in batches:
        part = batch["text"].str.len().cumsum() // size
        yield from (rows for _, rows in batch.groupby(part.to_numpy()))


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Piece ids of every text and whether decoding them returns it.

    Returns one row per input row: ``doc_id``, ``n_pieces``, ``ids``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and ``round_trip``. Null and empty texts have no pieces. The model defaults to the file in ``TOKENIZER_DIR``.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(file)
        for batch in _text_batches(batches):
            packed = codec.encode(batch["text"].tolist())
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64").to_numpy(object), "n_pieces": [len(ids) // 4 for ids in packed],
                "ids": [np.frombuffer(ids, np.int32) for ids in packed], "ids_crc32": list(map(zlib.crc32, packed)),
                "round_trip": [codec.decode(ids) == text for ids, text in zip(packed, batch["text"], strict=True)]})

    return texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInPandas(
        encode, "doc_id long, n_pieces long, ids array<int>, ids_crc32 long, round_trip boolean")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Texts of rows with ``doc_id`` and ``ids``; null ids give an empty text."""
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(file)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": [
                "" if ids is None else codec.decode(np.asarray(ids, np.int32).tobytes()) for ids in batch["ids"]]})

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInPandas(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Piece ids of every document of the corpus."""
    return encode_pieces(read_documents(spark, location))
