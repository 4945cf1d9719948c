"""Piece encoding against the model's own library and as a round trip."""

import os

import numpy as np
import sentencepiece

from carelens.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "a  b\n c ", "\n\n", "x" * 3000, "tab\tand ▁ mark", "emoji 🤖 你好 ñ", "\x00\x1c end", "the the the"]


def test_paths_score_as_high_as_the_best_of_the_library(tmp_path):
    raw = open(MODEL, "rb").read()
    kind = b"\x12\x06tok_v0\x18\x02"  # the field behind this name says that the model merges pairs
    assert raw.count(kind) == 1
    (tmp_path / "best-path.model").write_bytes(raw.replace(kind, kind[:-1] + b"\x01"))
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "best-path.model"))
    made_up = ["The theory of thanedble things, and their otherness.", "Reventtion des élèves où ça va", "  two  spaces ", "It's 1234.5!"]
    score = lambda ids: sum(library.get_score(int(i)) for i in ids)
    for text, ids in zip(made_up, PieceCodec(MODEL).encode(made_up), strict=True):
        best = library.nbest_encode(text, nbest_size=2)[0]
        assert score(np.frombuffer(ids, np.int32)) == score(best)


def test_round_trip_of_odd_texts(spark):
    rows = [(i, text, 5) for i, text in enumerate(ODD)] + [(90, None, 5), (90, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = encode_pieces(docs, MODEL)
    assert all(r.round_trip and r.n_pieces == len(r.ids) for r in encoded.collect())
    decoded = sorted((r.doc_id, r.text) for r in decode_pieces(encoded, MODEL).collect())
    assert decoded == sorted((i, text or "") for i, text, _ in rows)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
