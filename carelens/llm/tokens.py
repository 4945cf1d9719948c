"""Byte-pair token ids of whole texts, with a bounded cache of the pieces between white space."""

from __future__ import annotations

import re
from array import array

#: A run of white space with the word behind it. The tokenizer's own split never crosses the start of such a piece.
PIECE = re.compile(r"\s*\S+|\s+$")
#: Python counts these as white space, the tokenizer does not; texts that hold one are encoded in one go.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCache(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit integers.

    Latin pieces go through `tiktoken` with the vocabulary of the tokenizer file, which gives the ids of
    `tokenizers` several times faster; other scripts, where the two libraries may hold different
    versions of the Unicode tables, go through `tokenizers`.
    """

    def __init__(self, tokenizer_file: str, max_pieces: int = 400_000):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.max_pieces = max_pieces
        self.exact = Tokenizer.from_file(tokenizer_file)
        self.exact.encode_special_tokens = True
        special = {t.content for t in self.exact.get_added_tokens_decoder().values()}
        # Byte-level vocabularies spell each byte as one printable character: itself, or the next free one from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {chr(b): b for b in plain}
        spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(spelled.__getitem__, word)): i
                 for word, i in self.exact.get_vocab().items() if word not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = self.fast.encode_ordinary(piece) if max(piece) < "ɐ" else self._exact(piece)
        packed = array("I", ids).tobytes()
        if len(piece) < 64:
            self[piece] = packed
        return packed

    def _exact(self, text: str) -> list[int]:
        return self.exact.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed."""
        if SEPARATORS.search(text):
            return array("I", self._exact(text)).tobytes()
        if len(self) > self.max_pieces:
            self.clear()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))
