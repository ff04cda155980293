"""Exact byte-pair encoding in linear time, and decoding.

An Aho-Corasick automaton finds the longest token at each place of a word. The
encoder takes it if it is compatible with the token before, tries shorter ones
if not, and goes back a token when none is left. Two tokens are compatible if no
merge across their border would have come before the merges that made them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.tokens import MARKS, PieceMemory, byte_characters
from posada.llm.words import with_results

# Words of a byte-level vocabulary. Pieces between single spaces can be split alone
# unless a run of white space goes on beyond a space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LONG_BLANKS = r"\p{White_Space} (?:\p{White_Space}|\Z)"


class BytePairCodec:
    """Encodes and decodes with the vocabulary, merges and special tokens of a
    byte-level tokenizer file, whose ids must follow the order of its merges."""

    def __init__(self, tokenizer_file: str):
        import ahocorasick
        import regex

        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        of_character = byte_characters()
        vocabulary = content["model"]["vocab"]
        as_bytes = {k: bytes(map(of_character.__getitem__, token)) for token, k in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        as_bytes |= {k: token.encode() for token, k in self.special.items()}
        tokens = [as_bytes.get(k, b"") for k in range(max(as_bytes) + 1)]
        self.ids = {as_bytes[k]: k for k in vocabulary.values()}
        self.tokens = tokens
        self.table = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = [len(t) for t in tokens]
        self.offsets = np.cumsum([0] + self.sizes)
        self.halves, self.joined = {}, {}
        for merge in content["model"]["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            if self.halves and whole < last:
                raise ValueError("token ids don't follow the order of merges")
            self.halves[whole], self.joined[pair], last = pair, whole, whole
        self.automaton = ahocorasick.Automaton()
        for token, k in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), k)
        self.automaton.make_automaton()
        self.compatible, self.shorter = lru_cache(1 << 18)(self._compatible), lru_cache(1 << 16)(self._shorter)
        self.words, self.long_blanks = regex.compile(WORDS), regex.compile(LONG_BLANKS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.memory = PieceMemory(self._encode_piece)
        self.word_ids = lru_cache(1 << 19)(lambda word: np.array(self.encode_word(word.encode()), "<u4").tobytes())

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens from the latest on; a merge across the
        border that comes before the one undone last would have been made."""
        bound = len(self.tokens) + 1
        while True:
            if self.joined.get((left, right), bound) < bound:
                return False
            if left > right and left in self.halves:
                bound, left = left, self.halves[left][1]
            elif right in self.halves:  # of equal merges the left one comes first
                bound, right = right + 1, self.halves[right][0]
            else:
                return True

    def _shorter(self, token: int) -> int | None:
        """The longest token that begins this one."""
        content = self.tokens[token]
        return next((self.ids[content[:n]] for n in range(len(content) - 1, 0, -1) if content[:n] in self.ids), None)

    def encode_word(self, word: bytes) -> list[int]:
        size, sizes, compatible = len(word), self.sizes, self.compatible
        longest = [0] * size
        for end, token in self.automaton.iter(word.decode("latin-1")):
            longest[end - sizes[token] + 1] = token  # a later end is a longer token
        found: list[int] = []
        at, dead, token = 0, set(), longest[0] if word else None
        while at < size:
            while token is not None and (at + sizes[token] in dead or found and not compatible(found[-1], token)):
                token = self.shorter(token)
            if token is None:
                dead.add(at)
                token = found.pop()
                at -= sizes[token]
            else:
                found.append(token)
                at += sizes[token]
                token = longest[at] if at < size else None
        return found

    def _encode_piece(self, piece: str) -> bytes:
        # A word with a blank and a mark around it, the usual piece, needs no pattern.
        word = piece.rstrip(MARKS)
        if word[1:].isalpha() and word[0] == " " and word.isascii():
            return self.word_ids(word) + (self.word_ids(piece[len(word):]) if len(word) < len(piece) else b"")
        return b"".join(map(self.word_ids, self.words.findall(piece)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers. Special
        tokens in the text become their own ids."""
        parts = self.specials.split(text) if self.specials else [text]
        return b"".join(self._encode_plain(p) if k % 2 == 0 else self.special[p].to_bytes(4, "little")
                        for k, p in enumerate(parts))

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if self.long_blanks.search(text):
            return self.memory.join(self.words.findall(text))
        first, *others = text.split(" ")
        return self.memory.join(([first] if first else []) + [" " + piece for piece in others])

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 bytes of a text, gathered from the table of all tokens."""
        tokens = np.frombuffer(ids, "<u4")
        out = []
        for k in range(0, len(tokens), 1 << 18):
            starts, ends = self.offsets[tokens[k:k + (1 << 18)]], self.offsets[tokens[k:k + (1 << 18)] + 1]
            sizes = ends - starts
            shift = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
            out.append(self.table[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def codec(tokenizer_file: str) -> BytePairCodec:
    """One codec per worker and file."""
    return BytePairCodec(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (of the text that the ids give
    back). NULL counts as empty, which has no tokens; an empty table gives no
    rows. Each worker encodes a piece of text once while it remembers it."""
    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        own = codec(tokenizer_file)
        for texts in batches:
            rows = []
            for content in texts:
                ids = own.encode(content or "")
                rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(own.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    packed = docs.select(F.struct("*").alias("row"), encoded(F.col(text)).alias("encoded"))
    return with_results(packed.select("row", "encoded.*"), ["n_tokens", "ids_sha256", "decoded_sha256"])
