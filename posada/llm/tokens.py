"""Token ids of whole texts from a tokenizer file, one encoding per distinct
piece of text."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

# Pieces that a Python worker remembers at most; the memory starts anew beyond it.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
# Punctuation that often follows a word and is split from it.
MARKS = ".,;:!?#$%&*"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    itself where it is visible, else the next one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PieceMemory(dict):
    """Maps a piece of text to the bytes of its token ids. ``encode`` gives those of a
    piece that is looked up for the first time. Long pieces are not remembered."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def join(self, pieces: list[str]) -> bytes:
        """Token ids of consecutive pieces."""
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=4)
def blank_separated_ids(tokenizer_file: str) -> PieceMemory:
    """Ids (little-endian unsigned 32-bit) of pieces between spaces or line ends, for
    a tokenizer that ignores case, drops white space, never looks across it and
    splits words from punctuation. Most pieces are a word of Latin letters with
    marks or none: its model encodes such a word alone, once for all its forms."""
    import numpy as np
    from tokenizers import Tokenizer

    # Spark runs a worker per core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, of_byte = tokenizer.model, {b: c for c, b in byte_characters().items()}

    def whole(piece: str) -> bytes:
        return np.array(tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    @lru_cache(maxsize=REMEMBERED // 2)
    def word_ids(word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(of_byte)
        return np.array([token.id for token in model.tokenize(word)], "<u4").tobytes()

    tail_ids = lru_cache(maxsize=1 << 12)(whole)

    def encode(piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        if word.isalpha() and (word.isascii() or max(word) <= "\u00ff"):
            return word_ids(word.lower()) + (tail_ids(piece[len(word):]) if len(word) < len(piece) else b"")
        return whole(piece) if piece else b""

    return PieceMemory(encode)
