"""Tokenizing texts piece by piece, remembering what each different piece gave.

The pieces end only where the pre-tokenizers in use always start a new word: before
white space, and after a run of letters that an ASCII character other than a letter
follows.  Encoding the pieces one by one therefore gives the tokens of the whole
text, and most pieces of a text have been seen before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

from tokenizers import Tokenizer

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
PIECE = re.compile(
    f"[{_SPACE}]*+(?:[{_LETTER}]++(?=[\\x00-@\\[-`{{-\\x7f]|$)|[^{_SPACE}]++|$)"
)

#: Pieces that a worker remembers, and the longest one it keeps.
KEPT = 1_000_000
KEPT_CHARS = 64


class Pieces(dict):
    """What ``value`` makes of the token ids of each piece."""

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value

    def __missing__(self, piece: str) -> object:
        found = self.value(self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids)
        if len(piece) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.clear()
            self[piece] = found
        return found

    def of(self, text: str | None) -> Iterable[object]:
        """The values of the text's pieces, in order."""
        return map(self.__getitem__, PIECE.findall(text or ""))
