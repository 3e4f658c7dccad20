"""Token counts at every character inside a word, by dynamic programming over its prefixes.

Byte-pair encoding has a useful property: a row of tokens is the encoding of its text
exactly if each two neighbours are the encoding of theirs.  The encoding of a prefix is
therefore that of a shorter prefix and one more token, the only one that fits the token
before it.  One pass over a word finds the count at each of its characters.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

from tokenizers import PreTokenizedString, Tokenizer


class PrefixTokens:
    """Finds where a budget of tokens ends in a text, by a ``tokenizers`` file of byte-level BPE."""

    def __init__(self, path: str):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = model["vocab"]
        self.rank = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.end = model.get("end_of_word_suffix") or ""
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocabulary)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special) or '(?!)'})")
        self.fits = lru_cache(1 << 20)(self._fits)

    def _fits(self, before: str, token: str, ends: bool) -> bool:
        """Whether the two texts together are encoded as just these two tokens (one, if nothing is before)."""
        parts = [*before, *token]
        wanted = [t for t in (before, token) if t]
        if ends:
            parts[-1] += self.end
            wanted[-1] += self.end
        while len(parts) > 1:
            first = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), len(self.rank)))
            if (parts[first], parts[first + 1]) not in self.rank:
                break
            parts[first : first + 2] = [parts[first] + parts[first + 1]]
        return parts == wanted

    def counts(self, word: str, budget: int) -> list[int]:
        """The number of tokens of each prefix of ``word``, up to where no longer one can keep the budget."""
        last, inside, whole = [""], [0], [0]
        for i in range(1, len(word) + 1):
            for ends in (False, True):
                for n in range(min(i, self.longest), 0, -1):
                    token = word[i - n : i]
                    if token + self.end * ends in self.vocabulary and self.fits(last[i - n], token, ends):
                        break
                if ends:
                    whole.append(inside[i - n] + 1)
                else:
                    last.append(token)
                    inside.append(inside[i - n] + 1)
            if min(inside[-self.longest :]) > budget:  # every longer prefix has a token that ends here
                break
        return whole

    def _words(self, text: str) -> list[tuple[str, int, int]]:
        """The words that are encoded one by one, as their bytes are written, and their places in ``text``."""
        split = PreTokenizedString(text)
        if self.tokenizer.normalizer:
            split.normalize(self.tokenizer.normalizer.normalize)
        self.tokenizer.pre_tokenizer.pre_tokenize(split)
        return [(word, a, b) for word, (a, b), _ in split.get_splits("original", "char")]

    def characters_within(self, text: str, budget: int) -> int:
        """The length of the longest beginning of ``text`` that has at most ``budget`` tokens.

        Special tokens, words of an apostrophe and letters (``'re``) and words whose length
        changes when they are normalized are taken whole or not at all.
        """
        begin = 0
        for part in self.special.split(text):
            if self.special.fullmatch(part):
                if not budget:
                    return begin
                budget -= 1
            else:
                for word, a, b in self._words(part):
                    counts = self.counts(word, budget)
                    if len(counts) > len(word) and counts[-1] <= budget:
                        budget -= counts[-1]
                        continue
                    # A character's first byte is written as one that does not continue another.
                    ends = [i for i in range(len(word)) if not _continues(word[i])] + [len(word)]
                    if len(ends) - 1 != b - a or re.fullmatch("'[a-z]{1,2}", word):
                        return begin + a
                    return begin + a + max(n for n, i in enumerate(ends) if i < len(counts) and counts[i] <= budget)
            begin += len(part)
        return len(text)


def _continues(written: str) -> bool:
    """Whether a byte, as byte-level files write it, is a UTF-8 continuation byte (0x80 to 0xBF)."""
    return "Ģ" <= written <= "Ń" or "\xa1" <= written <= "\xbf"
