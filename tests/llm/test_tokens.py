"""Token counts and packed sequences against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapflow.llm.packing import assign, byte_level_encoding, pack_documents, token_ids
from tapflow.llm.pieces import Pieces
from tapflow.llm.prefix_tokens import PrefixTokens
from tapflow.llm.token_counts import pieces_within, prefix_counts, text_within, token_counts

SCRAPS = (
    "a b É ß 's 're ' ’ 1 23 ă , . *** <|endoftext|> <|startoftext|> 中 文 İ Σ 🙂 _ - The ing ﬁ ½ ² x".split()
    + ["\u0301", "\xa0", "\u2009", "\u3000", " ", "  ", "\n", "\n\n", "\t", "\x1f", "\x85", "\r\n", "\x00"]
)


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "word_bpe_49k.json"), os.path.join(folder, "byte_bpe_50k.json")


def test_made_up_scraps_in_any_order(files):
    r = random.Random(3)
    word, byte = map(Tokenizer.from_file, files)
    pieces, encoding = Pieces(files[0], len), byte_level_encoding(files[1])
    for _ in range(5000):
        text = "".join(r.choice(SCRAPS) for _ in range(r.randint(0, 9)))
        table = prefix_counts(text, pieces)
        assert (table[-1] if len(table) else 0) == len(word.encode(text, add_special_tokens=False).ids)
        assert encoding.encode(text, allowed_special="all") == byte.encode(text, add_special_tokens=False).ids


def test_millions_of_blanks_in_a_row(files):
    byte = Tokenizer.from_file(files[1])
    for text in ("a" + " " * 1_500_000 + "b", "\n" * 3_000_000):
        assert token_ids(text, files[1]).tolist() == byte.encode(text, add_special_tokens=False).ids


def test_every_budget_against_encoding_every_beginning(files):
    word, prefixes = Tokenizer.from_file(files[0]), PrefixTokens(files[0])
    r = random.Random(5)
    scraps = "中 文 字 漢 the ing river Stone É ß 1 23 , . *** 🙂 一 ă ' 's re ll".split() + [" ", "\n"]
    for _ in range(400):
        text = "".join(r.choice(scraps) for _ in range(r.randint(0, 12)))
        counts = [len(word.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        for budget in range(max(counts) + 2):
            assert prefixes.characters_within(text, budget) == max(i for i, n in enumerate(counts) if n <= budget)


def test_special_tokens_are_never_cut(files):
    prefixes = PrefixTokens(files[0])
    assert [prefixes.characters_within("中<|endoftext|>a", n) for n in range(5)] == [0, 0, 1, 14, 15]


def test_counts_and_budgets(files, odd_documents, no_documents, documents):
    word = Tokenizer.from_file(files[0])

    def length(text):
        return len(word.encode(text or "", add_special_tokens=False).ids)

    for table in (odd_documents, documents.filter("doc_id < 200")):
        counted = token_counts(table, files[0], "counted")
        after = F.col("counted.tokens_after")
        cut = counted.withColumns({"whole": pieces_within(after, 25), "start": text_within(F.col("text"), after, 25, files[0])})
        for r in cut.collect():
            assert r.counted.n_tokens == length(r.text)
            assert r.whole == sum(n <= 25 for n in r.counted.tokens_after)
            if r.text is None:
                assert r.start is None
                continue
            assert length(r.start) <= 25 and r.text.startswith(r.start)
            assert len(r.start) == len(r.text) or length(r.text[: len(r.start) + 1]) > 25
    assert token_counts(no_documents, files[0]).count() == 0


def test_every_token_is_packed_once(files, odd_documents, no_documents, documents):
    byte = Tokenizer.from_file(files[1])
    for table in (odd_documents, documents):
        texts = {}
        for r in table.collect():
            texts.setdefault(r.doc_id, []).append(np.array([*byte.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4"))
        sequences, documents_found = {}, {}
        for r in pack_documents(table, files[1]).collect():
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
            documents_found.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
            crcs = [crc32(t[r.start : r.start + r.length].tobytes()) for t in texts[r.doc_id] if len(t) == r.doc_tokens]
            assert r.ids_crc32 in crcs
        for parts in sequences.values():
            ends = np.cumsum([n for _, n in sorted(parts)])
            assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
        total = sum(len(t) for ts in texts.values() for t in ts)
        assert sum(n for d in documents_found.values() for _, n, _ in d) == total
        assert len(sequences) * 1024 - total < 1024 * 8
    assert pack_documents(no_documents, files[1]).count() == 0


def test_rests_go_to_the_cheapest_sequence_with_room():
    placed = assign(np.array([700, 600, 300, 400, 20]), 1024)
    assert [(d, s) for d, _, _, s, _ in placed] == [(0, 0), (1, 1), (3, 1), (2, 0), (4, 1)]
    assert sum(n for _, _, n, _, _ in placed) == 2020
