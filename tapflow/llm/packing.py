"""Packing of tokenized documents into training sequences of equal cost.

A piece of ``n`` tokens costs ``n`` for the linear layers and ``n * n / balance`` for
attention, which sees only the piece's own tokens.  Documents are packed in blocks, in the task that
tokenizes them, so their tokens are never shuffled.  Within a block:

1. whole sequences are cut off documents that are longer than one;
2. the rests are taken by descending length, each to the cheapest sequence that has
   room for it;
3. a rest that fits nowhere is cut over the cheapest sequences with room.

A block opens just as many sequences as its tokens need, so its padding is less than one
sequence.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tiktoken import Encoding
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 1024
BLOCK_DOCUMENTS = 8192
BLOCK_TOKENS = 8_000_000
#: Piece length at which attention costs as much as the linear layers.
BALANCE = 4096

_PIECE = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


#: How byte-level BPE files of this kind split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level_encoding(path: str) -> Encoding:
    """The byte-level BPE of a ``tokenizers`` file for whole texts at a time.

    Such files write each byte as one printable character: printable Latin-1 characters
    stand for themselves, the other bytes follow from U+0100 on.  Ids must follow the order of
    the merges, as they do where the vocabulary was learned merge by merge.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _whole_text_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text by a byte-level BPE file, with special strings in it as their own tokens."""
    try:
        return byte_level_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern can't search back through about a million blanks in a row
        return np.array(_whole_text_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def assign(lengths: np.ndarray, capacity: int, balance: int = BALANCE) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` for documents of ``lengths`` tokens."""
    whole = lengths // capacity
    placed = [
        (int(d), int(i * capacity), capacity, s, 0)
        for s, (d, i) in enumerate((d, i) for d in np.flatnonzero(whole) for i in range(whole[d]))
    ]
    rest = lengths % capacity
    first, n = len(placed), int(-(-rest.sum() // capacity))
    room, cost = np.full(n, capacity), np.zeros(n)
    for d in np.argsort(-rest, kind="stable"):
        start, left = int(lengths[d] - rest[d]), int(rest[d])
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            s = int(np.argmin(np.where(fits, cost, np.inf)))
            take = min(left, int(room[s]))
            placed.append((int(d), start, take, first + s, int(capacity - room[s])))
            room[s] -= take
            cost[s] += take + take * take / balance
            start, left = start + take, left - take
    return placed


def _packer(path: str, capacity: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def packed(rows: list, ids: list[bytes], first: int) -> tuple[int, pa.RecordBatch]:
        lengths = np.array([len(b) // 4 for b in ids], np.int64)
        placed = assign(lengths, capacity)
        values = [
            [p[1] for p in placed],
            [p[2] for p in placed],
            [crc32(memoryview(ids[d])[4 * start : 4 * (start + n)]) for d, start, n, _, _ in placed],
            [int(lengths[p[0]]) for p in placed],
            [first + p[3] for p in placed],
            [p[4] for p in placed],
        ]
        keys = pa.concat_arrays(rows).take(pa.array([p[0] for p in placed], pa.int64()))
        used = max(p[3] for p in placed) + 1
        return first + used, pa.RecordBatch.from_arrays([keys, *[pa.array(v, pa.int64()) for v in values]], ["doc_id", *_PIECE])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        rows, ids, tokens = [], [], 0
        for batch in batches:
            texts = batch.column(1)
            begin = 0
            for i in range(len(texts)):
                ids.append(token_ids(texts[i].as_py() or "", path).tobytes() + end)
                tokens += len(ids[-1]) // 4
                if len(ids) >= BLOCK_DOCUMENTS or tokens >= BLOCK_TOKENS:
                    rows.append(batch.column(0).slice(begin, i + 1 - begin))
                    number, done = packed(rows, ids, number)
                    yield done
                    rows, ids, tokens, begin = [], [], 0, i + 1
            if begin < len(texts):
                rows.append(batch.column(0).slice(begin))
        if ids:
            yield packed(rows, ids, number)[1]

    return pack


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece: where which tokens of which document lie in which sequence.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can read.  Each
    document ends with the token ``end_id``; null and empty texts consist of it alone.
    ``start`` is the number of the document's tokens before the piece, ``length`` the
    piece's, ``ids_crc32`` the CRC-32 of its ids as little-endian 32-bit numbers,
    ``doc_tokens`` the document's with its end, ``offset`` the piece's place in the
    sequence ``sequence_id``.  Repeated rows are packed as often as they occur.  No rows
    give no pieces.
    """
    schema = StructType(
        [StructField("doc_id", documents.schema[doc_id].dataType), *[StructField(n, LongType()) for n in _PIECE]]
    )
    return documents.select(F.col(doc_id), F.col(text)).mapInArrow(_packer(tokenizer, sequence_tokens, end_id), schema)
