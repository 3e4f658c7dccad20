"""Exact token counts at every prefix of a text.

The count after a piece of text is the count before it plus the piece's own tokens.
Filling that table once per text answers how long a text is, where a budget ends and
what a truncated text costs, all without encoding it again.  Inside the one piece where a budget
ends, counts at each character come from the same kind of table over its tokens.
"""

from __future__ import annotations

from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tapflow.llm.pieces import PIECE, Pieces
from tapflow.llm.prefix_tokens import PrefixTokens

COUNTS = "n_tokens long, tokens_after array<int>"


@cache
def _lengths(path: str) -> Pieces:
    return Pieces(path, len)


def prefix_counts(text: str | None, pieces: Pieces) -> np.ndarray:
    """The number of tokens up to the end of each piece."""
    return np.cumsum(np.fromiter(pieces.of(text), np.int32), dtype=np.int32)


def _counts_udf(path: str):
    @F.arrow_udf(COUNTS)
    def counts(text: pa.Array) -> pa.Array:
        tables = [prefix_counts(t.as_py(), _lengths(path)) for t in text]
        ends = np.cumsum([0, *map(len, tables)])
        joined = np.concatenate([np.zeros(0, np.int32), *tables])
        return pa.StructArray.from_arrays(
            [
                pa.array([int(t[-1]) if len(t) else 0 for t in tables], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(joined)),
            ],
            ["n_tokens", "tokens_after"],
        )

    return counts.asNondeterministic()  # else filters on the result count again


def token_counts(documents: DataFrame, tokenizer: str, into: str = "tokens", text: str = "text") -> DataFrame:
    """``documents`` with one more column ``into``: ``n_tokens`` and ``tokens_after``.

    ``tokenizer`` is the path of a ``tokenizers`` file that every worker can read.
    ``tokens_after[i]`` is the exact number of tokens up to the end of the text's piece
    ``i``, a piece being a word or marks with the white space before; the last entry is the
    whole text's.  No begin, end or other special tokens are added; a special token's string
    in a text counts as the tokenizer reads it.  Null and empty texts have no tokens and an
    empty table.  Repeated rows each get the same.  The name ``into`` must be free.
    """
    return documents.withColumn(into, _counts_udf(tokenizer)(F.col(text)))


def pieces_within(tokens_after: Column, budget: int) -> Column:
    """How many leading pieces of a text fit ``budget`` tokens."""
    return F.size(F.filter(tokens_after, lambda n: n <= budget))


@cache
def _prefixes(path: str) -> PrefixTokens:
    return PrefixTokens(path)


def text_within(text: Column, tokens_after: Column, budget: int, tokenizer: str) -> Column:
    """The longest beginning of each text that has at most ``budget`` tokens, exact to the character.

    ``tokens_after`` is the text's table from ``token_counts`` with the same ``tokenizer``.  It
    names the piece in which the budget ends; only that piece is looked into, by the counts at
    each of its characters (see ``PrefixTokens`` for what is never cut).  A null text gives null.
    """

    @F.arrow_udf(StringType())
    def start(text: pa.Array, tokens_after: pa.Array) -> pa.Array:
        cut = []
        for t, after in zip(text.to_pylist(), tokens_after, strict=True):
            if t is None:
                cut.append(None)
                continue
            counts = after.values.to_numpy(zero_copy_only=False)
            whole = int(np.searchsorted(counts, budget, "right"))
            pieces, end = PIECE.finditer(t), 0
            for piece in islice(pieces, whole):
                end = piece.end()
            if whole < len(counts):
                used = int(counts[whole - 1]) if whole else 0
                end += _prefixes(tokenizer).characters_within(next(pieces).group(), budget - used)
            cut.append(t[:end])
        return pa.array(cut, pa.string())

    return start(text, tokens_after)
