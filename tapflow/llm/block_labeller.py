"""Main text of web pages: a recurrent network labels every text block.

A page is the sequence of its text blocks.  Each block becomes two vectors: one
looked up from the hashed names, classes and ids of the elements around it, one from its
hashed words.  A bidirectional LSTM reads the whole sequence, so a block is judged with
everything before and after it in view.  The network is written in numpy and trained on
made-up pages of many layouts (``sample_pages``), ``TRAINING_PAGES`` of them, in some
seconds on the driver; the weights are the same for the same numpy.
"""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tapflow.llm.html_blocks import blocks
from tapflow.llm.sample_pages import MARK, labelled_page

TRAINING_PAGES = 600
EPOCHS = 8
HIDDEN = 16
PATH_BUCKETS = 2048
WORD_BUCKETS = 2048
#: Pages read together; the longest decides how many steps that takes.
PAGES_AT_ONCE = 256

_NUMBERS = 4


def _bucket(text: str, buckets: int) -> int:
    return crc32(text.encode()) % buckets


class Vocabulary:
    """Hash buckets of paths and words, remembered while a worker lives."""

    def __init__(self):
        self.paths: dict[tuple, list[int]] = {}
        self.words: dict[str, int] = {}

    def path(self, path: tuple) -> list[int]:
        if path not in self.paths:
            if len(self.paths) > 100_000:
                self.paths.clear()
            inner = path[-2:]
            named = {f"in {part}" for element in path for part in element} | {f"last {part}" for e in inner for part in e}
            self.paths[path] = sorted({_bucket(n, PATH_BUCKETS) for n in named})
        return self.paths[path]

    def word(self, word: str) -> int:
        if word not in self.words:
            if len(self.words) > 1_000_000:
                self.words.clear()
            self.words[word] = _bucket(word.lower(), WORD_BUCKETS)
        return self.words[word]


class Features:
    """The blocks of some pages as index lists and numbers, in page order."""

    def __init__(self, pages: list[list[tuple]], known: Vocabulary):
        self.lengths = np.array([len(p) for p in pages], np.int64)
        flat = [b for p in pages for b in p]
        paths = [known.path(b[0]) for b in flat]
        words = [[known.word(w) for w in b[1].split()] for b in flat]
        self.path_sizes, self.paths = _joined(paths)
        self.word_sizes, self.words = _joined(words)
        size = np.array([len(b[1]) for b in flat], np.float32)
        self.numbers = np.stack(
            [np.ones(len(flat)), np.log1p(size) / 5, [b[2] for b in flat], np.log1p(self.word_sizes) / 3], 1
        ).astype(np.float32) if flat else np.zeros((0, _NUMBERS), np.float32)


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in lists], np.int64)
    return sizes, np.fromiter((i for x in lists for i in x), np.int64, int(sizes.sum()))


def _sums(table: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The sum of the table's rows for each list of indices."""
    if not len(index):
        return np.zeros((len(sizes), table.shape[1]), np.float32)
    out = np.zeros((len(sizes), table.shape[1]), np.float32)
    filled = sizes > 0
    out[filled] = np.add.reduceat(table[index], (np.cumsum(sizes) - sizes)[filled], axis=0)
    return out


def _collected(index: np.ndarray, sizes: np.ndarray, rows: np.ndarray, buckets: int) -> np.ndarray:
    """The reverse of ``_sums``: each row added to every bucket in its list."""
    order = np.argsort(index, kind="stable")
    owner = np.repeat(np.arange(len(sizes)), sizes)[order]
    return _sums(rows, np.bincount(index, minlength=buckets), owner)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """The network.  ``weights`` by name; each direction has its own lookups and recurrence."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        gates = 4 * HIDDEN
        self.weights = {"out": np.zeros(2 * HIDDEN + 1, np.float32)}
        for d in "fb":
            self.weights |= {
                f"{d}path": rng.normal(0, 0.1, (PATH_BUCKETS, gates)).astype(np.float32),
                f"{d}word": np.zeros((WORD_BUCKETS, gates), np.float32),
                f"{d}number": rng.normal(0, 0.1, (_NUMBERS, gates)).astype(np.float32),
                f"{d}state": rng.normal(0, 0.2, (HIDDEN, gates)).astype(np.float32),
            }

    def _inputs(self, x: Features, d: str) -> np.ndarray:
        w = self.weights
        words = _sums(w[f"{d}word"], x.word_sizes, x.words) / np.maximum(x.word_sizes, 1)[:, None].astype(np.float32)
        return _sums(w[f"{d}path"], x.path_sizes, x.paths) + words + x.numbers @ w[f"{d}number"]

    @staticmethod
    def _places(lengths: np.ndarray, backwards: bool) -> np.ndarray:
        """``[step, page]``: the block read then, or one past the last where a page has ended."""
        start = np.cumsum(lengths) - lengths
        step = np.arange(lengths.max(initial=0))[:, None]
        at = start + (lengths - 1 - step if backwards else step)
        return np.where(step < lengths, at, lengths.sum())

    def _read(self, x: Features, d: str) -> tuple[np.ndarray, list]:
        """The state after each block, and what ``_learn`` needs to go back."""
        inputs = np.concatenate([self._inputs(x, d), np.zeros((1, 4 * HIDDEN), np.float32)])
        places = self._places(x.lengths, d == "b")
        states = np.zeros((len(inputs), HIDDEN), np.float32)
        h = c = np.zeros((len(x.lengths), HIDDEN), np.float32)
        trace = []
        for at in places:
            z = inputs[at] + h @ self.weights[f"{d}state"]
            gate = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = np.split(gate, 3, 1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            before = h, c
            c = f * c + i * g
            t = np.tanh(c)
            h = o * t
            states[at] = h
            trace.append((at, i, f, o, g, t, *before))
        return states[:-1], trace

    def chances(self, x: Features) -> np.ndarray:
        """For each block the chance that it belongs to the article."""
        states = np.concatenate([self._read(x, d)[0] for d in "fb"], 1)
        return _sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1])

    def gradients(self, x: Features, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        read = {d: self._read(x, d) for d in "fb"}
        states = np.concatenate([read[d][0] for d in "fb"], 1)
        out = self.weights["out"]
        error = ((_sigmoid(states @ out[:-1] + out[-1]) - labels) / len(labels)).astype(np.float32)
        grads = {"out": np.append(error @ states, error.sum())}
        for n, d in enumerate("fb"):
            back = np.append(error, np.float32(0))[:, None] * out[n * HIDDEN : (n + 1) * HIDDEN]
            state = self.weights[f"{d}state"]
            d_inputs = np.zeros((len(back), 4 * HIDDEN), np.float32)
            d_state = np.zeros_like(state)
            dh = dc = np.zeros((len(x.lengths), HIDDEN), np.float32)
            for at, i, f, o, g, t, h0, c0 in reversed(read[d][1]):
                live = (at < len(labels))[:, None]
                dh = (dh + back[at]) * live
                dc = (dc + dh * o * (1 - t * t)) * live
                dz = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], 1)
                d_inputs[at] = dz
                d_state += h0.T @ dz
                dh, dc = dz @ state.T, dc * f
            d_inputs = d_inputs[:-1]
            grads[f"{d}state"] = d_state
            grads[f"{d}number"] = x.numbers.T @ d_inputs
            grads[f"{d}path"] = _collected(x.paths, x.path_sizes, d_inputs, PATH_BUCKETS)
            per_word = d_inputs / np.maximum(x.word_sizes, 1)[:, None].astype(np.float32)
            grads[f"{d}word"] = _collected(x.words, x.word_sizes, per_word, WORD_BUCKETS)
        return grads

    def train(self, pages: list[list[tuple]], labels: list[np.ndarray], epochs: int = EPOCHS, at_once: int = 64) -> None:
        """Adam steps over shuffled pages, shorter and shorter."""
        rng, known = np.random.default_rng(11), Vocabulary()
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        steps, step = epochs * -(-len(pages) // at_once), 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for begin in range(0, len(order), at_once):
                some = order[begin : begin + at_once]
                x, y = Features([pages[i] for i in some], known), np.concatenate([labels[i] for i in some])
                step += 1
                rate = 0.02 * (1 - step / (steps + 1))
                for k, g in self.gradients(x, y).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    unbiased = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                    self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / unbiased).astype(np.float32)


def labelled_blocks(seed: int) -> tuple[list[tuple], np.ndarray]:
    """The blocks of a made-up page, and which of them are the article."""
    found = list(blocks(labelled_page(seed)))
    marks = np.array([MARK in text for _, text, _ in found], np.float32)
    return [(path, text.replace(MARK, ""), linked) for path, text, linked in found], marks


@cache
def trained_labeller(pages: int = TRAINING_PAGES) -> BlockLabeller:
    """The network after training on ``pages`` made-up pages."""
    made = [labelled_blocks(seed) for seed in range(pages)]
    network = BlockLabeller()
    network.train([b for b, _ in made], [m for _, m in made])
    return network


_KNOWN = Vocabulary()


def article_texts(htmls: list[str | None], network: BlockLabeller) -> list[str]:
    """The main text of each page: its article blocks in page order, one a line."""
    pages = [list(blocks(html)) for html in htmls]
    order = np.argsort([len(p) for p in pages], kind="stable")  # pages of like length take few idle steps
    texts = [""] * len(pages)
    for begin in range(0, len(order), PAGES_AT_ONCE):
        some = order[begin : begin + PAGES_AT_ONCE]
        chances = iter(network.chances(Features([pages[i] for i in some], _KNOWN)))
        for i in some:
            texts[i] = "\n".join([b[1] for b, c in zip(pages[i], chances, strict=False) if c > 0.5])
    return texts


def extract_article(pages: DataFrame, into: str = "text", html: str = "html", network: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with one more column ``into``: the main text of ``html``.

    That is the article with its headings, without menus, page headers and footers,
    sidebars, notices, adverts, forms, scripts and comments of readers.  Character references are
    decoded, white space inside a block is one space, blocks are joined by ``\\n``.  Null and
    empty pages and pages without an article give an empty text.  Pages are read whole.
    Repeated rows each get the same.  The name ``into`` must be free.
    """
    shared = pages.sparkSession.sparkContext.broadcast(network or trained_labeller())

    @F.arrow_udf(StringType())
    def article(column: pa.Array) -> pa.Array:
        return pa.array(article_texts(column.to_pylist(), shared.value), pa.string())

    return pages.withColumn(into, article.asNondeterministic()(F.col(html)))  # else a filter on the text labels again
