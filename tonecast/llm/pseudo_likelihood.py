"""Masked pseudo-likelihood of texts under a small network that sees both sides of a word.

Every word in turn is hidden and predicted from the two words on either side; the sum of the log
probabilities scores the text. A word's probability is its share of the corpus, raised or lowered by
what the neighbours say about its cell. Cells form a square table: a word's row tells how frequent it
is, with about equal parts of the corpus in each row, and its column is a hash. The network has a
factor for every row and every column, so all words together are normalised by one small product.

All words of the corpus are counted, and each has its own share if that is not tiny. The others
divide up what is left by their spelling, of which pairs of letters tell the probability.

Every document trains the model: a first model from a small sample goes to all tasks, each trains
it further on its documents, and the results are averaged, weighted by words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import map_rows, map_texts, stored

# Hashed neighbours; 0 stands for what lies beyond the text's ends.
BUCKETS = 1 << 13
# Rows and columns of the table of cells.
CELLS = 32
SIZE = 8
HIDDEN = 16
NEIGHBOURS = (-2, -1, 1, 2)
EDGE = max(NEIGHBOURS)
# Words predicted at a time.
BLOCK = 1 << 12
RATE = 0.05
# Words counted at a time, and parameters that are averaged together.
COUNTED = 1 << 22
PART = 1 << 12
# A word is listed if it is at least one in so many, so there are no more of them than that.
LISTED = 2_000_000

BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
WEIGHTS = np.random.default_rng(11).integers(1, 1 << 64, 1 << 12, np.uint64) | np.uint64(1)


def word_keys(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words (A to Z in lower case), never 0."""
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = ~BLANK[raw]
    starts = np.flatnonzero(np.diff(np.concatenate(([0], inside)).astype(np.int8)) == 1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    order = np.cumsum(inside) - 1
    first = order[starts]
    place = np.arange(order[-1] + 1) - np.repeat(first, np.diff(np.append(first, order[-1] + 1)))
    terms = (raw[inside].astype(np.uint64) + np.uint64(1)) * WEIGHTS[place & (len(WEIGHTS) - 1)]
    mixed = np.add.reduceat(terms, first, dtype=np.uint64)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)


def letters(text: str | None) -> np.ndarray:
    """The text's bytes as counted in pairs: A to Z in lower case, white space all alike, and some of
    it around the text."""
    raw = np.frombuffer(f" {text or ''} ".encode().lower(), np.uint8)
    return np.where(BLANK[raw], np.uint8(32), raw)


@dataclass(frozen=True)
class Vocabulary:
    """The listed words of the corpus. ``keys`` are sorted; ``log_shares`` and ``rows`` are theirs, and
    at the end those of all other words together. ``cells`` has each cell's share of the corpus, and
    ``pairs[a, b]`` the log probability that letter ``b`` follows ``a`` in a word."""

    keys: np.ndarray
    log_shares: np.ndarray
    rows: np.ndarray
    cells: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, counts: np.ndarray, rest: int, pairs: np.ndarray) -> Vocabulary:
        """From the listed words, the number of all others, and counts of letter pairs. A word that
        the corpus lacks counts as one more of the others."""
        shares = np.append(counts, rest + 1) / (counts.sum() + rest + 1)
        by_count = np.append(np.lexsort((keys, -counts)), len(keys))
        rows = np.zeros(len(shares), np.int64)
        rows[by_count] = np.concatenate(([0], np.cumsum(shares[by_count])))[:-1] * CELLS
        cells = np.zeros((CELLS, CELLS))
        np.add.at(cells, (rows[:-1], column(keys)), shares[:-1])
        cells[rows[-1]] += shares[-1] / CELLS
        by_key = np.append(np.argsort(keys), len(keys))
        likely = pairs + 0.01
        return Vocabulary(np.append(keys[by_key[:-1]], np.uint64((1 << 64) - 1)),
                          np.log(shares[by_key]), rows[by_key], cells.astype(np.float32),
                          np.log(likely / likely.sum(axis=1, keepdims=True)))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The words' places; the last one is that of words which aren't listed."""
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, at, len(self.keys) - 1)

    def spelling(self, text: str | None) -> np.ndarray:
        """The log probability of every word's letters, given that it isn't listed."""
        codes = letters(text)
        steps = np.concatenate(([0.0], np.cumsum(self.pairs[codes[:-1], codes[1:]])))
        edges = np.flatnonzero(np.diff((codes != 32).astype(np.int8)))
        # From the blank before a word to the blank after it.
        return steps[edges[1::2] + 1] - steps[edges[::2]]


def column(keys: np.ndarray) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(CELLS)).astype(np.int64)


class Network:
    """Neighbours' embeddings and a hidden layer, from which the factors of rows and columns come."""

    def __init__(self, parameters: np.ndarray | None = None) -> None:
        shapes = [(BUCKETS, SIZE), (len(NEIGHBOURS) * SIZE, HIDDEN), (HIDDEN,), (HIDDEN, CELLS),
                  (CELLS,), (HIDDEN, CELLS), (CELLS,)]
        sizes = [int(np.prod(shape)) for shape in shapes]
        if parameters is None:
            parameters = np.random.default_rng(5).normal(0, 0.1, sum(sizes))
            parameters[sum(sizes[:3]):] = 0  # by counts alone, until something is learned
        self.parameters = parameters.astype(np.float32)
        parts = np.split(self.parameters, np.cumsum(sizes)[:-1])
        self.layers = [part.reshape(shape) for part, shape in zip(parts, shapes)]
        self.squares = [np.full(shape, 1e-4, np.float32) for shape in shapes]

    def forward(self, around: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        """The neighbours' vectors, the hidden layer, the log factors of rows and columns, the parts
        that rows and columns have in the sum over all words, and the log of that sum."""
        vectors, inner, shift, by_row, row_bias, by_column, column_bias = self.layers
        seen = vectors[around].reshape(-1, len(inner))
        hidden = np.tanh(seen @ inner + shift)
        row, col = hidden @ by_row + row_bias, hidden @ by_column + column_bias
        rows, cols = np.exp(np.minimum(row, 30)), np.exp(np.minimum(col, 30))
        of_rows = rows * (cols @ cells.T)
        total = of_rows.sum(axis=1, keepdims=True)
        return seen, hidden, row, col, of_rows / total, cols * (rows @ cells) / total, np.log(total)

    def log_p(self, around: np.ndarray, vocabulary: Vocabulary, keys: np.ndarray,
              places: np.ndarray) -> np.ndarray:
        """Log probabilities of words between their neighbours; of words that aren't listed, that any
        of them stands there."""
        _, _, row, col, _, _, total = self.forward(around, vocabulary.cells)
        each = np.arange(len(keys))
        return (vocabulary.log_shares[places] + np.minimum(row[each, vocabulary.rows[places]], 30)
                + np.minimum(col[each, column(keys)], 30) - total[:, 0])

    def learn(self, around: np.ndarray, vocabulary: Vocabulary, keys: np.ndarray) -> None:
        """One step of gradient descent, each parameter at a pace set by its past gradients."""
        _, inner, _, by_row, _, by_column, _ = self.layers
        seen, hidden, _, _, row_error, col_error, _ = self.forward(around, vocabulary.cells)
        each = np.arange(len(keys))
        row_error[each, vocabulary.rows[vocabulary.find(keys)]] -= 1
        col_error[each, column(keys)] -= 1
        row_error /= len(keys)
        col_error /= len(keys)
        back = (row_error @ by_row.T + col_error @ by_column.T) * (1 - hidden ** 2)
        to_seen, words = (back @ inner.T).reshape(-1, SIZE), around.ravel()
        to_vectors = np.stack([np.bincount(words, to_seen[:, i], BUCKETS) for i in range(SIZE)],
                              axis=1).astype(np.float32)
        steps = (to_vectors, seen.T @ back, back.sum(0), hidden.T @ row_error, row_error.sum(0),
                 hidden.T @ col_error, col_error.sum(0))
        for layer, square, step in zip(self.layers, self.squares, steps):
            square += step ** 2
            layer -= RATE * step / np.sqrt(square)


def windows(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of words with the hashed words around each."""
    hashed = np.where(keys > 0, (keys >> np.uint64(32)) % np.uint64(BUCKETS - 1) + np.uint64(1), 0)
    padded = np.pad(hashed.astype(np.int64), EDGE)
    for at in range(0, len(keys), BLOCK):
        places = np.arange(at, min(at + BLOCK, len(keys))) + EDGE
        yield keys[at:at + BLOCK], padded[places[:, None] + np.array(NEIGHBOURS)]


def gathered(texts: Iterable[str | None]) -> Iterator[tuple[list[str | None], list[np.ndarray]]]:
    """Texts and their words in groups of about a block, so that short ones don't cost a step each."""
    held, words, size = [], [], 0
    for text in texts:
        held.append(text)
        words.append(word_keys(text))
        size += len(words[-1])
        if size >= BLOCK:
            yield held, words
            held, words, size = [], [], 0
    if held:
        yield held, words


def spaced(group: list[np.ndarray]) -> np.ndarray:
    """A group's words in one row, with a gap after each text that no window reaches over."""
    gap = np.zeros(EDGE, np.uint64)
    return np.concatenate([part for keys in group for part in (keys, gap)])


def learn_texts(network: Network, vocabulary: Vocabulary, texts: Iterable[str | None]) -> int:
    """Train on texts; returns the number of words."""
    total = 0
    for _, group in gathered(texts):
        for keys, around in windows(spaced(group)):
            real = keys > 0
            if real.any():
                network.learn(around[real], vocabulary, keys[real])
                total += int(real.sum())
    return total


def corpus_vocabulary(docs: DataFrame, listed: int = LISTED) -> Vocabulary:
    """Count the words of all documents, and their pairs of letters. Words that make up one in
    ``listed`` or more are listed, so what is gathered here is bounded."""

    def counted(held: list[np.ndarray]) -> Iterator[tuple]:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        yield from zip(keys.view(np.int64).tolist(), counts.tolist())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, size, pairs = [], 0, np.zeros(1 << 16, np.int64)
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                codes = letters(text).astype(np.int64)
                pairs += np.bincount(codes[:-1] << 8 | codes[1:], minlength=1 << 16)
                held.append(word_keys(text))
                size += len(held[-1])
                if size >= COUNTED:
                    yield from counted(held)
                    held, size = [], 0
        if size:
            yield from counted(held)
        # Words have odd keys, so even ones are free for the pairs.
        yield from ((2 * int(pair), int(pairs[pair])) for pair in np.flatnonzero(pairs))

    counts = stored(map_rows(docs.select("text"), rows, "word bigint, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    words, pairs = counts.where("word % 2 <> 0"), np.zeros(1 << 16)
    for pair, n in counts.where("word % 2 = 0").collect():
        pairs[pair // 2] = n
    pairs = pairs.reshape(256, 256)
    pairs[32, 32] = 0  # no word is empty
    total = words.agg(F.sum("n")).first()[0] or 0
    chosen = words.where(F.col("n") * listed >= total).toArrow()
    n = chosen["n"].to_numpy()
    return Vocabulary.of(chosen["word"].to_numpy().view(np.uint64), n, total - int(n.sum()), pairs)


@dataclass(frozen=True)
class WordModel:
    vocabulary: Vocabulary
    parameters: np.ndarray

    def score(self, texts: Iterable[str | None]) -> Iterator[tuple[int, float]]:
        """Each text's number of words and the sum of their log probabilities."""
        network, known = Network(self.parameters), self.vocabulary
        for group, words in gathered(texts):
            parts, unlisted = [], []
            for keys, around in windows(spaced(words)):
                real, log_p, places = keys > 0, np.zeros(len(keys)), known.find(keys)
                if real.any():
                    log_p[real] = network.log_p(around[real], known, keys[real], places[real])
                parts.append(log_p)
                unlisted.append(real & (places == len(known.keys) - 1))
            log_p, unlisted = np.concatenate(parts), np.concatenate(unlisted)
            at = 0
            for text, keys in zip(group, words):
                total, rare = log_p[at:at + len(keys)].sum(), unlisted[at:at + len(keys)]
                if rare.any():
                    total += known.spelling(text)[rare].sum()
                yield len(keys), float(total)
                at += len(keys) + EDGE


def train(docs: DataFrame, first_texts: int = 400) -> WordModel:
    """Fit the model to ``docs.text``. The first model sees ``first_texts`` texts at most; then
    every task goes once through all of its documents. Null texts have no words."""
    vocabulary = corpus_vocabulary(docs)
    first = Network()
    sample = docs.select(F.substring("text", 1, 20_000).alias("text")).limit(first_texts)
    learn_texts(first, vocabulary, (r["text"] for r in sample.collect()))
    start = docs.sparkSession.sparkContext.broadcast((vocabulary, first.parameters))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        vocabulary, parameters = start.value
        network = Network(parameters.copy())
        words = learn_texts(network, vocabulary,
                            (text.as_py() for batch in batches for text in batch.column(0)))
        if words:
            yield from ((at, words, network.parameters[at:at + PART].tobytes())
                        for at in range(0, len(network.parameters), PART))

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums, words = {}, {}
        for batch in batches:
            for at, n, values in zip(*(column.to_pylist() for column in batch.columns)):
                sums[at] = sums.get(at, 0) + np.frombuffer(values, np.float32) * float(n)
                words[at] = words.get(at, 0) + n
        yield from ((at, (total / words[at]).astype(np.float32).tobytes())
                    for at, total in sums.items())

    learned = map_rows(docs.select("text"), rows, "at int, words bigint, part binary")
    parameters = first.parameters.copy()
    for at, part in map_rows(learned.repartition("at"), averaged, "at int, part binary").collect():
        parameters[at:at + PART] = np.frombuffer(part, np.float32)
    return WordModel(vocabulary, parameters)


def score_texts(docs: DataFrame, model: WordModel) -> Column:
    """A struct column over ``docs.text``: ``n_words`` and ``log_prob``, the sum over all words of
    the whole text; 0 and 0.0 for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(texts: pa.Array) -> list[tuple]:
        return list(shared.value.score(text.as_py() for text in texts))

    return map_texts(docs.sparkSession.sparkContext, rows, "n_words bigint, log_prob double",
                     docs["text"])
