"""Language identification with averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed subwords, runs of one to four letters within
a word and its edges. Embeddings and softmax are trained together by stochastic gradient descent
on a bounded sample of labelled texts. Part of that sample calibrates the probabilities, and the
least probability at which a prediction is still accepted. Texts in languages that were not learned
may look likely, as some language always fits best; they are told by their subwords, which are rarer
in every learned language than those of known texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import map_texts

BUCKETS = 1 << 16
SIZE = 16
ORDERS = 4
UNKNOWN = "und"
# Subwords at which a text's familiarity is about as reliable as not.
FEW = 200
# Characters hashed at a time.
BLOCK = 1 << 20

# Lower-case letters by code point; everything else is a blank.
LETTERS = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(1 << 16)],
                   np.uint32)


def letters(text: str) -> np.ndarray:
    """The text's code points in lower case, all but letters blank, with a blank at both ends."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    plain = LETTERS[np.minimum(codes, 0xFFFF)]
    rare = codes > 0xFFFF
    if rare.any():
        plain[rare] = [c if chr(c).isalpha() else 32 for c in codes[rare].tolist()]
    return plain


def subwords(plain: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all subwords, in arrays of bounded length."""
    for at in range(0, len(plain), BLOCK):
        block = plain[at:at + BLOCK + ORDERS - 1]
        letter = block != 32
        key, inner = np.zeros(len(block), np.uint32), np.ones(len(block), bool)
        for order in range(1, ORDERS + 1):
            n = min(len(block) - order + 1, BLOCK)
            if n <= 0:
                break
            key = key[:n] * np.uint32(0x01000193) + block[order - 1:order - 1 + n] + np.uint32(order)
            if order > 2:
                inner = inner[:n] & letter[order - 2:order - 2 + n]
            some = letter[:n] | letter[order - 1:order - 1 + n]
            yield (key[(inner[:n] & some)] * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket]`` is a subword's embedding times the softmax's matrix, which gives the
    same sums as the two layers apart, and at the end the subword's familiarity: the log of its
    share in the learned language that has it most. ``usual`` is the familiarity of known texts, and ``strangest`` how far below it a text may be."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0
    usual: float = 0.0
    strangest: float = np.inf

    def read(self, text: str) -> tuple[np.ndarray, float, int] | None:
        """The logits of the languages, the text's familiarity and its number of subwords. None for a
        text without letters."""
        plain = letters(text)
        if not self.languages or not (plain != 32).any():
            return None
        total, n = np.zeros(len(self.languages) + 1), 0
        for buckets in subwords(plain):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        *mean, familiar = total / n
        return mean + self.bias, familiar, n

    def strangeness(self, familiar: float, n: int) -> float:
        """How far a text is from known ones; little is held against a short text."""
        return (self.usual - familiar) * np.sqrt(n / (n + FEW))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether the text is accepted: the probability is high
        enough, and the text is not too strange."""
        found = self.read(text or "")
        if found is None:
            return UNKNOWN, 0.0, False
        logits, familiar, n = found
        p = softmax(logits / self.temperature)
        best = int(p.argmax())
        return (self.languages[best], float(p[best]),
                bool(p[best] >= self.least and self.strangeness(familiar, n) <= self.strangest))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 3, rate: float = 0.5,
        seed: int = 7) -> LanguageModel:
    """Train on nine tenths of the texts and calibrate on the rest."""
    languages = tuple(sorted(set(labels)))
    rng = np.random.default_rng(seed)
    examples = []
    for text, label in zip(texts, labels):
        if buckets := [b for b in subwords(letters(text)) if len(b)]:
            ids, n = np.unique(np.concatenate(buckets), return_counts=True)
            examples.append((text, languages.index(label), ids, (n / n.sum()).astype(np.float32), n))
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    matrix = rng.normal(0, 0.1, (SIZE, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    order = rng.permutation(len(examples))
    held, trained = order[:len(order) // 10], order[len(order) // 10:]
    steps, step = epochs * max(1, len(trained)), 0
    for _ in range(epochs):
        for i in rng.permutation(trained):
            _, label, ids, share, _ = examples[i]
            pace = rate * (1 - step / steps)
            mean = share @ vectors[ids]
            error = softmax(mean @ matrix + bias)
            error[label] -= 1
            # Steps are scaled so that their mean moves by the whole gradient, at any length.
            vectors[ids] -= pace * np.outer(share / (share @ share), matrix @ error)
            matrix -= pace * np.outer(mean, error)
            bias -= pace * error
            step += 1
    model = LanguageModel(languages, np.column_stack(
        [vectors @ matrix, familiarity([examples[i] for i in trained], len(languages))]), bias)
    return calibrated(model, [examples[i][:2] for i in held])


def familiarity(examples: list[tuple], languages: int) -> np.ndarray:
    """The log of every subword's share in the language that has it most."""
    counts = np.full((languages, BUCKETS), 0.5)
    for _, label, ids, _, n in examples:
        counts[label, ids] += n
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares.max(axis=0, initial=0.5 / BUCKETS)).astype(np.float32)


def calibrated(model: LanguageModel, held: list[tuple[str, int]]) -> LanguageModel:
    """Choose the temperature under which held-back labels are likeliest, counting one more right
    and one more wrong than there are, so that a faultless sample doesn't prove certainty.
    Predictions are refused when the best language is hardly likelier than a blind guess, or later
    still if that would refuse over one in a thousand that are right; short and mixed texts stay.
    So are texts whose subwords are, on average, over e times rarer than those of known texts, or
    rarer than in the strangest known text and a fifth more."""
    if not held:
        return model
    logits, familiar, n = map(np.array, zip(*(model.read(text) for text, _ in held)))
    truth = np.array([label for _, label in held])
    rows = np.arange(len(held))

    sure = (len(held) + 1) / (len(held) + 2)

    def loss(t: float) -> float:
        p = softmax(logits / t)[rows, truth].clip(1e-12, 1 - 1e-12)
        return -(sure * np.log(p) + (1 - sure) * np.log(1 - p)).mean()

    t = min(np.geomspace(0.05, 20, 60), key=loss)
    p = softmax(logits / t)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    least = min(1.25 / len(model.languages), float(np.quantile(right, 0.001))) if len(right) else 0.0
    model = replace(model, temperature=float(t), least=least, usual=float(np.median(familiar)))
    return replace(model, strangest=max(1.0, 1.2 * float(model.strangeness(familiar, n).max())))


def train(labelled: DataFrame, per_language: int = 1000, chars: int = 4000) -> LanguageModel:
    """Fit a model to ``text`` and ``lang``; rows that lack either are left out.

    The sample is bounded: about ``per_language`` rows of each language, and of a longer text a
    piece of ``chars`` characters from anywhere in it. Without rows the model knows no language."""
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, per_language / n) for lang, n in counts.items()}
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("text"), room) + 1).cast("int"), F.lit(chars))
    sample = (rows.sampleBy("lang", shares, seed=7).select(piece.alias("text"), "lang")
              .limit(2 * per_language * len(shares)).collect()) if shares else []
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> Column:
    """The language of every whole text: a struct column over ``docs.text`` with ``lang``,
    ``score`` (calibrated probability) and ``accepted``. A text that is null or has no letter is
    ``und`` with score 0, and not accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(texts: pa.Array) -> list[tuple]:
        return [shared.value.predict(text.as_py()) for text in texts]

    return map_texts(docs.sparkSession.sparkContext, rows,
                     "lang string, score double, accepted boolean", docs["text"])


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model accepts, all columns kept. A model that was trained
    without labels knows no language and can refuse none: all documents stay."""
    if not model.languages:
        return docs
    return docs.where(identify(docs, model)["accepted"])
