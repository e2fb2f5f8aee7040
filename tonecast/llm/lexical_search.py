"""Ranked lexical search over a corpus in which documents that look alike are scored once.

A query sees only its own terms in a document. So each document is cut down to the terms that occur
in any query, with their counts (its bag), and to its length class. Documents that agree in both
have equal scores for every query: they are found by a hash, checked for real equality, and scored
as one. Only the classes that reach a ranking are turned back into documents.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonecast.llm.decontamination import MOST_CHARS, NORMAL, benchmark_parts
from tonecast.llm.tables import map_rows, map_texts, stored

# A document without an id comes after all others of its score.
LAST = (1 << 63) - 1

# Numbers of the table of terms by classes that a task fills at a time: 32 MB.
CELLS = 1 << 22


class Queries:
    """The items of one part of the queries, with their terms numbered."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = [item_id for item_id, _ in items]
        self.terms = [np.array([self.number.setdefault(word, len(self.number)) for word in
                                sorted(set(text.encode().translate(NORMAL).split()))], np.int64)
                      for _, text in items]

    def bag(self, text: bytes) -> tuple[int, bytes]:
        """How many terms the text has, and the numbers and counts of those in any query."""
        words = text.translate(NORMAL).split()
        counts = Counter(map(self.number.get, words))
        counts.pop(None, None)
        pairs = chain.from_iterable(sorted(counts.items()))
        return len(words), np.fromiter(pairs, "<u4", 2 * len(counts)).tobytes()


@functools.lru_cache(maxsize=1)
def queries(items: Broadcast) -> Queries:
    """The queries of a worker process, kept between batches and tasks."""
    return Queries(items.value)


def pairs_of(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms, counts and row numbers of all bags of a column."""
    raw = [bag.as_py() for bag in bags]
    terms, counts = np.frombuffer(b"".join(raw), "<u4").astype(np.int64).reshape(-1, 2).T
    return terms, counts, np.repeat(np.arange(len(raw)), [len(bag) // 8 for bag in raw])


def term_weights(classes: DataFrame, items: Broadcast, documents: int) -> np.ndarray:
    """The weight of every term, by the number of documents that hold it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        holding = np.zeros(len(queries(items).number), np.int64)
        for batch in batches:
            terms, _, row = pairs_of(batch.column(0))
            np.add.at(holding, terms, batch.column(1).to_numpy()[row])
        for term in np.flatnonzero(holding):
            yield int(term), int(holding[term])

    counted = map_rows(classes.select("bag", "members"), rows, "term int, documents bigint")
    holding = dict(map(tuple, counted.groupBy("term").sum("documents").collect()))
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))
                     for t in range(len(queries(items).number))], np.int64)


def best_classes(classes: DataFrame, items: Broadcast, weights: np.ndarray, k: int) -> DataFrame:
    """Of every task, the ``k`` classes of each query with the highest scores, equal ones by their
    smallest document: ``item, score, first_id, print, m, bag``."""
    sent = classes.sparkSession.sparkContext.broadcast(weights)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        index, weight = queries(items), sent.value
        best: list[list[tuple]] = [[] for _ in index.ids]
        least = [1] * len(best)  # a score has to be above 0
        step = max(1, CELLS // max(1, len(weight)))
        for whole in batches:
            for at in range(0, len(whole), step):
                part = whole.slice(at, step)
                first, prints, m = (part.column(c).to_numpy() for c in range(3))
                terms, counts, row = pairs_of(part.column(3))
                values = np.zeros((len(weight), len(part)), np.int64)
                values[terms, row] = weight[terms] * (
                    1_000_000_000 * counts // (1000 * counts + 8 * m[row]))
                for item, own in enumerate(index.terms):
                    scores = values[own].sum(axis=0)
                    near = np.flatnonzero(scores >= least[item])
                    if not len(near):
                        continue
                    near = near[np.lexsort((first[near], -scores[near]))[:k]]
                    best[item] = heapq.nsmallest(k, best[item] + [
                        (-int(scores[i]), int(first[i]), int(prints[i]), int(m[i]),
                         part.column(3)[int(i)].as_py()) for i in near])
                    if len(best[item]) == k:
                        least[item] = -best[item][-1][0]
        for item, found in enumerate(best):
            for score, *rest in found:
                yield item, -score, *rest

    return map_rows(classes.select("first_id", "print", "m", "bag"), rows,
                    "item int, score bigint, first_id bigint, print bigint, m bigint, bag binary")


def first_of_each(df: DataFrame, key: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each key, numbered by ``rank``. Spark cuts each task's share down to
    ``k`` rows before it gathers them."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def search_part(docs: DataFrame, items: Broadcast, k: int) -> DataFrame:
    def rows(texts: pa.Array) -> list[tuple]:
        index = queries(items)
        return [index.bag(text.as_py() or b"") for text in texts]

    bag = map_texts(docs.sparkSession.sparkContext, rows, "n_terms bigint, bag binary",
                    F.col("text").cast("binary"))
    bags = stored(docs.select("doc_id", bag.alias("_b")).select("doc_id", "_b.*"), "bags")
    documents, terms = bags.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    # A product of three large numbers may exceed 64 bits.
    m = F.expr(f"10L + (90 * cast(n_terms as decimal(18)) * {documents}) div {terms or 1}")
    bags = bags.where("length(bag) > 0").withColumn("m", m).withColumn(
        "print", F.xxhash64("bag", "m"))
    same = ["print", "m", "bag"]
    classes = stored(bags.groupBy(*same).agg(
        F.coalesce(F.min("doc_id"), F.lit(LAST)).alias("first_id"),
        F.count(F.lit(1)).alias("members")), "classes")
    found = best_classes(classes, items, term_weights(classes, items, documents), k)
    found = stored(first_of_each(found, ["item"], [F.desc("score"), F.col("first_id")], k)
                   .drop("rank"), "best-classes")
    # No ranking takes more than k documents of a class. The hashes leave the classes that were found
    # and hardly any other, so each task cuts them down before anything is shuffled.
    by_id = F.col("doc_id").asc_nulls_last()
    members = first_of_each(bags.join(found.select("print").distinct(), "print", "left_semi")
                            .select(*same, "doc_id"), same, [by_id], k).drop("rank")
    ranked = first_of_each(found.join(members, same), ["item"], [F.desc("score"), by_id], k)
    # One row for each query, as sent to the workers.
    ids = docs.sparkSession.createDataFrame(
        [(number, item[0]) for number, item in enumerate(items.value)],
        "item int, item_id bigint")
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, most_chars: int = MOST_CHARS) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and all characters beyond ASCII; only A to Z are lower-cased.
    With N documents that have a term, L terms in all of them, n in one document, and a term in df
    documents, tf times in this one, an item's score is the sum over its different terms of
    ``w * (10^9 tf div (1000 tf + 8 m))``, where ``w = floor(1000 ln((2N + 2) / (2df + 1)))`` and
    ``m = 10 + 90 n N div L``. Only scores above 0 count; equal ones go by doc_id, null ids last.

    Null and empty texts have no terms: such documents are never found and such items find nothing.
    Repeated documents rank one after the other. Repeated items give one ranking; an id with several
    texts gets one for each. Empty tables give no rows. Of the documents, only ``doc_id`` and
    ``text`` are read. A worker holds ``most_chars`` characters of items at a time; more are searched
    for in parts, each with a scan of its own."""
    return functools.reduce(DataFrame.unionByName, (
        search_part(docs, part, k) for part in benchmark_parts(items, most_chars)))
