"""Lexical search against a plain-Python ranking of every document, on rows made up for the test."""

import math
import random
import re
from collections import Counter

from tonecast.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, item_id string, score string"


def terms_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(TERM.findall(lower))


def ranked(docs, items, k=10):
    bags = [(doc_id, terms_of(text)) for doc_id, text in docs]
    n_docs = sum(1 for _, bag in bags if bag)
    total = sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    out = []
    for item_id, text in sorted(set(items), key=str):
        found = []
        for doc_id, bag in bags:
            score = 0
            for term in terms_of(text):
                if bag[term]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    m = 100 - 90 + 90 * sum(bag.values()) * n_docs // total
                    score += w * (1000000000 * bag[term] // (1000 * bag[term] + 8 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id, ))
        found.sort(key=lambda f: (f[0], f[1], f[2] or 0))
        out += [(item_id, rank, doc_id, -score)
                for rank, (score, _, doc_id) in enumerate(found[:k], 1)]
    return out


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "漢字", "don't", "a_b", "A", "a"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)]          # more copies than places
    docs += [(2000 + i, docs[7][1].upper()) for i in range(3)]
    docs += [(3000, None), (3001, ""), (3002, " .,\n"), (None, "w1 w2 w3"), (None, None),
             (5, docs[5][1]), (3003, "w4 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(25)]
    items += [(50, docs[5][1]), (51, None), (52, ""), (53, "unseen"), (3, items[3][1]),
              (None, "w1 w9")]
    frame = spark.createDataFrame([(*d, "x", None) for d in docs], DOCS).repartition(5)
    wanted = ranked(docs, [i for i in items if i[1] is not None])
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, rank int")
    for most_chars in (10_000_000, 400):   # at once, and in several parts
        found = [tuple(r) for r in search(frame, queries, most_chars=most_chars).collect()]
        assert sorted(found, key=str) == sorted(wanted, key=str)


def test_empty_tables_give_no_rows(spark):
    docs, items = (spark.createDataFrame([], s) for s in (DOCS, "item_id bigint, text string"))
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    for d, q in ((docs, asked), (some, items), (docs, items)):
        assert search(d, q).count() == 0
