"""Packing with the genetic algorithm: an exact round trip, and few sequences, on made-up rows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tonecast.llm import best_fit_packing as packing

DOCS = "doc_id bigint, text string, length string, place string"


def sequences(rows):
    held = defaultdict(list)
    for row in rows:
        held[row["sequence_id"]].append(row)
    return held.values()


def checked(rows, docs, capacity):
    """Every sequence is gapless and short enough, and the pieces make up the documents' ids."""
    for held in sequences(rows):
        end = 0
        for row in sorted(held, key=lambda r: r["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end <= capacity
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = []
    for doc_id, text in docs:
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            raw = np.array(ids[a:b], "<u4").tobytes()
            wanted.append((doc_id, piece, a, b - a, len(ids), zlib.crc32(raw), raw))
    found = [(r["doc_id"], r["piece"], r["start"], r["length"], r["doc_tokens"], r["ids_crc32"],
              bytes(r["ids"])) for r in rows]
    assert sorted(found, key=str) == sorted(wanted, key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    out = [(i, " ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(1, 60))))
           for i in range(400)]
    return out + [(1, out[1][1]), (1, out[1][1]), (None, "no id"), (None, None), (900, ""),
                  (901, "long " * 3000), (902, "a" + " a" * 126), (903, "a" + " a" * 127),
                  (904, "Été <|endoftext|> 漢字")]


@pytest.mark.parametrize("island, most", [(4096, 1.01), (40, 1.03)])
def test_pieces_make_up_the_documents(spark, docs, island, most, monkeypatch):
    """Hardly more sequences than the ids need, also on many tiny islands."""
    monkeypatch.setattr(packing, "ISLAND", island)
    frame = spark.createDataFrame([(*d, "x", None) for d in docs], DOCS).repartition(4)
    rows = packing.pack_documents(frame, os.environ["TOKENIZER_DIR"], 128).collect()
    checked(rows, docs, 128)
    least = -(-sum(r["length"] for r in rows) // 128)
    assert len(sequences(rows)) <= most * least


def test_breeding_finds_full_sequences_that_best_fit_misses():
    """Triples that fill a sequence exactly, which longest-first packing tears apart."""
    rng, lengths = random.Random(2), []
    for _ in range(12):
        one = rng.randint(30, 40)
        other = rng.randint(25, 69 - one)
        lengths += [one, other, 100 - one - other]
    rng.shuffle(lengths)
    population = packing.founded(lengths, 100, rng)
    first = min(map(packing.worth, population))
    for _ in range(20):
        population = packing.bred(population, [], lengths, 100, rng)
    assert packing.worth(population[0]) < first
    pieces = sorted(p for _, held in population[0] for p in held)
    assert pieces == list(range(len(lengths)))


def test_migrating_patterns_take_each_piece_once():
    found = packing.filled_patterns([[5, 5], [5, 3], [3]], [5, 3, 5, 5])
    assert [filled for filled, _ in found] == [10, 8]
    assert len({p for _, held in found for p in held}) == 4


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert packing.pack_documents(none, os.environ["TOKENIZER_DIR"]).count() == 0
