"""Pack documents into as few sequences as possible with a grouping genetic algorithm.

Pieces are dealt out to islands of bounded size. An island keeps several packings of its pieces and
breeds them: whole well-filled sequences of one packing are put into another, what they hold twice
is taken out there, and the pieces that lost their sequence go where they leave the least room. The
islands' fullest sequences migrate to a neighbour as patterns of lengths, which it fills with pieces
of its own. Sequences that no island could fill are dealt out again, until one island has the rest.
"""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import map_rows, ship_package, stored
from tonecast.llm.tokens import byte_bpe

END_OF_DOCUMENT = 0

# Pieces an island packs.
ISLAND = 4096
# Packings an island keeps, and children it breeds between two migrations.
POPULATION, CHILDREN = 6, 30
# Times the islands breed; before each but the first, sequences migrate.
AGES = 2
# Patterns that an island sends to its neighbour.
MIGRANTS = 64

PIECE = ("place bigint, doc_id bigint, piece int, start bigint, length bigint, doc_tokens bigint, "
         "ids_crc32 bigint, ids binary")

# A row is a piece, with the number of its sequence in every packing of the island, or, without a
# place, the pattern of a migrating sequence. The last two tell where the piece is in the best one.
ISLANDERS = ("island bigint, place bigint, lengths array<int>, homes array<int>, "
             "sequence_id bigint, offset bigint")

# A sequence is its length and the numbers of its pieces; a packing is a list of sequences.
Sequence = tuple[int, tuple[int, ...]]


def best_fit(packing: list[Sequence], loose: list[int], lengths: list[int],
             capacity: int) -> list[Sequence]:
    """The packing with the ``loose`` pieces added in their order, each where it leaves the least
    room. One bit for each amount of room tells whether a sequence has just that much."""
    packing, rooms, mask = list(packing), defaultdict(list), 0
    for number, (filled, _) in enumerate(packing):
        if filled < capacity:
            rooms[capacity - filled].append(number)
            mask |= 1 << (capacity - filled)
    for piece in loose:
        length = lengths[piece]
        fitting = mask >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                mask ^= 1 << room
            packing[number] = (packing[number][0] + length, (*packing[number][1], piece))
        else:
            room, number = capacity, len(packing)
            packing.append((length, (piece,)))
        if room > length:
            rooms[room - length].append(number)
            mask |= 1 << (room - length)
    return packing


def worth(packing: list[Sequence]) -> tuple[int, int]:
    """Fewer sequences are better, then fuller ones beside emptier ones; the least is the best."""
    return len(packing), -sum(filled * filled for filled, _ in packing)


def injected(packing: list[Sequence], whole: list[Sequence], lengths: list[int],
             capacity: int) -> list[Sequence]:
    """The packing with the sequences ``whole`` put in. Its own sequences that share a piece with
    them are taken apart, and so are its two emptiest; their other pieces are fitted in again."""
    taken = set(chain.from_iterable(pieces for _, pieces in whole))
    emptiest = sorted(packing)[:2]
    kept, loose = list(whole), []
    for sequence in packing:
        if taken.isdisjoint(sequence[1]) and sequence not in emptiest:
            kept.append(sequence)
        else:
            loose += [piece for piece in sequence[1] if piece not in taken]
    loose.sort(key=lengths.__getitem__, reverse=True)
    return best_fit(kept, loose, lengths, capacity)


def filled_patterns(patterns: list[list[int]], lengths: list[int]) -> list[Sequence]:
    """Sequences of the given lengths made of different pieces, as far as there are such pieces."""
    having, out = defaultdict(list), []
    for piece, length in enumerate(lengths):
        having[length].append(piece)
    for pattern in patterns:
        pieces = [having[length].pop() for length in pattern if having[length]]
        if len(pieces) == len(pattern):
            out.append((sum(pattern), tuple(pieces)))
        else:
            for piece in pieces:
                having[lengths[piece]].append(piece)
    return out


def bred(population: list[list[Sequence]], patterns: list[list[int]], lengths: list[int],
         capacity: int, rng: random.Random) -> list[list[Sequence]]:
    """The packings after a number of crossings, best first. It ends early when all sequences but
    one are full, as no packing is better."""
    population = sorted(population, key=worth)
    if migrants := filled_patterns(patterns, lengths):
        population[-1] = injected(population[0], migrants, lengths, capacity)
        population.sort(key=worth)
    for _ in range(CHILDREN):
        if sum(filled < capacity for filled, _ in population[0]) <= 1:
            break
        one, other = rng.sample(population, 2)
        full = sorted(other, reverse=True)[:len(other) // 2 + 1]
        child = injected(one, rng.sample(full, rng.randint(1, len(full) // 8 + 1)), lengths, capacity)
        if worth(child) < worth(population[-1]):
            population[-1] = child
            population.sort(key=worth)
    return population


def founded(lengths: list[int], capacity: int, rng: random.Random) -> list[list[Sequence]]:
    """First packings: longest piece first, and the same with lengths blurred more and more."""
    return [best_fit([], sorted(range(len(lengths)), reverse=True, key=lambda piece:
                                lengths[piece] * (1 + 0.1 * blur * rng.random())), lengths, capacity)
            for blur in range(POPULATION)]


def one_age(islanders: pd.DataFrame, islands: int, capacity: int, age: int,
            rest_at_most: float) -> pd.DataFrame:
    """Breed the packings of one island. In the last age, the best one's sequences are final but for
    those with room, emptiest first, up to the share ``rest_at_most`` of the pieces."""
    island = int(islanders["island"].iloc[0])
    own = islanders["place"].notna()
    patterns = [list(map(int, p)) for p in islanders["lengths"][~own]]
    rows = islanders[own].sort_values("place")
    places = rows["place"].astype("int64").tolist()
    lengths = [int(length[0]) for length in rows["lengths"]]
    rng = random.Random(f"{island}:{age}")
    if age == 0:
        population = founded(lengths, capacity, rng)
    else:
        population = []
        for homes in np.stack(rows["homes"].to_numpy()).T.tolist():
            held = defaultdict(list)
            for piece, home in enumerate(homes):
                held[home].append(piece)
            population.append([(sum(lengths[p] for p in pieces), tuple(pieces))
                               for pieces in held.values()])
    population = bred(population, patterns, lengths, capacity, rng)

    homes = np.zeros((len(places), len(population)), np.int32)
    for number, packing in enumerate(population):
        for home, (_, pieces) in enumerate(packing):
            homes[list(pieces), number] = home
    sequence, offset = [None] * len(places), [None] * len(places)
    out = []
    if age == AGES - 1:
        rest = rest_at_most * len(places)
        for filled, pieces in sorted(population[0]):
            rest -= len(pieces)
            if filled < capacity and rest >= 0:
                continue
            starts = accumulate((lengths[p] for p in pieces), initial=0)
            for piece, start in zip(pieces, starts):
                sequence[piece], offset[piece] = places[min(pieces)], start
    else:
        fullest = {tuple(sorted(lengths[p] for p in pieces))
                   for _, pieces in sorted(population[0], reverse=True)[:MIGRANTS]}
        out = [((island + 1) % islands, None, list(pattern), None, None, None)
               for pattern in sorted(fullest)]
    out += zip([island] * len(places), places, ([length] for length in lengths), homes.tolist(),
               sequence, offset)
    table = pd.DataFrame(out, columns=["island", "place", "lengths", "homes", "sequence_id",
                                       "offset"])
    return table.astype({c: "Int64" for c in ("place", "sequence_id", "offset")})


def aged(people: DataFrame, *settings: float) -> DataFrame:
    """All islands after one more age, stored."""
    def live(group: pd.DataFrame) -> pd.DataFrame:
        return one_age(group, *settings)

    return stored(people.groupBy("island").applyInPandas(live, ISLANDERS), "islands")


def placed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``place, sequence_id, offset`` for pieces shorter than a sequence, given with ``place`` and
    ``length``. A sequence is named after the first place in it."""
    ship_package(pieces.sparkSession.sparkContext)
    done, rest = None, pieces.select("place", F.array(F.col("length").cast("int")).alias("lengths"))
    while True:
        islands = -(-rest.count() // ISLAND) or 1
        # One island has nobody to leave a rest to.
        rest_at_most = 0.5 if islands > 1 else 0
        people = rest.select(
            F.pmod(F.xxhash64("place", F.lit(islands)), F.lit(islands)).alias("island"), "place",
            "lengths", F.expr("cast(null as array<int>)").alias("homes"))
        for age in range(AGES):
            people = aged(people, islands, capacity, age, rest_at_most)
        found = people.where("sequence_id is not null").select("place", "sequence_id", "offset")
        done = done.unionByName(found) if done else found
        if islands == 1:
            return done
        rest = people.where("sequence_id is null").select("place", "lengths")


def cut(docs: DataFrame, tokenizer_folder: str, capacity: int) -> DataFrame:
    """The documents' ids in pieces: the first may be shorter than ``capacity``, the rest are not."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = byte_bpe(tokenizer_folder).encode
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        place = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * start:4 * stop]
                    yield place, doc_id, piece, start, stop - start, total, zlib.crc32(part), part
                    place += 1

    return map_rows(docs.select("doc_id", "text"), rows, PIECE)


def pack_documents(docs: DataFrame, tokenizer_folder: str, capacity: int = 2048) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` ids as can be found.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before
    it), ``length``, ``doc_tokens`` (ids of the whole document, with the closing id), ``ids``
    (little-endian unsigned 32-bit) and their ``ids_crc32``, ``sequence_id`` and ``offset`` in the
    sequence. Only documents longer than a sequence are cut. A null or empty text is its closing id
    alone; null ids and repeated rows are packed like any other; no rows give no rows. Only
    ``doc_id`` and ``text`` are read."""
    pieces = stored(cut(docs, tokenizer_folder, capacity), "pieces")
    short = F.col("length") < capacity
    whole = pieces.where(~short).select("*", F.col("place").alias("sequence_id"),
                                        F.lit(0).cast("bigint").alias("offset"))
    return (pieces.where(short).join(placed(pieces.where(short), capacity), "place")
            .unionByName(whole).drop("place"))
