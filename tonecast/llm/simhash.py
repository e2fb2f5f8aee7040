"""Near duplicates by SimHash fingerprints, found with multi-index hashing.

Two 64-bit fingerprints that differ in at most ``distance`` bits differ in at most half as many
in one of their two halves. So every fingerprint is filed under both halves, and looked up under
all values within that radius of each half: a few dozen exact matches in place of a comparison
with every other fingerprint. What the look-ups find is checked on all 64 bits. Copies share a
fingerprint and are looked up once, so groups of copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonecast.llm.tables import map_rows, stored
from tonecast.operators.components import connected_components

HALF = 32
SEED = 42
# Shingle hashes whose bits are counted at once: 4 MB of bits.
BLOCK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit fingerprint of a text's word shingles, repeats included; 0 without words. A
    text with fewer words than a shingle is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in map(b" ".join, runs)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` per document; null texts count as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids, hashes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc_id, text_hash, text in zip(ids, hashes, batch.column(2)):
                yield doc_id, text_hash, simhash(text.as_py() or b"", shingle)

    return map_rows(docs.select("doc_id", F.xxhash64("text"), F.col("text").cast("binary")), rows,
                    "doc_id bigint, text_hash bigint, fingerprint bigint")


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints at most ``distance`` bits apart, out of distinct
    ``fingerprint`` rows. A pair that is close in both halves may come twice.

    An odd number of flipped bits turns an even half into an odd one, so only even halves look
    for those; halves an even number of bits apart find each other, and the smaller one counts."""
    flips = [sum(1 << bit for bit in bits) for radius in range(distance // 2 + 1)
             for bits in combinations(range(HALF), radius)]
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF)
    # The top bit above the half's value tells high halves from low ones.
    halves = F.explode(F.array(low, high.bitwiseOR(F.lit(1 << HALF)))).alias("half")
    table = prints.select(F.col("fingerprint").alias("b"), halves)
    value = F.col("half").bitwiseAND(F.lit((1 << HALF) - 1))
    look_ups = (
        table.select(F.col("b").alias("a"), "half", (F.bit_count(value) % 2 == 0).alias("even"))
        .select("a", "half", "even",
                F.explode(F.from_json(F.lit(str(flips)), "array<bigint>")).alias("flip"))
        .withColumn("odd_flip", F.bit_count("flip") % 2 == 1)
        .where("even or not odd_flip")
        .select("a", "odd_flip", F.col("half").bitwiseXOR(F.col("flip")).alias("half")))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Both sides are many times the stored table they are made from, so neither may be broadcast.
    return (look_ups.join(table.hint("merge"), "half")
            .where((F.col("odd_flip") | (F.col("a") < F.col("b"))) & apart.between(1, distance))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Documents whose fingerprints are at most ``distance`` bits apart are linked, and a group is
    all that links reach. Returns ``doc_id``, ``text_hash``, ``fingerprint`` (64 bits as a long),
    ``group_print`` (the group's smallest fingerprint) and ``component_id`` (its smallest
    doc_id). Texts without words, null ones included, share fingerprint 0; null ids are passed
    over for ``component_id``, which is null if a group has no other; repeated rows each return;
    no rows give no rows. Only ``doc_id`` and ``text`` are read."""
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    linked = connected_components(links(prints, distance))
    grouped = stored(
        prints.join(linked, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first_id",
                F.coalesce("root", "fingerprint").alias("group_print")), "groups")
    smallest = grouped.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    groups = stored(grouped.join(smallest, "group_print")
                    .select("fingerprint", "group_print", "component_id"), "groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "group_print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near duplicates: of every group the row with the smallest doc_id
    stays (null ids last, ties by the text's hash), with all its columns."""
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = (near_duplicates(docs, shingle, distance).groupBy("group_print")
            .agg(F.min(first).alias("kept"))
            .select(F.coalesce("kept.doc_id", F.lit(-1)).alias("kept_id"),
                    F.col("kept.text_hash").alias("kept_hash")))
    # Rows that repeat both id and text are numbered, so that one of them stays.
    key = [F.coalesce(F.col("record.doc_id"), F.lit(-1)), F.xxhash64("record.text")]
    records = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    keyed = records.select("record", key[0].alias("kept_id"), key[1].alias("kept_hash"))
    number = F.row_number().over(Window.partitionBy("kept_id", "kept_hash").orderBy("kept_id"))
    return (keyed.join(kept, ["kept_id", "kept_hash"], "left_semi")
            .withColumn("number", number).where("number = 1").select("record.*"))
