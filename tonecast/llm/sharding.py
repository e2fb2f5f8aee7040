"""Shards of near-equal bytes through fixed virtual slots.

Every record hashes into one of ``slots`` virtual slots, for good. Only the slot's shard changes:
a versioned map names it, and rebalancing edits the map by moving whole slots. Bytes and rows are
summed per slot, so everything the driver decides on is ``slots`` rows long at any input size.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonecast.llm.tables import stored

SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """Version ``version`` of the map: ``shard_of[slot]`` is the shard that holds a slot."""

    version: int
    shards: int
    shard_of: tuple[int, ...]


def first_map(loads: list[int], shards: int) -> SlotMap:
    """Deal the slots out, heaviest first, each to the shard that is lightest so far."""
    shard_of = [0] * len(loads)
    heap = [(0, shard) for shard in range(shards)]
    for slot in sorted(range(len(loads)), key=lambda s: (-loads[s], s)):
        load, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (load + loads[slot], shard))
    return SlotMap(1, shards, tuple(shard_of))


def rebalanced(old: SlotMap, loads: list[int], shards: int, tolerance: float = 0.01) -> SlotMap:
    """The next version of ``old`` for new loads or another number of shards.

    Slots of shards that no longer exist move first. Then slots go one by one from the heaviest
    shard to the lightest until both lie within ``tolerance`` of the mean, or no move helps. All
    other slots stay where they are, so only the moved slots' records have to be copied."""
    shard_of = list(old.shard_of)
    total = [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            total[shard] += loads[slot]
            held[shard].add(slot)
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        shard_of[slot] = shard
        total[shard] += loads[slot]
        held[shard].add(slot)

    for slot in sorted(homeless, key=lambda s: (-loads[s], s)):
        put(slot, total.index(min(total)))
    mean = sum(total) / shards
    while True:
        heavy, light = total.index(max(total)), total.index(min(total))
        gap = total[heavy] - total[light]
        movable = [s for s in held[heavy] if 0 < loads[s] < gap]
        if gap <= tolerance * mean or not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap - 2 * loads[s]), s))
        held[heavy].remove(slot)
        total[heavy] -= loads[slot]
        put(slot, light)
    return SlotMap(old.version + 1, shards, tuple(shard_of))


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Add the map to the versions stored in ``folder``; an existing version is never changed."""
    rows = [(slot, shard, slot_map.shards) for slot, shard in enumerate(slot_map.shard_of)]
    (spark.createDataFrame(rows, "slot int, shard int, shards int").coalesce(1)
     .write.mode("errorifexists").parquet(f"{folder}/version={slot_map.version}"))


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """Read one version of the map, the latest by default."""
    stored_maps = spark.read.parquet(folder)
    if version is None:
        version = stored_maps.agg(F.max("version")).first()[0]
    rows = stored_maps.where(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, rows[0]["shards"], tuple(r["shard"] for r in rows))


def virtual_slot(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """A record's slot. The text counts as well as the key, so records that share one key, or
    have none, spread over all slots; only exact repeats stay together."""
    return F.pmod(F.xxhash64(key, text), F.lit(slots)).cast("int")


def per_slot(numbers: tuple[int, ...] | list[int], slot: Column) -> Column:
    """A slot's number out of a constant that holds one for each slot."""
    return F.get(F.from_json(F.lit(json.dumps(list(numbers))), "array<bigint>"), slot)


def shard_column(slot: Column, slot_map: SlotMap) -> Column:
    """The shard that holds a slot."""
    return per_slot(slot_map.shard_of, slot).cast("int")


def digests(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One short row per document: ``doc_id, size, text_crc32, virtual_slot``. The size is the
    text's UTF-8 bytes plus one, so that documents without text count too."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), text, slots).alias("virtual_slot"))


def slot_loads(rows: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows per slot of ``digests``."""
    sizes, counts = [0] * slots, [0] * slots
    for r in (rows.groupBy("virtual_slot")
              .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()):
        sizes[r["virtual_slot"]], counts[r["virtual_slot"]] = r["size"], r["n"]
    return sizes, counts


def shard_documents(docs: DataFrame, map_folder: str, shards: int = 16,
                    slots: int = SLOTS) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    Continues the map stored in ``map_folder``, or starts one there. Returns the columns of
    ``digests`` with ``shard``, ``position`` (0, 1, 2, ... within the shard) and
    ``map_version``. Null ids and texts are placed like any other value; repeated rows each get
    a position of their own; no rows give no rows. Only ``doc_id`` and ``text`` are read."""
    spark = docs.sparkSession
    rows = stored(digests(docs, slots), "shard-digests")
    sizes, counts = slot_loads(rows, slots)
    slot_map = first_map(sizes, shards)
    save_map(spark, slot_map, map_folder)
    return with_positions(rows, slot_map, counts)


def reshard_documents(docs: DataFrame, map_folder: str, shards: int) -> DataFrame:
    """``shard_documents`` with the next version of the map stored in ``map_folder``: documents
    may have come or gone and ``shards`` may differ; as few slots move as balance needs."""
    spark = docs.sparkSession
    old = load_map(spark, map_folder)
    rows = stored(digests(docs, len(old.shard_of)), "shard-digests")
    sizes, counts = slot_loads(rows, len(old.shard_of))
    slot_map = rebalanced(old, sizes, shards)
    save_map(spark, slot_map, map_folder)
    return with_positions(rows, slot_map, counts)


def with_positions(rows: DataFrame, slot_map: SlotMap, counts: list[int]) -> DataFrame:
    """Add shard and position. Rows are numbered within their slot and shifted by the rows of the
    shard's earlier slots, so no task ever sorts a whole shard."""
    before, filled = [], [0] * slot_map.shards
    for slot, shard in enumerate(slot_map.shard_of):
        before.append(filled[shard])
        filled[shard] += counts[slot]
    slot = F.col("virtual_slot")
    place = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.select(
        "*", shard_column(slot, slot_map).alias("shard"),
        (per_slot(before, slot) + place - 1).alias("position"),
        F.lit(slot_map.version).alias("map_version"))


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write the documents, all columns kept, into one folder ``shard=N`` per shard. Each virtual
    slot is written by one task, which keeps files large without gathering a shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slot = virtual_slot(F.col("doc_id"), text, len(slot_map.shard_of))
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    (docs.select(held, slot.alias("slot"), shard_column(slot, slot_map).alias("shard"))
     .repartition("shard", F.pmod("slot", F.lit(64)))
     .write.partitionBy("shard").parquet(folder))
