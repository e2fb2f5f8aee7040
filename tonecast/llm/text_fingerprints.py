"""Document fingerprints as sums of hashed paragraphs, with built-in functions only.

A fingerprint has several levels, each with its number of paragraphs and ``LANES`` counters. A
paragraph's hash deals it to one level: half of all go to the first, a quarter to the second, and
so on. There it adds two hashed numbers to two hashed counters, modulo a power of two. So the order
of paragraphs doesn't matter, and a paragraph can be added to a fingerprint or taken out without
the rest of the text.

Texts that share most paragraphs agree in most counters, which gives an estimate of how alike they
are. Levels in which too many paragraphs differ for that are left out; those after them are a
sample of all paragraphs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 64
LEVEL = 1 + LANES
# Differing counters of a level up to which their number still tells that of the paragraphs.
MOST_DIFFERING = 60
# The last level takes all that would go further.
MOST_LEVELS = 32
# Counters are numbers below 2**48: 12 hexadecimal digits.
BITS = 48
MASK = (1 << BITS) - 1
# Text that a task orders at a time, and the most slices that the order is cut into.
SLICE_BYTES = 1 << 24
MOST_SLICES = 1 << 16


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with the value computed once, also where lambda functions use it."""
    return F.transform(F.array(value), result)[0]


def fingerprint(text: Column) -> Column:
    """For every level up to the last that has a paragraph (line), the number of its paragraphs and
    ``LANES`` counters. Null counts as empty."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    # The lowest bit set above those that choose the counter is the paragraph's level.
    last = 1 << (MOST_LEVELS - 1)

    def hashed(p: Column) -> Column:
        first = F.xxhash64(p, F.lit(1))
        return given(first, lambda h: given(
            F.shiftrightunsigned(h, 6).bitwiseOR(F.lit(last)),
            lambda bits: F.struct(bits.bitwiseAND(-bits).alias("level"),
                                  F.array(h, F.xxhash64(p, F.lit(2))).alias("hashes"))))

    def counters(hashes: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.lit(LANES - 1)), lambda lane: F.aggregate(
            F.filter(hashes, lambda h: h.bitwiseAND(F.lit(LANES - 1)) == lane),
            F.lit(0).cast("bigint"),
            lambda total, h: (total + F.shiftrightunsigned(h, 64 - BITS)).bitwiseAND(F.lit(MASK))))
        return F.concat(F.array((F.size(hashes) / 2).cast("bigint")), sums)

    def levels(dealt: Column) -> Column:
        top = F.array_max(F.transform(dealt, lambda p: p["level"]))
        all_levels = F.array(*[F.lit(1 << i).cast("bigint") for i in range(MOST_LEVELS)])
        return F.flatten(F.transform(
            F.filter(all_levels, lambda level: level <= top),
            lambda level: given(F.flatten(F.transform(
                F.filter(dealt, lambda p: p["level"] == level), lambda p: p["hashes"])), counters)))

    return given(F.transform(paragraphs, hashed), levels)


def combined(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    zero = F.lit(0).cast("bigint")
    return F.zip_with(a, b, lambda x, y: (F.coalesce(x, zero) + F.coalesce(y, zero))
                      .bitwiseAND(F.lit(MASK)))


def without(a: Column, b: Column) -> Column:
    """The fingerprint that is left when the paragraphs of ``b`` are taken out of ``a``."""
    zero = F.lit(0).cast("bigint")
    left = F.zip_with(a, b, lambda x, y: (F.coalesce(x, zero) - F.coalesce(y, zero))
                      .bitwiseAND(F.lit(MASK)))
    # Last levels that have no paragraph left go.
    return given(left, lambda x: F.slice(x, 1, F.coalesce(F.array_max(F.transform(
        x, lambda n, i: F.when((i % LEVEL == 0) & (n != 0), i + LEVEL))), F.lit(0))))


def as_text(print_: Column) -> Column:
    """Hexadecimal digits, 12 for each number."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), 12, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two texts have in common, of all they have: 1 for equal
    fingerprints. The number of paragraphs in only one of the texts follows from how many counters
    they left alone, on every level after the last on which hardly any is left alone."""
    zero = F.lit(0).cast("bigint")
    pairs = F.zip_with(a, b, lambda x, y: F.struct(
        (F.coalesce(x, zero) + F.coalesce(y, zero)).alias("sum"),
        (F.coalesce(x, zero) != F.coalesce(y, zero)).alias("differ")))

    def level(pairs: Column, start: Column) -> Column:
        return F.struct(F.element_at(pairs, start)["sum"].alias("in_all"), F.size(F.filter(
            F.slice(pairs, start + 1, LANES), lambda p: p["differ"])).alias("differ"))

    def share(levels: Column) -> Column:
        full = F.coalesce(F.array_max(F.transform(
            levels, lambda v, i: F.when(v["differ"] > MOST_DIFFERING, i + 1))), F.lit(0))
        return given(F.slice(levels, full + 1, MOST_LEVELS), lambda used: given(F.struct(
            F.aggregate(used, zero, lambda n, v: n + v["in_all"]).alias("in_all"),
            F.aggregate(used, F.lit(0.0), lambda n, v: n + F.log(1 - v["differ"] / LANES)
                        / (2 * math.log(1 - 1 / LANES))).alias("in_one")),
            lambda n: F.greatest(F.lit(0.0), F.try_divide(
                n["in_all"] - n["in_one"], n["in_all"] + n["in_one"]))))

    return F.when(a == b, F.lit(1.0)).otherwise(given(pairs, lambda pairs: given(F.transform(
        F.sequence(F.lit(1), F.size(pairs), F.lit(LEVEL)), lambda start: level(pairs, start)), share)))


def with_next_text(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, text, next_text``: the text of the next document by doc_id; the last is followed
    by the first. Null texts become empty, null ids come first, and ties go by the text's hash.

    The ids are cut at quantiles into slices, ordered one by one: several for every task, and of
    at most about ``slice_bytes`` of text.
    The first document of each slice also goes to the slice before it, which lacks only that."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = min(MOST_SLICES, max(4 * tasks, -(-total // slice_bytes)))
    cuts = sorted({int(q) for q in rows.approxQuantile(
        "doc_id", [i / slices for i in range(1, slices)], 0.1 / slices)})
    # A lookup in two steps: the block of cuts, then the cut.
    width = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i:i + width] for i in range(0, len(cuts), width)] or [[]]
    table = F.from_json(F.lit(json.dumps(blocks)), "array<array<bigint>>")
    heads = F.from_json(F.lit(json.dumps([b[0] for b in blocks[1:]])), "array<bigint>")

    def at_or_below(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda cut: cut <= F.col("doc_id")))

    ordered = rows.withColumn("text_hash", F.xxhash64("text")).withColumn(
        "block", F.when(F.col("doc_id").isNull(), 0).otherwise(at_or_below(heads)))
    ordered = ordered.withColumn("slice", F.when(F.col("doc_id").isNull(), 0).otherwise(
        F.col("block") * width + at_or_below(F.get(table, F.col("block"))))).drop("block")

    firsts = {r["slice"]: r["first"] for r in ordered.groupBy("slice").agg(
        F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id", "text_hash")).alias("first"))
        .collect()}
    filled = sorted(firsts)
    before = dict(zip(filled, filled[-1:] + filled[:-1]))
    known = [{"id": firsts[s]["doc_id"], "hash": firsts[s]["text_hash"], "before": before[s]}
             if s in firsts else None for s in range(len(cuts) + width + 1)]
    first = F.get(F.from_json(F.lit(json.dumps(known)),
                              "array<struct<id:bigint,hash:bigint,before:int>>"), F.col("slice"))
    is_first = first["id"].eqNullSafe(F.col("doc_id")) & (first["hash"] == F.col("text_hash"))
    home = F.struct(F.col("slice").alias("slice"), F.lit(False).alias("guest"))
    guest = F.struct(first["before"].alias("slice"), F.lit(True).alias("guest"))
    placed = ordered.select("doc_id", "text", "text_hash", F.explode(
        F.when(is_first, F.array(home, guest)).otherwise(F.array(home))).alias("place"))
    following = F.lead("text").over(
        Window.partitionBy("place.slice").orderBy("place.guest", "doc_id", "text_hash"))
    return (placed.withColumn("next_text", following).where("not place.guest")
            .select("doc_id", "text", "next_text"))


def edited(text: Column, next_text: Column) -> Column:
    """The text with its second half replaced by as much of the next one's beginning."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half),
                    F.substring(next_text, F.lit(1), half))
