"""Passages of benchmark items in documents, found by one Aho-Corasick automaton.

A passage is a window of consecutive words of an item. Every window holds one of the item's
aligned blocks of half its length, so the automaton needs only those: one pattern character per
character of the benchmark. A text is scanned once; where a block occurs, the match is extended
word by word in both directions and counts if it is as long as a window.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import map_texts

# Characters of benchmark text that a worker holds, at about 50 bytes of its memory each.
MOST_CHARS = 10_000_000

# Letters lower-cased (A to Z), digits and all beyond ASCII kept, the rest blank.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


class Passages:
    """The benchmark's items with an automaton over their blocks."""

    def __init__(self, items: Iterable[tuple[int | None, str | None]],
                 window: int) -> None:
        self.window, self.items = window, []
        blocks = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            block = (window + 1) // 2 if len(words) >= window else len(words)
            for start in range(0, len(words) - block + 1, block or 1):
                if block:
                    blocks[b" ".join(words[start:start + block])].append(
                        (len(self.items), start, block))
            self.items.append((item_id, words))
        self.automaton = ahocorasick.Automaton()
        for block, places in blocks.items():
            self.automaton.add_word(f" {block.decode('latin-1')} ", places)
        if blocks:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Runs ``(first word, end)`` of the text that occur in items, and those items' ids."""
        runs, ids = [], set()
        if not len(self.automaton) or not words:
            return runs, ids
        line = b" " + b" ".join(words) + b" "
        gaps, reached = None, {}
        for at, places in self.automaton.iter(line.decode("latin-1")):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            end = int(np.searchsorted(gaps, at))
            for number, start, block in places:
                item_id, item = self.items[number]
                # An earlier block of the same run has covered this one.
                lane = (number, end - start)
                if reached.get(lane, 0) >= end:
                    continue
                first, last = end - block, end
                i, j = start, start + block
                while i and first and item[i - 1] == words[first - 1]:
                    i, first = i - 1, first - 1
                while j < len(item) and last < len(words) and item[j] == words[last]:
                    j, last = j + 1, last + 1
                reached[lane] = last
                if last - first >= min(self.window, len(item)):
                    runs.append((first, last))
                    ids.add(item_id)
        return runs, ids


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs' union as disjoint runs in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def spans_of(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word runs as character spans of the original text, end exclusive."""
    raw = text.encode()
    word = np.frombuffer(raw.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).astype(np.int8)))
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return [(int(chars[edges[2 * first]]), int(chars[edges[2 * end - 1]])) for first, end in runs]


FOUND = ("n_words bigint, n_hit bigint, items array<bigint>, "
         "spans array<struct<start:int,end:int>>")
PART = "runs:array<struct<first:int,end:int>>, items:array<bigint>"


@functools.lru_cache(maxsize=1)
def passages(items: Broadcast, window: int) -> Passages:
    """The automaton of a worker process, kept between batches and tasks."""
    return Passages(items.value, window)


def benchmark_parts(benchmark: DataFrame, most_chars: int) -> list[Broadcast]:
    """The benchmark's distinct items, sent to the workers in parts of about ``most_chars``
    characters; at least one part, which may be empty."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // most_chars) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return [context.broadcast([tuple(r) for r in items.where(part == number).collect()])
            for number in range(parts)]


def found_in_parts(docs: DataFrame, parts: list[Broadcast], window: int) -> DataFrame:
    """``text_key, more``: what each of the parts has in common with a text, for texts that have
    any. Copies of a text fall together before they are shuffled."""
    def found(part: Broadcast) -> DataFrame:
        def rows(texts: pa.Array) -> list[tuple]:
            out = []
            for text in texts:
                runs, ids = passages(part, window).find(words_of(text.as_py()))
                out.append(([{"first": a, "end": b} for a, b in merged(runs)],
                            sorted(ids - {None})))
            return out

        context = docs.sparkSession.sparkContext
        return docs.select(F.sha2("text", 256).alias("text_key"),
                           map_texts(context, rows, PART, docs["text"]).alias("found"))

    return (functools.reduce(DataFrame.unionByName, map(found, parts))
            .where(F.size("found.runs") > 0)
            .groupBy("text_key").agg(F.collect_set("found").alias("more")))


def with_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  most_chars: int = MOST_CHARS) -> DataFrame:
    """Find every run of ``window`` or more words that a text shares with a benchmark item.

    Returns ``record``, a document with all its columns, and ``found``: ``n_words``, ``n_hit``
    (words in such runs), ``items`` (ids of the items, sorted) and ``spans`` (characters of the
    original text, end exclusive). An item shorter than a window has to occur whole; items without
    words never do. Null texts have no words. Matches of items without an id count, but can't be
    listed. Repeated items and documents are as good as single ones; an empty benchmark finds
    nothing.

    A worker holds ``most_chars`` characters of the benchmark at a time. A larger benchmark is
    searched for in parts, each with a scan of its own, and their finds are joined by text."""
    first, *others = benchmark_parts(benchmark, most_chars)
    records = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    if others:
        records = records.withColumn("text_key", F.sha2("record.text", 256)).join(
            found_in_parts(docs, others, window), "text_key", "left")
    else:
        records = records.withColumn("more", F.lit(None).cast(f"array<struct<{PART}>>"))

    def rows(texts: pa.Array) -> list[tuple]:
        index, out = passages(first, window), []
        for text, more in zip(*texts.flatten()):
            text = text.as_py() or ""
            words = words_of(text)
            runs, ids = index.find(words)
            for part in more.as_py() or ():
                runs += [(run["first"], run["end"]) for run in part["runs"]]
                ids.update(part["items"])
            runs = merged(runs)
            spans = [{"start": a, "end": b} for a, b in spans_of(text, runs)] if runs else []
            out.append((len(words), sum(end - first for first, end in runs),
                        sorted(ids - {None}), spans))
        return out

    found = map_texts(docs.sparkSession.sparkContext, rows, FOUND, F.struct("record.text", "more"))
    return records.select("record", found.alias("found"))


def is_contaminated(found: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a text's words or more."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents that are not contaminated, all columns kept."""
    return (with_passages(docs, benchmark, window).where(~is_contaminated(F.col("found")))
            .select("record.*"))
