"""Pack documents into training sequences of fixed length with bounded-space best fit.

A task reads its documents once and keeps a fixed number of windows open. A document's whole
multiples of the sequence length become full sequences; the rest goes to the open window it
leaves the least room in. When it fits nowhere, the fullest window is emitted. Windows still open
at the end of a task are leftovers: they are gathered, emptied and packed again, largest piece
first.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import map_rows, stored
from tonecast.llm.tokens import byte_bpe

END_OF_DOCUMENT = 1

PIECE = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
         "sequence_id bigint, offset bigint")

# Ids that one task of the last step packs: 64 MB.
MERGE_IDS = 1 << 24


class Windows:
    """Open windows, by free room. A piece is ``(doc_id, start, length, doc_tokens, ids)``."""

    def __init__(self, capacity: int, most: float) -> None:
        self.capacity, self.most = capacity, most
        self.open: list[tuple[int, int, list[tuple]]] = []  # (free, number, pieces), sorted
        self.made = 0

    def add(self, piece: tuple) -> list[tuple] | None:
        """Place a piece that is shorter than a window; returns the pieces of a window that is
        done, because it is full or because it had to make room."""
        length = piece[2]
        at = bisect.bisect_left(self.open, (length, -1))
        if at < len(self.open):
            free, number, pieces = self.open.pop(at)
            pieces.append(piece)
            if free == length:
                return pieces
            bisect.insort(self.open, (free - length, number, pieces))
            return None
        done = self.open.pop(0)[2] if len(self.open) >= self.most else None
        bisect.insort(self.open, (self.capacity - length, self.made, [piece]))
        self.made += 1
        return done


def laid_out(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield *piece, sequence, offset
        offset += piece[2]


def pack_documents(docs: DataFrame, tokenizer_folder: str, capacity: int = 2048,
                   open_windows: int = 64) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens`` (ids of the whole document, with the closing id), ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence. Only documents longer than a
    sequence are cut. A null or empty text is its closing id alone; null ids and repeated rows
    are packed like any other; no rows give no rows. Only ``doc_id`` and ``text`` are read."""

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = byte_bpe(tokenizer_folder).encode
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        windows, sequence = Windows(capacity, open_windows), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    piece = (doc_id, start, length, total, ids[4 * start:4 * (start + length)])
                    done = [piece] if length == capacity else windows.add(piece)
                    if done:
                        for row in laid_out(done, sequence):
                            yield *row, False
                        sequence += 1
        for _, _, pieces in windows.open:
            for row in laid_out(pieces, sequence):
                yield *row, True
            sequence += 1

    def last_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pieces = [tuple(r.values()) for batch in batches for r in batch.to_pylist()]
        pieces.sort(key=lambda p: (-p[2], p[0] is None, p[0] or 0, p[1]))
        windows, done = Windows(capacity, float("inf")), []
        for piece in pieces:
            if full := windows.add(piece):
                done.append(full)
        first = (1 << 62) + (TaskContext.get().partitionId() << 32)
        for number, window in enumerate(done + [w[2] for w in windows.open]):
            yield from laid_out(window, first + number)

    packed = stored(map_rows(docs.select("doc_id", "text"), first_pass,
                             PIECE + ", leftover boolean"), "packed")
    leftover = packed.where("leftover")
    ids = leftover.agg(F.sum("length")).first()[0] or 0
    merged = map_rows(
        leftover.select("doc_id", "start", "length", "doc_tokens", "ids", "sequence_id")
        .repartition(-(-ids // MERGE_IDS) or 1, "sequence_id").drop("sequence_id"),
        last_pass, PIECE)
    return packed.where("not leftover").drop("leftover").unionByName(merged)
