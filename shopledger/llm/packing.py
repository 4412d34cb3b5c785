"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence first give whole sequences of their own.  What
remains is gathered, a bounded number of windows at a time, and spread over the
windows by multiway differencing: every piece starts as a partition of its own,
and the two partitions with the largest spread are merged again and again, the
fullest window of one meeting the emptiest of the other, so that opposite
imbalances cancel out.  When a window exceeds the capacity, one more window is
tried.  The emptiest windows are then cut up to fill the small gaps of the others
and what is left waits for the next pieces, so only the last sequence of an input
partition needs padding.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.tokens import shared_tokenizer

# Windows that are balanced together: enough to even out lengths, few enough to merge quickly.
WINDOWS_AT_ONCE = 64
ID_BYTES = 4
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


@dataclass(frozen=True, slots=True)
class Piece:
    """Consecutive ids of one document."""

    doc_id: int | None
    start: int
    ids: memoryview  # cut without copying what is left, however long
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (replace(self, ids=self.ids[:at * ID_BYTES]),
                replace(self, start=self.start + at, ids=self.ids[at * ID_BYTES:]))


def _merge(a: list, b: list, ways: int) -> list:
    """Two partitions, fullest window first, as one: the fullest of each meets the emptiest of the other."""
    free_a, free_b = ways - len(b), ways - len(a)
    if free_a >= len(a):
        both = a + b
    else:
        both = a[:free_a] + b[:free_b] + [
            (x + y, (p, q)) for (x, p), (y, q) in zip(a[free_a:], reversed(b[free_b:]))]
    return sorted(both, key=lambda window: -window[0])


def balance(sizes: list[int], ways: int) -> list[tuple[int, list[int]]]:
    """``ways`` windows of near-equal total size, fullest first: (total, indexes into ``sizes``)."""
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        merged = _merge(a, heap[0][2], ways)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == ways else 0)
        heapq.heapreplace(heap, (-spread, i, merged))
    out = []
    for total, tree in heap[0][2] if heap else []:
        members, open_nodes = [], [tree]
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, tuple):
                open_nodes.extend(node)
            else:
                members.append(node)
        out.append((total, members))
    return out


def fill_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and the pieces (less than one window together) that are left."""
    sizes = [len(p) for p in pieces]
    total = sum(sizes)
    ways = -(-total // capacity)
    windows = balance(sizes, ways)
    while windows and windows[0][0] > capacity:
        ways += 1
        windows = balance(sizes, ways)
    full = total // capacity
    spare = [pieces[i] for _, members in windows[full:] for i in members]
    filled = []
    for size, members in windows[:full]:
        window = [pieces[i] for i in members]
        while size < capacity:
            piece = spare.pop()
            if size + len(piece) > capacity:
                piece, rest = piece.cut(capacity - size)
                spare.append(rest)
            window.append(piece)
            size += len(piece)
        filled.append(window)
    return filled, spare


def pack(documents: Iterable[tuple[int | None, bytes]], capacity: int) -> Iterator[list[Piece]]:
    """Windows of ``capacity`` ids for (doc_id, ids) documents; only the last may be shorter."""
    waiting: list[Piece] = []
    total = 0
    for doc_id, ids in documents:
        piece = Piece(doc_id, 0, memoryview(ids), len(ids) // ID_BYTES)
        while len(piece) >= capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        if len(piece):
            waiting.append(piece)
            total += len(piece)
        if total >= WINDOWS_AT_ONCE * capacity:
            windows, waiting = fill_windows(waiting, capacity)
            total = sum(map(len, waiting))
            yield from windows
    windows, rest = fill_windows(waiting, capacity)
    yield from windows
    if rest:
        yield rest


def pack_documents(docs: DataFrame, tokenizer: str | os.PathLike, *, end_id: int, capacity: int = 2048) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every id into sequences of at most ``capacity`` ids.

    ``tokenizer`` is a ``tokenizers`` definition file that the driver can read.  ``end_id``
    closes each document.  One row per piece: its document, where it starts
    there, its ids (little-endian unsigned 32-bit), the document's length, and its place in
    the sequence.  NULL and empty texts consist of ``end_id`` alone; repeated rows and rows
    without doc_id are packed like any other.  An empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(definition.value)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << 33
        documents = ((doc_id.as_py(), ids + end) for batch in batches
                     for doc_id, ids in zip(batch["doc_id"], encoder.encode_texts(batch["text"])))
        rows: list[tuple] = []
        for window in pack(documents, capacity):
            offset = 0
            for piece in window:
                rows.append((piece.doc_id, piece.start, len(piece), bytes(piece.ids), piece.doc_tokens, sequence, offset))
                offset += len(piece)
            sequence += 1
            if len(rows) >= 1000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
             ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), types)],
                                      names=[name for name, _ in types])
