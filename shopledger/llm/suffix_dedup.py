"""Removing every long string that occurs more than once, with a distributed suffix sort.

Sorting all suffixes would move each byte some two hundred times.  So every string of
the wanted length is represented by its anchor: the place inside it whose next few bytes
have the smallest hash.  Equal strings have their anchors at the same place, and
neighbouring strings mostly share one, so only the suffixes that start at anchors are
sorted.  An anchor whose first bytes occur nowhere else is dropped before the sort.

Texts are written once, in blocks.  Tasks sort the anchors' suffixes of a block into a
run.  A run is front-coded: each suffix keeps only the bytes by which it differs from the
one before.  Runs are exchanged by the hash of the anchors' first bytes and merged by a
loser tree that remembers how many bytes each loser shares with the winner it lost to, so
that no byte is compared twice.  In the merged order, strings are equal if they agree from
the anchor on, which the shared bytes tell, and before it.  Entries that are equal inside
a run are settled before the exchange and travel as one, so a string that fills a corpus
costs one entry per run.

First bytes that very many anchors share, as at the edges of a passage that many texts
quote, would fill a single merge.  Each string of such anchors is exchanged by itself, as a
128-bit digest of all its bytes, so that they spread by what surrounds the anchor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import new_file, open_file
from shopledger.session import scratch_path

LENGTH = 200
# Bytes of text in a block (a longer text has one of its own), and anchors merged in one task.
BLOCK, RANGE = 4_000_000, 100_000
# Blocks read by one task.
BLOCKS_PER_TASK = 8
# Bytes hashed at once; a place in them fits into PLACE_BITS.
PART, PLACE_BITS = 1_000_000, 21
MIX = np.uint64(0x9E3779B97F4A7C15)
DIGEST = 16


class Run(NamedTuple):
    """Sorted strings of one length: shared bytes with the one before, the other bytes, and owners."""

    shared: np.ndarray
    rest: bytes
    owners: np.ndarray


class Anchors(NamedTuple):
    """Places in a block, the hash of the bytes there, and how far before them their strings start."""

    place: np.ndarray
    gram: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, chosen: np.ndarray) -> Anchors:
        return Anchors(*(column[chosen] for column in self))


def _alike(strings: np.ndarray) -> np.ndarray:
    """How many bytes each row but the first shares with the row before."""
    differs = strings[1:] != strings[:-1]
    return np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1])


def front_code(strings: np.ndarray, owners: np.ndarray) -> Run:
    """``strings`` is a sorted matrix of bytes, one row per string."""
    shared = np.concatenate([[0], _alike(strings)]).astype("<i4")[:len(strings)]
    keep = np.arange(strings.shape[1]) >= shared[:, None]
    return Run(shared, strings[keep].tobytes(), owners)


def _entries(run: Run, length: int) -> Iterator[tuple[int, bytes, int]]:
    """(bytes shared with the string before, string, owner) of a run."""
    at, string = 0, b""
    for shared, owner in zip(run.shared.tolist(), run.owners.tolist()):
        string = string[:shared] + run.rest[at:at + length - shared]
        at += length - shared
        yield shared, string, owner


def merge_runs(runs: list[Run], length: int) -> Iterator[tuple[int, int]]:
    """(bytes shared with the string before, owner) over all runs, in sorted order."""
    sources = [_entries(run, length) for run in runs]
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    ended = (-1, b"", -1)  # shares less than any string, so it loses to all
    heads = [next(source, ended) for source in sources] + [ended] * (leaves - len(runs))
    shared = [head[0] for head in heads]  # with the last string that left the tree

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows what it shares with the winner."""
        if shared[a] != shared[b]:  # more bytes in common with the last string: closer behind it
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y, n = heads[a][1], heads[b][1], shared[a]
        if n < 0:
            return a, b
        while n < length and x[n] == y[n]:
            n += 1
        if n < length and x[n] > y[n]:
            a, b = b, a
        shared[b] = n
        return a, b

    losers = [0] * leaves
    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if leaves > 1 else 0
    while heads[top][2] >= 0:
        yield shared[top], heads[top][2]
        heads[top] = next(sources[top], ended)
        shared[top] = heads[top][0]
        node = (top + leaves) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def gram_size(length: int) -> int:
    """Bytes hashed to choose anchors: a power of two, well below the length of the strings."""
    return 1 << max(0, (length // 4).bit_length() - 1)


def find_anchors(data: np.ndarray, sizes: np.ndarray, length: int) -> Anchors:
    """The anchors of all strings of ``length`` bytes in texts of ``sizes`` that lie one after the other."""
    gram, found = gram_size(length), []
    window = length - gram + 1
    ends = np.repeat(np.cumsum(sizes), sizes)
    for at in range(0, len(data) - length + 1, PART):
        grams = data[at:at + PART + length - 1].astype("u8") + np.uint64(1)
        size = 1
        while size < gram:
            grams = grams[:-size] * MIX + grams[size:]
            grams ^= grams >> np.uint64(29)
            size *= 2
        grams *= MIX
        # The smallest hash of each window and, in the low bits, its first place.
        least = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(grams), dtype="u8")
        size = 1
        while size < window:
            step = min(size, window - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        start = np.flatnonzero(ends[at:at + len(least)] >= np.arange(at + length, at + length + len(least)))
        place = (least[start] & np.uint64((1 << PLACE_BITS) - 1)).astype("i8")
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place))[:len(first)] - 1
        place = place[first]
        found.append(Anchors(place + at, grams[place].view("i8"), place - start[last], place - start[first]))
    return Anchors(*map(np.concatenate, zip(*found))) if found else Anchors(*np.zeros((4, 0), "i8"))


def _sides(data: np.ndarray, anchors: Anchors, length: int) -> tuple[np.ndarray, np.ndarray]:
    """What the anchors' strings hold from the anchor on, and before it with the nearest byte first."""
    width = length - gram_size(length)
    padded = np.concatenate([np.zeros(width, "u1"), data, np.zeros(length, "u1")])
    ahead = np.lib.stride_tricks.sliding_window_view(padded, length)[anchors.place + width]
    behind = np.lib.stride_tricks.sliding_window_view(padded, width)[anchors.place][:, ::-1]
    return (ahead * (np.arange(length) < length - anchors.low[:, None]),
            behind * (np.arange(width) < anchors.high[:, None]))


def _order(strings: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(strings).view(f"V{strings.shape[1]}").ravel(), kind="stable")


def _twice(same: np.ndarray) -> np.ndarray:
    """Which rows equal a neighbour; ``same`` tells it of each row but the first and the row before."""
    return np.append(same, False) | np.append(False, same)


def _digests(data: np.ndarray, anchors: Anchors, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each string of ``anchors`` starts, and its digest, sorted by digest."""
    sizes = anchors.high - anchors.low + 1
    starts = np.repeat(anchors.place - anchors.high - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    view = memoryview(data)
    digests = np.frombuffer(b"".join(blake2b(view[s:s + length], digest_size=DIGEST).digest() for s in starts.tolist()),
                            "u1").reshape(-1, DIGEST)
    order = _order(digests)
    return starts[order], digests[order]


def _joined(starts: np.ndarray) -> Anchors:
    """Strings at ``starts``, those that start side by side as one anchor."""
    starts = np.sort(starts)
    first = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    last = starts[np.append(first[1:], len(starts))[:len(first)] - 1]
    none = np.zeros(len(first), "i8")
    return Anchors(last, none, none, last - starts[first])


def repeated_strings(shared: np.ndarray, behind: np.ndarray, low: np.ndarray, high: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of merged anchors occur twice: anchor, and the nearest and farthest start before it.

    The anchors are in the order of the bytes from them on, of which each has ``shared``
    in common with the one before.
    """
    n, order = len(shared), _order(behind)
    alike, before = _alike(behind[order]), np.zeros(n, "i8")
    hit = np.zeros((n, length + 1), "i1")
    for back in range(low.min(), high.max() + 1):
        own = np.flatnonzero((low <= back) & (back <= high))
        before[order] = np.concatenate([[0], np.cumsum(alike < back)])
        both = np.cumsum(shared < length - back)[own] * n + before[own]
        _, group, count = np.unique(both, return_inverse=True, return_counts=True)
        hit[own, back] = count[group] > 1
    edges = np.diff(hit, axis=1, prepend=np.int8(0))
    anchor, nearest = np.nonzero(edges == 1)
    return anchor, nearest, np.nonzero(edges == -1)[1] - 1


INDEX = "block bigint, grams array<bigint>, anchors array<bigint>"


def write_blocks(texts: DataFrame, folder: str, length: int, block_bytes: int) -> DataFrame:
    """Write (doc_id, data) in blocks below ``folder``; returns the blocks and how many of their anchors have each gram."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def block() -> pa.RecordBatch:
            table, number = pa.Table.from_batches(parts), uuid.uuid4().int >> 65
            with new_file(f"{folder}/{number}") as out:
                pq.write_table(table, out, compression="zstd", use_dictionary=False)
            grams = np.unique(find_anchors(*_text(table), length).gram, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.array([x], pa.list_(pa.int64())) for x in grams)],
                names=["block", "grams", "anchors"])

        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch["data"]).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(batch):
                done = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, done + block_bytes - size, "right")))
                parts.append(batch.slice(at, to - at))
                size += int(sizes[to - 1] - done)
                at = to
                if size >= block_bytes or at < len(batch):
                    yield block()
                    parts, size = [], 0
        if parts:
            yield block()

    return texts.select("doc_id", "data").mapInArrow(write, INDEX)


def _text(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a block, and the sizes of its texts."""
    texts = table["data"].to_pylist()
    return np.frombuffer(b"".join(texts), "u1"), np.array([len(t) for t in texts], "i8")


def _read_block(folder: str, number: int) -> pa.Table:
    with open_file(f"{folder}/{number}") as file:
        return pq.read_table(file)


SPANS = "block bigint, start bigint, end bigint"
RUNS = ("range bigint, block bigint, place binary, low binary, high binary, shared binary, rest binary, "
        "behind binary, digests binary")


def sorted_runs(blocks: DataFrame, folder: str, length: int, range_size: int) -> DataFrame:
    """Each block's anchors whose strings may occur twice, by the range that they are compared in.

    Rows hold a run, or digests of single strings, or (neither) strings already known to occur twice.
    """
    n_blocks, n_grams = blocks.agg(F.count("*"), F.coalesce(F.sum(F.size("grams")), F.lit(0))).first()
    ranges, tasks = max(1, -(-n_grams // range_size)), max(1, -(-n_blocks // BLOCKS_PER_TASK))
    gram = Window.partitionBy("grams")
    shared_grams = (
        blocks.select("block", F.inline(F.arrays_zip("grams", "anchors")))
        .select("block", "grams", F.count("*").over(gram).alias("n"), F.sum("anchors").over(gram).alias("anchors"))
        .groupBy("block").agg(  # lists of one block
            F.collect_list(F.when(F.col("n") > 1, F.col("grams"))).alias("grams"),
            F.collect_list(F.when(F.col("anchors") > range_size, F.col("grams"))).alias("frequent"))
        .repartition(tasks, "block"))  # by the size of the blocks, not that of these rows

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, grams, frequent in zip(batch["block"].to_pylist(), batch["grams"], batch["frequent"]):
                yield from _sorted_run(number, grams.values.to_numpy(), frequent.values.to_numpy())

    def _sorted_run(number: int, elsewhere: np.ndarray, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
        data, sizes = _text(_read_block(folder, number))
        anchors = find_anchors(data, sizes, length)
        _, group, count = np.unique(anchors.gram, return_inverse=True, return_counts=True)
        anchors = anchors.take((count[group] > 1) | np.isin(anchors.gram, elsewhere))
        if not len(anchors.place):
            return
        ahead, behind = _sides(data, anchors, length)
        order = _order(np.hstack([ahead, behind]))
        anchors, ahead, behind = anchors.take(order), ahead[order], behind[order]
        same = ((ahead[1:] == ahead[:-1]).all(axis=1) & (behind[1:] == behind[:-1]).all(axis=1)
                & (anchors.low[1:] == anchors.low[:-1]) & (anchors.high[1:] == anchors.high[:-1]))
        yield _row(number % ranges, number, anchors.take(_twice(same)))
        first = np.append(True, ~same)
        spread = first & np.isin(anchors.gram, frequent)
        if spread.any():
            yield from _single_strings(number, data, anchors.take(spread))
            first &= ~spread
        anchors, ahead, behind = anchors.take(first), ahead[first], behind[first]
        target = anchors.gram.view("u8") % np.uint64(ranges)
        for chosen in np.unique(target):
            own = np.flatnonzero(target == chosen)
            yield _row(int(chosen), number, anchors.take(own), front_code(ahead[own], own), behind[own])

    def _single_strings(number: int, data: np.ndarray, anchors: Anchors) -> Iterator[pa.RecordBatch]:
        starts, digests = _digests(data, anchors, length)
        same = _alike(digests) == DIGEST
        yield _row(number % ranges, number, _joined(starts[_twice(same)]))
        first = np.append(True, ~same)
        starts, digests = starts[first], digests[first]
        target = np.ascontiguousarray(digests[:, :8]).view("<u8").ravel() % np.uint64(ranges)
        order = np.argsort(target, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(target[order])) + 1):
            none = np.zeros(len(own), "i8")
            yield _row(int(target[own[0]]), number, Anchors(starts[own], none, none, none), digests=digests[own])

    return shared_grams.mapInArrow(sort, RUNS)


def repeated_spans(runs: DataFrame, length: int) -> DataFrame:
    """Where bytes of a block belong to a string that also starts elsewhere: block, start and end."""

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        def column(name: str, rows: pd.DataFrame) -> np.ndarray:
            return np.concatenate([np.zeros(0, "i8"), *(np.frombuffer(x, "<i8") for x in rows[name])])

        def spans(rows: pd.DataFrame, chosen=slice(None), nearest=None, farthest=None) -> pd.DataFrame:
            place = column("place", rows)[chosen]
            nearest = column("low", rows) if nearest is None else nearest
            farthest = column("high", rows) if farthest is None else farthest
            block = np.repeat(rows["block"].to_numpy("i8"), [len(x) // 8 for x in rows["place"]])[chosen]
            return pd.DataFrame({"block": block, "start": place - farthest, "end": place - nearest + length})

        single, sorted_ = frame["digests"].notna(), frame["shared"].notna()
        found = spans(frame[~single & ~sorted_])
        if single.any():
            digests = np.frombuffer(b"".join(frame["digests"][single]), "u1").reshape(-1, DIGEST)
            order = _order(digests)
            twice = order[_twice(_alike(digests[order]) == DIGEST)]
            found = pd.concat([found, spans(frame[single], twice, 0, 0)])
        rows = frame[sorted_]
        if len(rows):
            sizes = np.cumsum([0, *(len(x) // 8 for x in rows["place"])])
            runs = [Run(np.frombuffer(s, "<i4"), r, np.arange(a, b))
                    for s, r, a, b in zip(rows["shared"], rows["rest"], sizes, sizes[1:])]
            shared, order = np.array(list(merge_runs(runs, length)), "i8").T
            behind = np.frombuffer(b"".join(rows["behind"]), "u1").reshape(len(order), -1)[order]
            anchor, nearest, farthest = repeated_strings(
                shared, behind, column("low", rows)[order], column("high", rows)[order], length)
            found = pd.concat([found, spans(rows, order[anchor], nearest, farthest)])
        return found

    return runs.groupBy("range").applyInPandas(merge, SPANS)


def _row(target: int, block: int, anchors: Anchors, run: Run | None = None,
         behind: np.ndarray | None = None, digests: np.ndarray | None = None) -> pa.RecordBatch:
    data = [anchors.place.astype("<i8").tobytes(), anchors.low.astype("<i8").tobytes(),
            anchors.high.astype("<i8").tobytes(), run and run.shared.tobytes(), run and run.rest,
            None if behind is None else behind.tobytes(), None if digests is None else digests.tobytes()]
    return pa.RecordBatch.from_arrays(
        [pa.array([target], pa.int64()), pa.array([block], pa.int64()), *(pa.array([x], pa.binary()) for x in data)],
        names=["range", "block", "place", "low", "high", "shared", "rest", "behind", "digests"])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK,
                            range_size: int = RANGE) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) covered by a repeated string of ``length`` bytes.

    Texts are UTF-8 bytes; a NULL text is empty.  Every occurrence goes, the first included.
    One row per row of ``docs``: doc_id, ``kept`` (binary), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs).  Rows that repeat a text repeat all of its strings.
    """
    spark = docs.sparkSession
    folder, index = scratch_path(spark, "text-blocks"), scratch_path(spark, "text-blocks-index")
    texts = docs.select(F.col("doc_id").cast("bigint"),
                        F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("data"))
    # Kept as written: a task that runs again writes blocks of its own, which the index then names.
    write_blocks(texts, folder, length, block_bytes).write.parquet(index)
    blocks = spark.read.schema(INDEX).parquet(index)
    spans = repeated_spans(sorted_runs(blocks, folder, length, range_size), length).groupBy("block").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))  # at most one per byte of a block

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, starts, ends in zip(batch["block"].to_pylist(), batch["starts"], batch["ends"]):
                table = _read_block(folder, number)
                data, sizes = _text(table)
                change = np.zeros(len(data) + 1, "i8")
                if starts.is_valid:
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, ends.values.to_numpy(), -1)
                gone, kept, removed, spans = np.cumsum(change[:-1]) > 0, [], [], []
                for end, size in zip(np.cumsum(sizes), sizes):
                    text, out = data[end - size:end], gone[end - size:end]
                    kept.append(text[~out].tobytes())
                    removed.append(int(out.sum()))
                    spans.append(int((out[1:] & ~out[:-1]).sum() + out[:1].sum()))
                yield pa.RecordBatch.from_arrays(
                    [table["doc_id"].combine_chunks(), pa.array(kept, pa.binary()), pa.array(sizes),
                     pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return blocks.select("block").join(spans, "block", "left").select("block", "starts", "ends").mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
