"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them.  Documents whose
fingerprints differ in at most a given number of bits are linked, exactly and without
comparing all pairs: fingerprints are partitioned by their Hamming distance to vantage
points.  A fingerprint within the linking distance of a boundary also visits the
shard on the other side, and the triangle inequality rules out all other shards.
Inside a shard the same partitioning goes on until few enough are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.components import connected_components
from shopledger.session import checkpoint_root

SEED = 42
SHARD = 16_384
# Fingerprints from which the vantage points of the shards are chosen, per shard.
SAMPLE_PER_SHARD = 64
# Comparisons made at once.
BLOCK = 1 << 21


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the shingles of ``text``: each bit says what most of their hashes say."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b - 1], SEED)
                       for a, b in zip(starts, starts[min(shingle, len(words)):])])
    votes, n = np.zeros(64, "i8"), len(hashes) // 8
    for at in range(0, n, 1 << 16):  # bits take eight times the room of the hashes
        part = np.frombuffer(hashes[8 * at:8 * (at + (1 << 16))], np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and ``fingerprint`` (the 64 bits as a signed long) for each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


class Node(NamedTuple):
    """Fingerprints within ``radius`` of ``vantage`` are ``near``, the others ``far``; leaves are shard numbers."""

    vantage: np.uint64
    radius: int
    near: Node | int
    far: Node | int


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def split(points: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point and the radius that halves ``points``."""
    vantage = points[len(points) // 2]
    return vantage, int(np.median(distance(points, vantage)))


def build_tree(sample: np.ndarray, shards: int, first: int = 0) -> Node | int:
    """A tree with ``shards`` leaves, numbered from ``first``, balanced over ``sample``."""
    if shards == 1 or len(sample) < 2:
        return first
    vantage, radius = split(sample)
    near = distance(sample, vantage) <= radius
    half = shards // 2
    return Node(vantage, radius, build_tree(sample[near], half, first),
                build_tree(sample[~near], shards - half, first + half))


def place(points: np.ndarray, tree: Node | int, reach: int, at_home: bool = True) -> Iterator[tuple[int, np.ndarray, bool]]:
    """(shard, fingerprints, whether they live there) for the home of each point and the shards it must visit.

    Of two points on either side of a boundary, the far one visits the near one.
    """
    if not len(points):
        return
    if isinstance(tree, int):
        yield tree, points, at_home
        return
    d = distance(points, tree.vantage).astype("i2")
    near = d <= tree.radius
    if at_home:
        yield from place(points[near], tree.near, reach)
        yield from place(points[~near], tree.far, reach)
        yield from place(points[~near & (d <= tree.radius + reach)], tree.near, reach, False)
    else:
        yield from place(points[d <= tree.radius + reach], tree.near, reach, False)
        yield from place(points[d > tree.radius - reach], tree.far, reach, False)


def close_pairs(home: np.ndarray, visiting: np.ndarray, points: np.ndarray, reach: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs at most ``reach`` bits apart: within ``home``, and between ``home`` and ``visiting``.

    ``home`` and ``visiting`` are indexes into ``points``.
    """
    vantage, radius = split(points[home]) if len(home) else (np.uint64(0), 0)
    d = distance(points[home], vantage).astype("i2")
    near = d <= radius
    if len(home) < 512 or near.mean() > 0.95:  # few, or nearly all equally far away
        others = np.concatenate([home, visiting])
        step = max(1, BLOCK // len(others)) if len(others) else 1
        for at in range(0, len(home), step):
            rows = home[at:at + step]
            columns = others[at:]  # earlier ones were compared with these rows before
            i, j = np.nonzero(distance(points[rows][:, None], points[columns]) <= reach)
            yield rows[i], columns[j]
        return
    v = distance(points[visiting], vantage).astype("i2")
    yield from close_pairs(home[near], np.concatenate([visiting[v <= radius + reach], home[~near & (d <= radius + reach)]]),
                           points, reach)
    yield from close_pairs(home[~near], visiting[v > radius - reach], points, reach)


def group(points: np.ndarray, home: np.ndarray, visiting: np.ndarray, reach: int) -> np.ndarray:
    """For each point the smallest index it is linked to, directly or over others, in this shard."""
    root = np.arange(len(points))
    for i, j in close_pairs(home, visiting, points, reach):
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != (root := root[root])).any():
                pass
    return root


def link_fingerprints(distinct: DataFrame, reach: int, *, shard: int = SHARD) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``reach`` bits apart, though not each such pair.

    ``distinct`` holds each fingerprint once.
    """
    shards = max(1, -(-distinct.count() // shard))
    # A fixed number per shard, the same on every run: the smallest hashes.
    sample = [r.fingerprint for r in distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_PER_SHARD * shards).collect()] \
        if shards > 1 else []
    tree = build_tree(np.array(sample, np.int64).view(np.uint64), shards)

    def scatter(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, points, at_home in place(frame["fingerprint"].to_numpy().view(np.uint64), tree, reach):
                yield pd.DataFrame({"shard": number, "fingerprint": points.view(np.int64), "home": at_home})

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        points, at_home = frame["fingerprint"].to_numpy().view(np.uint64), frame["home"].to_numpy()
        root = group(points, np.flatnonzero(at_home), np.flatnonzero(~at_home), reach)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[root[linked]].view(np.int64)})

    return (distinct.mapInPandas(scatter, "shard int, fingerprint bigint, home boolean")
            .groupBy("shard").applyInPandas(gather, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    One row per row of ``docs``: doc_id, ``fingerprint`` and ``component_id``, the smallest
    doc_id reachable over links.  Shingles are ``shingle`` lower-cased words and count as
    often as they occur; a shorter text is one shingle.  NULL texts and texts without words
    have fingerprint zero and are linked like any other.  Rows without doc_id are
    grouped too, but name a component only if no member has an id.
    """
    checkpoint_root(docs.sparkSession)
    # Reread three times below; computing it once also fixes it for all uses.
    hashed = fingerprints(docs, shingle).checkpoint()
    # Copies share a fingerprint, so a group of any size enters the search once.
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    named = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
             .select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Columns as in ``docs``.  Of rows that repeat a doc_id and text, one stays.
    """
    named = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("id"))
    groups = near_duplicates(named.select(F.col("id").alias("doc_id"), "row.text"), shingle=shingle, max_bits=max_bits)
    kept = groups.select(F.col("component_id").alias("id")).distinct()
    return named.join(kept, named["id"].eqNullSafe(kept["id"]), "left_semi").dropDuplicates(["id"]).select("row.*")
