"""Finding benchmark texts inside training documents.

Benchmark texts are cut into windows of consecutive normalised words.  The windows
form a hash set that is broadcast, and every document's words are scanned against
it.  Looking a window up compares its words, so a hit is verified by that.  A
benchmark beyond the broadcast bound is cut into blocks, each scanned in a pass of
its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import scratch_path

WORDS_PER_WINDOW = 10
# Characters of benchmark text whose windows are broadcast at once; about 30 bytes of memory each.
BLOCK_CHARS = 8_000_000
# Lower-cases A-Z and turns every other ASCII character but digits and letters into a blank.
NORMALISE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of ``text``, UTF-8; none for NULL."""
    return (text or "").encode().translate(NORMALISE).split()


class Windows:
    """The windows of some benchmark texts, and which items hold each."""

    def __init__(self, items: Iterable[tuple[str, str]], size: int = WORDS_PER_WINDOW):
        self._items: dict[bytes, set[str]] = defaultdict(set)
        self._sizes: set[int] = set()
        for item, text in items:
            words = words_of(text)
            n = min(size, len(words))
            for i in range(len(words) - n + 1) if n else ():
                self._items[b" ".join(words[i:i + n])].add(item)
            self._sizes.add(n)
        self._sizes.discard(0)
        self._words = frozenset(w for window in self._items for w in window.split())

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words (start, end) inside any occurrence of a window, and the items hit."""
        spans, found = [], set()
        familiar = bytes(map(self._words.__contains__, words))
        for n in self._sizes:
            # Only where n words in a row occur in the benchmark can a window start.
            at = familiar.find(b"\1" * n)
            while at >= 0:
                if items := self._items.get(b" ".join(words[at:at + n])):
                    spans.append((at, at + n))
                    found |= items
                at = familiar.find(b"\1" * n, at + 1)
        return merge(spans), found


def merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(docs: DataFrame, windows: Windows) -> DataFrame:
    """``docs`` with the hits of ``windows`` added to those it has."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for text, had, known in zip(batch["text"], batch["spans"].to_pylist(), batch["items"].to_pylist()):
                words = words_of(text.as_py())
                hits, found = shared.value.find(words)
                counts.append(len(words))
                spans.append([{"start": a, "end": b}
                              for a, b in merge([*hits, *((s["start"], s["end"]) for s in had)])])
                items.append(sorted(found.union(known)))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], pa.array(counts, pa.int64()), pa.array(spans, batch["spans"].type),
                 pa.array(items, batch["items"].type)], names=["row", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(run, docs.schema)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, *, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Scan ``docs`` (text and any other columns) for windows of ``benchmark`` (item_id, text).

    One row per row of ``docs``: ``row`` (all its columns), ``n_words``, ``spans`` (maximal
    runs of hit words, numbered from 0, end exclusive) and ``items`` (ids of the items hit,
    as sorted strings).  A window has ten words; an item with fewer is one window.  NULL
    and empty texts have no words; an item without id counts as item "".  An empty
    benchmark hits nothing.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    found = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"),
                        F.lit(0).cast("bigint").alias("n_words"),
                        F.expr("CAST(array() AS array<struct<start: bigint, end: bigint>>)").alias("spans"),
                        F.expr("CAST(array() AS array<string>)").alias("items"))
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i)
        found = _scan(found, Windows(map(tuple, block.toLocalIterator())))
        if i + 1 < blocks:  # one set of windows in memory at a time
            path = scratch_path(docs.sparkSession, "benchmark-hits")
            found.write.parquet(path)
            found = docs.sparkSession.read.schema(found.schema).parquet(path)
    return found.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of ``benchmark``; columns as in ``docs``."""
    return find_benchmark_text(docs, benchmark).where(F.size("spans") == 0).select("row.*")
