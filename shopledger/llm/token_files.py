"""Token ids in compressed files from which single documents can be read.

A file holds one Zstandard frame per document, in ascending ``doc_id`` order, then a
frame with the ids of the documents, then a skippable frame with the seek table:

* document frame: token ids, little-endian unsigned 32-bit
* index frame: number of documents without id (they come first), then all doc_ids, 64-bit
* seek table: per frame its compressed size, its size and the low half of its XXH64,
  as in the seekable Zstandard format, so other tools can read the file as well

A reader takes the seek table from the end of the file and decompresses only the
frames of the documents it wants, each checked against its own checksum.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Collection, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import new_file, open_file
from shopledger.llm.tokens import shared_tokenizer

# Fixed numbers of the seekable format: skippable frame, seek table, "checksums present".
SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FOOTER = struct.Struct("<IBI")
FILES = "part int, path string, n_docs bigint, n_ids bigint"


class DamagedFile(ValueError):
    """A frame or table of a token file does not match its checksum or format."""


class TokenFileWriter:
    """Appends documents to an open output stream."""

    def __init__(self, out):
        self._out, self._table, self._ids, self._unnamed = out, [], [], 0
        self._compress = zstandard.ZstdCompressor(level=3).compress

    def _frame(self, data: bytes) -> None:
        packed = self._compress(data)
        self._out.write(packed)
        self._table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self._unnamed += doc_id is None
        self._ids.append(doc_id or 0)

    def finish(self) -> None:
        self._frame(np.array([self._unnamed, *self._ids], "<i8").tobytes())
        table = np.array(self._table, "<u4").tobytes() + FOOTER.pack(len(self._table), WITH_CHECKSUMS, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Random access to the documents of one file."""

    def __init__(self, file):
        self._file = file
        file.seek(file.size() - FOOTER.size)
        frames, flags, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE or flags != WITH_CHECKSUMS:
            raise DamagedFile("no seek table at the end of the file")
        file.seek(file.size() - FOOTER.size - 12 * frames)
        self._table = np.frombuffer(file.read(12 * frames), "<u4").reshape(frames, 3).astype("i8")
        self._at = np.concatenate([[0], np.cumsum(self._table[:, 0])])
        self._decompress = zstandard.ZstdDecompressor().decompress
        unnamed, *_ = index = np.frombuffer(self._frame(frames - 1), "<i8")
        self.doc_ids = [None] * int(unnamed) + index[1 + unnamed:].tolist()
        #: Ids of all earlier documents of the file.
        self.starts = np.concatenate([[0], np.cumsum(self._table[:-1, 1] // 4)])

    def _frame(self, i: int) -> bytes:
        packed, size, checksum = map(int, self._table[i])
        self._file.seek(int(self._at[i]))
        try:
            data = self._decompress(self._file.read(packed), max_output_size=size)
        except zstandard.ZstdError as error:
            raise DamagedFile(f"frame {i} cannot be decompressed") from error
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise DamagedFile(f"frame {i} does not match its checksum")
        return data

    def documents(self, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, ids before it in the file, its ids) of the wanted documents, or of all."""
        for i, doc_id in enumerate(self.doc_ids):
            if wanted is None or doc_id in wanted:
                yield doc_id, int(self.starts[i]), self._frame(i)


def write_token_files(docs: DataFrame, tokenizer: str | os.PathLike, folder: str, *, end_id: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files below ``folder``, in ascending doc_id order.

    ``folder`` is a URI that every node can reach.  Returns one row per file: its place in
    the order, path, documents and ids.  NULL and empty texts consist of ``end_id`` alone.
    Documents without doc_id come first; rows that share a doc_id are all kept, ordered by
    a hash of their text.  An empty table writes no file.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_tokenizer(definition.value), end_id.to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        path, n_docs, n_ids = f"{folder}/part-{part:06d}.tokens", 0, 0
        with new_file(path) as out:
            writer = TokenFileWriter(out)
            batch: pa.RecordBatch | None = first
            while batch is not None:
                for doc_id, ids in zip(batch["doc_id"], encoder.encode_texts(batch["text"])):
                    ids += end
                    writer.add(doc_id.as_py(), ids)
                    n_docs, n_ids = n_docs + 1, n_ids + len(ids) // 4
                batch = next(batches, None)
            writer.finish()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                          "n_docs": [n_docs], "n_ids": [n_ids]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    written = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, FILES))
    # One small row per file; written now, so that readers find complete files.
    return spark.createDataFrame(written.collect(), FILES)


def read_token_files(files: DataFrame, doc_ids: Collection[int] | None = None) -> DataFrame:
    """The documents in ``files`` (as returned by ``write_token_files``), or only ``doc_ids``.

    One row per document: doc_id, start (ids of all documents before it, over all files)
    and its ids (little-endian unsigned 32-bit).
    """
    spark: SparkSession = files.sparkSession
    before, placed = 0, []
    for row in sorted(files.collect()):  # one row per file
        placed.append((row.path, before))
        before += row.n_ids
    wanted = None if doc_ids is None else frozenset(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values()):
                with open_file(path) as file:
                    rows, size = [], 0
                    for doc_id, at, ids in TokenFileReader(file).documents(wanted):
                        rows.append((doc_id, start + at, ids))
                        size += len(ids)
                        if size > 4_000_000:
                            yield _documents(rows)
                            rows, size = [], 0
                    if rows:
                        yield _documents(rows)

    listed = spark.createDataFrame(placed, "path string, start bigint")
    return listed.repartition(max(1, len(placed))).mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows)
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_id, pa.int64()), "start": pa.array(start, pa.int64()),
                                       "ids": pa.array(ids, pa.binary())})
