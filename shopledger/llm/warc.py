"""Web pages as WARC archives, written and read one record at a time.

Every record is a gzip member of its own.  The reader decompresses incrementally,
finds the end of each record by its Content-Length and checks the payload against
its digest.  Of pages with the same payload only one record, the response, holds it;
the others are revisits that name the response and keep its digest and HTTP header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import new_file, open_file

CHUNK = 1 << 16
# Pages carry no capture time of their own.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")


class DamagedArchive(ValueError):
    """An archive breaks off, or a record does not match its length or digest."""


class Record(NamedTuple):
    """What one archive record says about a page; ``payload`` is None for revisits."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "".join(f"{line}\r\n" for line in lines).encode() + b"\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: bytes,
                 is_revisit: bool, refers_to: int | None) -> None:
    """Append one page to ``out``."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if is_revisit else http + payload
    # A line break would end the field, so it is percent-encoded.
    target = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    head = _header("WARC/1.1", {
        "WARC-Type": "revisit" if is_revisit else "response", "WARC-Record-ID": _urn(page_id),
        "WARC-Date": UNKNOWN_DATE, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if is_revisit else None,
        "WARC-Refers-To": _urn(refers_to) if is_revisit else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)})
    out.write(gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0))


def _members(file: BinaryIO) -> Iterator[bytes]:
    """The decompressed gzip members of ``file``."""
    data = file.read(CHUNK)
    while data:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not data:
                raise DamagedArchive("the archive ends inside a record")
            try:
                parts.append(member.decompress(data))
            except zlib.error as error:
                raise DamagedArchive("a record cannot be decompressed") from error
            data = member.unused_data if member.eof else file.read(CHUNK)
        data = data or file.read(CHUNK)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive, in order, each checked."""
    for member in _members(file):
        head, gap, rest = member.partition(b"\r\n\r\n")
        warc = _fields(head)
        length = int(warc["content-length"])
        if not gap or rest[length:] != b"\r\n\r\n":
            raise DamagedArchive("a record does not match its Content-Length")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        digest, revisit = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"] == "revisit"
        if not revisit and sha1_base32(payload) != digest:
            raise DamagedArchive("a payload does not match its digest")
        yield Record(_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
                     _page(warc["warc-refers-to"]) if revisit else None,
                     int(_fields(http)["content-length"]), digest, None if revisit else payload)


def write_archives(pages: DataFrame, folder: str, *, revisit_from_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``, a URI that every node can reach.

    Of pages with equal payloads of at least ``revisit_from_bytes`` bytes, the one with the
    largest page_id becomes the response (each of them, if rows repeat that id) and the
    others revisit it; a missing page_id counts as smallest.  NULL html is an empty payload.
    Returns one row per archive: path and records.  An empty table writes no archive.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    # Counting is combined before the shuffle, so a payload on very many pages is one small row per task.
    shared = (rows.where(F.octet_length("payload") >= revisit_from_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1"))
    marked = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "response_id",
        (F.col("n").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))).alias("is_revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        path, n = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(path) as out:
            batch: pa.RecordBatch | None = first
            while batch is not None:
                for page_id, url, body, response_id, is_revisit in zip(*batch.columns):
                    write_record(out, page_id.as_py(), url.as_py(), body.as_py(), is_revisit.as_py(),
                                 response_id.as_py())
                    n += 1
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    files = "path string, n_records bigint"
    # One small row per archive; written now, so that readers find complete archives.
    return pages.sparkSession.createDataFrame(marked.mapInArrow(run, files).collect(), files)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (path), one row each; archives are read in parallel.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for revisits too.
    """
    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def batch_of(records: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types.values())],
                                          names=list(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"]:
                with open_file(path.as_py()) as file:
                    records, size = [], 0
                    for record in read_records(file):
                        records.append(record)
                        size += len(record.payload or b"")
                        if size > 4_000_000 or len(records) == 10_000:
                            yield batch_of(records)
                            records, size = [], 0
                    if records:
                        yield batch_of(records)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORDS)
