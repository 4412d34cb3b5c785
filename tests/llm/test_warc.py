"""Archives give back every page, and notice damage."""

from __future__ import annotations

import base64
import hashlib
import io
from collections import Counter

import pytest

from shopledger.llm.warc import DamagedArchive, read_archives, read_records, write_archives, write_record
from shopledger.session import scratch_path

PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/\r\nX: y", "<p>one</p>"), (3, None, None), (4, "u", ""),
         (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 9000), (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 9000), (None, "u", "<p>one</p>"), (None, "u", "alone"),
         (7, "u", "<p>long enough to share</p>"), (8, "u", "<p>long enough to share</p>")]


@pytest.mark.parametrize("least", [0, 20])
def test_round_trip(spark, least):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").selectExpr("*", "1 AS n", "'x' AS digest")
    records = read_archives(write_archives(pages, scratch_path(spark, "warc"), revisit_from_bytes=least)).collect()
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same = [i for i, _, h in PAGES if (h or "") == (html or "")]
        response = max(same, key=lambda i: -1 if i is None else i)
        revisit = len(payload) >= least and page_id != response
        expected[(page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  "revisit" if revisit else "response", response if revisit else None, None if revisit else payload)] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in records) == expected
    assert read_archives(write_archives(pages.where("false"), scratch_path(spark, "warc"))).count() == 0


def test_damage_is_noticed():
    out = io.BytesIO()
    write_record(out, 1, "http://a.example/", b"payload" * 100, False, None)
    first = len(out.getvalue())
    write_record(out, 2, "http://b.example/", b"payload" * 100, True, 1)
    data = out.getvalue()
    assert [(r.page_id, r.refers_to) for r in read_records(io.BytesIO(data))] == [(1, None), (2, 1)]
    for damaged in (data[:-5], data[:first - 9] + b"\0" + data[first - 8:]):
        with pytest.raises(DamagedArchive):
            list(read_records(io.BytesIO(damaged)))
