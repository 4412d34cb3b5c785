"""Lines of passages seen before go; everything else stays."""

from __future__ import annotations

import random
from collections import Counter

from shopledger.llm.line_dedup import remove_repeated_lines
from tests.llm.texts import odd_documents, passage


def expected(rows):
    """The same removal with plain loops; rows must not repeat an id."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for i in range(len(filled) - 2):
            window = tuple(lines[j] for j in filled[i:i + 3])
            if window in seen:
                gone.update(range(filled[i], filled[i + 2] + 1))
            seen.add(window)
        out[doc_id] = (None if text is None else "\n".join(l for i, l in enumerate(lines) if i not in gone), len(gone))
    return out


def test_same_as_plain_loops(spark):
    rng = random.Random(8)
    shared = [passage(rng, 4) for _ in range(3)]
    rows = [(i, "\n".join(rng.choice([*shared, passage(rng, 2), "", "x\n" * 6]) for _ in range(rng.randrange(1, 7)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n\n"), (63, shared[0].replace("\n", "\n\n"))]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    assert {r["row"].doc_id: (r.text, r.n_removed) for r in got} == expected(rows)


def test_repeated_rows_and_missing_ids(documents, no_documents):
    rows = remove_repeated_lines(documents).collect()
    assert Counter((r["row"].doc_id, r["row"].text) for r in rows) == Counter(odd_documents())
    same = {r.text for r in rows if r["row"].doc_id == 5 and r["row"].text != "another text under the same id"}
    assert len(same) == 1
    assert remove_repeated_lines(no_documents).count() == 0
