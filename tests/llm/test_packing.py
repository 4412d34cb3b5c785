"""Packed sequences hold every id once, without gaps and with little padding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shopledger.llm.packing import balance, pack, pack_documents
from tests.llm.texts import odd_documents


def test_balance_is_near_equal():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 2000, 300).tolist()
    windows = balance(sizes, 40)
    assert sorted(i for _, members in windows for i in members) == list(range(300))
    assert all(total == sum(sizes[i] for i in members) for total, members in windows)
    assert windows[0][0] - windows[-1][0] < 0.01 * sum(sizes) / 40


def test_only_the_last_window_is_short():
    rng = np.random.default_rng(4)
    documents = [(i, bytes(4 * int(n))) for i, n in enumerate(rng.integers(1, 5000, 700))]
    windows = list(pack(documents, 1024))
    assert [sum(map(len, w)) for w in windows[:-1]] == [1024] * (len(windows) - 1)
    assert sum(len(p) for w in windows for p in w) == sum(len(ids) // 4 for _, ids in documents)


def test_long_documents_are_cut_in_place():
    ids = bytes(4 * 1_000_000)
    pieces = [p for window in pack([(1, ids)], 1000) for p in window]
    assert len(pieces) == 1000 and all(p.ids.obj is ids for p in pieces)


def test_pieces_restore_every_document(documents, no_documents, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents, path, end_id=1, capacity=64).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, ids))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    once = {i: t for i, t in odd_documents() if i not in (5, None)}
    for doc_id, text in once.items():
        ids = [i for _, piece in sorted(texts[doc_id]) for i in piece]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
    assert pack_documents(no_documents, path, end_id=1).count() == 0
