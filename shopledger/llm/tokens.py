"""Fast exact tokenisation of whole texts with a ``tokenizers`` definition.

Pre-tokenisation cuts a text at white space before any merge is looked up, so the
ids of a text are the ids of its white-space pieces in order.  ``PieceTokenizer``
cuts a whole batch of texts at once, lets the library encode each distinct piece once
and puts the texts' ids together from the answers; running text repeats its words, which
makes this several times faster than encoding every text from scratch.  Definitions whose
cutting rule is not known here, and texts that contain a special token or unusual runs of
white space, are encoded whole.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Characters that Unicode calls white space, as the tokenizer's patterns see them.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A space inside or at the end of white space: the library keeps such runs together.
INNER_SPACE = f"[{SPACE}] ([{SPACE}]|$)"
# Marks that no rule ties to the letters around them, as it does an apostrophe.
MARKS = "".join(c for c in string.punctuation if c != "'")
LETTERS = pa.array([chr(c) for c in range(0x250) if chr(c).isalpha()])
# Characters of pieces to keep; beyond it the cache starts anew.
CACHE_CHARS = 8_000_000
# Bytes of text that are cut at once.
SLICE_BYTES = 16_000_000


def _cutting_rule(definition: dict) -> str | None:
    """``spaced``: a word goes with the space before it; ``bare``: white space belongs to no token."""
    before = definition.get("pre_tokenizer") or {}
    if definition.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex"):
        return "spaced"
    steps = before.get("pretokenizers") or [{}]
    if steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert") \
            and r"[^\s\p{L}\p{N}]+" in steps[0]["pattern"].get("Regex", ""):
        return "bare"
    return None


class PieceTokenizer:
    """Turns texts into little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._tokenizer = Tokenizer.from_str(definition)
        self._rule = _cutting_rule(json.loads(definition))
        self._lower = {"type": "Lowercase"} in (json.loads(definition)["normalizer"] or {}).get("normalizers", [])
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def _encode_pieces(self, pieces: pa.Array) -> list[bytes]:
        """The ids of distinct pieces."""
        if self._lower:  # letters beyond ASCII are left to the library
            pieces = pc.if_else(pc.string_is_ascii(pieces), pc.ascii_lower(pieces), pieces)
        # Marks after a letter have ids of their own, so "word," and "word" share theirs.
        stems = pc.ascii_rtrim(pieces, MARKS)
        after_letter = pc.is_in(pc.utf8_slice_codeunits(stems, -1), LETTERS)
        # By way of numpy, which makes Python strings faster than to_pylist.
        stems = pc.if_else(after_letter, stems, pieces).to_numpy(zero_copy_only=False).tolist()
        marks = [p[len(s):] for p, s in zip(pieces.to_numpy(zero_copy_only=False).tolist(), stems)]

        new = {p for parts in (stems, marks) for p in parts if p not in self._known}
        self._chars += sum(map(len, new))
        if self._chars > CACHE_CHARS:  # only what has just been used again is worth keeping
            self._known = {p: self._known[p] for parts in (stems, marks) for p in parts if p in self._known}
            self._chars = sum(map(len, self._known)) + sum(map(len, new))
        for part in batched(new, 10_000):
            for piece, encoded in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._known[piece] = np.array(encoded.ids, "<u4").tobytes()
        return [self._known[s] + self._known[m] for s, m in zip(stems, marks)]

    def _cut_and_encode(self, texts: pa.Array) -> list[bytes]:
        cut = pc.split_pattern(texts, " ") if self._rule == "spaced" else pc.ascii_split_whitespace(texts)
        found = pc.dictionary_encode(cut.flatten())
        pieces, at = found.dictionary, found.indices.to_numpy()
        ends = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        if self._rule == "spaced":  # all but the first piece of a text follow a space
            first = pieces.take(pa.array(at[ends[:-1]]))
            at = at.copy()
            at[ends[:-1]] = len(pieces) + np.arange(len(first))
            pieces = pa.concat_arrays([pc.binary_join_element_wise(" ", pieces, ""), first])
        encoded = self._encode_pieces(pieces)
        ids = np.frombuffer(b"".join(encoded), "<u4")
        sizes = np.fromiter(map(len, encoded), "i8", len(encoded)) // 4
        starts = np.cumsum(sizes) - sizes
        # The ids of piece after piece: each id's place in its piece, moved to where the piece's ids are kept.
        sizes, starts = sizes[at], starts[at]
        placed = np.concatenate([[0], np.cumsum(sizes)])
        joined = ids[np.repeat(starts - placed[:-1], sizes) + np.arange(placed[-1])]
        return [joined[a:b].tobytes() for a, b in zip(placed[ends[:-1]], placed[ends[1:]])]

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_texts(pa.array([text], pa.string())))

    def encode_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; none for NULL or empty text."""
        texts = pc.fill_null(texts, "")
        slices = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="i8") // SLICE_BYTES
        bounds = [0, *np.flatnonzero(np.diff(slices)) + 1, len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            part = texts.slice(start, end - start)
            whole = np.full(len(part), self._rule is None)
            for special in self._special:
                whole |= pc.match_substring(part, special).to_numpy(zero_copy_only=False)
            if self._rule == "spaced":
                whole |= pc.match_substring_regex(part, INNER_SPACE).to_numpy(zero_copy_only=False)
            cut = iter(self._cut_and_encode(part.filter(pa.array(~whole))))
            for i, alone in enumerate(whole):
                yield (np.array(self._tokenizer.encode(part[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
                       if alone else next(cut))


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> PieceTokenizer:
    """One tokenizer per Python worker, so that later tasks find the pieces of earlier ones."""
    return PieceTokenizer(definition)
