"""Small rows for the text operators, odd ones included."""

from __future__ import annotations

import random

WORDS = ("the of and river stone light under over green small paper window träumen élan niño über "
         "sort list table water glass mountain seven eight").split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) * rng.randrange(2) for _ in range(n))


def passage(rng: random.Random, lines: int, words: int = 9) -> str:
    return "\n".join(sentence(rng, words) for _ in range(lines))


def odd_documents(seed: int = 7, n: int = 40) -> list[tuple[int | None, str | None]]:
    """(doc_id, text): random passages, copies, near copies, repeated ids and rows, NULL, empty and blank texts."""
    rng = random.Random(seed)
    texts = [passage(rng, rng.randrange(1, 9)) for _ in range(n)]
    texts += [texts[0], texts[0] + " end", texts[1], "", None, " \t\n ", "\n\n\n", "a", "É  é\x85x y\x1cz",
              texts[2] + "\n" + texts[3], "x" * 5000, "tick tock " * 700]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    return [*rows, rows[5], rows[5], (5, "another text under the same id"), (None, texts[4]), (None, None)]
