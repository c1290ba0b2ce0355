"""Made-up texts for the tests, and plain Python versions of what the operators compute."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """n invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeorst", k=rng.randint(2, 9))) for _ in range(n))


def documents(spark, texts, **more):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))


#: Null, empty and blank texts, short ones, one with odd blanks, and a long one.
ODD_TEXTS = [None, "", " \t\n ", "One", "one", "a b c d", "É\u00a0è\x0bx  y\r\nz Q", prose(1, 30_000)]
