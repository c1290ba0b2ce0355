"""Column expressions on raw text: words, counts of characters, lines.

A word is a run of characters other than the space and the control characters
from tab to carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order, as an array that is never null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that every other letter keeps its bytes."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text are in a regular expression's class, such as ``A-Z``."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{characters}]+", "")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``.

    A plain column expression that is named twice, or named inside a
    higher-order function, is evaluated again at each use.
    """
    return F.transform(F.array(value), body)[0]
