"""Totals: a rollup of one member column into an all-members row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_total(df: DataFrame, keys: Sequence[str], member: str,
               aggs: Sequence[Column], flag: str = "is_total") -> DataFrame:
    """Aggregate per ``keys + [member]`` and per ``keys`` in one pass.

    Both levels come from one scan and one shuffle (grouping sets). The total
    row is told apart by ``flag`` (``grouping(member) = 1``), never by its
    label, so a NULL member or a member literally named like the total stays
    a detail row. The total is computed from all rows, not from the detail
    rows a caller later keeps.
    """
    keys = list(keys)
    return (df.groupingSets([[*keys, member], keys], *keys, member)
              .agg(*aggs, (F.grouping(member) == 1).alias(flag)))
