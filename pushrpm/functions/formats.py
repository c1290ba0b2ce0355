"""Cell formats of the text tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_count(c) -> Column:
    """Whole number with thousands separators: ``1,234,567``; NULL stays NULL."""
    return F.format_number(_col(c), 0)


def format_dollars(c) -> Column:
    """Dollars with two decimals and no separators: ``$1234.50``; NULL stays NULL."""
    x = _col(c)
    return F.when(x.isNotNull(), F.format_string("$%.2f", x))
