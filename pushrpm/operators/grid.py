"""Evenly spaced axis ticks over a value range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_grid(lo, hi, step: float, headroom: float) -> Column:
    """Array of ticks ``floor(lo) + step * i`` for ``i`` in ``0 .. n-1``.

    ``n = ceil((ceil(hi) * headroom - floor(lo)) / step)`` in double
    arithmetic, so the stop value is excluded exactly when it is reached
    (``5 * 1.1`` is exactly 5.5, ``25 * 1.1`` is slightly above 27.5). An
    empty array when ``n <= 0``.
    """
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    start = F.floor(lo_c).cast("double")
    stop = F.ceil(hi_c).cast("double") * F.lit(float(headroom))
    n = F.ceil((stop - start) / F.lit(float(step)))
    return F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("long"), n - 1),
                                     lambda i: start + F.lit(float(step)) * i.cast("double"))) \
            .otherwise(F.array().cast("array<double>"))
