"""Measures: RPM as a ratio of sums, rounding and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_mille(revenue, receives, default: float | None = 0.0) -> Column:
    """1000 * revenue / receives as a double; ``default`` when undefined.

    ``revenue`` is an (exact, decimal) sum: it is multiplied by 1000 before
    the one conversion to double, so the ratio is computed from exact
    operands. Undefined means receives 0 or NULL, or revenue NULL.
    """
    ratio = F.try_divide((F.lit(1000) * _col(revenue)).cast("double"),
                         _col(receives).cast("double"))
    if default is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(default)))


def round_cents(x) -> Column:
    """Round a double to 2 decimals, halves away from zero.

    Scales by 100 in double arithmetic and rounds to a whole number, so the
    result does not depend on the shortest decimal spelling of the double.
    """
    return F.round(_col(x) * F.lit(100.0)) / F.lit(100.0)


def share(part, whole) -> Column:
    """part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
