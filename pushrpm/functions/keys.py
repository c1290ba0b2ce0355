"""Key normalisation.

The feeds spell the same key in several ways (``US``, ``us``, ``US ``): the
source database compared them case-insensitively and ignored trailing spaces.
Spark compares bytes, so every report normalises its keys first:

* country: upper case, trailing spaces removed (leading spaces kept);
* platform: trailing spaces removed, first letter upper case, rest lower case;
* advertiser: matched on its lower-cased, right-trimmed form and shown as its
  smallest right-trimmed spelling in code-point order.

``rtrim`` removes only the space character, so tabs and leading spaces stay
significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """The value with trailing spaces removed."""
    return F.rtrim(_col(c))


def country_key(c) -> Column:
    """Normalised country code: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def platform_key(c) -> Column:
    """Normalised platform: trailing spaces removed, first letter upper case, rest lower."""
    t = F.rtrim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def advertiser_key(c) -> Column:
    """Match key of an advertiser: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def display_name(c) -> Column:
    """Aggregate: the smallest trimmed spelling of a group (code-point order).

    Spark orders strings by their UTF-8 bytes, which is code-point order.
    """
    return F.min(F.rtrim(_col(c)))
