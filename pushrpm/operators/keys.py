"""Normalised key columns and the segment filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushrpm.functions.keys import country_key, platform_key
from pushrpm.operators.joins import broadcast_if_small

# Segments are (country, platform) pairs; a session would need thousands of
# them before a shuffle join beats replicating the list.
SEGMENT_BROADCAST_ROWS = 100_000


def normalise_segment_keys(df: DataFrame) -> DataFrame:
    """Replace country and platform by their normalised forms."""
    return (df.withColumn("country", country_key("country"))
              .withColumn("platform", platform_key("platform")))


def segment_pairs(segments: DataFrame) -> DataFrame:
    """Normalised (country, platform) pairs as stored; pairs with a NULL part dropped."""
    return (segments
            .select(country_key("country").alias("country"),
                    platform_key("platform").alias("platform"))
            .where(F.col("country").isNotNull() & F.col("platform").isNotNull()))


def segment_list(segments: DataFrame) -> DataFrame:
    """Distinct normalised (country, platform) pairs; pairs with a NULL part dropped."""
    return segment_pairs(segments).distinct()


def in_segments(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Rows of ``df`` (with normalised country and platform) that fall in a segment.

    A left-semi join against the segment pairs: each row is kept at most once
    however the segments table repeats a pair, so the pairs need no distinct
    (and no shuffle) first. They are broadcast after a size check, so the
    large side is not shuffled either.
    """
    segs = broadcast_if_small(segment_pairs(segments), SEGMENT_BROADCAST_ROWS)
    return df.join(segs, ["country", "platform"], "left_semi")
