"""Joins: the size-checked broadcast and the pricing join.

Pricing attaches to each activity row the click rate (``rpc``) of its day and
key: date, country, platform and advertiser compared ignoring case and
trailing spaces. Nothing makes the rate key unique, so a repeated rate row
repeats the activity it prices; an activity row without a rate stays, with a
NULL rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushrpm.functions.keys import advertiser_key, country_key, platform_key

MATCH_KEYS = ["date", "k_country", "k_platform", "k_advertiser"]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for ``df`` only when it has at most ``max_rows`` rows.

    The check is a bounded count (it stops reading after ``max_rows + 1``
    rows). Beyond the bound the frame is returned unhinted, and the planner
    falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def rate_keys(rates: DataFrame) -> DataFrame:
    """Rate rows with their match keys; rows with a NULL key part cannot match."""
    keyed = rates.select(
        "date",
        country_key("country").alias("k_country"),
        platform_key("platform").alias("k_platform"),
        advertiser_key("advertiser").alias("k_advertiser"),
        "rpc",
    )
    return keyed.where(F.col("k_country").isNotNull() & F.col("k_platform").isNotNull()
                       & F.col("k_advertiser").isNotNull())


def rate_index(rates: DataFrame) -> DataFrame:
    """One row per rate key: how many rate rows it has and the sum of their rates.

    Pricing by groups only needs these two numbers: over all pairs of a group
    of activity rows with the rate rows of its key, the summed revenue is
    ``sum(clicks) * sum(rpc)`` and the summed receives ``sum(receives) *
    rate_rows``. Collapsing the rate side first makes the join at most
    one-to-one however often a rate row is repeated.
    """
    return (rate_keys(rates)
            .groupBy(*MATCH_KEYS)
            .agg(F.count(F.lit(1)).alias("rate_rows"), F.sum("rpc").alias("rpc_sum")))


def attach_rates(activity: DataFrame, rates: DataFrame) -> DataFrame:
    """Every activity row paired with every rate row of its key (left outer).

    Returns the activity columns plus ``rpc``. Row-level output is inherently
    as large as the pairs; Spark picks broadcast or sort-merge from runtime
    sizes and AQE splits a skewed activity partition, since only the activity
    side of a left join may be split.
    """
    keyed = activity.select(
        "*",
        country_key("country").alias("k_country"),
        platform_key("platform").alias("k_platform"),
        advertiser_key("advertiser").alias("k_advertiser"),
    )
    joined = keyed.join(rate_keys(rates), MATCH_KEYS, "left")
    return joined.drop("k_country", "k_platform", "k_advertiser")
