"""What advertisers would earn in markets where they don't run yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushrpm.functions.keys import advertiser_key, country_key, platform_key


def market_prospects(daily_rpc: DataFrame) -> DataFrame:
    """Every advertiser in every market, with its RPM there and an estimate made without it.

    The estimate is the typical RPM of the market's other advertisers (their
    geometric mean), times how far the advertiser stands above or below what is
    typical in its other markets. That factor is drawn towards 1 as if one more
    market had shown no difference. Where nobody else has an RPM above 0 in the
    market, the mean of all other pairs takes its place, or 1 without any.

    A market is a country and platform, so the list of markets is short and is
    copied to the advertisers' tasks.
    """
    market = ["country", "platform"]
    cells = (daily_rpc.select(country_key("country").alias("country"), platform_key("platform").alias("platform"),
                              advertiser_key("advertiser").alias("advertiser"), "revenue", "receives")
             .dropna(subset=[*market, "advertiser"]).groupBy(*market, "advertiser")
             .agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("receives").alias("receives")))
    rpm = F.try_divide(1000 * F.col("revenue"), F.col("receives").cast("double"))
    cells = cells.select(*market, "advertiser", F.when(rpm > 0, rpm).alias("actual_rpm")).withColumn("log", F.ln("actual_rpm"))
    markets = cells.groupBy(*market).agg(F.coalesce(F.sum("log"), F.lit(0.0)).alias("market_sum"),
                                         F.count("log").alias("market_size"))
    everything = markets.agg(F.sum("market_sum").alias("all_sum"), F.sum("market_size").alias("all_size"))
    markets = F.broadcast(markets.crossJoin(everything))
    above = F.col("log") - F.try_divide("market_sum", "market_size")
    advertisers = cells.join(markets, market).groupBy("advertiser").agg(
        F.coalesce(F.sum(F.when(F.col("log").isNotNull(), above)), F.lit(0.0)).alias("above_sum"),
        F.count("log").alias("n_markets"))
    pairs = advertisers.crossJoin(markets).join(cells, [*market, "advertiser"], "left")
    known, own = F.col("log").isNotNull().cast("int"), F.coalesce("log", F.lit(0.0))
    typical = F.coalesce(F.try_divide(F.col("market_sum") - own, F.col("market_size") - known),
                         F.try_divide(F.col("all_sum") - own, F.col("all_size") - known), F.lit(0.0))
    elsewhere = (F.col("above_sum") - F.when(known == 1, above).otherwise(0.0)) / (F.col("n_markets") - known + 1)
    return pairs.select(*market, "advertiser", "actual_rpm", F.exp(typical + elsewhere).alias("estimated_rpm"))
