"""Data-quality checks of the two feeds.

Nothing upstream deduplicates or cleans the feeds, and the reports keep their
semantics on dirty input (repeated rows count, NULL keys are their own
groups). These checks show what the dirt is, and the validation jobs split
each feed into clean rows and quarantined rows with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.config import BLENDED_LABEL, KNOWN_PLATFORMS, TOTAL_LABEL
from pushrpm.functions.keys import advertiser_key, country_key, platform_key

RATE_COLUMNS = ["date", "country", "platform", "advertiser", "receives", "revenue", "rpc"]
ACTIVITY_COLUMNS = ["date", "country", "platform", "advertiser", "age", "clicks", "receives"]


def repeated_rows(df: DataFrame, columns) -> DataFrame:
    """Distinct rows that occur more than once, with ``copies``.

    Grouping compares raw values exactly and treats NULL as equal to NULL.
    Partial aggregation collapses the copies before the shuffle.
    """
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))


def duplicate_activity_rows(user_metrics: DataFrame) -> DataFrame:
    return repeated_rows(user_metrics, ACTIVITY_COLUMNS)


def duplicate_rate_rows(daily_rpc: DataFrame) -> DataFrame:
    return repeated_rows(daily_rpc, RATE_COLUMNS)


def _count_if(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, F.lit(1))).alias(name)


def activity_quality_report(user_metrics: DataFrame) -> DataFrame:
    """Per day: rows, NULLs per column, negative ages, clicks over receives, zero receives."""
    c = F.col
    return user_metrics.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[_count_if(c(x).isNull(), f"null_{x}") for x in
          ("country", "platform", "advertiser", "age", "clicks", "receives")],
        _count_if(c("age") < 0, "negative_age"),
        _count_if(c("clicks") > c("receives"), "clicks_over_receives"),
        _count_if(c("receives") == 0, "zero_receives"),
    )


def rate_quality_report(daily_rpc: DataFrame) -> DataFrame:
    """Per day: rows, NULLs per column, negative revenue, zero receives, zero revenue."""
    c = F.col
    return daily_rpc.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[_count_if(c(x).isNull(), f"null_{x}") for x in
          ("country", "platform", "advertiser", "receives", "revenue", "rpc")],
        _count_if(c("revenue") < 0, "negative_revenue"),
        _count_if(c("receives") == 0, "zero_receives"),
        _count_if(c("revenue") == 0, "zero_revenue"),
    )


def key_spelling_variants(daily_rpc: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Raw spellings that differ only in case or trailing spaces, per table and column."""
    parts = []
    for source, df in (("daily_rpc", daily_rpc), ("user_metrics", user_metrics)):
        for field in ("country", "platform", "advertiser"):
            parts.append(df.select(F.lit(source).alias("source"), F.lit(field).alias("field"),
                                   F.col(field).alias("spelling")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counted = (values.where(F.col("spelling").isNotNull())
                     .groupBy("source", "field", "spelling")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("normalised", advertiser_key("spelling")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("source", "field", "normalised"))
    return (counted.withColumn("n", spellings).where(F.col("n") >= 2)
                   .select("source", "field", "normalised", "spelling", "rows"))


def reserved_advertiser_names(daily_rpc: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Rows of advertisers whose name equals a total label, per table, spelling and day."""
    reserved = [BLENDED_LABEL.lower(), TOTAL_LABEL.lower()]
    out = None
    for source, df in (("daily_rpc", daily_rpc), ("user_metrics", user_metrics)):
        part = (df.where(advertiser_key("advertiser").isin(*reserved))
                  .groupBy("advertiser", "date")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"))
                  .select(F.lit(source).alias("source"), "advertiser", "date", "rows", "receives"))
        out = part if out is None else out.unionByName(part)
    return out


def _grain_keys(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        country_key("country").alias("k_country"),
        platform_key("platform").alias("k_platform"),
        advertiser_key("advertiser").alias("k_advertiser"),
    )


def conflicting_rates(daily_rpc: DataFrame) -> DataFrame:
    """Complete rate keys delivered with at least two distinct (receives, revenue, rpc)."""
    keyed = _grain_keys(daily_rpc).where(
        F.col("k_country").isNotNull() & F.col("k_platform").isNotNull()
        & F.col("k_advertiser").isNotNull())
    # Distinct triples per key first (NULL equals NULL in grouping), then count them.
    triples = (keyed.groupBy("date", "k_country", "k_platform", "k_advertiser",
                             "receives", "revenue", "rpc")
                    .agg(F.count(F.lit(1)).alias("n")))
    per_key = triples.groupBy("date", "k_country", "k_platform", "k_advertiser").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("rows"),
        F.min("revenue").alias("min_revenue"), F.max("revenue").alias("max_revenue"),
        F.min("rpc").alias("min_rpc"), F.max("rpc").alias("max_rpc"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        "date", F.col("k_country").alias("country"), F.col("k_platform").alias("platform"),
        F.col("k_advertiser").alias("advertiser"), "versions", F.col("rows").cast("long").alias("rows"),
        "min_revenue", "max_revenue", "min_rpc", "max_rpc")


def rate_key_validation(daily_rpc: DataFrame) -> DataFrame:
    """Rate keys that break the assumed grain: 'incomplete' or 'repeated'.

    Key = (date, normalised country, platform, advertiser); advertiser
    lower-cased. ``rows`` counts input rows of the key, ``distinct_rows``
    distinct raw rows.
    """
    keyed = _grain_keys(daily_rpc)
    keys = ["date", "k_country", "k_platform", "k_advertiser"]
    distinct = keyed.groupBy(*keys, *RATE_COLUMNS[1:]).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct.groupBy(*keys).agg(F.sum("n").cast("long").alias("rows"),
                                          F.count(F.lit(1)).alias("distinct_rows"))
    incomplete = (F.col("date").isNull() | F.col("k_country").isNull()
                  | F.col("k_platform").isNull() | F.col("k_advertiser").isNull())
    reason = (F.when(incomplete, F.lit("incomplete"))
               .when(F.col("rows") > 1, F.lit("repeated")))
    return (per_key.withColumn("reason", reason).where(F.col("reason").isNotNull())
                   .select("date", F.col("k_country").alias("country"),
                           F.col("k_platform").alias("platform"),
                           F.col("k_advertiser").alias("advertiser"),
                           "reason", "rows", "distinct_rows"))


def quarantined_rate_rows(daily_rpc: DataFrame) -> DataFrame:
    """Raw rate rows whose key breaks the grain, with the key's reason."""
    keyed = _grain_keys(daily_rpc)
    keys = ["date", "k_country", "k_platform", "k_advertiser"]
    bad = (rate_key_validation(daily_rpc)
           .select(F.col("date"), F.col("country").alias("k_country"),
                   F.col("platform").alias("k_platform"),
                   F.col("advertiser").alias("k_advertiser"), "reason"))
    return keyed.join(bad, [keyed[k].eqNullSafe(bad[k]) for k in keys], "inner") \
                .select(*[keyed[c] for c in RATE_COLUMNS], "reason")


def _missing_key() -> Column:
    def empty(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")
    return empty("country") | empty("platform") | empty("advertiser")


def _bad_platform() -> Column:
    return ~F.lower(F.trim(F.col("platform"))).isin(*KNOWN_PLATFORMS)


def activity_row_validation(user_metrics: DataFrame, max_age: int = 3650) -> DataFrame:
    """Every activity row with the first rule it breaks (NULL when clean)."""
    c = F.col
    reason = (F.when(_missing_key(), F.lit("missing_key"))
               .when(_bad_platform(), F.lit("bad_platform"))
               .when((c("age") < 0) | (c("age") > max_age), F.lit("bad_age"))
               .when(c("clicks").isNull() | c("receives").isNull(), F.lit("missing_measure"))
               .when((c("clicks") < 0) | (c("receives") < 0), F.lit("negative_measure"))
               .when(c("clicks") > c("receives"), F.lit("clicks_over_receives")))
    return user_metrics.select(*ACTIVITY_COLUMNS, reason.alias("reason"))


def rate_row_validation(daily_rpc: DataFrame) -> DataFrame:
    """Every rate row with the first rule it breaks (NULL when clean)."""
    c = F.col
    reason = (F.when(_missing_key(), F.lit("missing_key"))
               .when(_bad_platform(), F.lit("bad_platform"))
               .when(c("receives").isNull() | c("revenue").isNull() | c("rpc").isNull(),
                     F.lit("missing_measure"))
               .when(c("receives") < 0, F.lit("negative_receives"))
               .when(c("rpc") <= 0, F.lit("bad_rate")))
    return daily_rpc.select(*RATE_COLUMNS, reason.alias("reason"))


def advertiser_dimension(daily_rpc: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """One row per merged advertiser: display name, spellings, row counts, date span."""
    def side(df, is_rate):
        return (df.where(F.col("advertiser").isNotNull())
                  .groupBy(advertiser_key("advertiser").alias("adv_key"), F.col("advertiser").alias("raw"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi"))
                  .withColumn("is_rate", F.lit(is_rate)))
    spellings = side(daily_rpc, True).unionByName(side(user_metrics, False))
    dim = spellings.groupBy("adv_key").agg(
        F.min(F.rtrim("raw")).alias("advertiser"),
        F.countDistinct("raw").alias("spellings"),
        F.coalesce(F.sum(F.when(F.col("is_rate"), F.col("n"))), F.lit(0)).cast("long").alias("rate_rows"),
        F.coalesce(F.sum(F.when(~F.col("is_rate"), F.col("n"))), F.lit(0)).cast("long").alias("activity_rows"),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
    )
    return dim.select("advertiser", "spellings", "rate_rows", "activity_rows", "first_date",
                      "last_date", (F.col("rate_rows") > 0).alias("priced"))
