"""Advertiser names that differ by one typing error, merged under one name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushrpm.functions.keys import advertiser_key
from pushrpm.operators.components import connected


def _places(count: Column) -> Column:
    """1 to ``count``."""
    return F.sequence(F.lit(1), count)


def typo_links(names: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of names, which link all that are one typing error apart.

    Two names differ in one character if they are equal without the one at some
    place, and by a swap if they are equal with the two at some place in order.
    All names that share such a form are one error apart from each other, so a
    link to the smallest of them will do. A name with a character more than
    another is equal to it without that character. Names thus meet by equal
    keys only, as many as they have characters, and no two are ever compared.
    """
    name, size = F.col("name"), F.char_length("name")

    def without(place: Column) -> Column:
        return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, size))

    def in_order(place: Column) -> Column:
        pair = F.array_sort(F.array(F.substring(name, place, F.lit(1)), F.substring(name, place + 1, F.lit(1))))
        return F.concat(F.substring(name, F.lit(1), place - 1), pair[0], pair[1], F.substring(name, place + 2, size))

    changed = F.transform(_places(size), lambda i: F.struct(F.lit("changed").alias("kind"), i.alias("place"),
                                                            F.sha2(without(i), 256).alias("form")))
    swapped = F.transform(_places(size - 1), lambda i: F.struct(F.lit("swapped").alias("kind"), i.alias("place"),
                                                                F.sha2(in_order(i), 256).alias("form")))
    forms = names.select("name", F.inline(F.concat(changed, swapped)))
    alike = forms.groupBy("kind", "place", "form").agg(F.min("name").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same_form = forms.join(alike, ["kind", "place", "form"]).select("a", F.col("name").alias("b"))
    longer = forms.where("kind = 'changed'").select("form", F.col("name").alias("b"))
    shorter = names.select(F.sha2("name", 256).alias("form"), F.col("name").alias("a"))
    return same_form.unionByName(shorter.join(longer, "form").select("a", "b")).where("a <> b").distinct()


def advertiser_master(daily_rpc: DataFrame, user_metrics: DataFrame, min_length: int = 6) -> DataFrame:
    """Every advertiser name of both feeds, with the master name of its group and its own number of rows.

    Names of at least ``min_length`` characters are linked if one typing error
    turns one into the other: a character added, dropped or changed, or two
    neighbours swapped. The most frequent name of a group is its master.
    """
    counts = [feed.groupBy(advertiser_key("advertiser").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
              for feed in (daily_rpc, user_metrics)]
    names = counts[0].unionByName(counts[1]).where("name IS NOT NULL").groupBy("name").agg(F.sum("rows").alias("rows"))
    links = typo_links(names.select("name").where(F.char_length("name") >= min_length))
    grouped = connected(names.select(F.col("name").alias("node")), links).join(names, F.col("node") == F.col("name"))
    masters = grouped.groupBy("group").agg(F.min(F.struct((-F.col("rows")).alias("rows"), "name")).alias("first"),
                                           F.count(F.lit(1)).alias("group_size"))
    return grouped.join(masters, "group").select(
        F.col("name").alias("advertiser"), F.col("first.name").alias("master"), "group_size", "rows")
