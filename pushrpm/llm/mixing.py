"""Mixing of sources to target weights by repeating or dropping whole documents.

Each source has a target number of words. Its repetition rate is the target
over its size. A document is emitted floor(rate) times, plus one more time if
a draw seeded by its id falls below the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pushrpm.llm.storage import materialize
from pushrpm.llm.text_columns import word_count

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
SEEDS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The target of each source: ``source``, ``source_size``, ``target``, ``rate``.

    ``sizes`` has one row per source. The sources in code point order, null
    last, take the weights in turn. They share ``total_share`` of all words by
    weight, but none takes more than ``max_repeats`` times its size; what is
    cut off is shared out again by weight. In order of the size that a source
    has per unit of weight, the capped sources come first, so the level at
    which the sharing settles follows from running sums, without a loop. The
    windows here sort one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
               .withColumn("cap", F.col("source_size") * max_repeats)
               .withColumn("level_at_cap", F.col("cap") / F.col("weight")))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy("level_at_cap", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) * total_share
            - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    # The first source that stays under its cap fixes the level for all that follow.
    fits = F.when(F.col("level") <= F.col("level_at_cap"), F.struct("level_at_cap", "level"))
    settled = levels.withColumn("settled", F.min(fits).over(everything)["level"])
    target = F.least(F.col("cap"), F.coalesce(F.col("settled") * F.col("weight"), F.col("cap")))
    return (settled.withColumn("target", target)
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(F.lit(0.0)).alias("rate")))


def _extra_copy(rate: Column, seed: Column) -> Column:
    """1 if the document's draw falls below the fraction of its rate, else 0."""
    uniform = F.pmod(F.xxhash64("doc_id", seed), F.lit(2 ** 40)) / F.lit(float(2 ** 40))
    return (uniform < rate - F.floor(rate)).cast("long")


def mixing_rates(docs: DataFrame) -> DataFrame:
    """One row per source: its targets, its rate and the seed of its draws.

    A few long documents can carry a source far from its target by chance. So
    the words that each of a fixed number of seeds would take are summed in
    one pass, and each source uses the seed that comes nearest its target.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                        "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes), "source-targets")
    extra = [F.sum(F.col("size") * (F.floor("rate") + _extra_copy(F.col("rate"), F.lit(seed)))).alias(str(seed))
             for seed in range(SEEDS)]
    taken = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
             .groupBy(targets["source"], "source_size", "target", "rate").agg(*extra))
    misses = F.array(*(F.struct(F.abs(F.col(str(seed)) - F.col("target")).alias("miss"),
                                F.lit(seed).alias("seed")) for seed in range(SEEDS)))
    return materialize(taken.select("source", "source_size", "target", "rate",
                                    F.array_min(misses)["seed"].alias("seed")), "mixing-rates")


ADDED = ("source_size", "target", "copies")


def _with_copies(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a whole in ``row``, next to its source's figures and its copies."""
    rates = mixing_rates(docs).withColumnRenamed("source", "mixed_source")
    rows = docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"), "doc_id", "source")
    copies = (F.floor("rate") + _extra_copy(F.col("rate"), F.col("seed"))).cast("long")
    return (rows.join(rates, F.col("source").eqNullSafe(F.col("mixed_source")))
            .select("row", "source_size", "target", copies.alias("copies")))


def copies_taken(docs: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times each document is taken.

    Documents of a null source form a source of their own. A source without
    words gets target 0 and no copies. Repeated rows are drawn alike. Columns
    of ``docs`` with the added names are replaced.
    """
    return _with_copies(docs).select(*(F.col("row")[name].alias(name) for name in docs.columns if name not in ADDED), *ADDED)


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as many times as the mix takes it, with all its columns as they are."""
    return (_with_copies(docs).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
