"""Removal of documents that hold benchmark items.

A test item is short and a document may be long, so their similarity is low
even when the document holds the whole item. What counts is containment: the
share of the item's five-word shingles that the document has.

The items are partitioned by size. Each partition has its own length of
MinHash sketch, the smallest shingle hashes of an item, chosen so that a
document with the required share of an item's shingles must have at least one
of the sketch. Documents that meet no sketch are done; the others are compared
with the item's whole shingle set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushrpm.llm.storage import materialize
from pushrpm.llm.text_columns import let, lower_ascii, words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75


def shingles(text: Column, hashed: bool = False) -> Column:
    """The distinct shingles of a text, lower-cased: runs of five words.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    def runs(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.least(F.size(w), F.lit(1))))
        if hashed:
            return F.transform(starts, lambda first, i: F.xxhash64(
                first, *(F.get(w, i + k) for k in range(1, SHINGLE_WORDS))))
        return F.transform(starts, lambda first, i: F.concat_ws(
            " ", first, *(F.get(w, i + k) for k in range(1, SHINGLE_WORDS))))

    return F.array_distinct(let(words(lower_ascii(text)), runs))


def item_sketches(benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The sketch of each item as rows of ``item_id`` and ``shingle_hash``.

    An item's partition is the power of two at or above its number of
    shingles. A document may lack the share ``1 - min_containment`` of them,
    so a sketch with one shingle more than that share of the partition's upper
    bound cannot be missed. Equal items have equal sketches.
    """
    hashed = benchmark.select("item_id", F.sort_array(shingles(F.col("text"), hashed=True)).alias("hashes"))
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.size("hashes"), F.lit(1)))))
    length = (F.floor(upper * (1 - min_containment)) + 1).cast("int")
    return (hashed.filter(F.size("hashes") > 0)
            .select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("shingle_hash")))


def word_runs(text: Column, n: int) -> Column:
    """The distinct runs of ``n`` words of a text, lower-cased."""
    def runs(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.lit(0))), lambda _, i: F.slice(w, i + 1, n))

    return F.array_distinct(let(words(lower_ascii(text)), runs))


def short_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """``doc_id`` and ``item_id`` where a document has all words of an item of one to four words in a row.

    The documents are read once for each such length that occurs; None if none does.
    """
    items = benchmark.select("item_id", words(lower_ascii(F.col("text"))).alias("item_words"))
    short = items.filter(F.size("item_words").between(1, SHINGLE_WORDS - 1)).withColumn("n", F.size("item_words"))
    found = None
    for (n,) in short.select("n").distinct().orderBy("n").collect():
        in_docs = docs.select("doc_id", F.explode(word_runs(F.col("text"), n)).alias("item_words"))
        matches = in_docs.join(short.filter(F.col("n") == n), "item_words").select("doc_id", "item_id")
        found = matches if found is None else found.unionByName(matches)
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame,
                 min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Each document with each benchmark item it holds: ``doc_id``, ``item_id``,
    ``n_shared``, ``n_shingles`` (of the item) and ``containment``.

    Null and empty texts hold nothing and are held by nothing. An item with
    fewer than five words counts as one shingle, found where a document has
    these words in a row.
    Items repeated under other ids are reported under each id; rows that
    repeat a doc_id count as one document if their texts agree.
    """
    sketches = materialize(item_sketches(benchmark, min_containment), "item-sketches")
    hashes = docs.select("doc_id", F.explode(shingles(F.col("text"), hashed=True)).alias("shingle_hash"))
    candidates = hashes.join(sketches, "shingle_hash").select("doc_id", "item_id").distinct()
    # Only ids are kept per document, so that this table stays small next to the texts.
    wanted = materialize(candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")), "candidates")
    items = materialize(benchmark.select("item_id", shingles(F.col("text")).alias("item_shingles")), "item-shingles")
    suspects = (docs.select("doc_id", "text").join(wanted, "doc_id")
                .select("doc_id", "items", shingles(F.col("text")).alias("doc_shingles"))
                .select("doc_id", F.explode("items").alias("item_id"), "doc_shingles"))
    found = (suspects.join(items, "item_id").select(
        "doc_id", "item_id",
        F.size(F.array_intersect("item_shingles", "doc_shingles")).cast("long").alias("n_shared"),
        F.size("item_shingles").cast("long").alias("n_shingles"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .filter(F.col("containment") >= min_containment))
    short = short_matches(docs, benchmark)
    if short is not None:
        one = F.lit(1).cast("long")
        found = found.unionByName(short.select("doc_id", "item_id", one.alias("n_shared"), one.alias("n_shingles"),
                                               F.lit(1.0).alias("containment")))
    return found.distinct()


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    found = materialize(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
