"""Runnable queries: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushrpm.llm import (
    decontamination,
    language_model,
    lexical_search,
    mixing,
    quality_rules,
    rule_classifier,
    sharding,
    url_filter,
    warc,
)
from pushrpm.llm.near_duplicates import near_duplicate_groups
from pushrpm.llm.nearest_vectors import nearest_vectors
from pushrpm.llm.repeated_text import cut_repeats
from pushrpm.llm.storage import materialize
from pushrpm.llm.token_alignment import align_tokenizers
from pushrpm.session import scratch_path

#: The crawl's URL rules: hosts and path starts to allow or to block.
URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it they hold."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, next to its source's target."""
    docs = _table(spark, folder, "documents").withColumn("size", mixing.word_count(F.col("text")))
    taken = mixing.copies_taken(docs)
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its place there, and its shard once one more is added."""
    placed = sharding.shard_slots(_table(spark, folder, "documents"), sharding.even_tree())
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    rules = quality_rules.default_rules()
    statistics = materialize(
        quality_rules.with_statistics(_table(spark, folder, "documents"), "doc_id"), "text-statistics")
    model = quality_rules.fit_label_model(statistics, rules)
    return (quality_rules.with_verdict(statistics, model, rules)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    model = rule_classifier.fit(docs, _table(spark, folder, "labels").filter(part != 1))
    scored = rule_classifier.with_features(docs, "doc_id").withColumn("score", model.score())
    return scored.select("doc_id", (part == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl's URL rules allow each page, and the rule that says so."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return (url_filter.match_urls(spark, pages, URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC files and report what reading them back gives."""
    path = scratch_path(spark, "page-archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    return warc.read_pages(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group stays."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds each document; one document in ten is kept out of its training."""
    docs = _table(spark, folder, "documents")
    held_out = language_model.held_out(F.col("doc_id"))
    model, totals = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model, totals).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is passages that stand elsewhere too, and a digest of what is left."""
    cut = cut_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by the words they share."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece vocabulary line up in every document.

    ``tokenizers`` is the folder of the two files, by default the one that ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json",
                             f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))
