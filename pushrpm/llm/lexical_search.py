"""Ranked lexical search: the best documents for each query text, by reading impact-sorted lists.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII,
with A-Z lower-cased. A document's score adds up, over the query's terms, how rare
the term is and how often the document has it for its length (BM25 in whole numbers).

Documents are searched in blocks. A block has one list for each term, its documents
with the highest impact first. The lists are read from the top, all at the same pace.
What a document has gathered is the lower end of its score; the upper end adds what
the lists that it hasn't shown up in can still give. Reading ends when every document
whose upper end reaches the k best has an exact score, so ties are resolved as well.
The k-th best score found in earlier blocks of a task counts from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.llm.storage import materialize
from pushrpm.llm.word_hashes import StringHashes, slices

#: Bytes of query texts that one pass over the documents looks for.
MAX_QUERY_BYTES = 16 << 20
FIRST_STEP = 256
_IN_TERM = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class Query(NamedTuple):
    """A query's number, its distinct terms, and how often it repeats each."""

    number: int
    terms: np.ndarray
    repeats: np.ndarray


def hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms of the texts, and the number of each one's text."""
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_IN_TERM[joined], prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return StringHashes(joined).of(starts, ends), np.searchsorted(text_ends, starts, "right")


def _encoded(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def _parsed(numbers: list[int], texts: list[bytes]) -> tuple[np.ndarray, list[Query]]:
    """The sorted hashes of all terms in a set of queries, and each query by its terms' places among them."""
    hashes, owner = hash_terms(texts)
    known, term = np.unique(hashes, return_inverse=True)
    return known, [Query(number, *np.unique(term[owner == i], return_counts=True)) for i, number in enumerate(numbers)]


def term_counts(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_terms``, and how often each text has those of the known terms that it has at all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(_encoded(batch["text"])):
                hashes, owner = hash_terms(texts)
                place = np.searchsorted(known, hashes)
                found = np.append(known, np.uint64(0))[place] == hashes
                found[place == len(known)] = False
                keys, counts = np.unique(owner[found] * len(known) + place[found], return_counts=True)
                offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))
                         for values in (keys % max(len(known), 1), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(np.bincount(owner, minlength=len(texts))), *lists],
                    ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class ImpactLists:
    """The lists of one block: for each term its documents and their impacts, highest first."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int, n_documents: int
                 ) -> None:
        order = np.lexsort((-impacts, terms))
        self.documents, self.impacts, self.n_documents = documents[order], impacts[order], n_documents
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores, among them all of the ``k`` best whose score is above 0 and at least ``least``."""
        place, ends = self.starts[terms], self.starts[terms + 1]
        scores = np.zeros(self.n_documents, np.int64)
        read, read_lists, step = [], [], FIRST_STEP
        while True:
            n = np.minimum(ends - place, step)
            lists = np.repeat(np.arange(len(terms)), n)
            entries = np.arange(len(lists)) + np.repeat(place - (np.cumsum(n) - n), n)
            np.add.at(scores, self.documents[entries], weights[lists] * self.impacts[entries])
            read.append(self.documents[entries])
            read_lists.append(lists)
            place, step = place + n, 2 * step
            # No entry further down a list gives more than the next one.
            left = np.array([w * self.impacts[p] if p < end else 0
                             for w, p, end in zip(weights, place, ends, strict=True)], np.int64)
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            seen = np.bincount(np.concatenate(read), left[np.concatenate(read_lists)], self.n_documents)
            missing = left.sum() - seen.astype(np.int64)
            if not np.any((missing > 0) & (scores + missing >= least)):
                found = np.flatnonzero((scores > 0) & (scores >= least))
                return found, scores[found]


def _k_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(counted: DataFrame, queries: list[Query], weights: np.ndarray, n_documents: int, all_terms: int, k: int
            ) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the ``k`` best documents that each task finds for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(queries)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            per_text = np.diff(batch["terms"].offsets.to_numpy())
            owner = np.repeat(np.arange(len(ids)), per_text)
            terms, counts = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            length = 25 + 75 * batch["n_terms"].to_numpy() * n_documents // max(all_terms, 1)
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length[owner])
            lists = ImpactLists(owner, terms, impacts, len(weights), len(ids))
            for i, query in enumerate(queries):
                scores, found = best[i]
                rows, more = lists.best(query.terms, query.repeats * weights[query.terms], k,
                                        int(scores[-1]) if len(scores) == k else 1)
                best[i] = _k_best(np.append(scores, more), np.append(found, ids[rows]), k)
        numbers = np.repeat([query.number for query in queries], [len(scores) for scores, _ in best]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), *(pa.array(np.concatenate([nothing, *(b[j] for b in best)])) for j in (1, 0))],
            ["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, max_query_bytes: int = MAX_QUERY_BYTES) -> DataFrame:
    """The ``k`` documents that match each row of ``queries`` best.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``,
    highest first and equal scores by ``doc_id``. Only scores above 0 count, so
    a query may have fewer rows, or none if its text is null or empty.

    Every row is a document, and every query row a query, of its own, even if
    its id is repeated. Documents without a doc_id take no part.

    One pass over the documents looks for up to about ``max_query_bytes`` of
    query texts; if there are more, the queries are taken in parts.
    """
    items = materialize(queries.select("item_id", F.col("text").cast("string"))
                        .withColumn("query", F.monotonically_increasing_id()), "queries")
    docs = docs.filter("doc_id IS NOT NULL")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_query_bytes
    found = None
    for part in range(parts):
        taken = items.filter(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).select("query", "text").toArrow()
        known, parsed = _parsed(taken["query"].to_pylist(), _encoded(taken["text"]))
        counted = materialize(term_counts(docs, known), "term-counts")
        n, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(len(known), np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1)))
        best = _search(counted, parsed, weights, n, total, k)
        found = best if found is None else found.unionByName(best)
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)
    return ranked.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
