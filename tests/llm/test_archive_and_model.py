"""Archives read back as written, and the language model's probabilities."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np

from pushrpm.llm import language_model, warc
from pushrpm.session import scratch_path
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_archive_round_trip(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, prose(1, 5000),
            "a page that quotes an archive: " + fake * 3, fake, "WARC/1.1\r\n" * 20, "ends with WARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "archive-test")
    warc.write_archive(pages.repartition(3), path)
    found = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    assert set(found) == set(range(len(html)))
    for i, text in enumerate(html):
        payload = (text or "").encode()
        first = html.index(text)
        revisit = len(payload) >= 100 and first < i
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert revisit or bytes(row.payload) == payload


def test_an_archive_keeps_every_row_of_a_repeated_page(spark):
    a, b, c = (prose(k, 60) for k in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a), (2, a), (2, c), (3, b), (3, c)]
    path = scratch_path(spark, "archive-test")
    warc.write_archive(spark.createDataFrame([(i, "http://x/", h) for i, h in rows],
                                             "page_id long, url string, html string"), path)
    found = warc.read_pages(spark, path).collect()
    assert Counter((r.page_id, r.payload_digest) for r in found) == Counter(
        (i, hashlib.sha256(h.encode()).hexdigest()) for i, h in rows)
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {a, b, c}
    assert Counter(r.refers_to for r in found) == {None: 4, 1: 3, 2: 1}


def test_records_of_both_versions_are_read(spark):
    """The archives are made up; one block quotes a record, and one file is no archive."""
    def record(version: str, block: str) -> str:
        return f"WARC/{version}\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    blocks = ["first", record("1.0", "quoted") + "WARC/1.", "", "last"]
    path = scratch_path(spark, "archive-test")
    mixed = "".join(map(record, ["1.0", "1.1", "1.0", "1.0"], blocks))
    spark.createDataFrame([(mixed,), ("WARC/1.x is not a version",)], "value string").repartition(2, "value").write.option(
        "lineSep", "\n").text(path)
    found = warc.read_records(spark, path).collect()
    assert Counter(bytes(r.block).decode() for r in found) == Counter(blocks)
    assert all(r.header.startswith("WARC-Type: resource\r\n") for r in found)


def test_base_scores_and_held_out_likelihood(spark):
    docs = documents(spark, [*ODD_TEXTS, *(prose(k % 40, 60) + " unseen" * (k == 90) for k in range(100))])
    training = docs.filter("doc_id % 5 <> 0")
    model, totals = language_model.train(training)
    counts = Counter()
    for r in training.collect():
        counts.update([*(r.text or "").encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    assert (totals.tokens, totals.words) == (n, v)
    rows = {r.doc_id: r for r in language_model.score(docs, model, totals).collect()}
    assert len(rows) == docs.count()
    for r in docs.collect():
        tokens = [*(r.text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        found = rows[r.doc_id]
        assert (found.n_tokens, found.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert math.isclose(found.base_score, base, rel_tol=1e-9)
    held_out = [r for i, r in rows.items() if i % 5 == 0 and i > len(ODD_TEXTS)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_sum_to_one(spark):
    model, totals = language_model.train(documents(spark, [prose(k, 200) for k in range(20)]))
    words = model.collect()
    parent = sum(r.parent for r in words) + totals.new_word()
    own = np.zeros(language_model.CONTEXTS)
    for r in words:
        own[np.frombuffer(r.contexts, np.uint8)] += np.frombuffer(r.own, np.float64)
    sums = (own + totals.new_table() * parent)[totals.customers > 0]
    assert np.allclose(sums, 1, atol=0.05)


def test_the_previous_word_counts(spark):
    """All words end in the same letter, so only the word before tells which one follows."""
    pairs = ["alpha beta", "gamma delta", "omega sigma"]
    model, totals = language_model.train(documents(spark, [
        " ".join(pairs[(i * k + i // 7) % 3] for k in range(1, 20)) for i in range(60)]))
    asked = documents(spark, ["alpha beta gamma delta omega sigma", "alpha delta gamma sigma omega beta"])
    kept, swapped = sorted(language_model.score(asked, model, totals).collect())
    assert math.isclose(kept.base_score, swapped.base_score)
    assert kept.score > swapped.score + 3


def test_pairs_of_words_take_little_disk(spark):
    """Nearly every pair of these made-up words is new, so the pairs are most of the model."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 5000, 2000)) for _ in range(50)]
    pairs = {pair for text in texts for pair in zip([None, *text.split()], [*text.split(), None], strict=True)}
    _, totals = language_model.train(documents(spark, texts))
    size = sum(os.path.getsize(unquote(urlparse(file).path)) for file in totals.pairs.inputFiles())
    assert size < 10 * len(pairs)


def test_words_are_paired_in_one_python_process(spark, capsys):
    """Each function over the rows of a task runs in a process of its own, which takes memory."""
    language_model._paired_blocks(documents(spark, [prose(1, 50)])).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_distinct_numbers():
    """Also of numbers that only their last bits tell apart."""
    rng = np.random.default_rng(3)
    close = np.uint64(2 ** 64 - 9) - rng.integers(0, 9, 3000, np.uint64)
    for keys in (close[:0], close[:1], close, close >> np.uint64(60), rng.permutation(np.append(close, close >> np.uint64(3)))):
        for found, expected in zip(language_model._distinct(keys),
                                   np.unique(keys, return_index=True, return_inverse=True), strict=True):
            assert np.array_equal(found, expected)


def test_customers_are_seated_one_after_another():
    rng = np.random.default_rng(4)
    customers, pull, discount = np.array([5, 0, 1, 40, 2] * 4000), np.array([0.5, 1, 1, 2, 3] * 4000), 0.6
    tables = np.minimum(customers, 1).astype(float)
    for i in range(1, 40):
        opens = rng.random(len(pull)) < pull / (pull + i - discount * tables)
        tables += opens & (customers > i)
    arrivals = language_model.Arrivals(customers)
    found = np.mean([arrivals.seat(pull, discount, rng) for _ in range(5)], axis=0)
    assert np.allclose(found.reshape(-1, 5).mean(0), tables.reshape(-1, 5).mean(0), rtol=0.03)
    assert set(found[1::5]) == {0} and set(found[2::5]) == {1}


def test_an_empty_collection(spark):
    none = documents(spark, ["x"]).limit(0)
    model, totals = language_model.train(none)
    assert model.count() == 0 and totals.tokens == 0
    assert language_model.score(none, model, totals).count() == 0
