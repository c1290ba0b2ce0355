"""Near-duplicates, benchmark leaks and repeated passages against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from pushrpm.llm import near_duplicates, repeated_text
from pushrpm.llm.components import connected_components
from pushrpm.llm.decontamination import contaminated, decontaminate
from tests.llm.texts import ODD_TEXTS, documents, prose, shingles


def edited(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base = prose(2, 120)
    chain = [edited(base, *range(0, k * 6, 6)) for k in range(5)]
    crowd = [edited(prose(3, 80), k % 80) for k in range(60)]
    shared_line = [prose(4, 8) + " " + prose(100 + k, 12) for k in range(40)]
    return [*ODD_TEXTS, base, base.upper(), *chain, *crowd, *shared_line, prose(5, 6), prose(5, 6)]


@pytest.fixture(scope="module")
def distant_copies():
    """Copies of one text with too many changes to be linked with it; some share their changes, some are cut short."""
    base = prose(6, 150).split()

    def changed(seed: int, places: range) -> list[str]:
        return [f"new{seed}x{i}" if i in places else word for i, word in enumerate(base)]

    alone = [changed(k, range(k % 20, 150, 25)) for k in range(60)]
    pairs = [[*changed(k // 2, range(k // 2 % 20, 150, 22))[:150 - k % 2 * 9], f"end{k}"] for k in range(100, 130)]
    pieces = [base[:n] for n in range(40, 150, 7)]
    return [" ".join(words) for words in [base, *alone, *pairs, *pieces]]


@pytest.mark.parametrize("kind", ["texts", "distant_copies"])
def test_near_duplicate_groups_match_all_pairs(spark, kind, request):
    texts = request.getfixturevalue(kind)
    sets = dict(enumerate(map(shingles, texts)))
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_rare_shingles_pair_all_similar_sets_and_few_others(spark, distant_copies):
    sets = dict(enumerate(map(shingles, distant_copies)))
    similar = {(a, b) for b in sets for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    docs = documents(spark, distant_copies)
    apart = docs.selectExpr("doc_id", "doc_id AS component")
    found = {(r.a, r.b) for r in near_duplicates._pairs_by_rare_shingles(apart, docs).collect()}
    assert len(similar) > 20
    assert similar <= found
    assert len(found) < 3 * len(similar)


def test_no_documents_have_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, ["x"]).limit(0)).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2 ** 64, 3000, np.uint64)
    a, b = np.unique(pool[:2000]), np.unique(pool[1000:])
    share, used = near_duplicates.estimated_jaccard(near_duplicates.registers(a), near_duplicates.registers(b))
    assert used == near_duplicates.BUCKETS
    assert abs(share - 1 / 3) < 0.15


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert labels == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_leaks_match_exact_containment(spark):
    items = [prose(10 + k, n) for k, n in enumerate([5, 9, 20, 45, 90])] + ["too short", "Gone", None, ""]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id long, text string")
    texts = [*ODD_TEXTS, prose(50, 9000) + " " + items[3].upper() + " " + prose(51, 9000), items[0],
             prose(52, 40) + " " + edited(items[4], 10, 50) + " x", edited(items[3], *range(0, 45, 5)), "too short",
             *(prose(60, 5) + " " + t for t in items[:3]), "It is TOO\nshort by far", "too short too short", "gone", "too", "begone"]

    def holds(text, item):
        if len((item or "").split()) in range(1, 5):
            return f" {' '.join(item.lower().split())} " in f" {' '.join((text or '').lower().split())} "
        return bool(shingles(item)) and len(shingles(item) & shingles(text)) >= 0.75 * len(shingles(item))

    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == expected
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_repeated_passages_match_every_string(spark):
    passage, length = prose(20, 90), repeated_text.LENGTH
    texts = [*ODD_TEXTS, passage, passage[:length], passage[1:length], "x" * 1000, "é" * 300,
             *(prose(30 + k, 50 * k) + passage[k * 20:] + prose(40 + k, 30) for k in range(4)),
             prose(1, 30_000)[5000:9000]]
    encoded = [(t or "").encode() for t in texts]
    starts = Counter(b[p:p + length] for b in encoded for p in range(len(b) - length + 1))
    expected = {}
    for i, b in enumerate(encoded):
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if starts[b[p:p + length]] > 1:
                gone[p:p + length] = True
        left = bytes(x for x, out in zip(b, gone, strict=True) if not out)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(b), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
    found = repeated_text.cut_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept_text).hexdigest())
            for r in found} == expected


def test_passages_are_cut_whatever_the_ids(spark):
    """Null and repeated ids, with equal and with different texts."""
    passage, own = prose(20, 90), [prose(70 + k, 100 * k) for k in range(4)]
    texts = [own[0] + passage, own[1] + passage, own[2], own[3] + passage, own[3] + passage, None]
    docs = spark.createDataFrame(list(zip([None, 5, 5, None, None, 5], texts, strict=True)), "doc_id long, text string")
    found = Counter((r.doc_id, bytes(r.kept_text).decode()) for r in repeated_text.cut_repeats(docs).collect())
    assert found == Counter([(None, ""), (5, own[1]), (5, own[2]), (None, ""), (None, ""), (5, "")])
