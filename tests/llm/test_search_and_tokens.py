"""Nearest vectors, lexical search and token alignment against plain versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from pushrpm.llm import token_alignment
from pushrpm.llm.lexical_search import search
from pushrpm.llm.nearest_vectors import nearest_vectors
from tests.llm.texts import ODD_TEXTS, documents, prose

VECTORS = "vec_id long, vector array<float>"


def nearest(vectors, queries, k):
    """All inner products; an id with several vectors is as near as the nearest of them."""
    found = {}
    for query in {i for i, _ in queries}:
        best = {}
        for i, x in queries:
            for j, y in vectors:
                if i == query != j and len(x) == len(y):
                    best[j] = max(best.get(j, -math.inf), float((x.astype(float) * y).sum()))
        for rank, (score, j) in enumerate(sorted((-s, j) for j, s in best.items())[:k], 1):
            found[query, rank] = j, -score
    return found


def test_nearest_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype(np.float32)) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 380)]              # many copies of one vector
    rows += [(3, rows[3][1]), (4, rows[9][1]), (5, rows[5][1] * 1e6)]  # repeated ids
    rows += [(i, rng.normal(size=3).astype(np.float32)) for i in range(400, 410)]
    usable = [(i, x) for i, x in rows if i is not None]
    odd = [(500, None), (501, [0.0] * 8), (502, [1.0, None]), (503, [math.nan] * 8), (504, [math.inf] * 8), (505, []),
           (None, [1.0] * 8)]
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in rows] + odd, VECTORS)
    found = nearest_vectors(frame, frame.filter("vec_id % 5 = 0 OR vec_id > 499 OR vec_id = 4"), k=20).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == nearest(
        usable, [(i, x) for i, x in usable if i % 5 == 0 or i == 4], 20)


def test_no_vectors_have_no_neighbours(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert nearest_vectors(empty, empty).count() == 0


def terms(text):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = (text or "").translate(str.maketrans(upper, upper.lower()))
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def ranked(texts, items, k):
    counts = [Counter(terms(text)) for text in texts]
    n = sum(1 for c in counts if c)
    everything = sum(c.total() for c in counts)
    holders = Counter(term for c in counts for term in c)
    found = set()
    for item, text in enumerate(items):
        scores = []
        for doc, c in enumerate(counts):
            score = 0
            for term in terms(text):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                    length = 25 + 75 * c.total() * n // everything
                    score += weight * (10 ** 9 * c[term] // (1000 * c[term] + 8 * length))
            scores += [(-score, doc)] if score else []
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("at_once", [1 << 20, 300])
def test_search_ranks_as_scoring_every_document_does(spark, at_once):
    common = prose(1, 12).split()
    texts = [*ODD_TEXTS[:-1], *(" ".join([*common[:i % 12], prose(i % 90, 5 + i % 40)]) for i in range(600)), prose(1, 3000)]
    items = [None, "", "...", "One É", " ".join(common), prose(3, 9) + " " + prose(3, 9), "nowhere-else", prose(1, 40)]
    queries = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = search(documents(spark, texts), queries, k=10, max_query_bytes=at_once)
    assert {tuple(r) for r in found.collect()} == ranked(texts, items, 10)


def test_search_of_no_documents_finds_nothing(spark):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(documents(spark, ["one"]).limit(0), queries).count() == 0
    assert search(documents(spark, ["one"]), queries.limit(0)).count() == 0


def test_galloping_finds_the_rank_of_every_end():
    rng = np.random.default_rng(2)
    for n, m in [(0, 5), (1, 1), (50, 9000), (9000, 9100)]:
        needles, ends = (np.sort(rng.choice(40_000, size, replace=False)) for size in (n, m))
        assert np.array_equal(token_alignment.gallop(needles, ends), np.searchsorted(ends, needles))


def spelt(vocabulary, texts):
    return [[(i, vocabulary.pieces[i]) for i in ids] for ids in vocabulary.encode(texts)]


def plain_alignment(a, b):
    """Groups and links of two lists of (id, bytes) by walking along both."""
    groups, links, i, j, end_a, end_b = [([], [])], [], 0, 0, len(a[0][1]), len(b[0][1])
    groups[0][0].append(a[0][0])
    groups[0][1].append(b[0][0])
    while True:
        links.append((a[i][0], b[j][0]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        i, j = i + step_a, j + step_b
        if step_a and step_b:
            if i == len(a):
                return groups, links
            groups.append(([], []))
        if step_a:
            end_a += len(a[i][1])
            groups[-1][0].append(a[i][0])
        if step_b:
            end_b += len(b[j][1])
            groups[-1][1].append(b[j][0])


@pytest.mark.parametrize("max_pairs", [token_alignment.MAX_PAIRS, 100])
def test_alignment_matches_a_walk_along_both_lists(spark, max_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    texts = [*ODD_TEXTS[:-1], "The end. <|endoftext|> <s> 漢字かな 👩‍👩‍👧", "a ▁ b", "x\x00y", " \n\n  two  spaces ",
             *(prose(i % 20, 60) for i in range(30)), prose(1, 20_000)]
    both = [spelt(v, [t or "" for t in texts]) for v in (
        token_alignment.byte_level_vocabulary(files[0]), token_alignment.piece_vocabulary(files[1]))]
    found = {}
    for doc, (text, a, b) in enumerate(zip(texts, *both, strict=True)):
        whole = text and all(b"".join(p for _, p in side) == b" " + text.encode() for side in (a, b))
        found[doc] = (a, b, *plain_alignment(a, b)) if whole else ([], [], [], [])
    counts = Counter(link for *_, links in found.values() for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = token_alignment.align_tokenizers(documents(spark, texts), *files, max_pairs=max_pairs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {doc: (
        len(a), len(b), len(groups), len(links),
        ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups),
        sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links),
    ) for doc, (a, b, groups, links) in found.items()}
    assert rows[-1].n_a and not found[texts.index("a ▁ b")][0]


def test_no_documents_have_no_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = documents(spark, ["x"]).limit(0)
    assert token_alignment.align_tokenizers(
        none, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def test_byte_level_ids_are_those_of_the_file(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    reader = tokenizers.Tokenizer.from_file(path)
    reader.encode_special_tokens = True
    texts = ["It's 12 o'clock <|endoftext|>", " \n\n  two  spaces ", "漢字 👩‍👩‍👧 É è\x0bx", prose(1, 500)]
    assert token_alignment.byte_level_vocabulary(path).encode(texts) == [
        reader.encode(" " + text, add_special_tokens=False).ids for text in texts]
