"""Quality rules, the rule classifier, mixing, sharding and URL rules."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pushrpm.llm import mixing, quality_rules, rule_classifier, sharding, url_filter
from tests.llm.texts import ODD_TEXTS, documents, prose


def repeated_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})


def test_text_statistics(spark):
    texts = [*ODD_TEXTS, "a b c a b c a", "x y z\nx y z\n\n \nx y z", "#$ <b> | & 100%", "a a a a a", "A!B! c"]
    found = quality_rules.with_statistics(documents(spark, texts), "doc_id").collect()
    for row in found:
        text = texts[row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), repeated_words(words)), text[:40]


def test_quality_rules_drop_junk_and_keep_prose(spark):
    # Junk of three kinds, invented for the test.
    good = [prose(k, 120) for k in range(60)]
    symbols = [prose(k, 80).replace(" ", "$$$ ") for k in range(5)]
    shouting = [prose(k, 80).upper().replace(" ", "!! ") for k in range(5)]
    docs = documents(spark, [*good, *symbols, *shouting, "all the same words " * 40, None, "short"])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(good)))
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_rule_classifier_on_held_out_documents(spark):
    texts = [prose(k, 90) if k % 3 else prose(k, 90).replace(" ", "$$$ ") for k in range(120)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(60)] + [(61, None), (None, 1)],
                                   "doc_id long, quality int")
    model = rule_classifier.fit(docs, labels, trees=5)
    scores = {r.doc_id: r.score for r in rule_classifier.with_features(docs, "doc_id")
              .withColumn("score", model.score()).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(60, 120))
    assert all(0 <= score <= 1 for score in scores.values())
    no_labels = rule_classifier.fit(docs, labels.limit(0))
    assert no_labels.rules == () and no_labels.intercept == 0


def shared_out(sizes, weights=mixing.WEIGHTS):
    """Targets by repeated resharing of what exceeds the caps."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 40, None: 7, "": 90}, {"x": 0, "y": 0}, {"only": 5}])
def test_source_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(shared_out(sizes))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    docs = documents(spark, [*ODD_TEXTS[:5], *(prose(k, rng.randint(1, 300)) for k in range(400))])
    taken, target = defaultdict(int), {}
    for r in mixing.copies_taken(docs).collect():
        taken[r.source] += len((r.text or "").split()) * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] for s in target)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_leaves_columns_with_its_own_names_alone(spark):
    docs = documents(spark, [prose(k, 20) for k in range(60)])
    names = ["target", "source_size", "copies", "rate", "seed", "row", "mixed_source", "a.b"]
    wide = docs.select("*", *(F.lit(-1).alias(name) for name in names))
    mixed = mixing.mix(wide)
    assert mixed.columns == wide.columns
    assert {tuple(r[name] for name in names) for r in mixed.collect()} == {(-1,) * len(names)}
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in mixing.mix(docs).collect())


def test_shards_and_slots(spark):
    docs = documents(spark, [*ODD_TEXTS, *map(str, range(2000))])
    rows = sharding.shard_slots(docs.unionByName(docs.limit(3)), sharding.even_tree()).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(slots) == 40 and max(map(len, slots.values())) < 100
    assert any(r.grown_shard == 40 for r in rows)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in rows)


def test_a_heavier_shard_moves_documents_only_towards_its_rack(spark):
    even = ((1.0, 1.0), (1.0, 1.0))
    before, after = sharding.ShardTree((even, even)), sharding.ShardTree((even, ((1.0, 1.0), (1.0, 3.0))))
    ids = spark.range(3000)
    moved = [(a.shard, b.shard) for a, b in zip(
        sharding.place(ids, before, "id").collect(), sharding.place(ids, after, "id").collect(), strict=True)
        if a.shard != b.shard]
    assert moved and all(new >= 4 for _, new in moved)


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def plain_verdict(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(r), r, v) for v, r in RULES for h, p in [(r[:r.index("/")], r[r.index("/"):])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules(spark):
    urls = [None, "", "no scheme.com/", "http://Example.COM/en/a?b#c", "https://www.example.com/en/", "http://a.net/es/x",
            "http://net/es/", "http://notnet/es/", "http://x.com", "http://x.com?/en/", "ftp://x.org/a://b.com/", "http:///en/"]
    rows = url_filter.match_urls(spark, spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [plain_verdict(u) for u in urls]


def test_equal_digests_are_told_apart():
    array = url_filter.DigestArray.of(RULES, hash_text=lambda rule: 7)
    found = array.longest_rules(["example.com", "x.org"], ["/en/", "/"])
    assert [array.text(i) if i >= 0 else None for i in found] == ["example.com/en/", None]
