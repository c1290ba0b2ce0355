"""Near-duplicate documents by HyperMinHash sketches.

Two documents are linked if they share at least 75% of their distinct five-word
shingles. Each document gets a HyperMinHash sketch: its shingle hashes are dealt
into buckets, and of the smallest hash in each bucket only the number of leading
zeros and the ten bits that follow are kept, 16 bits in all. Documents that agree
in a band of registers are candidates. The estimate from whole sketches drops most
of the false ones, and full shingle sets decide on the rest.

Large groups do not expand into all pairs. Documents with equal sets stand for
each other. Within a band's group all are compared with one member at a time. Of
the documents that are still apart then, only those pairs are looked at that share
one of their rarest shingles, as any two similar enough sets must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.llm.components import connected_components
from pushrpm.llm.storage import materialize, temporary_tables
from pushrpm.llm.word_hashes import mixed, shingle_sets, slices

MIN_PERCENT = 75
BUCKETS, BAND = 128, 4
MANTISSA_BITS = 10
#: How often two different hashes, the smallest of their buckets, give one register.
CHANCE_MATCH = 2.0 ** -MANTISSA_BITS / 3
SPREAD = 5.0
#: For each bucket the order in which it looks for a filled one if it is empty itself.
SUBSTITUTES = np.argsort(np.random.default_rng(20_13).random((BUCKETS, BUCKETS)), axis=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set of 64-bit hashes: 128 registers of 16 bits, 0 if empty."""
    sketch = np.zeros(BUCKETS, np.uint16)
    buckets = (shingles >> np.uint64(57)).astype(np.int64)
    filled, smallest = np.unique(buckets, return_index=True)
    rest = (shingles[smallest] << np.uint64(7)) >> np.uint64(11)
    zeros = 53 - np.frexp(rest.astype(np.float64))[1]
    after = (rest << (zeros + 1).astype(np.uint64)) & np.uint64(2 ** 53 - 1)
    mantissa = (after >> np.uint64(53 - MANTISSA_BITS)).astype(np.uint16)
    sketch[filled] = ((zeros + 1).astype(np.uint16) << MANTISSA_BITS) | mantissa
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key for each band of a sketch that is not empty.

    In a short text most buckets are empty. Each takes the register of another
    bucket then, so that a band always rests on four draws from the set and one
    shared phrase does not make two short texts candidates.
    """
    filled = sketch > 0
    dense = np.where(filled, sketch, sketch[SUBSTITUTES[np.arange(BUCKETS), filled[SUBSTITUTES].argmax(axis=1)]])
    packed = dense.reshape(-1, BAND).astype(np.uint64) @ (np.uint64(1) << np.arange(0, 16 * BAND, 16, np.uint64))
    return mixed(mixed(packed) + np.arange(len(packed), dtype=np.uint64))


def estimated_jaccard(a: np.ndarray, b: np.ndarray) -> tuple[float, int]:
    """The similarity that two sketches suggest, less chance matches, and the registers it rests on."""
    used = (a > 0) | (b > 0)
    n = int(used.sum())
    share = float((a[used] == b[used]).mean()) if n else 0.0
    return max(0.0, (share - CHANCE_MATCH) / (1 - CHANCE_MATCH)), n


def _encoded(texts: pa.Array) -> list[bytes]:
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's 128-bit fingerprint, and the sketch of every document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(_encoded(batch["text"]))
            prints = [np.array([s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()),
                 pa.array([registers(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "fingerprint", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, fingerprint binary, sketch binary")


def _band_members(sketches: DataFrame) -> DataFrame:
    """``band`` and ``doc_id``: the groups of documents that agree in a band."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(np.frombuffer(s, np.uint16)) for s in batch["sketch"].to_pylist()]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(k) for k in keys])
            flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(ids, pa.int64())], ["band", "doc_id"])

    return sketches.select("doc_id", "sketch").mapInArrow(explode, "band long, doc_id long")


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sketches do not rule out a link.

    A pair goes only if its estimate lies five standard deviations below the bound.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = MIN_PERCENT / 100
        for batch in batches:
            found = []
            for x, y in zip(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist(), strict=True):
                share, n = estimated_jaccard(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16))
                found.append(share >= bound - SPREAD * (bound * (1 - bound) / max(n, 1)) ** 0.5)
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    side = {k: sketches.select(F.col("doc_id").alias(k), F.col("sketch").alias(f"sketch_{k}")) for k in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(keep, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                firsts, seconds = _encoded(part["text_a"]), _encoded(part["text_b"])
                # A text is often in many pairs, one after another.
                distinct = list({*firsts, *seconds})
                sets = dict(zip(distinct, shingle_sets(distinct), strict=True))
                for x, y in ((sets[a], sets[b]) for a, b in zip(firsts, seconds, strict=True)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    found.append(both > 0 and 100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    texts = docs.select("doc_id", "text")
    firsts = materialize(texts.join(pairs.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
                         .select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "first-texts")
    seconds = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return materialize(pairs.join(seconds, "b").join(firsts, "a").mapInArrow(verify, "a long, b long"), "linked")


def _stars(members: DataFrame, seed: int) -> DataFrame:
    """Pairs of each band's members with one of them, unless the two are connected already.

    The first time that is the one which agrees with most documents over all
    bands: in a group of edited copies, the text that the others came from.
    """
    order = F.struct(F.xxhash64("doc_id", "band", F.lit(seed)) if seed else -F.col("agreements"), "doc_id", "component")
    star = members.groupBy("band").agg(F.min(order).alias("star"))
    return (members.join(star, "band").filter("component <> star.component")
            .select(F.least("doc_id", "star.doc_id").alias("a"), F.greatest("doc_id", "star.doc_id").alias("b"))
            .distinct())


def _shingles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``component``, the set's ``size`` and one ``shingle`` per row, for all distinct shingles."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(_encoded(batch["text"])):
                part, sets = batch.slice(start, len(texts)), shingle_sets(texts)
                sizes = np.array([len(s) for s in sets])
                owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(owner), part["component"].take(owner), pa.array(np.repeat(sizes, sizes)),
                     pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "component", "size", "shingle"])

    return docs.select("doc_id", "component", "text").mapInArrow(
        explode, "doc_id long, component long, size long, shingle long")


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) * 20)


def _pairs_by_rare_shingles(apart: DataFrame, docs: DataFrame) -> DataFrame:
    """All pairs ``a`` and ``b`` of different components that can be similar enough, and few others.

    Every set is put in one order: first the shingles that only one component
    has, then the others from rare to frequent. Sets of sizes x <= y are linked
    only if they share at least 3/7 (x + y) shingles. The first one that they
    share is followed by all the others, so it stands early in both sets: in
    the smaller within a seventh, in the larger within a quarter, and the later
    it stands there the smaller the other set must be. What a large group has
    in common stands late and makes no pairs.
    Different texts under one doc_id only move each other's shingles forward,
    which adds pairs but loses none.
    """
    shingles = materialize(_shingles(docs.join(apart, "doc_id")), "shingles")
    common = (shingles.groupBy("shingle")
              .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("frequency"))
              .filter("x < y").select("shingle", "frequency"))
    own = Window.partitionBy("doc_id")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("frequency", "shingle")) - 1
    early = materialize(shingles.join(common, "shingle").withColumn("place", place).filter("4 * place <= size"), "rare-shingles")
    smaller = early.filter("7 * place <= size").select(
        "shingle", _size_class(F.col("size")).alias("class"), F.struct("doc_id", "component", "size", "place").alias("s"))
    most = F.least("size", F.floor((4 * F.col("size") - 7 * F.col("place")) / 3))
    classes = F.sequence(_size_class(F.ceil(F.col("size") * 0.75)), _size_class(most))
    larger = early.select("shingle", F.explode(classes).alias("class"), F.struct("doc_id", "component", "size", "place").alias("l"))
    needed = 3 * (F.col("s.size") + F.col("l.size"))
    return (smaller.join(larger, ["shingle", "class"])
            .filter((F.col("s.component") != F.col("l.component")) & (F.col("s.size") <= F.col("l.size"))
                    & (7 * (F.col("s.size") - F.col("s.place")) >= needed)
                    & (7 * (F.col("l.size") - F.col("l.place")) >= needed))
            .select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b")).distinct())


def _all_links(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between distinct sets that connect all documents which similar sets connect.

    A round compares every member of a band's group with one of them, which
    connects most of a large group at a cost that grows with its size, not
    with its square. Bands whose members are connected then drop out. Rounds go
    on as long as each at least halves the number of components left.
    """
    bands = _band_members(sets)
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(bands.join(shared, "band"), "band-members")
    agreements = members.groupBy("doc_id").agg(F.sum("n").alias("agreements"))
    members = members.join(agreements, "doc_id").select("band", "doc_id", "agreements", F.col("doc_id").alias("component"))
    # All later steps need texts of these documents only, so the whole texts are shuffled once.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = materialize(texts.join(agreements, "doc_id", "left_semi"), "shared-band-texts")
    links, seed, before, left = None, 0, None, agreements.count()
    while before is None or 0 < left <= before / 2:
        found = _linked(materialize(_likely(_stars(members, seed), sets), "star-pairs"), docs)
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links)
        members = (members.drop("component").join(labels, F.col("doc_id") == F.col("node"), "left")
                   .select("band", "doc_id", "agreements", F.coalesce("component", "doc_id").alias("component")))
        apart = (members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                 .filter("x < y").select("band"))
        members = materialize(members.join(apart, "band"), "band-members")
        seed, before, left = seed + 1, left, members.select("component").distinct().count()
    rest = _pairs_by_rare_shingles(members.select("doc_id", "component").distinct(), docs)
    return links.unionByName(_linked(materialize(_likely(rest, sets), "other-pairs"), docs))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach; the document that
    has it is kept, the others of its group are not. Texts without words, null
    or empty, are linked with nothing and kept. Rows that repeat
    a doc_id are judged by their own texts: each gets the group of its text. A
    row without a doc_id is kept and has no component.
    """
    with temporary_tables(docs.sparkSession):
        return materialize(_groups(docs), "near-duplicate-groups", keep=True)


def _groups(docs: DataFrame) -> DataFrame:
    sketches = materialize(sketch_documents(docs), "sketches")
    sets = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("fingerprint", "n_shingles")
        .agg(F.min(F.struct("doc_id", "sketch")).alias("first"), F.count("*").alias("copies"))
        .select("fingerprint", "first.*", "copies"), "distinct-sets")
    labels = connected_components(_all_links(sets, docs))
    components = sets.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    found = F.coalesce("component_id", "doc_id")
    return sketches.join(components, "fingerprint", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose group keeps another document; columns stay as they are."""
    dropped = materialize(near_duplicate_groups(docs).filter("NOT kept").select("doc_id").distinct(), "duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
