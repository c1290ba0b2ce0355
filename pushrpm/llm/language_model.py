"""A hierarchical Pitman-Yor language model that is trained and applied by Spark.

Every word is a dish, every token a customer. The tokens that follow a word sit
in that word's restaurant. Each table there sends one customer to a restaurant
shared by all previous words with the same last letter, which captures endings,
punctuation and the language. Its tables in turn send customers to the root,
which knows how likely a word is anywhere.

How many tables serve a word is not known and is sampled by Gibbs. Pairs of words
are seated first at one table each and then given the probabilities above them;
only their numbers of tables go up. In the shared restaurants a word's seating
depends on other words only through the number of tables in each. So tasks sample
their own words, and between passes only these totals, one number per letter, are
summed. The probabilities of all samples are averaged.

Most pairs of words are rare, so the pairs take nearly as much room as the texts.
Texts are therefore kept as blocks of about a million tokens that number their
words. What a block must know about its pairs and words, it asks by their hashes.
Each bucket, a range of hashes, answers all blocks in the order of their questions,
so that a pair is sent once, as one compressed hash, and answers need no keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushrpm.llm.storage import materialize, temporary_tables
from pushrpm.llm.word_hashes import hash_words, mixed, slices

CONTEXTS = 256
END = 0
STRENGTH = 1.0
SMOOTHING = 0.1
BLOCK_TOKENS = 1 << 20
BUCKET_TOKENS = 1 << 21
COPIED_TEXTS = 1000
PARTS = 3
_LETTER = np.uint64(CONTEXTS - 1)


def _pack(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then their second ones and so on, without those that are always zero."""
    values = np.ascontiguousarray(values)
    largest = int(values.view(f"u{values.itemsize}").max(initial=0))
    used = max(1, -(-largest.bit_length() // 8))
    places = values.view(np.uint8).reshape(-1, values.itemsize)
    return b"".join([bytes([used]), *(np.ascontiguousarray(places[:, k]) for k in range(used))])


def _unpack(data: pa.Scalar | pa.Buffer, kind: type) -> np.ndarray:
    packed = np.frombuffer(data if isinstance(data, pa.Buffer) else data.as_buffer(), np.uint8)
    planes = packed[1:].reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    for k, plane in enumerate(planes):
        values[:, k] = plane
    return values.view(kind).ravel()


def _pack_rounded(values: np.ndarray) -> bytes:
    """Numbers of 32 bits whose last eight are zero: these would be noise of the sampling, which doesn't compress."""
    bits = values.astype(np.float32).view(np.uint32)
    return _pack((bits + np.uint32(128)) & ~np.uint32(255))


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes: the first one, then all differences, whose upper bytes are zero."""
    return keys[:1].tobytes() + _pack(np.diff(keys))


def _unpack_keys(data: pa.Scalar) -> np.ndarray:
    packed = data.as_buffer()
    if packed.size < 8:
        return np.zeros(0, np.uint64)
    return np.cumsum(np.append(np.frombuffer(packed[:8], np.uint64), _unpack(packed[8:], np.uint64)), dtype=np.uint64)


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit numbers in ascending order and their places, equal ones as they stand.

    Numbers sort much faster than their places do, so each place is sorted as the
    last bits of its number. The few numbers that differ only there are put right after.
    """
    bits, free = len(keys).bit_length(), 64 - int(keys.max(initial=0)).bit_length()
    last = np.uint64((1 << bits) - 1)
    marked = (keys << np.uint64(free) if free < 64 else keys) & ~last
    marked |= np.arange(len(keys), dtype=np.uint64)
    marked.sort()
    order = (marked & last).astype(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():
        right = np.argsort(found, kind="stable")
        return found[right], order[right]
    return found, order


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct numbers in ascending order, where each stands first, and which of them each number is."""
    found, order = _sorted(keys)
    new = np.append(True, found[1:] != found[:-1])[:len(keys)]
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return found[new], order[new], at


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of some texts, about a million at a time, and the doc_id of each text.

    A word is its hash with its last letter in the lowest byte. Each text ends
    with a token of its own, which also stands before the first word of the next.
    """
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for start in range(0, len(batch), COPIED_TEXTS):
            copied = batch.slice(start, COPIED_TEXTS)
            ids = copied["doc_id"].to_numpy(zero_copy_only=False)
            for first, part in slices([x or b"" for x in copied["text"].cast(pa.binary()).to_pylist()]):
                words, owner, last = hash_words(part)
                ends = np.searchsorted(owner, np.arange(len(part)), "right")
                parts.append((np.insert(words & ~_LETTER | last, ends, END), ids[first:first + len(part)]))
                if sum(len(p[0]) for p in parts) >= BLOCK_TOKENS:
                    full, parts = zip(*parts, strict=True), []
                    yield tuple(map(np.concatenate, full))
    if parts:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as rows of many: their ``docs``, distinct ``words``, and for each token the number of its ``word``."""
    for named, ids in _tokens(batches):
        words, _, tokens = _distinct(named)
        # Words are told apart by their hashes alone, so that a last letter can take the lowest byte's place.
        new = _firsts(words)
        if len(new) < len(words):
            words, tokens = words[new], (np.searchsorted(new, np.arange(len(words)), "right") - 1)[tokens]
        block = {"docs": [_pack(ids)], "words": [_pack_keys(words)], "word": [_pack(tokens.astype(np.uint32))],
                 "size": [len(tokens)]}
        del named, ids, words, tokens
        yield pa.RecordBatch.from_pydict(block)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")


def _blocks(docs: DataFrame) -> DataFrame:
    """The texts in blocks of about a million tokens."""
    return _texts(docs).mapInArrow(_numbered, "docs binary, words binary, word binary, size long").withColumn(
        "block", F.monotonically_increasing_id())


def _firsts(letters: np.ndarray) -> np.ndarray:
    """Where a new word begins among sorted hashes with a letter in their lowest byte."""
    words = letters & ~_LETTER
    return np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])


@dataclass
class _Pairs:
    """The distinct pairs of a word and the one before it in a block, in the order of their hashes (``keys``).

    ``word`` and ``previous`` number the block's ``words``; ``n`` says how often the pair occurs.
    """

    words: np.ndarray
    word: np.ndarray
    previous: np.ndarray
    n: np.ndarray
    keys: np.ndarray

    @classmethod
    def read(cls, row: dict[str, pa.Scalar]) -> _Pairs:
        words = _unpack_keys(row["words"])
        word, previous, n = (_unpack(row[name], np.uint32) for name in ("word", "previous", "n"))
        return cls(words, word, previous, n, _pair_keys(words, word, previous))

    @cached_property
    def after_letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct words with the letter before them in their lowest byte, and which of these each pair has."""
        letters, _, at = _distinct(_after_letters(self.words, self.word, self.previous))
        return _named(self.words, letters), at


def _after_letters(words: np.ndarray, word: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Words by their number in the block, with the letter before them in the lowest byte."""
    return word.astype(np.uint64) * np.uint64(CONTEXTS) | (words & _LETTER)[previous]


def _named(words: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The same with the words' hashes in place of their numbers, which keeps their order."""
    return (words & ~_LETTER)[letters // np.uint64(CONTEXTS)] | letters & _LETTER


def _pair_keys(words: np.ndarray, word: np.ndarray, previous: np.ndarray) -> np.ndarray:
    return mixed(mixed(words)[previous] + words[word])


def _pair_up(row: dict[str, pa.Scalar]) -> tuple[_Pairs, np.ndarray]:
    """The pairs in a block of texts, and an order that brings the tokens of each together."""
    words, tokens = _unpack_keys(row["words"]), _unpack(row["word"], np.uint32)
    before = np.roll(tokens, 1)
    keys = _pair_keys(words, tokens, before)
    keys, order = _sorted(keys)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    firsts = order[starts]
    return _Pairs(words, tokens[firsts], before[firsts], np.diff(starts, append=len(keys)), keys[starts]), order


def _paired_blocks(docs: DataFrame) -> DataFrame:
    """The same blocks with the distinct pairs of their texts in place of the tokens.

    One function does both, as a second one would run beside the first in a Python process of its own.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(_numbered(batches)):
            pairs, _ = _pair_up(row)
            yield pa.RecordBatch.from_pydict({
                "size": [row["size"].as_py()], "words": [row["words"].as_py()], "word": [_pack(pairs.word)],
                "previous": [_pack(pairs.previous)], "n": [_pack(pairs.n.astype(np.uint32))]})

    return _texts(docs).mapInArrow(pair, "size long, words binary, word binary, previous binary, n binary").withColumn(
        "block", F.monotonically_increasing_id())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch[name][i] for name in batch.schema.names}


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _deal(keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray], **fixed: int | None) -> pa.RecordBatch:
    """One row for each bucket that some of the sorted keys belong to, with its part of the columns."""
    cuts = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[i], cuts[i + 1]) for i in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int64)), *(pa.array([x] * len(used), pa.int64()) for x in fixed.values()),
         pa.array([_pack_keys(keys[x]) for x in parts], pa.binary()),
         *(pa.array([_pack(column[x]) for x in parts], pa.binary()) for column in columns.values())],
        ["bucket", *fixed, "keys", *columns])


def _answered(blocks: DataFrame, **answers: DataFrame) -> DataFrame:
    """The blocks with a column for each table of answers, which holds those of all buckets in order."""
    for name, found in answers.items():
        parts = F.array_sort(F.collect_list(F.struct("bucket", *(x for x in found.columns if x not in ("block", "bucket")))))
        blocks = blocks.join(found.groupBy("block").agg(parts.alias(name)), "block")
    return blocks


def _parts(*tables: DataFrame) -> Iterator[list[DataFrame]]:
    """A third of the blocks at a time, with their answers: these are shuffled to meet, which so takes less disk."""
    for part in range(PARTS):
        yield [table.filter(F.col("block") % PARTS == part) for table in tables]


def _joined(parts: pa.Scalar, name: str, kind: type) -> np.ndarray:
    return np.concatenate([_unpack(x, kind) for x in parts.values.field(name)])


def _count_pairs(blocks: DataFrame, buckets: int) -> DataFrame:
    """How often the pairs of each block occur in all blocks.

    ``n`` is twice that number, plus one in a single block for each pair, which
    takes care of the pair. ``once`` and ``twice`` count pairs that occur so often.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs = _Pairs.read(row)
            yield _deal(pairs.keys, buckets, {"n": pairs.n}, block=row["block"].as_py())

    def add(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("block")
        keys = [_unpack_keys(x) for x in asked["keys"]]
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        _, firsts, at = _distinct(np.concatenate(keys))
        n = np.bincount(at, np.concatenate([_unpack(x, np.uint32) for x in asked["n"]])).astype(np.int64)
        answers = 2 * n[at]
        answers[firsts] += 1
        once, twice = (np.zeros(len(keys), np.int64) for _ in range(2))
        once[0], twice[0] = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
        return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                         "n": [_pack(x) for x in np.split(answers, cuts)], "once": once, "twice": twice})

    asked = blocks.drop("size").mapInArrow(ask, "bucket long, block long, keys binary, n binary")
    return materialize(asked.groupBy("bucket").applyInArrow(
        add, "block long, bucket long, n binary, once long, twice long"), "pair-counts", compression="zstd")


class Arrivals:
    """The customers of many dishes, who can be seated again and again.

    Dishes with the most customers come first, so those that still wait for some
    are always the first ones. A dish with a single customer has one table.
    """

    def __init__(self, customers: np.ndarray) -> None:
        self.one_table = np.minimum(customers, 1).astype(float)
        several = np.flatnonzero(customers > 1)
        self.dishes = several[np.argsort(-customers[several])]
        self.customers = customers[self.dishes]

    def waiting(self, seated: np.ndarray | int) -> np.ndarray:
        """How many dishes have more customers than these."""
        return np.searchsorted(-self.customers, -np.asarray(seated))

    def seat(self, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
        """Draw how many tables serve each dish when its customers arrive one after another.

        With i customers at t tables, the next opens a table with the probability
        pull / (pull + i - discount * t). The first 64 arrivals are drawn singly,
        later ones in blocks that double in length, so a very common word costs
        little more than a common one.
        """
        pull, found = pull[self.dishes], np.ones(len(self.dishes))
        for i, n in enumerate(self.waiting(np.arange(1, 64)).tolist(), 1):
            if not n:
                break
            p, tables = pull[:n], found[:n]
            tables += rng.random(n) * (p + i - discount * tables) < p
        seated = 64
        while n := int(self.waiting(seated)):
            until = np.minimum(self.customers[:n], 2 * seated)
            p, left = pull[:n], discount * found[:n]
            expected = p * np.log((until + p - left) / (seated + p - left))
            found[:n] += np.minimum(rng.poisson(expected), until - seated)
            seated *= 2
        tables = self.one_table.copy()
        tables[self.dishes] = found
        return tables


@dataclass(frozen=True)
class Restaurants:
    """Totals over all words: of tokens, of words, and of customers and tables by context.

    ``pairs`` has the hashes of all pairs of words and, as their ``weight``, the
    customers that each keeps after discounting its tables.
    """

    tokens: int
    words: int
    discount: float
    customers: np.ndarray
    tables: np.ndarray
    root_tables: float
    pairs: DataFrame | None = None

    def new_table(self) -> np.ndarray:
        """By context, the probability that a customer's word comes from the root."""
        return (STRENGTH + self.discount * self.tables) / (STRENGTH + self.customers)

    def new_word(self) -> float:
        """The parent's probability of each word that it has not seen."""
        customers = self.tables.sum()
        return (STRENGTH + self.discount * self.root_tables) / (STRENGTH + customers) / (self.words + 1)


def _sweep(row: dict[str, pa.Scalar], rooms: Restaurants, sweeps: int, burn_in: int) -> dict[str, np.ndarray]:
    """Sample the seating of the words in a row and average over the sweeps after ``burn_in``."""
    context, sizes = np.frombuffer(row["contexts"].as_buffer(), np.uint8), _unpack(row["sizes"], np.uint32)
    n, count = _unpack(row["seen"], np.int64), len(sizes)
    word, arrivals = np.repeat(np.arange(count), sizes), Arrivals(n)
    rng = np.random.default_rng(int(_unpack_keys(row["word"])[0]))
    d, fresh, customers = rooms.discount, rooms.new_word(), STRENGTH + rooms.tables.sum()
    room = STRENGTH + d * rooms.tables[context]
    tables = np.ones(len(n))
    parent, mean, root = np.zeros(count), np.zeros(len(n)), 0.0
    for sweep in range(sweeps):
        sent = np.bincount(word, tables, count)
        root_tables = Arrivals(sent).seat(np.full(count, fresh * customers), d, rng)
        likely = (sent - d * root_tables) / customers + fresh
        tables = arrivals.seat(room * likely[word], d, rng)
        if sweep >= burn_in:
            kept = sweeps - burn_in
            parent += likely / kept
            mean += tables / kept
            root += root_tables.sum() / kept
    return {"parent": parent, "own": (n - d * mean) / (STRENGTH + rooms.customers[context]),
            "tables": np.bincount(context, mean, CONTEXTS), "root": np.array([root])}


def _discount(once: int, twice: int) -> float:
    return min((once + 0.5) / (once + 2 * twice + 1), 0.95)


def train(docs: DataFrame, passes: int = 2, sweeps: int = 8, burn_in: int = 3) -> tuple[DataFrame, Restaurants]:
    """The model: a row per word (``word``, ``total``, ``opening``, ``parent``, ``contexts``, ``own``) and the totals.

    ``opening`` is the chance of a new table after the word, ``parent`` the
    word's probability in the root, ``own`` what each of ``contexts`` adds; the
    totals hold the pairs of words. An empty collection gives a model without words.
    """
    spark = docs.sparkSession
    with temporary_tables(spark):
        with temporary_tables(spark):
            blocks = materialize(_paired_blocks(docs), "word-pairs", compression="zstd")
            buckets = _buckets(blocks)
            counts = _count_pairs(blocks, buckets)
            seen = counts.agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("once", "twice"))).first()
            discount, counts = _discount(seen["once"], seen["twice"]), counts.select("block", "bucket", "n")
            with temporary_tables(spark):
                sums = [materialize(_seat_once(_answered(part, counts=n)), "block-sums", compression="zstd")
                        for part, n in _parts(blocks, counts)]
                words = _add_words(reduce(DataFrame.unionByName, sums), buckets, discount)
                model, rooms = _train_shared(words, passes, sweeps, burn_in)
                found = _look_up_words(blocks, model, rooms, buckets, keep=True)
            seated = reduce(DataFrame.unionByName, [
                materialize(_seat_pairs(_answered(part, counts=n, found=x), discount, sweeps - burn_in),
                            "seated-pairs", keep=True, compression="zstd")
                for part, n, x in _parts(blocks, counts, found)])
        words = _add_words(seated, buckets, discount)
        model, rooms = _train_shared(words, passes, sweeps, burn_in, by_word=True)
        pairs = materialize(seated.select("pairs", "weight"), "rated-pairs", keep=True, compression="zstd")
    return model, replace(rooms, pairs=pairs)


def _buckets(blocks: DataFrame, others: int = 0) -> int:
    """So many that the questions to each stay as few in a larger collection."""
    return 1 + ((blocks.agg(F.sum("size")).first()[0] or 0) + others) // BUCKET_TOKENS


SUMS = "letters binary, sent binary, total binary, after binary"


def _sums(pairs: _Pairs, sent: np.ndarray, tables: np.ndarray) -> dict[str, list[bytes]]:
    """What a block adds to its words: by letter before them the customers ``sent`` up, and two sums by word.

    ``total`` counts a word's tokens and ``after`` the tables in its restaurant;
    they stand with the first of the word's letters.
    """
    letters, at = pairs.after_letters
    total, after = (np.zeros(len(letters)) for _ in range(2))
    firsts = _firsts(letters)
    total[firsts] = np.bincount(pairs.word, pairs.n, len(pairs.words))
    after[firsts] = np.bincount(pairs.previous, tables, len(pairs.words))
    return {"letters": [_pack_keys(letters)], "sent": [_pack(np.bincount(at, sent).astype(np.int64))],
            "total": [_pack(total.astype(np.int64))], "after": [_pack(after)]}


def _seat_once(blocks: DataFrame) -> DataFrame:
    """The sums of all blocks when each pair has one table."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = _joined(row["counts"], "n", np.int64) & 1
            yield pa.RecordBatch.from_pydict(_sums(_Pairs.read(row), own, own))

    return blocks.mapInArrow(add, SUMS)


def _seat_pairs(blocks: DataFrame, discount: float, draws: int) -> DataFrame:
    """The pairs with their ``weight``, and the blocks' sums with the mean number of tables and the last one drawn.

    A pair seen once has one table whatever the rest of the model says.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs, n = _Pairs.read(row), _joined(row["counts"], "n", np.int64)
            own, n = n & 1, n >> 1
            likely, opening, total = _for_pairs(pairs, row["found"])
            again = np.flatnonzero((own == 1) & (n > 1))
            pull = (opening * (total + STRENGTH))[pairs.previous[again]] * likely[again]
            rng = np.random.default_rng(row["block"].as_py())
            sent, tables = own.copy(), own.astype(float)
            arrivals = Arrivals(n[again])
            drawn = [arrivals.seat(pull, discount, rng) for _ in range(draws)]
            sent[again], tables[again] = drawn[-1], np.mean(drawn, axis=0)
            kept = own == 1
            yield pa.RecordBatch.from_pydict({
                "pairs": [_pack_keys(pairs.keys[kept])],
                "weight": [_pack_rounded((n - discount * tables)[kept])], **_sums(pairs, sent, tables)})

    return blocks.mapInArrow(draw, "pairs binary, weight binary, " + SUMS)


def _add_words(sums: DataFrame, buckets: int, discount: float) -> DataFrame:
    """All words, those of a bucket in one row: each one's ``total``, the ``opening`` of its restaurant, its customers.

    Customers are ``seen`` after the letters in ``contexts``; ``sizes`` says how many of these each word has.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _deal(_unpack_keys(row["letters"]), buckets, {
                "sent": _unpack(row["sent"], np.int64), "total": _unpack(row["total"], np.int64),
                "after": _unpack(row["after"], np.float64)})

    def add(dealt: pa.Table) -> pa.Table:
        letters, _, at = _distinct(np.concatenate([_unpack_keys(x) for x in dealt["keys"]]))
        sent, total, after = (
            np.bincount(at, np.concatenate([_unpack(x, kind) for x in dealt[name]]))
            for name, kind in (("sent", np.int64), ("total", np.int64), ("after", np.float64)))
        firsts = _firsts(letters)
        total, after = np.add.reduceat(total, firsts), np.add.reduceat(after, firsts)
        return pa.table({
            "bucket": dealt["bucket"][:1], "words": [len(firsts)], "tokens": [int(total.sum())],
            "word": [_pack_keys(letters[firsts] & ~_LETTER)], "total": [_pack(total.astype(np.int64))],
            "opening": [_pack((STRENGTH + discount * after) / (STRENGTH + total))],
            "contexts": [(letters & _LETTER).astype(np.uint8).tobytes()],
            "sizes": [_pack(np.diff(firsts, append=len(letters)).astype(np.uint32))],
            "seen": [_pack(sent.astype(np.int64))]})

    dealt = sums.select("letters", "sent", "total", "after").mapInArrow(
        deal, "bucket long, keys binary, sent binary, total binary, after binary")
    return materialize(dealt.groupBy("bucket").applyInArrow(
        add, "bucket long, words long, tokens long, word binary, total binary, opening binary, "
             "contexts binary, sizes binary, seen binary"), "word-counts", compression="zstd")


def _train_shared(words: DataFrame, passes: int, sweeps: int, burn_in: int,
                  by_word: bool = False) -> tuple[DataFrame, Restaurants]:
    """Sample the restaurants of the last letters and the root, given the customers sent to them.

    The model has a row per word if it is the last one, else a row per bucket of words.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            context, n = np.frombuffer(row["contexts"].as_buffer(), np.uint8), _unpack(row["seen"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(CONTEXTS)), *(pa.array(np.bincount(context, x, CONTEXTS).astype(np.int64))
                                                  for x in (n, n > 0, n == 1, n == 2))],
                ["context", "n", "words", "once", "twice"])

    by_context = words.select("contexts", "seen").mapInArrow(
        describe, "context long, n long, words long, once long, twice long").groupBy("context").agg(
        *(F.sum(x).alias(x) for x in ("n", "words", "once", "twice"))).collect()
    customers, tables = np.zeros(CONTEXTS), np.zeros(CONTEXTS)
    for row in by_context:
        customers[row["context"]], tables[row["context"]] = row["n"], row["words"]
    once, twice = (sum(row[k] for row in by_context) for k in ("once", "twice"))
    n_words, n_tokens = words.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("words", "tokens"))).first()
    rooms = Restaurants(n_tokens, n_words, _discount(once, twice), customers, tables, float(n_words))

    def totals(batches: Iterator[pa.RecordBatch], rooms: Restaurants) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CONTEXTS + 1)
        for row in _rows(batches):
            found = _sweep(row, rooms, sweeps, burn_in)
            sums += np.concatenate([found["tables"], found["root"]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CONTEXTS + 1)), pa.array(sums)], ["room", "tables"])

    for _ in range(passes if n_words else 0):
        rows = (words.select("word", "contexts", "sizes", "seen")
                .mapInArrow(lambda batches, now=rooms: totals(batches, now), "room long, tables double")
                .groupBy("room").agg(F.sum("tables").alias("tables")).orderBy("room").collect())
        summed = np.array([row["tables"] for row in rows])
        rooms = replace(rooms, tables=summed[:CONTEXTS], root_tables=float(summed[CONTEXTS]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = _sweep(row, rooms, sweeps, burn_in)
            yield pa.RecordBatch.from_pydict({
                **{name: [row[name].as_py()] for name in ("bucket", "word", "total", "opening", "contexts", "sizes")},
                "parent": [_pack(found["parent"])], "own": [_pack(found["own"].astype(np.float32))]}).select(KNOWN_WORDS)

    if by_word:
        model = words.mapInArrow(lambda batches: _one_by_one(predict(batches)), MODEL)
    else:
        model = words.mapInArrow(predict, _KNOWN)
    return materialize(model, "language-model", by_word, compression="zstd"), rooms


MODEL = "word long, total long, opening double, parent double, contexts binary, own binary"
KNOWN_WORDS = ["bucket", "word", "total", "opening", "parent", "contexts", "sizes", "own"]
_KNOWN = "bucket long, " + ", ".join(f"{name} binary" for name in KNOWN_WORDS[1:])


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per word of the model from rows of many."""
    for row in _rows(batches):
        sizes = _unpack(row["sizes"], np.uint32)
        cuts = np.cumsum(sizes) - sizes
        yield pa.RecordBatch.from_arrays(
            [pa.array(_unpack_keys(row["word"]).view(np.int64)), pa.array(_unpack(row["total"], np.int64)),
             *(pa.array(_unpack(row[name], np.float64)) for name in ("opening", "parent")),
             _as_binary(np.frombuffer(row["contexts"].as_buffer(), np.uint8), cuts),
             _as_binary(_unpack(row["own"], np.float32).astype(np.float64), cuts)],
            ["word", "total", "opening", "parent", "contexts", "own"])


def _by_bucket(model: DataFrame, buckets: int) -> DataFrame:
    """Rows of many words, each of a single bucket, from a row per word."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, order = _sorted(batch["word"].to_numpy().view(np.uint64))
            batch = batch.take(pa.array(order))
            found = _bucket(words, buckets)
            for at in np.split(np.arange(len(words)), np.flatnonzero(np.diff(found)) + 1) if len(words) else ():
                part = batch.slice(at[0], len(at))
                contexts, sizes = _from_binary(part["contexts"], np.uint8)
                own, _ = _from_binary(part["own"], np.float64)
                numbers = (_pack(part[name].to_numpy()) for name in ("total", "opening", "parent"))
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                    int(found[at[0]]), _pack_keys(words[at]), *numbers, contexts.tobytes(),
                    _pack(sizes.astype(np.uint32)), _pack(own.astype(np.float32)))], KNOWN_WORDS)

    return model.mapInArrow(deal, _KNOWN)


def _as_binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose rows are the stretches of ``values`` between cuts."""
    offsets = (np.append(cuts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _from_binary(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and how many each row has (0 if null)."""
    _, offsets, data = column.buffers()
    cuts = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[cuts[0]:cuts[-1]].view(kind)
    return values, np.diff(cuts) // np.dtype(kind).itemsize


def _look_up_words(blocks: DataFrame, known: DataFrame, rooms: Restaurants, buckets: int,
                   keep: bool = False) -> DataFrame:
    """For the words of each block how ``likely`` they are after each letter, their ``opening`` and ``total``.

    The last two stand with the first of a word's letters.
    """
    new_table, new_word = rooms.new_table(), rooms.new_word()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, word = _unpack_keys(row["words"]), _unpack(row["word"], np.uint32)
            previous = _unpack(row["previous"], np.uint32) if "previous" in row else np.roll(word, 1)
            letters = np.sort(_after_letters(words, word, previous))
            letters = letters[np.append(True, letters[1:] != letters[:-1])]
            yield _deal(_named(words, letters), buckets, {}, block=row["block"].as_py())

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.zeros(0, kind), *(_unpack(x, kind) for x in known[name])])

        words = np.concatenate([np.zeros(0, np.uint64), *map(_unpack_keys, known["word"])])
        contexts = np.frombuffer(b"".join(known["contexts"].to_pylist()), np.uint8)
        seen = np.repeat(words, column("sizes", np.uint32)) | contexts
        (words, order), (seen, order_seen) = _sorted(words), _sorted(seen)
        own = np.append(column("own", np.float32)[order_seen], 0.0)
        # A last row stands for all words that training has not seen.
        parent, opening, total = (np.append(column(name, kind)[order], x) for name, kind, x in (
            ("parent", np.float64, new_word), ("opening", np.float64, 1.0), ("total", np.int64, 0)))
        answers: dict[str, list[bytes]] = {"likely": [], "opening": [], "total": []}
        for keys in map(_unpack_keys, asked["keys"]):
            word = _places(words, keys & ~_LETTER)
            likely = own[_places(seen, keys)] + new_table[keys & _LETTER] * parent[word]
            first = np.zeros(len(keys), bool)
            first[_firsts(keys)] = True
            answers["likely"].append(_pack_rounded(likely))
            answers["opening"].append(_pack_rounded(np.where(first, opening[word], 0)))
            answers["total"].append(_pack(np.where(first, total[word], 0).astype(np.int64)))
        return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                         **{name: pa.array(x, pa.binary()) for name, x in answers.items()}})

    asked = blocks.drop("docs", "size", "n").mapInArrow(ask, "bucket long, block long, keys binary")
    return materialize(asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(
        answer, "block long, bucket long, likely binary, opening binary, total binary"), "found-words", keep, compression="zstd")


def _places(among: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in a sorted array; the array's length for those that it lacks."""
    at = np.searchsorted(among, keys)
    return np.where(np.append(among, np.uint64(0))[at] == keys, at, len(among)) if len(among) else at


def _for_pairs(pairs: _Pairs, found: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How likely each pair's word is after the letter before it; of each word its opening and its total."""
    letters, at = pairs.after_letters
    firsts = _firsts(letters)
    return (_joined(found, "likely", np.float32).astype(float)[at],
            _joined(found, "opening", np.float32).astype(float)[firsts], _joined(found, "total", np.int64)[firsts])


def _look_up_pairs(blocks: DataFrame, known: DataFrame, buckets: int) -> DataFrame:
    """The ``weight`` of the pairs of each block, 0 for those that training has not seen."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _deal(_pair_up(row)[0].keys, buckets, {"weight": np.zeros(0, np.float32)}, block=row["block"].as_py())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _deal(_unpack_keys(row["pairs"]), buckets, {"weight": _unpack(row["weight"], np.float32)}, block=None)

    def answer(rows: pa.Table) -> pa.Table:
        known, asked = rows.filter(rows["block"].is_null()), rows.filter(rows["block"].is_valid())
        keys = np.concatenate([np.zeros(0, np.uint64), *map(_unpack_keys, known["keys"])])
        weight = np.concatenate([np.zeros(0, np.float32), *(_unpack(x, np.float32) for x in known["weight"])])
        keys, order = _sorted(keys)
        weight = np.append(weight[order], np.float32(0))
        return pa.table({
            "block": asked["block"], "bucket": asked["bucket"],
            "weight": pa.array([_pack(weight[_places(keys, _unpack_keys(x))]) for x in asked["keys"]], pa.binary())})

    layout = "bucket long, block long, keys binary, weight binary"
    rows = blocks.select("block", "words", "word").mapInArrow(ask, layout).unionByName(known.mapInArrow(deal, layout))
    return materialize(rows.groupBy("bucket").applyInArrow(answer, "block long, bucket long, weight binary"),
                       "found-pairs", compression="zstd")


def score(docs: DataFrame, model: DataFrame, rooms: Restaurants) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of smoothed word counts. Null and empty texts hold the end token only. Rows
    that repeat a doc_id are parts of one document, whose sums they share; rows
    without a doc_id are left out. The perplexity is 10 ** (-score / n_tokens).

    Blocks of texts ask for what they need to know, so neither the model nor
    the texts have to fit in one task.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]
    n_train, n_words = rooms.tokens, rooms.words

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs, order = _pair_up(row)
            tokens = _unpack(row["word"], np.uint32)
            likely, opening, total = _for_pairs(pairs, row["found"])
            weight = _joined(row["weights"], "weight", np.float32)
            likely = weight / (total + STRENGTH)[pairs.previous] + opening[pairs.previous] * likely
            model_score = np.empty(len(tokens))
            model_score[order] = np.repeat(np.log10(likely), pairs.n)
            base = np.log10((total + SMOOTHING) / (n_train + SMOOTHING * (n_words + 1)))
            starts = np.append(0, np.flatnonzero(tokens == END)[:-1] + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_unpack(row["docs"], np.int64)), pa.array(np.diff(starts, append=len(tokens))),
                 *(pa.array(np.add.reduceat(x, starts))
                   for x in ((total > 0).astype(np.int64)[tokens], base[tokens], model_score))],
                ["doc_id", *names])

    spark, sums = docs.sparkSession, []
    with temporary_tables(spark):
        blocks = materialize(_blocks(docs), "text-blocks", compression="zstd")
        buckets = _buckets(blocks, n_train)
        found = _look_up_words(blocks, _by_bucket(model, buckets), rooms, buckets)
        for part, words in _parts(blocks, found):
            with temporary_tables(spark):
                weights = _look_up_pairs(part, rooms.pairs, buckets)
                rated = _answered(part, weights=weights, found=words).mapInArrow(
                    rate, "doc_id long, n_tokens long, n_known long, base_score double, score double")
                sums.append(materialize(rated, "text-scores", keep=True))
        summed = reduce(DataFrame.unionByName, sums).groupBy("doc_id").agg(*(F.sum(x).alias(x) for x in names))
        return materialize(summed, "document-scores", keep=True)


def held_out(doc_id: Column, parts: int = 10) -> Column:
    """Whether a document is kept out of training: one in ``parts``, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % parts == 0
