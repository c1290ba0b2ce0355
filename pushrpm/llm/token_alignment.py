"""Where the tokens of two tokenizers meet: aligned groups and overlapping pairs.

Both tokenizers cut the same bytes. An offset at which tokens of both end splits
the text into groups, the smallest parts that both express in whole tokens. Such
offsets are found by a galloping intersection: the shorter list of token ends
searches the longer one. The rank of an end in the other list also tells which
tokens a token overlaps, so no pair is tried that doesn't overlap.

Texts are encoded once and kept as token ids. The counts of overlapping pairs over
the whole collection come from them, and a last pass looks the counts up.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.llm.storage import materialize
from pushrpm.llm.word_hashes import slices

#: Pairs of token ids whose counts a task holds at a time: 17 bytes each, and about 34 while they are sent.
MAX_PAIRS = 4_000_000
SLICE_BYTES = 1 << 20
#: The split of texts into words that byte-level vocabularies of this kind are made for.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Vocabulary(NamedTuple):
    """A tokenizer: ``encode`` turns texts into lists of ids; ``pieces`` has the bytes of each id."""

    encode: object
    pieces: list[bytes]

    @property
    def lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.pieces])


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary in a tokenizer JSON file, for texts with a space before them.

    Ids follow the order of the merges in such files, so they serve as ranks.
    Special tokens get no entry: their strings are plain text.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["id"] for token in stored["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if i not in special}
    encoding = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], pieces)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A sentence piece model, which puts the space before a text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pieces)


def gallop(needles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of ``ends`` lie below each needle; both ascend.

    Every 4096th needle is searched first, then those halfway between, and so
    on. Each starts where its left neighbour was found. Steps of 1, 2, 4 ...
    soon pass its place, and a binary search ends the last step. All needles of
    a round take their steps together.
    """
    ranks = np.zeros(len(needles), np.int64)
    padded = np.append(ends, np.iinfo(np.int64).max)
    for stride in (1 << k for k in range(12, -1, -1)):
        todo = np.arange(0 if stride == 4096 else stride, len(needles), 4096 if stride == 4096 else 2 * stride)
        place = np.zeros(len(todo), np.int64) if stride == 4096 else ranks[todo - stride]
        going = np.flatnonzero(padded[place] < needles[todo])
        target, high, step = needles[todo[going]], place[going], 1
        while len(going):
            low, high, step = high + 1, np.minimum(high + step, len(ends)), 2 * step
            below = padded[high] < target
            place[going[~below]] = _bisect(padded, target[~below], low[~below], high[~below])
            going, target, high = going[below], target[below], high[below]
        ranks[todo] = place
    return ranks


def _bisect(ends: np.ndarray, targets: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The first place from ``low`` to ``high`` whose end isn't below the target, which that at ``high`` never is."""
    while np.any(low < high):
        middle = (low + high) // 2
        below = ends[middle] < targets
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


class Alignment(NamedTuple):
    """Groups and links of two token lists that cut the same bytes.

    ``cuts_a`` and ``cuts_b`` count the tokens up to the end of each group. Link
    ``i`` says that tokens ``link_a[i]`` and ``link_b[i]`` overlap.
    """

    cuts_a: np.ndarray
    cuts_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Align two lists of tokens, given by their lengths in bytes, none of them 0."""
    if len(lengths_a) > len(lengths_b):
        cuts_b, cuts_a, link_b, link_a = align(lengths_b, lengths_a)
        return Alignment(cuts_a, cuts_b, link_a, link_b)
    shorter, longer = np.cumsum(lengths_a), np.cumsum(lengths_b)
    last = gallop(shorter, longer)
    meets = longer[last] == shorter if len(longer) else np.zeros(0, bool)
    first = np.append(0, last + meets)[:-1]
    overlaps = last - first + 1
    before = np.cumsum(overlaps) - overlaps
    link_a = np.repeat(np.arange(len(last)), overlaps)
    return Alignment(np.flatnonzero(meets) + 1, last[meets] + 1, link_a,
                     np.arange(len(link_a)) + np.repeat(first - before, overlaps))


def _id_type(size: int) -> np.dtype:
    return np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)


def _packed(lists: list[list[int]], size: int) -> pa.Array:
    return pa.array([array(_id_type(size).char, ids).tobytes() for ids in lists], pa.binary())


def _unpacked(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column in one list, and where each row's begin and end in it."""
    dtype = _id_type(size)
    rows = column.to_pylist()
    return (np.frombuffer(b"".join(rows), dtype).astype(np.int64),
            np.cumsum([0, *(len(row) // dtype.itemsize for row in rows)]))


def encode(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``doc_id`` and the packed token ids ``a`` and ``b`` of each text.

    Both are empty if the text is null or empty, or if the tokens of either
    tokenizer don't spell it with a space before it.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = byte_level_vocabulary(byte_level_file), piece_vocabulary(piece_file)
        for batch in batches:
            for first, spelt in slices([b" " + (text or b"") for text in batch["text"].cast(pa.binary()).to_pylist()]):
                lists = [vocabulary.encode([text[1:].decode() for text in spelt]) for vocabulary in both]
                for i, text in enumerate(spelt):
                    if text == b" " or any(b"".join(map(v.pieces.__getitem__, ids[i])) != text
                                           for v, ids in zip(both, lists, strict=True)):
                        lists[0][i] = lists[1][i] = []
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(spelt)),
                     *(_packed(ids, len(v.pieces)) for v, ids in zip(both, lists, strict=True))], ["doc_id", "a", "b"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tokens, "doc_id long, a binary, b binary")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about a megabyte of token ids each, or one text if that has more."""
    sizes = np.cumsum([len(row) for row in batch["a"].to_pylist()])
    start = 0
    while start < len(batch):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def pair_counts(encoded: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``a``, ``b`` and ``n``: how many links the collection has between two ids, and whether that is ``b``'s ``best``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = byte_level_vocabulary(byte_level_file), piece_vocabulary(piece_file)
        lengths = one.lengths, two.lengths
        for batch in batches:
            found = []
            for part in _slices(batch):
                a, _ = _unpacked(part["a"], len(one.pieces))
                b, _ = _unpacked(part["b"], len(two.pieces))
                links = align(lengths[0][a], lengths[1][b])
                found.append(a[links.link_a] * len(two.pieces) + b[links.link_b])
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*divmod(pairs, len(two.pieces)), n)], ["a", "b", "n"])

    counts = encoded.select("a", "b").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(
        F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def _groups_as_text(a: np.ndarray, b: np.ndarray, found: Alignment, text_ends: np.ndarray, numbers: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """``1,2|3;4|5,6`` for all texts of a slice in one run of bytes, and where each text begins and ends in it.

    ``text_ends`` counts the tokens of both kinds up to each text's begin and
    end. ``numbers`` has the digits of every id, in rows filled up with zeros.
    """
    digits = numbers.shape[1]
    starts = [np.append(0, cuts) for cuts in (found.cuts_a, found.cuts_b)]
    in_groups = [np.diff(s) for s in starts]
    place_a = np.arange(len(a)) + np.repeat(starts[1][:-1], in_groups[0])
    place_b = np.arange(len(b)) + np.repeat(starts[0][1:], in_groups[1])
    rows = np.full((len(a) + len(b), digits + 1), ord(","), np.uint8)
    rows[place_a, :digits], rows[place_b, :digits] = numbers[a], numbers[b]
    rows[place_a[found.cuts_a - 1], digits] = ord("|")
    rows[place_b[found.cuts_b - 1], digits] = ord(";")
    rows[text_ends[text_ends > 0] - 1, digits] = 0
    used = rows.ravel() > 0
    texts = [used[start * (digits + 1):end * (digits + 1)] for start, end in zip(text_ends, text_ends[1:], strict=False)]
    return rows.ravel()[used], np.cumsum([0, *map(np.count_nonzero, texts)])


def _with_sums(encoded: DataFrame, counts: pa.Table, byte_level_file: str, piece_file: str, last: bool) -> DataFrame:
    """Add the counts of one part of all pairs to each text's ``n_best`` and ``count_sum``.

    The last part's pass returns the alignment in place of the token ids.
    """
    table = counts.sort_by([("pair", "ascending")])
    # A last entry of its own keeps every search inside the arrays.
    held = encoded.sparkSession.sparkContext.broadcast(
        [np.append(table[name].to_numpy(), end) for name, end in (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", 0))])
    kept = ["doc_id", "a", "b", "n_best", "count_sum"]
    described = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = byte_level_vocabulary(byte_level_file), piece_vocabulary(piece_file)
        lengths, sizes = (one.lengths, two.lengths), (len(one.pieces), len(two.pieces))
        pairs, n, best = held.value
        numbers = np.array([str(i) for i in range(max(sizes))], "S")
        numbers = numbers.view(np.uint8).reshape(len(numbers), -1)
        for batch in batches:
            for part in _slices(batch):
                a, ends_a = _unpacked(part["a"], sizes[0])
                b, ends_b = _unpacked(part["b"], sizes[1])
                found = align(lengths[0][a], lengths[1][b])
                keys = a[found.link_a] * sizes[1] + b[found.link_b]
                place = np.searchsorted(pairs, keys)
                known = pairs[place] == keys
                link_ends = np.searchsorted(found.link_a, ends_a)
                so_far = [np.append(0, np.cumsum(values[place] * known)) for values in (best, n)]
                sums = [pa.array(part[name].to_numpy() + np.diff(total[link_ends]))
                        for name, total in zip(("n_best", "count_sum"), so_far, strict=True)]
                if not last:
                    yield pa.RecordBatch.from_arrays([part["doc_id"], part["a"], part["b"], *sums], kept)
                    continue
                text, offsets = _groups_as_text(a, b, found, ends_a + ends_b, numbers)
                strings = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(text))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(ends_a)), pa.array(np.diff(ends_b)),
                     pa.array(np.diff(np.searchsorted(found.cuts_a, ends_a, "right"))), pa.array(np.diff(link_ends)),
                     strings.cast(pa.string()), *sums], described)

    return encoded.select(*kept).mapInArrow(
        look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
        if last else "doc_id long, a binary, b binary, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """The aligned tokens of each row of ``docs``, and how common its links are in the collection.

    Takes a byte-level BPE vocabulary (a) and a sentence piece model (b); both
    files must lie at the same path on every executor. Returns ``doc_id``, the
    numbers of tokens ``n_a`` and ``n_b``, of groups and of links (pairs of
    tokens that overlap), and ``groups`` as text: ``1,2|3;4|5,6`` says that
    tokens 1 and 2 of a cover the same bytes as token 3 of b, then 4 the same as
    5 and 6. A link's count is that of its two ids over all documents:
    ``count_sum`` adds up the counts of a text's links, and ``n_best`` says how
    many of these counts are the highest that the b id has with any a id.

    A text that is null, empty, or not spelt by the tokens has none: zeros and
    empty groups. Each row is a document of its own, whatever its doc_id.

    Tasks hold the counts of at most ``max_pairs`` pairs. If there are more, they
    are taken in parts, and each part takes a pass over the token ids.
    """
    encoded = materialize(encode(docs, byte_level_file, piece_file), "token-ids", compression="zstd")
    counts = materialize(pair_counts(encoded, byte_level_file, piece_file), "pair-counts")
    size = len(piece_vocabulary(piece_file).pieces)
    parts = max(1, -(-counts.count() // max_pairs))
    summed = encoded.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        held = counts.filter(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part).select(
            (F.col("a") * size + F.col("b")).alias("pair"), "n", F.col("best").cast("long")).toArrow()
        summed = _with_sums(summed, held, byte_level_file, piece_file, part == parts - 1)
        if part < parts - 1:
            summed = materialize(summed, "token-ids", compression="zstd")
    return summed
