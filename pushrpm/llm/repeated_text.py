"""Removal of long passages that occur more than once in a collection.

A byte goes if a string of 400 bytes that covers it also starts anywhere else,
in the same text or another. That is what a suffix array over all texts tells:
positions are ranked by the strings that start there, at growing lengths, and a
position drops out once its rank is unique.

Ranking every byte would need many times the disk that the texts take, so
starts are ranked in cells of up to 64 neighbours. Each 400-byte string has an
anchor, the position of its smallest 64-byte hash, and cells are laid out from
the anchors. Equal strings have their anchors in the same place and so lie in the
same place of a cell: no repeat is lost. Three rounds rank longer and longer strings:

1. The middle that all strings of a cell share. If its rank is unique, so are
   the strings, and the cell drops out.
2. The whole cell, from its first start to its last end. If it has an equal, all
   its strings are repeated.
3. In cells that are neither, at the edges of repeated passages, each 400-byte
   string by itself.

Ranks are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushrpm.llm.storage import materialize
from pushrpm.llm.word_hashes import SLICE_BYTES, StringHashes, mixed

LENGTH = 400
ANCHOR = 64
CELL = 64
STARTS = LENGTH - ANCHOR + 1
_PLACE_BITS = np.uint64(24)


def _encoded(texts: pa.Array) -> list[bytes]:
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Joined pieces of about a megabyte: bytes, and for each byte its text's number and place there.

    Only bytes at which a string of the wanted length starts inside its text
    count; the others have text number -1. A long text is cut into pieces that
    overlap, so that each string lies in exactly one.
    """
    held, owners, places, size = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), SLICE_BYTES):
            piece = text[at:at + SLICE_BYTES + length - 1]
            held.append(piece)
            owner = np.full(len(piece), i)
            owner[len(piece) - length + 1:] = -1
            owners.append(owner)
            places.append(np.arange(at, at + len(piece)))
            size += len(piece)
            if size >= SLICE_BYTES:
                yield np.frombuffer(b"".join(held), np.uint8), np.concatenate(owners), np.concatenate(places)
                held, owners, places, size = [], [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.concatenate(owners), np.concatenate(places)


def anchors(hashes: np.ndarray) -> np.ndarray:
    """For each string start the position of the smallest of the next hashes, the first if equal."""
    n = len(hashes)
    padded = np.full(-(-n // STARTS) * STARTS + STARTS, np.iinfo(np.uint64).max)
    padded[:n] = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
    blocks = padded.reshape(-1, STARTS)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:n], ahead[STARTS - 1:STARTS - 1 + n])
    return (smallest & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _cells(docs: DataFrame) -> DataFrame:
    """All cells: the ranks of their middle and of the whole, their text and their starts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for joined, owner, place in _pieces(_encoded(batch["text"]), LENGTH):
                strings = StringHashes(joined)
                at = np.arange(len(joined) - ANCHOR + 1)
                ranks = strings.of(at, at + ANCHOR)
                starts = np.flatnonzero(owner >= 0)
                anchor = anchors(ranks)[starts]
                cell = (anchor - starts) // CELL
                new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(cell, prepend=-1) != 0)
                                     | (np.diff(starts, prepend=-2) != 1))
                first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
                anchor, cell = anchor[new], cell[new].astype(np.uint64)
                middle = anchor - CELL * cell.astype(np.int64)
                core = mixed(strings.of(middle, middle - CELL + 1 + LENGTH) + cell)
                shape = ((anchor - first) * LENGTH + anchor - last).astype(np.uint64)
                whole = mixed(strings.of(first, last + LENGTH) + shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (core.view(np.int64), whole.view(np.int64),
                                           ids[owner[first]], place[first].astype(np.int32),
                                           (last - first + 1).astype(np.int32))],
                    ["core", "whole", "doc_id", "start", "n"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "core long, whole long, doc_id long, start int, n int")


def _more_than_one(rows: DataFrame, rank: str) -> DataFrame:
    """The values of a rank that stand at two places or more."""
    return rows.groupBy(rank).agg(F.count("*").alias("places")).filter("places > 1").select(rank)


def _single_strings(cells: DataFrame, docs: DataFrame) -> DataFrame:
    """Every 400-byte string of the given cells: its rank, text and start."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc_id, found in zip(_encoded(batch["text"]), batch["doc_id"].to_pylist(),
                                           batch["cells"].to_pylist(), strict=True):
                starts = np.array([x["start"] for x in found])
                sizes = np.array([x["n"] for x in found])
                parts = [text[s:s + n + LENGTH - 1] for s, n in zip(starts, sizes, strict=True)]
                offsets = np.cumsum([0, *map(len, parts[:-1])])
                step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = np.repeat(offsets, sizes) + step
                ranks = StringHashes(np.frombuffer(b"".join(parts), np.uint8)).of(at, at + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranks.view(np.int64)), pa.array(np.full(len(at), doc_id)),
                     pa.array((np.repeat(starts, sizes) + step).astype(np.int32))], ["string", "doc_id", "start"])

    listed = cells.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("cells"))
    return docs.select("doc_id", "text").join(listed, "doc_id").mapInArrow(
        rank, "string long, doc_id long, start int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where 400-byte strings start that also start elsewhere: ``doc_id``, ``start``, ``n`` starts in a row.

    Each ``doc_id`` must name one text; equal rows are copies of it.
    """
    cells = materialize(_cells(docs), "cells")
    left = materialize(cells.join(_more_than_one(cells, "core"), "core", "left_semi"), "repeated-cores")
    wholes = left.groupBy("core", "whole").agg(
        F.count("*").alias("places"), F.min(F.struct("doc_id", "start", "n")).alias("example"))
    wholes = materialize(wholes, "whole-cells")
    repeated = left.join(wholes.filter("places > 1").select("whole"), "whole", "left_semi")
    # A cell equal to others stands for them when single strings are compared with it.
    unsure = wholes.join(wholes.filter("places = 1").select("core").distinct(), "core", "left_semi")
    strings = materialize(_single_strings(unsure.select("example.*"), docs), "single-strings")
    single = strings.join(_more_than_one(strings, "string"), "string", "left_semi")
    return repeated.select("doc_id", "start", "n").unionByName(single.select("doc_id", "start", F.lit(1).alias("n")))


def _text_key(docs: DataFrame) -> Column:
    """What tells one text from another: ``doc_id`` where it can, else a hash of the id and the text.

    Equal rows share a key, which is right, as the same bytes go from each.
    """
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1 OR doc_id IS NULL")
    return F.col("doc_id") if unclear.isEmpty() else F.xxhash64("doc_id", "text")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept_text`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Texts are taken as UTF-8 bytes, a null text as empty. What is repeated is
    judged on the texts as given, so all copies of a passage go. Every row is a
    document of its own, also if its ``doc_id`` is null or repeated.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept, spans = _encoded(batch["text"]), [], []
            for text, found in zip(texts, batch["found"].to_pylist(), strict=True):
                change = np.zeros(len(text) + 1, np.int32)
                for x in found or ():
                    change[x["start"]] += 1
                    change[x["start"] + x["n"] + LENGTH - 1] -= 1
                removed = np.cumsum(change)[:-1] > 0
                kept.append(np.frombuffer(text, np.uint8)[~removed].tobytes())
                spans.append(int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()))
            sizes = np.array([len(x) for x in texts])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(sizes),
                 pa.array(sizes - np.array([len(x) for x in kept])), pa.array(spans, pa.int64())],
                ["doc_id", "kept_text", "n_bytes", "n_removed", "n_spans"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("key", _text_key(docs))
    spans = repeated_spans(docs.select(F.col("key").alias("doc_id"), "text"))
    found = materialize(spans.groupBy(F.col("doc_id").alias("key")).agg(
        F.collect_list(F.struct("start", "n")).alias("found")), "repeated-spans")
    return docs.join(found, "key", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, kept_text binary, n_bytes long, n_removed long, n_spans long")
