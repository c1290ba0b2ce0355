"""Nearest vectors by inner product: a block matrix join over int8 codes.

Vectors are packed into blocks. Each block of queries meets each block of candidates
in a tile, where one matrix product of int8 codes estimates all inner products. The
length of what the codes leave out bounds the error, so each estimate is an interval.
Only pairs whose upper end reaches the k best so far are computed again from the
vectors themselves, in double precision, and go through a heap for each query. Heaps
of tasks are merged at the end. The result is exact, ties included.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushrpm.llm.storage import materialize

BLOCK = 2048
#: Candidate blocks that share one copy of the queries if the planner shuffles both.
BLOCKS_IN_STRIP = 8
#: Queries whose heaps a task holds; beyond it, they are handed on and begun anew.
MAX_HEAPS = 100_000
#: Pairs computed at a time in double precision.
PAIRS_AT_ONCE = 1 << 16
CODE_LIMIT = 127
PACKED = "size int, ids binary, vectors binary, codes binary, scales binary, errors binary, lengths binary"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that have an id and a vector which is not zero, null or partly so."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<float>"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)))


def first_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Rows without those whose vector ``k`` smaller ids have too.

    They lose every tie, so they can't be among the ``k`` nearest of anything.
    """
    among_copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    return vectors.withColumn("place", F.dense_rank().over(among_copies)).filter(F.col("place") <= k).drop("place")


def _quantised(vectors: np.ndarray) -> list[np.ndarray]:
    """Codes from -127 to 127, their scale, the length of what they leave out, and the vector's own length."""
    scales = np.abs(vectors).max(axis=1) / CODE_LIMIT
    codes = np.rint(vectors / scales[:, None])
    errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
    return [codes.astype(np.int8), scales, errors, np.linalg.norm(vectors, axis=1)]


def packed(vectors: DataFrame) -> DataFrame:
    """Rows of up to 2,048 vectors of one size, with their codes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch["vec_id"].to_numpy(), batch["vector"]
            values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            sizes = np.diff(offsets)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for part in np.split(rows, range(BLOCK, len(rows), BLOCK)):
                    block = values[offsets[part][:, None] + np.arange(size)]
                    arrays = [ids[part], block, *_quantised(block.astype(np.float64))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                        ["size", "ids", "vectors", "codes", "scales", "errors", "lengths"])

    return vectors.select("vec_id", "vector").mapInArrow(pack, PACKED)


class Block:
    """One side of a tile, unpacked from its row."""

    def __init__(self, row: dict, side: str) -> None:
        size = row["size"]
        self.ids, self.scales, self.errors, self.lengths = (
            np.frombuffer(row[f"{name}_{side}"], kind) for name, kind in
            (("ids", np.int64), ("scales", np.float64), ("errors", np.float64), ("lengths", np.float64)))
        self.vectors = np.frombuffer(row[f"vectors_{side}"], np.float32).reshape(-1, size)
        # Sums of products of codes are whole numbers, which this type holds exactly.
        exact = np.float32 if size * CODE_LIMIT ** 2 < 1 << 24 else np.float64
        self.codes = np.frombuffer(row[f"codes_{side}"], np.int8).reshape(-1, size).astype(exact)


def _survivors(queries: Block, others: Block, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a tile that may be among the ``k`` nearest of their query, whose k-th best so far is ``least``."""
    estimates = (queries.codes @ others.codes.T) * queries.scales[:, None] * others.scales
    # The codes' own length is at most that of the vector and of what they leave out together.
    bounds = ((queries.lengths + queries.errors)[:, None] * others.errors + queries.errors[:, None] * others.lengths)
    bounds += 1e-12 * queries.lengths[:, None] * others.lengths
    itself = queries.ids[:, None] == others.ids
    new = np.flatnonzero(np.isneginf(least))
    first = np.unique(others.ids, return_index=True)[1]
    if len(new) and len(first) > k:
        lower = np.where(itself[new], -np.inf, estimates[new] - bounds[new])[:, first]
        least = least.copy()
        least[new] = np.partition(lower, -k, axis=1)[:, -k]
    return np.nonzero((estimates + bounds >= least[:, None]) & ~itself)


def _push(heap: list[tuple[float, int]], entry: tuple[float, int], k: int) -> None:
    """Put a score and a negated id into a heap of the ``k`` best, each id once with its best score."""
    if len(heap) == k and entry <= heap[0]:
        return
    same = next((i for i, held in enumerate(heap) if held[1] == entry[1]), None)
    if same is not None:
        heap[same] = max(heap[same], entry)
        heapq.heapify(heap)
    elif len(heap) < k:
        heapq.heappush(heap, entry)
    else:
        heapq.heapreplace(heap, entry)


def _search_tiles(tiles: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score``: the ``k`` nearest of each query in the tiles of a task."""
    def hand_on(heaps: dict[int, list[tuple[float, int]]]) -> pa.RecordBatch:
        entries = [(query, -other, score) for query, heap in heaps.items() for score, other in heap]
        columns = zip(*entries, strict=True) if entries else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                queries, others = Block(row, "q"), Block(row, "c")
                held = [heaps.setdefault(query, []) for query in queries.ids.tolist()]
                least = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in held])
                pairs = _survivors(queries, others, least, k)
                for start in range(0, len(pairs[0]), PAIRS_AT_ONCE):
                    a, b = (side[start:start + PAIRS_AT_ONCE] for side in pairs)
                    scores = (queries.vectors[a].astype(np.float64) * others.vectors[b]).sum(axis=1)
                    for query, entry in zip(a.tolist(), zip(scores.tolist(), (-others.ids[b]).tolist(), strict=True),
                                            strict=True):
                        _push(held[query], entry, k)
                if len(heaps) > MAX_HEAPS:
                    yield hand_on(heaps)
                    heaps = {}
        yield hand_on(heaps)

    return tiles.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Both frames have ``vec_id`` and ``vector``, an array of single-precision
    numbers. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the inner product in double precision; equal scores come by ``vec_id``. A
    query doesn't find its own id. If there are fewer than ``k`` others, it
    finds them all.

    Vectors that are null, empty or zero, or hold a null or non-finite number,
    take no part, nor do rows without an id. Vectors of different sizes have no
    inner product and don't find each other. Rows that share an id count as one
    vector, as near as the nearest of them.
    """
    # One more than k, as a query leaves itself out.
    others = materialize(packed(first_copies(usable(vectors), k + 1)), "vector-blocks")
    asked = materialize(packed(usable(queries)), "query-blocks")
    strips = 1 + others.count() // BLOCKS_IN_STRIP
    left = others.select("size", *(F.col(c).alias(f"{c}_c") for c in others.columns[1:]),
                         F.pmod(F.xxhash64("ids"), F.lit(strips)).alias("strip"))
    right = asked.select("size", *(F.col(c).alias(f"{c}_q") for c in asked.columns[1:]),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(strips - 1).cast("long"))).alias("strip"))
    found = _search_tiles(left.join(right, ["size", "strip"]), k)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
