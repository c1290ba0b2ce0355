"""Placement of documents in shards by a hierarchical weighted hash tree.

The tree has three levels: regions, racks and shards. A document walks down
from the root. At each level every child draws a number from the document's
key and the child's name, scaled by the child's weight, and the smallest draw
wins. A child wins a share of the keys equal to its share of the weight.
Changing a weight moves documents only into or out of the subtree that
changed, because the draws of all other children stay as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pushrpm.llm.storage import materialize
from pushrpm.llm.text_columns import let

ROW_OVERHEAD = 16
BLOCKS = 1024


@dataclass(frozen=True)
class ShardTree:
    """Weights of the shards by region and rack: ``regions[i][j][k]`` is one shard's weight.

    Shards are numbered from 0 in the order in which the tree lists them.
    """

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @property
    def n_shards(self) -> int:
        return sum(len(rack) for region in self.regions for rack in region)

    def grown(self, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, opened as a region of its own.

        The root is then the only node with a changed child, so the new shard
        takes documents from all others and nothing else moves.
        """
        return ShardTree((*self.regions, ((weight,),)))


def even_tree(regions: int = 5, racks: int = 2, shards: int = 4) -> ShardTree:
    """A tree of equal weights; the default holds 40 shards."""
    return ShardTree(((((1.0,) * shards),) * racks,) * regions)


def _pick(key: Column, level: str, children: Column) -> Column:
    """The child with the smallest weighted draw; children are structs of name, weight and more."""
    def draw(child: Column) -> Column:
        # 53 bits of the hash, moved off zero, as a uniform number in (0, 1)
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["name"]), 11)
        uniform = (bits.cast("double") + 0.5) / F.lit(float(2 ** 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard number of a key. Equal keys, null ones included, share a shard."""
    def node(name: int, weight: float, more: Column | None = None) -> Column:
        fields = [F.lit(name).alias("name"), F.lit(float(weight)).alias("weight")]
        return F.struct(*fields, *([] if more is None else [more]))

    number, racks_seen, regions = 0, 0, []
    for r, region in enumerate(tree.regions):
        racks = []
        for rack in region:
            shards = F.array(*(node(number + k, w) for k, w in enumerate(rack)))
            racks.append(node(racks_seen, sum(rack), shards.alias("shards")))
            number, racks_seen = number + len(rack), racks_seen + 1
        regions.append(node(r, sum(map(sum, region)), F.array(*racks).alias("racks")))
    return let(_pick(key, "region", F.array(*regions)),
               lambda region: let(_pick(key, "rack", region["racks"]),
                                  lambda rack: _pick(key, "shard", rack["shards"])["name"]))


def place(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """All columns of ``docs`` plus ``shard``: one expression, no shuffle.

    An existing column named ``shard`` is replaced.
    """
    return docs.withColumn("shard", shard_of(F.col(key), tree))


def shard_slots(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Where each document goes, with its place in the shard.

    Returns ``doc_id``, ``size`` (bytes of the text plus a fixed overhead),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2 ... within the shard) and
    ``grown_shard`` (the shard after one more is added). A null text counts as
    empty. Rows that repeat a doc_id share its shard and get slots of their own.

    A shard is numbered in blocks, so that no task sorts a whole shard: block
    sizes are counted first from the ids alone, then each block numbers its
    rows from where the blocks before it end.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(BLOCKS)).cast("int")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), tree).alias("shard"),
        block.alias("block"), shard_of(F.col("doc_id"), tree.grown()).alias("grown_shard"))
    counts = (docs.select(shard_of(F.col("doc_id"), tree).alias("shard"), block.alias("block"))
              .groupBy("shard", "block").agg(F.count("*").alias("rows")))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")),
        "shard-blocks")
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("nth", F.row_number().over(within) - 1)
    return (numbered.join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("nth")).cast("long").alias("slot"), "grown_shard"))
