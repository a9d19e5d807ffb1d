"""Shard assignment by a weighted hash tree of regions, racks and shards.

A row descends the tree.  At each level every subtree draws an exponential
arrival time from a hash of the row's key, scaled by the weight of all its
shards, and the row goes where the earliest draw is.  So each subtree gets rows
in proportion to its weight.  A changed weight moves rows only into or out of the
subtrees that hold it; all rows elsewhere keep their shard.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.scratch import saved


@dataclass(frozen=True)
class ShardTree:
    """``shards`` numbered from 0, filling racks and regions in order, then ``added`` ones.

    Each added shard is a region of its own, so that it takes rows from all
    others and moves none between them.  ``weights`` are 1 where not given;
    shards of weight 0 take no rows.
    """

    shards: int
    shards_per_rack: int = 4
    racks_per_region: int = 4
    weights: tuple[float, ...] = ()
    added: int = 0

    def grown(self) -> ShardTree:
        """The tree with one more shard."""
        return replace(self, added=self.added + 1)

    def weight(self, shards: range) -> float:
        return sum(self.weights[shard] if shard < len(self.weights) else 1.0 for shard in shards)

    def regions(self) -> list[list[range]]:
        """Regions as lists of racks, racks as ranges of shards."""
        every = range(self.shards)
        racks = [every[i:i + self.shards_per_rack] for i in range(0, self.shards, self.shards_per_rack)]
        return [
            *(racks[i:i + self.racks_per_region] for i in range(0, len(racks), self.racks_per_region)),
            *([range(shard, shard + 1)] for shard in range(self.shards, self.shards + self.added)),
        ]


def _drawn(key: Column, level: str, weights: dict[int, float]) -> Column:
    """One of the numbered subtrees of a level, by weight."""

    def draw(subtree: int, weight: float) -> Column:
        # 53 hash bits as a number strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(subtree)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / F.lit(weight)).alias("at"), F.lit(subtree).alias("subtree"))

    draws = [draw(subtree, weight) for subtree, weight in weights.items() if weight > 0]
    return (draws[0] if len(draws) == 1 else F.least(*draws))["subtree"]


def _drawn_below(parent: str, key: Column, level: str, choices: dict[int, dict[int, float]]) -> Column:
    """One subtree of the row's own ``parent``; no other draws are made."""
    chosen = F
    for number, weights in choices.items():
        if any(weights.values()):
            chosen = chosen.when(F.col(parent) == number, _drawn(key, level, weights))
    return chosen


def descend(rows: DataFrame, key: str, tree: ShardTree, shard: str) -> DataFrame:
    """``rows`` with the ``shard`` that each one's ``key`` descends to; rows without a key share one.

    Columns named region and rack are overwritten and dropped.
    """
    # A subtree is known by its first shard.
    regions = {region[0][0]: region for region in tree.regions()}
    region_weights = {n: sum(map(tree.weight, region)) for n, region in regions.items()}
    rack_weights = {n: {rack[0]: tree.weight(rack) for rack in region} for n, region in regions.items()}
    shard_weights = {rack[0]: {s: tree.weight(range(s, s + 1)) for s in rack} for region in regions.values() for rack in region}
    return (rows.withColumn("region", _drawn(F.col(key), "region", region_weights))
            .withColumn("rack", _drawn_below("region", F.col(key), "rack", rack_weights))
            .withColumn(shard, _drawn_below("rack", F.col(key), "shard", shard_weights)).drop("region", "rack"))


def place_in_shards(docs: DataFrame, tree: ShardTree, slot_buckets: int = 1024) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text), and its shard once the tree has one more.

    Returns doc_id, size (UTF-8 bytes plus 16), text_crc32, shard, slot and
    grown_shard.  Slots number a shard's rows from 0 without gaps.  A shard is
    numbered in ``slot_buckets`` independent parts whose offsets are running
    sums of their counts, so no task sorts a whole shard.  NULL texts have no
    bytes; rows with equal or NULL doc_id share a shard.  Other columns, also
    those named like results, are ignored.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = saved(
        descend(descend(sized, "doc_id", tree, "shard"), "doc_id", tree.grown(), "grown_shard")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slot_buckets)).cast("int")),
        "placed",
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(within))
    return numbered.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard",
    )
