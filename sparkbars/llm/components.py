"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of ``links`` (a, b: integers).

    Each round a node takes the smallest label among itself and its neighbours
    and then its label's label, so the distance a label travels doubles.  Every
    round is written out; nothing but a count reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = saved(both, "edges")
    labels = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    moved = labels.count()
    while moved:
        around = (edges.join(labels, edges["b"] == labels["node"]).groupBy("a")
                  .agg(F.min("component").alias("near")))
        closer = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moves = saved(closer.join(ahead, "label", "left").select(
            "node", "before", F.least("label", "next").alias("component")), "labels")
        moved = moves.where("component < before").count()
        labels = moves.select("node", "component")
    return labels
