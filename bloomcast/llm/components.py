"""Connected components of a graph kept as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcast.runtime import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (``node``, ``hub``).

    Each round gives a hub the smallest label among its nodes and hands it back, then lets
    every node take over the label of its label, so the rounds grow with the logarithm of
    the longest chain. Only grouped minimums cross the network, so a hub with very many
    nodes is combined before the shuffle. An empty graph gives an empty table.
    """
    members = cut_lineage(links.select("node", "hub").unionByName(links.select(F.col("hub").alias("node"), "hub")).distinct())
    labels = None
    while True:
        labelled = members.withColumn("root", F.col("node")) if labels is None else members.join(labels, "node")
        lowest = labelled.groupBy("hub").agg(F.min("root").alias("low"))
        spread = members.join(lowest, "hub").groupBy("node").agg(F.min("low").alias("low"))
        if labels is None:
            labels = cut_lineage(spread.select("node", F.col("low").alias("root")))
            changed = labels.where("node != root")
        else:
            jump = labels.select(F.col("node").alias("low"), F.col("root").alias("further"))
            stepped = spread.join(jump, "low").join(labels, "node").select(
                "node", F.least("low", "further").alias("root"), (F.least("low", "further") != F.col("root")).alias("moved"))
            stepped = cut_lineage(stepped)
            labels, changed = stepped.select("node", "root"), stepped.where("moved")
        if changed.isEmpty():
            return labels
