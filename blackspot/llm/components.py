"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b; long).

    The component is the smallest node id reachable.  Every round takes the
    smallest label among a node and its neighbours, then the label of that
    label, so a chain shortens by half and more; each round is checkpointed.
    The sum of all labels falls until nothing changes.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = (both.groupBy(F.col("a").alias("node"))
              .agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint())
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .select(F.col("a").alias("node"), "component"))
        least = labels.union(near).groupBy("node").agg(F.min("component").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = (least.join(jump, "component", "left")
                  .select("node", F.least("component", "further").alias("component")).checkpoint())
