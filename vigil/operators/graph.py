"""Connected components of a graph whose edges go through shared values.

Nodes are linked when they share a ``via`` value (alerts sharing an event
id). Each component is labelled with its least node id. The labels spread
by min-propagation through the ``via`` values, and every round also jumps
each label to its own label's label, which shortens long chains
(a burst of sliding windows) to a logarithmic number of rounds.

Every round is a pair of grouped minimums and joins on the cluster; the
driver only counts how many labels changed. Lineage is cut each round with
a reliable checkpoint in the session's checkpoint folder, so a lost executor
never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` for every node; ``links`` holds ``node, via`` pairs."""
    links = links.select("node", "via").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:  # a round that changes nothing is the last
        via_min = (links.join(labels, "node").groupBy("via").agg(F.min("label").alias("via_label")))
        offered = (links.join(via_min, "via").groupBy("node").agg(F.min("via_label").alias("offer")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        # Jump: a node's new label is at most the label of its label.
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))).checkpoint()
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
