"""Connected components of a link table by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); the component is its smallest node.

    Each pass takes the smallest label among a node's neighbours and then the label of that
    label, so that chains shrink by halves. Labels are written between passes, and the loop
    ends when none changes."""
    edges = links.select("a", "b").union(links.select("b", "a")).transform(materialize, "edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component"))
    labels = labels.transform(materialize, "labels")
    while True:
        offered = (
            edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("offer"))
        )
        taken = labels.join(offered, F.col("node") == F.col("a")).select("node", "component", F.least("component", "offer").alias("next"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        moved = (
            taken.join(roots, F.col("next") == F.col("root"))
            .select("node", F.col("component").alias("before"), F.least("next", "above").alias("component"))
            .transform(materialize, "labels")
        )
        changed = moved.where("before != component").limit(1).count()
        labels = moved.select("node", "component")
        if not changed:
            return labels
