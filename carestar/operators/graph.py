"""Connected components of a membership graph (node -- group), e.g. patients
linked by shared e-mail addresses.

Min-label propagation: every node starts with its own id as label; each round
a group takes the smallest label of its members and every node takes the
smallest label of its groups. Rounds repeat until no label changes, so chains of
any length are followed. Each round is two grouped aggregations (partially
aggregated, so a group holding a third of all nodes is reduced map-side) and the
labels are checkpointed every round to keep the plan small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.runtime import materialize


def connected_components(edges: DataFrame, node: str, group: str) -> DataFrame:
    """Label every node of ``edges`` (node, group) with the smallest node id of its
    component. Returns (node, label)."""
    links = materialize(edges.select(F.col(node).alias("_n"), F.col(group).alias("_g")).distinct())
    labels = materialize(links.select("_n").distinct().withColumn("_label", F.col("_n")))
    while True:
        group_min = links.join(labels, "_n").groupBy("_g").agg(F.min("_label").alias("_gmin"))
        offered = links.join(group_min, "_g").groupBy("_n").agg(F.min("_gmin").alias("_offer"))
        updated = materialize(
            labels.join(offered, "_n", "left").select(
                "_n", F.least(F.col("_label"), F.coalesce("_offer", "_label")).alias("_label"),
                (F.col("_offer") < F.col("_label")).alias("_changed"),
            )
        )
        if updated.filter(F.col("_changed")).limit(1).count() == 0:
            return updated.select(F.col("_n").alias(node), F.col("_label").alias("label"))
        labels = updated.select("_n", "_label")
