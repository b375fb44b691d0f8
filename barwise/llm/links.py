"""Connected groups of linked documents, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b: long) the smallest node that it reaches.

    Each pass points every node at the smallest of itself and its neighbours and
    contracts the links accordingly, so a path at least halves. The smallest node of
    a group never moves, hence the group ends there. Passes are stored tables; no
    link ever reaches the driver. Repeated links and self-links are harmless; an
    empty table gives an empty result.

    Returns node, component.
    """
    edges = materialize(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    found = None
    while not edges.isEmpty():
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        step = materialize(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
        if found is None:
            found = step
        else:
            # Nodes that an earlier pass moved follow the node they were moved to.
            onward = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
            found = materialize(
                found.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
            )
        to_a = step.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        moved = edges.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = materialize(moved.where("a <> b").distinct())
    return found if found is not None else edges.toDF("node", "component")
