"""Connected components of an edge list, as iterated DataFrame joins.

Every node starts labelled with its own id; a label always names a node of
the same component and only ever decreases. Each round:

1. every node takes the lowest label among itself and its neighbours;
2. hooking: every label still in use (a root) takes the lowest label taken
   in step 1 by any node that carried it, and passes it on to all of them;
3. shortcutting: twice, a node takes the label of the node its label names.

Hooking moves whole trees at once and shortcutting halves path lengths, so
rounds grow with the logarithm of the component size rather than with its
diameter. The loop ends when a round changes no label; every node then
carries the smallest id of its component.

Each round is a few joins and aggregations over the edges and labels; the
labels are checkpointed to the session's checkpoint folder every round, so
lineage stays short and a lost executor costs at most one round. Each row
carries its previous label, so the driver learns whether anything moved from
a count over the checkpointed round, not from another join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.session import shared_root

SHORTCUTS_PER_ROUND = 2


def _lower(a: str, b: str) -> F.Column:
    return F.least(F.col(a), F.coalesce(F.col(b), F.col(a)))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 100) -> DataFrame:
    """``(id, component)`` for every node; ``component`` is the smallest id reachable.

    ``edges`` has columns ``src`` and ``dst`` (undirected); ``nodes`` (column
    ``id``) adds isolated nodes. Ids must be non-NULL and mutually comparable.
    """
    shared_root(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    ids = links.select(F.col("src").alias("id"))
    if nodes is not None:
        ids = ids.unionByName(nodes.select("id"))
    labels = ids.distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    for _ in range(max_rounds):
        offers = (
            links.join(labels.select(F.col("id").alias("dst"), "label"), "dst")
            .groupBy(F.col("src").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        low = labels.join(offers, "id", "left").select(
            "id", F.col("label").alias("old"), _lower("label", "offer").alias("low")
        )
        hooks = low.groupBy(F.col("old").alias("root")).agg(F.min("low").alias("hooked"))
        step = low.join(hooks, F.col("old") == F.col("root"), "left").select(
            "id", "old", _lower("low", "hooked").alias("label")
        )
        for _ in range(SHORTCUTS_PER_ROUND):
            parents = step.select(F.col("id").alias("pid"), F.col("label").alias("plabel"))
            step = step.join(parents, F.col("label") == F.col("pid"), "left").select(
                "id", "old", _lower("label", "plabel").alias("label")
            )
        step = step.checkpoint(eager=True)
        moved = step.filter(F.col("label") != F.col("old")).count()
        labels = step.select("id", "label")
        if moved == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
