"""Walks up a tree that is stored as parent links.

Every node starts with a jump to its parent.  In each round it takes over the
jump of the node it has reached, so jumps double in length and a tree of any
depth is climbed in about log2(depth) joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def climb(tree: DataFrame, node: str, parent: str, entry: Column | None = None) -> DataFrame:
    """``node``, ``top`` (the last node reached) and ``status`` of the walk from every node.

    ``status`` is 'ok' where ``top`` is a root (a node with a null parent),
    'broken' where the parent of ``top`` is not a node, and 'cycle' where the
    walk never ends; ``top`` is null then.  With ``entry``, an expression that
    tells nodes apart, ``chain`` lists the entries of all nodes from the start to
    the last one reached, each once.  Rows without a node are left out, and nodes
    must not repeat.

    Each round is stored in the shared folder.  Chains of all nodes together
    can hold the square of the tree's depth; without them a round stays as
    large as the tree.
    """
    chain = [] if entry is None else ["chain"]
    nodes = tree.where(F.col(node).isNotNull()).select(
        F.col(node).alias("node"), F.col(parent).alias("parent"), *[F.array(entry).alias(c) for c in chain])
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    start = F.when(F.col("parent").isNull(), "ok").when(F.col("known").isNull(), "broken")
    steps = materialize(nodes.join(known, "parent", "left").withColumn("status", start).select(
        "node", F.when(F.col("status").isNull(), F.col("parent")).otherwise(F.col("node")).alias("at"), "status",
        *chain), "tree-steps")
    count = steps.count()
    for _ in range(math.ceil(math.log2(count + 1)) + 1 if count else 0):  # longer walks than there are nodes go round
        if not steps.where(F.col("status").isNull()).take(1):
            break
        ahead = steps.select(F.col("node").alias("at"), F.col("at").alias("further"), F.col("status").alias("then"),
                             *[F.col(c).alias("rest") for c in chain])
        going = F.col("status").isNull()
        columns = ["node", F.when(going, F.col("further")).otherwise(F.col("at")).alias("at"),
                   F.coalesce("status", "then").alias("status")]
        if chain:
            columns.append(F.when(going, F.array_distinct(F.concat("chain", "rest"))).otherwise(F.col("chain")).alias("chain"))
        steps = materialize(steps.join(ahead, "at").select(*columns), "tree-steps")
    return steps.select(F.col("node").alias(node), F.when(F.col("status").isNotNull(), F.col("at")).alias("top"),
                        F.coalesce("status", F.lit("cycle")).alias("status"), *chain)
