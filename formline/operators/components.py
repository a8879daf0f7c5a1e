"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the member of its neighbourhood with the smallest hash. This removes
a constant fraction of the nodes, so the tables shrink quickly and even a long chain needs few iterations.
The first iteration uses the smallest node ID instead, which immediately collapses a star centred on its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.joins import join_on
from formline.workspace import Scratch, stage


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Find the connected components of an undirected graph, given as `edges` with columns `a` and `b`.

    Returns a `component` for each `node` connected to another node. The label is deterministic and is one of the
    component's nodes. Edges with a null endpoint are ignored. Each iteration deletes its staged edges before returning.
    """
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    with Scratch(edges.sparkSession) as scratch:
        edges, num_edges = scratch.stage_counting(
            edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )
        if not num_edges:
            return edges.toDF("node", "component").limit(0)

        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = (
            F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
            if seed
            else F.min("neighbour")
        )
        parents = stage(neighbours.groupBy("node").agg(representative.alias("parent")))
        for end in ("a", "b"):
            edges = (
                join_on(edges, parents.toDF(end, "parent"), [end])
                .drop(end)
                .withColumnRenamed("parent", end)
            )
        parent_components = connected_components(edges, seed + 1).withColumnRenamed(
            "node", "parent"
        )

    labelled_df = join_on(parents, parent_components, ["parent"], "left")
    return labelled_df.select(
        "node", F.coalesce("component", "parent").alias("component")
    )
