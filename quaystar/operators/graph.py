"""Connected components over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.session import work_dir


def components_of(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) edges.

    Min-label propagation with pointer jumping: each round a node takes the smallest
    label among itself and its neighbours, then the label of its label. It ends when a
    round changes no label (about log of the diameter, thanks to the jumping). Returns
    (node, component) where component is the smallest node of the component; nodes
    without an edge to another node are absent.
    """
    work_dir(edges.sparkSession)
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(F.col("a") != F.col("b"))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint(eager=True)
    labels = e.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")).checkpoint(eager=True)
    changed = not labels.isEmpty()
    while changed:
        near = e.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        step = step.join(up, "label", "left").select("node", "old", F.least("label", F.coalesce("up", "label")).alias("label"))
        step = step.checkpoint(eager=True)
        changed = not step.where(F.col("label") != F.col("old")).isEmpty()
        labels = step.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))
