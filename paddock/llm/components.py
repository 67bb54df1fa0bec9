"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node that it is connected to.

    Returns (node, component). Every node points to its smallest neighbour; following
    the pointers to their ends gives trees, and what is left are the links between
    trees, which are labelled in the same way. A star is done after one step. Minima
    are combined before each shuffle, so a node with very many links fills no task.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    trees = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")), "components")
    while True:
        above = trees.select(F.col("node").alias("component"), F.col("component").alias("top"))
        higher = trees.join(above, "component")
        if higher.where("top <> component").isEmpty():
            return merged_components(trees, links)
        trees = stored(higher.select("node", F.col("top").alias("component")), "components")


def merged_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) after the components that ``links`` (a, b) connect have become one.

    Every node of ``links`` must have a label.
    """
    one = labels.select(F.col("node").alias("a"), F.col("component").alias("one"))
    other = labels.select(F.col("node").alias("b"), F.col("component").alias("other"))
    between = stored(links.join(one, "a").join(other, "b").where("one <> other").select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct(), "components")
    if between.isEmpty():
        return labels
    joined = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("top"))
    return stored(labels.join(joined, "component", "left").select(
        "node", F.coalesce("top", "component").alias("component")), "components")
