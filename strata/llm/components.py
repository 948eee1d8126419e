"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``label``) for all ends of the links (``a``, ``b``); a label is the smallest node reached.

    Every round maps each node to its smallest neighbour, or itself, and
    carries the links over to the mapped nodes, until no link is left.
    Rounds grow with the logarithm of the longest path.  All tables stay
    in Spark and are written between rounds.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(
            both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")),
            "parents",
        )
        if labels is None:
            labels = parents.withColumnRenamed("to", "label")
        else:
            labels = labels.join(parents.withColumnRenamed("node", "label"), "label", "left").select(
                "node", F.coalesce("to", "label").alias("label")
            )
        labels = stored(labels, "labels")
        for end in ("a", "b"):
            links = links.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = stored(
            links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "links",
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
