"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(doc_id, root) for every id in ``links`` (doc_id, root): the smallest id it is linked with.

    Each round ties every id's larger neighbours, then its smaller ones, to the smallest id
    around it, until only stars are left.  That takes about as many rounds as the logarithm
    of the longest chain, and none if the links are stars already.  Spark splits the joins
    where one id has very many links.
    """
    edges = (
        links.where("doc_id <> root")
        .select(F.greatest("doc_id", "root").alias("a"), F.least("doc_id", "root").alias("b"))
        .distinct()
    )
    while not are_stars(edges := stored(edges, "links")):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("low"))
        edges = outward.join(least, "a").where("b <> low").select("b", "low").union(least).toDF("a", "b").distinct()
    return edges.toDF("doc_id", "root")


def are_stars(edges: DataFrame) -> bool:
    """Whether every id has one smaller neighbour at most, and none that has one itself."""
    ends = edges.select("a", F.lit(1).alias("below")).union(edges.select("b", F.lit(0)))
    seen = ends.groupBy("a").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return seen.where("below > 1 OR (below = 1 AND least = 0)").isEmpty()
