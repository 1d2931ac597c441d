"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Least reachable vertex of every linked vertex: ``vertex``, ``component``.

    ``links`` has integer columns ``a`` and ``b``.  Alternating large-star and
    small-star steps hang vertices under ever smaller neighbours until each
    component is a star; the number of rounds grows with the logarithm of the
    longest path.  Vertices with only links to themselves are left out.
    """
    shared_dir(links.sparkSession)
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(least(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        roots = large.join(least(large), "a")
        stars = (roots.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct().checkpoint())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
        before = state
