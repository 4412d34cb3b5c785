"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction and repeats
    do not matter.  Returns (node, component).  In turns, every node's larger neighbours
    and then its smaller ones are linked to the smallest of them, until each component is
    a star; the rounds grow with the logarithm of the longest path.  Links are cut to
    files after each round, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)  # sets the folder if the session only names it
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre"))
        larger = (both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("centre").alias("b")))
        # A node with neighbours on both sides is itself linked to the smallest.
        smallest = larger.groupBy("a").agg(F.min("b").alias("centre"))
        stars = (larger.join(smallest, "a").where("b != centre").select(F.col("b").alias("a"), F.col("centre").alias("b"))
                 .union(smallest.select("a", "centre")).distinct().checkpoint())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = now
