"""Connected components of a graph, by rounds of large and small stars.

Each round links every node to the smallest node around it, first for the
larger neighbours, then for the others, until all nodes of a component hang on
its smallest one. The number of rounds grows with the logarithm of a component's
size, however long its chains are. No neighbourhood is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for all nodes of ``edges`` (a, b).

    Nodes can be of any type that can be ordered, structs included. Nodes
    without an edge to another one aren't returned.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = cut_lineage(edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    nearest = F.min("b").over(Window.partitionBy("a"))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.withColumn("m", F.least("a", nearest)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        starred = large.distinct().withColumn("m", nearest)
        small = starred.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        after = cut_lineage(small.select("e.*").where("a <> b").distinct(), "links")
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = after
