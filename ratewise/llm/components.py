"""Connected components of a table of links, for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import new_folder, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Links are rewired in turns, from each node's larger neighbours to its smallest neighbour and from
    its smaller ones to their smallest, until every component is a star.  Null nodes are left out, and
    repeated links and links of a node to itself change nothing.
    """
    spark = links.sparkSession

    def both_ways(pairs):
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def save(pairs):
        return write_table(pairs.distinct(), new_folder(spark, "links"))

    own = Window.partitionBy("a")
    links = save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    known = None
    while True:
        lowest = F.least(F.col("a"), F.min("b").over(own))
        larger = both_ways(links).withColumn("low", lowest).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        smaller = larger.withColumn("low", F.min("b").over(own))
        links = save(smaller.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("x"))
            .select("x.*").where("a != b"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
