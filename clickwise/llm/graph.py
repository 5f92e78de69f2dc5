"""Connected components of links between ids, by alternating star steps on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import materialize


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, root`` for every id of ``links(a, b)``: the smallest id it is connected with.

    Each step hangs the larger neighbours of every id below its smallest one, then
    the smaller ones too, until only stars are left. The number of steps grows with
    the logarithm of the longest path. Ids without a link to another are left out.
    Each step's links are a written table, so lineage stays short.
    """
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).filter("hi <> lo")
    edges, before = materialize(spark, edges.distinct(), "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("root")).union(
                edges.select(F.col("lo").alias("id"), F.col("lo").alias("root")).distinct()
            )
        before = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(root, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = materialize(spark, small.union(root.select("hi", F.col("m").alias("lo"))).distinct(), "components")
