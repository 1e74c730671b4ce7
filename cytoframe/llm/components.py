"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoframe.session import run_folder


def connect(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, label) of every node with a link to another; the label is the smallest node of its component.

    Each round links every node and its neighbours to the smallest of them,
    first on the larger side, then on the smaller, until nothing changes.
    Rounds are written to the shared folder, so a lost executor costs one round.
    Their number grows with the logarithm of the links; 63 rounds without an end are an error.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u <> v").distinct()
    edges.write.parquet(f"{folder}/0")
    edges, sums = spark.read.parquet(f"{folder}/0"), None
    for turn in range(1, 64):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = (small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                                F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.u", "e.v")
                 .where("u <> v").distinct())
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        last, sums = sums, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sums == last:
            break
    else:
        raise RuntimeError(f"components are unfinished after {turn} rounds")
    return edges.groupBy("u").agg(F.min("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("u"), F.col("v").alias("label")).distinct()).withColumnRenamed("u", "node")
