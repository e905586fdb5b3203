"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, functions as F

from flowtriage.session import run_folder


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller neighbours.  Both keep the
    components and shrink paths by half, and no step collects a node's neighbours.
    Each step is written to the shared work folder, so lost executors cost one step.
    An empty graph has no components.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def hand_over(links: DataFrame, larger: bool) -> DataFrame:
        # links: (u, v) with u > v.
        if larger:
            links = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        moved = links.join(least, "u")
        out = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")) if larger \
            else moved.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")).union(
                least.select("u", F.col("m").alias("v")))
        return out.where("u != v").distinct()

    links = written(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where("u != v").distinct(), "0")
    state = None
    for k in range(1, rounds + 1):
        links = written(hand_over(hand_over(links, True), False), str(k))
        new = links.agg(F.count("*"), F.sum(F.col("v").cast("decimal(38,0)")),
                        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
