"""Groups of similar texts from candidates that share a key, without comparing all of them.

The nodes behind a key are first compared in small chunks and with one node of the
key; only nodes that are then still in different components are compared
across chunks.  So a large group of near copies costs a few comparisons for each copy, and no
link between different components is missed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from flowtriage.llm.batches import text_slices
from flowtriage.llm.components import connected_components
from flowtriage.llm.key_filter import rows_with

# Nodes behind one key that are compared with each other at once.
CHUNK = 16


def similar_components(members: DataFrame, possible: Callable[[Column, Column], Column],
                       texts_of: Callable[[DataFrame], DataFrame],
                       similar: Callable[[pa.Array, pa.Array], list[bool]], folder: str,
                       enough: Callable[[Column, Column], Column] | None = None,
                       order: str | None = None, details: DataFrame | None = None,
                       close: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``node`` and ``component`` for every node with a similar other one.

    ``members`` has a ``key`` and a struct ``m`` whose first field is ``node``; repeats are
    allowed.  ``possible`` is a cheap test of two such structs, ``similar`` the exact one of two columns
    of texts, and ``texts_of`` gives ``node`` and ``text`` for a table of nodes.  ``enough`` is the least
    number of keys that similar nodes share.  If ``possible`` gets stricter along a node's keys, ``order``
    names the field that counts them.  ``details`` holds further fields of each ``node``; they join ``m`` only
    behind keys of several nodes, so that the many other keys are shuffled without them.
    With ``close``, ``texts_of`` also gives a small ``sketch`` of each text.  ``close`` tells from two of them whether
    their texts may be similar; the texts of other pairs are not shuffled.
    Intermediate tables are written below ``folder``.
    """
    spark = members.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    behind = Window.partitionBy("key").orderBy("m.node")
    node, after, hub = F.col("m.node"), F.col("after"), F.col("hub.node")
    if details is not None:
        shared = (members.withColumn("before", F.lag("m.node").over(behind))
                  .withColumn("after", F.lead("m.node").over(behind))
                  .where((F.col("before") != node) | (after != node)).select("key", "m.node"))
        members = shared.join(details, "node").select("key", F.struct(*details.columns).alias("m"))

    # Chunks of distinct nodes behind each key; keys of a single node fall away.
    chunks = written(
        members.withColumn("after", F.lead("m.node").over(behind)).withColumn("hub", F.first("m").over(behind))
        .withColumn("chunk", F.floor(F.row_number().over(behind) / CHUNK))
        .where((after.isNull() | (after != node)) & (after.isNotNull() | (hub != node)))
        .groupBy("key", "chunk").agg(
            F.first("hub").alias("hub"), F.collect_list("m").alias("members"),
            (F.col("chunk").eqNullSafe(0) & F.bool_or(after.isNull())).alias("whole")), "chunks")

    def pairs(x: Column) -> Column:
        """``x`` with larger members, and whether the two pass the cheap test at this key.

        Pairs that fail it are needed only where shared keys are counted.
        """
        larger = lambda y: x["node"] < y["node"]
        wanted = larger if enough else lambda y: larger(y) & possible(x, y)
        least = lambda y: enough(x, y).cast("int") if enough else F.lit(1)
        return F.transform(F.filter("members", wanted), lambda y: F.struct(
            x["node"].alias("a"), y["node"].alias("b"), possible(x, y).alias("fits"), least(y).alias("least")))

    # Small tables are written before they meet large ones, so that Spark knows their size and can
    # broadcast them instead of shuffling the large ones.
    several = written(chunks.where("chunk > 0").select("key").distinct(), "several")
    found = F.when(F.col("whole"), F.flatten(F.transform("members", pairs))).otherwise(
        F.array_distinct(F.concat(F.flatten(F.transform("members", pairs)), pairs(F.col("hub")))))
    first = (chunks.select("whole", F.explode(found).alias("p")).groupBy("p.a", "p.b")
             .agg(F.bool_or("p.fits").alias("fits"), F.count_if("whole").alias("keys"), F.max("p.least").alias("least"))
             .where("fits"))
    if enough:
        # Keys of several chunks do not show all their pairs, so two nodes may share as many more
        # keys as the one with fewer such keys has.
        first = written(first, "counted")
        unseen = written(chunks.join(several, "key", "left_semi").select("key", F.explode("members.node").alias("node"))
                         .groupBy("node").agg(F.count_distinct("key").alias("unseen")), "unseen")
        of = lambda name: unseen.select(F.col("node").alias(name), F.col("unseen").alias(f"unseen_{name}"))
        first = first.where("keys >= least").select("a", "b").union(
            first.where("keys < least").join(of("a"), "a").join(of("b"), "b")
            .where("keys + least(unseen_a, unseen_b) >= least").select("a", "b"))
    first = written(first.select("a", "b"), "first-pairs")

    met = (first.select(F.explode(F.array("a", "b")).alias("node"))
           .union(chunks.join(several, "key", "left_semi").select(F.explode("members.node"))).distinct())
    texts = written(texts_of(met).select("node", "text", *["sketch"] * bool(close)), "texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "x"):
                keep = pa.array(similar(rows.column("x"), rows.column("y")), pa.bool_())
                yield rows.select(["a", "b"]).filter(keep)

    def with_both(pairs: DataFrame, column: str, name: str) -> DataFrame:
        """``pairs`` with ``column`` of their nodes as ``x`` and ``y``."""
        pairs = written(pairs, f"{name}-tried")

        def side(end: str, as_name: str) -> DataFrame:
            """What the nodes at one end have; that of others is not shuffled."""
            nodes = written(pairs.select(F.col(end).alias("node")).distinct(), f"{name}-{end}")
            return rows_with(texts.select("node", column), nodes, "node").select(
                F.col("node").alias(end), F.col(column).alias(as_name))

        # The smaller node, often shared by many pairs, is met last.
        return pairs.join(side("b", "y"), "b").join(side("a", "x"), "a").select("a", "b", "x", "y")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        if close:
            pairs = with_both(pairs, "sketch", f"{name}-sketches").where(close(F.col("x"), F.col("y"))).select("a", "b")
        return written(with_both(pairs, "text", name).mapInArrow(verify, "a long, b long"), name)

    # One pair for each node settles most of a group; pairs of nodes that it has connected are not compared.
    tries = first.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = linked(tries, "first-links")
    root = lambda name: links.select(F.col("b").alias(name), F.col("a").alias(f"root_{name}"))
    unsettled = (first.join(tries, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
                 .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))
    links = links.union(linked(unsettled, "more-links"))
    rows = (chunks.join(several, "key", "left_semi").select("key", F.explode("members").alias("m"))
            .join(connected_components(links), F.col("m.node") == F.col("node"), "left")
            .select("key", "m", F.coalesce("component", "m.node").alias("group")))
    apart = rows.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    rows = written(rows.join(apart, "key", "left_semi"), "apart")
    # Two nodes that share many keys in a row are paired at the first of them only.
    along = Window.partitionBy("m.node").orderBy(*[f"m.{order}"] if order else [], "key")
    rows = written(rows.withColumn("last", F.lag("key").over(along)), "ordered")
    others = rows.select("key", F.col("m").alias("o"), F.col("group").alias("other"), F.col("last").alias("o_last"))
    rest = (rows.join(others, (rows.key == others.key) & (F.col("group") != F.col("other"))
                      & (F.col("m.node") < F.col("o.node")) & F.coalesce(F.col("last") != F.col("o_last"), F.lit(True))
                      & possible(F.col("m"), F.col("o")))
            .select(F.col("m.node").alias("a"), F.col("o.node").alias("b")).distinct()
            .join(first, ["a", "b"], "left_anti"))
    return connected_components(links.union(linked(rest, "other-links")))
