"""Nearest neighbours by cosine, with lists of near vectors and an adaptive scan of their dimensions.

Vectors are scaled to length one, rotated at random and put in the list of the nearest
centre.  A query looks into its nearest lists.  There the candidates' dimensions
are read block by block: after a rotation, the distance over some dimensions
estimates the whole, so a test after each block drops candidates that are beyond the
best found with near certainty.  What remains is scored exactly on the original vectors.

Equal vectors are searched for and found once, each standing for its smallest ids, so
thousands of copies cost no more than one.  Long lists are scanned in chunks.

Centres are fitted on a bounded sample of ``sample_rows`` vectors, which also tells how many
lists a query must look into to see the share ``recall`` of its true neighbours.  Every vector is indexed.

Odd input: vectors that are null, zero, or hold null or non-finite components take no part,
nor do those of another than the most frequent length.  Fewer candidates than asked for
are all returned.  Ties go to the smaller id.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from flowtriage.session import run_folder

DIMENSION_BLOCK = 16
# Slack of the test that drops candidates; larger drops later.
CERTAINTY = 2.1
CHUNK = 4096


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows times a power of two each, so that no square overflows or vanishes; angles stay exactly the same."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])


@dataclass
class Lists:
    """A rotation and the centres of the lists, in rotated space."""

    rotation: np.ndarray
    centres: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.rotation).astype(np.float32)

    def nearest(self, rotated: np.ndarray, number: int) -> np.ndarray:
        number, size = min(number, len(self.centres)), (self.centres ** 2).sum(axis=1) / 2
        out = np.empty((len(rotated), number), np.int64)
        for i in range(0, len(rotated), CHUNK):  # bounds the table of distances
            near = rotated[i:i + CHUNK] @ self.centres.T - size
            out[i:i + CHUNK] = (near.argmax(axis=1)[:, None] if number == 1
                                else np.argsort(-near, axis=1, kind="stable")[:, :number])
        return out


def fit_lists(sample: np.ndarray, lists: int, seed: int = 3, steps: int = 12) -> Lists:
    """A random rotation, and centres by k-means."""
    random = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))
    model = Lists(rotation, np.zeros((0, sample.shape[1]), np.float32))
    points = model.rotate(sample)
    model.centres = points[random.permutation(len(points))[:lists]]
    for _ in range(steps):
        owner = model.nearest(points, 1)[:, 0]
        sizes = np.bincount(owner, minlength=len(model.centres))
        order = np.argsort(owner, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[filled], axis=0)
        model.centres[filled] = sums / sizes[filled, None]
    return model


def needed_probes(model: Lists, sample: np.ndarray, k: int, recall: float, queries: int = 256) -> int:
    """Fewest lists to look into so that this share of the sample's true neighbours is seen."""
    points = model.rotate(sample)
    asked = np.arange(min(queries, len(points)))
    near = points[asked] @ points.T
    near[asked, asked] = -np.inf
    neighbours = np.argsort(-near, axis=1)[:, :min(k, len(points) - 1)]
    owner = model.nearest(points, 1)[:, 0]
    order = np.argsort(model.nearest(points[asked], len(model.centres)), axis=1)
    ranks = np.sort(np.take_along_axis(order, owner[neighbours], axis=1).ravel())
    return int(ranks[min(len(ranks) - 1, int(recall * len(ranks)))]) + 1 if len(ranks) else 1


def _scan(query: np.ndarray, candidates: np.ndarray, wanted: int) -> np.ndarray:
    """Candidates that may be among the ``wanted`` nearest, after the adaptive scan."""
    first = min(len(candidates), 8 * wanted)
    start = ((candidates[:first] - query) ** 2).sum(axis=1)
    if len(candidates) <= wanted:
        return np.arange(len(candidates))
    bound = np.partition(start, wanted - 1)[wanted - 1]
    alive, partial = np.arange(len(candidates)), np.zeros(len(candidates), np.float32)
    size = len(query)
    for low in range(0, size, DIMENSION_BLOCK):
        high = min(low + DIMENSION_BLOCK, size)
        partial = partial + ((candidates[alive, low:high] - query[low:high]) ** 2).sum(axis=1)
        slack = (1 + CERTAINTY / np.sqrt(high)) ** 2 if high < size else 1
        near = partial * (size / high) <= bound * slack + 1e-5
        alive, partial = alive[near], partial[near]
    return alive


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                    vector: str = "embedding", recall: float = 0.97, sample_rows: int = 20_000,
                    max_lists: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest of each query row.

    The lists are fitted on ``sample_rows`` vectors, or on 16 for each list where that is more.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    usable = (F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable))
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("v") == size.n).withColumn("same", F.array(F.xxhash64("v"), F.xxhash64("v", F.lit(1))))

    # Each distinct vector with its smallest ids: one more than asked for, as a query is not its own neighbour.
    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    distinct = written(rows.withColumn("place", place).where(F.col("place") <= k + 1)
                       .groupBy("same").agg(F.min("id").alias("of"), F.first("v").alias("v"),
                                            F.sort_array(F.collect_list("id")).alias("ids")), "distinct")
    asking = written(rows.where("asks").select("id", "same").join(distinct.select("same", "of"), "same")
                     .select("id", "of"), "asking")
    count = distinct.count()
    lists = max(1, min(max_lists, int(count ** 0.5 / 2)))
    sample = distinct.orderBy(F.xxhash64("of")).limit(max(sample_rows, 16 * lists)).select("v").toPandas()["v"]
    sample = scaled(np.stack(sample.to_numpy()))
    fitted = fit_lists(sample, max(1, min(lists, len(sample) // 16)))
    probes = needed_probes(fitted, sample, k, recall)
    model = spark.sparkContext.broadcast(fitted)

    def place_in_lists(number: int):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                flat = scaled(np.asarray(batch.column("v").flatten()).reshape(batch.num_rows, -1))
                turned = model.value.rotate(flat)
                near = model.value.nearest(turned, number)
                owner = np.repeat(np.arange(len(near)), near.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.ravel().astype(np.int32)), batch.column("of").take(pa.array(owner)),
                     pa.array([turned[i].tobytes() for i in owner], pa.binary()),
                     pa.array([flat[i].tobytes() for i in owner], pa.binary())],
                    names=["list", "of", "turned", "exact"])
        return assign

    schema = "list int, of long, turned binary, exact binary"
    index = written(distinct.select("of", "v").mapInArrow(place_in_lists(1), schema), "index")
    chunks = index.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    candidates = index.join(chunks, "list").withColumn("chunk", F.pmod(F.xxhash64("of"), "chunks")).drop("chunks")
    asked = distinct.join(asking.select("of").distinct(), "of", "left_semi").select("of", "v")
    parts = asked.mapInArrow(place_in_lists(probes), schema).join(chunks, "list").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    # Queries of a list are dealt over tasks too, each with the chunk's candidates.
    wide = parts.groupBy("list").agg(F.ceil(F.count("*") / F.first("chunks") / CHUNK).alias("shares"))
    share = F.pmod(F.xxhash64("of", F.lit(2)), "shares")
    parts = parts.join(wide, "list").withColumn("share", share).drop("shares", "chunks")
    candidates = candidates.join(wide, "list").withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")

    def search(queries: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(some):
            matrix = lambda column, kind: np.frombuffer(b"".join(column), kind).reshape(len(column), -1)
            turned, exact = matrix(some["turned"], np.float32), matrix(some["exact"], np.float64)
            lengths, ids = np.sqrt((exact * exact).sum(axis=1)), some["of"].to_numpy()
            for of, q, whole in zip(queries["of"], matrix(queries["turned"], np.float32),
                                    matrix(queries["exact"], np.float64)):
                left = _scan(q, turned, k + 1)
                score = (exact[left] * whole).sum(axis=1) / (lengths[left] * np.sqrt((whole * whole).sum()))
                best = np.lexsort((ids[left], -score))[:k + 1]
                out.append(pd.DataFrame({"asked": of, "of": ids[left][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"asked": [], "of": [], "score": []})

    groups = ["list", "chunk", "share"]
    found = (parts.groupBy(*groups).cogroup(candidates.groupBy(*groups))
             .applyInPandas(search, "asked long, of long, score double"))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "of")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = (found.join(distinct.select("of", "ids"), "of").select("asked", "score", F.explode("ids").alias("vec_id")))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    named = named.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = named.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("all"))
    return (asking.join(answers, F.col("of") == F.col("asked"))
            .select(F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter(
                "all", lambda x: x["vec_id"] != F.col("id")), 1, k)).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score"))
