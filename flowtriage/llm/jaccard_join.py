"""Documents that share most of their word shingles, by prefix filtering under several token orders.

A document is the set of its 5-word shingles.  Two sets whose Jaccard
similarity reaches the threshold share a shingle among the first few of each set,
whatever global order the shingles are put in.  The job uses that three times:

1. The first order puts common shingles last, so passages that many documents
   share do not meet there.  Sets that share an early shingle are candidates.
2. Candidates must also share early shingles under further, hashed orders.
3. What is left is verified on the whole sets.

Before texts move to be verified, sketches of their sets rule out most pairs that differ too much.

Equal sets are one node from the start, and large groups of near copies are linked with few
comparisons (see ``grouping``).

Shingles and sets are known by 64-bit hashes.

Odd input: texts without words have no shingles and link with nothing; texts of
fewer than five words are one shingle.  Repeated rows are equal sets.  Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from flowtriage.llm.batches import text_slices
from flowtriage.llm.grouping import similar_components
from flowtriage.llm.key_filter import rows_among
from flowtriage.session import run_folder

SHINGLE_WORDS = 5
# Shingles whose frequency decides their place in the first order; the rest go by hash.
RANKED_SHINGLES = 1 << 18
#: Words of 64 bits in the sketch of a set.
SKETCH_WORDS = 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors that give the further orders.
_ORDERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xCA5A826395121157))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _PRIME
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin (one more than texts)."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.list_flatten(split).dictionary_encode()
    names = words.dictionary.to_numpy(zero_copy_only=False)
    codes = np.asarray(words.indices)
    owner = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(split), dtype=np.int64))
    real = np.array([name != "" for name in names], bool)[codes]
    codes, owner = codes[real], owner[real]
    hashes = pd.util.hash_array(names.astype(object), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    counts = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    many = max(0, len(hashes) - size + 1)
    folded = np.zeros(many, np.uint64)
    for k in range(size):
        folded = _mix(folded) + hashes[k:k + many]
    whole = owner[:many] == owner[size - 1:size - 1 + many]
    folded, of = _mix(folded[whole]), owner[:many][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        one = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            one[has] = _mix(one[has]) + hashes[starts[short][has] + k]
        one = _mix(one + counts[short].astype(np.uint64))
        folded, of = np.concatenate([folded, one]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        folded, of = folded[order], of[order]
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    for first, last in zip(bounds[:-1], bounds[1:]):
        folded[first:last].sort()
    fresh = np.ones(len(folded), bool)
    fresh[1:] = (folded[1:] != folded[:-1]) | (of[1:] != of[:-1])
    return folded[fresh], np.concatenate([[0], np.cumsum(np.bincount(of[fresh], minlength=len(texts)))])


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id for each set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mix(hashes * _ORDERS[0]), dtype=np.uint64)])
    sizes = np.diff(bounds).astype(np.uint64)
    return _mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes).view(np.int64)


def sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits for each set of which every shingle flips one.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    out = np.zeros((len(bounds) - 1) * SKETCH_WORDS, np.uint64)
    mixed = _mix(hashes * _ORDERS[1])
    word = np.repeat(np.arange(len(bounds) - 1) * SKETCH_WORDS, np.diff(bounds))
    word += ((mixed >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64)
    np.bitwise_xor.at(out, word, np.uint64(1) << (mixed & np.uint64(63)))
    return out.reshape(-1, SKETCH_WORDS)


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles of a set any similar set must share one of."""
    return np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)


def _first_shingles(hashes: np.ndarray, bounds: np.ndarray, ranked: np.ndarray, ranks: np.ndarray,
                    percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index, owner and place of the prefix of each set: unranked by hash, then ranked by rank."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    wanted = prefix_length(sizes, percent)
    at = np.minimum(np.searchsorted(ranked, hashes), max(len(ranked) - 1, 0))
    common = ranked[at] == hashes if len(ranked) else np.zeros(len(hashes), bool)
    seen = np.concatenate([[0], np.cumsum(~common)])
    place = seen[1:] - 1 - seen[bounds[:-1]][owner]
    rare = np.diff(seen[bounds])
    index = np.flatnonzero(~common & (place < wanted[owner]))
    out = [(index, place[index])]
    for i in np.flatnonzero(rare < wanted):
        own = np.arange(bounds[i], bounds[i + 1])[common[bounds[i]:bounds[i + 1]]]
        own = own[np.argsort(ranks[at[own]], kind="stable")][:wanted[i] - rare[i]]
        out.append((own, rare[i] + np.arange(len(own))))
    index, place = (np.concatenate(x) for x in zip(*out))
    return index, owner[index], place


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold; the further orders are tried first."""
    need = -(-percent * (len(a) + len(b)) // (100 + percent))
    if need > min(len(a), len(b)):
        return False
    for factor in _ORDERS:
        first = [s[np.argpartition(s * factor, len(s) - need)[:len(s) - need + 1]] if need > 1 else s for s in (a, b)]
        if not np.isin(first[0], first[1]).any():
            return False
    both = np.concatenate([a, b])
    both.sort()
    return int((both[1:] == both[:-1]).sum()) >= need


def similar_groups(docs: DataFrame, percent: int = 75, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest key reachable by links) of every row."""
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document, then the shingles that several documents of a slice share."""
        for batch in batches:
            for rows in text_slices(batch):
                hashes, bounds = shingle_sets(rows.column("text"))
                shared, counts = np.unique(hashes, return_counts=True)
                shared, counts = shared[counts > 1], counts[counts > 1]
                nothing = pa.nulls(len(shared), rows.column("key").type)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([rows.column("key"), nothing]),
                     pa.array(np.concatenate([_set_ids(hashes, bounds), shared.view(np.int64)])),
                     pa.array(np.concatenate([np.diff(bounds), counts])),
                     pa.array(np.arange(len(rows) + len(shared)) >= len(rows))],
                    names=["key", "node", "n", "shingle"])

    facts = written(docs.mapInArrow(describe, f"key {kind}, node long, n long, shingle boolean"), "facts")
    sets = facts.where("not shingle").drop("shingle")
    common = (facts.where("shingle").groupBy("node").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "node").limit(RANKED_SHINGLES).toPandas())
    ranked = common["node"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ranked)
    ranking = spark.sparkContext.broadcast((ranked[order], -order))  # most common last

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                hashes, bounds = shingle_sets(rows.column("text"))
                index, owner, place = _first_shingles(hashes, bounds, *ranking.value, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[index].view(np.int64)), pa.array(_set_ids(hashes, bounds)[owner]),
                     pa.array(np.diff(bounds)[owner].astype(np.int32)), pa.array(place.astype(np.int32))],
                    names=["shingle", "node", "n", "place"])

    members = docs.select("text").mapInArrow(prefixes, "shingle long, node long, n int, place int").select(
        F.col("shingle").alias("key"), F.struct("node", "n", "place").alias("m"))

    def possible(x: Column, y: Column) -> Column:
        """Whether sets that first meet at these places can still share enough."""
        return (100 + percent) * F.least(x["n"] - x["place"], y["n"] - y["place"]) >= percent * (x["n"] + y["n"])

    def enough(x: Column, y: Column) -> Column:
        """How many of their first shingles similar sets share at least."""
        shared = F.ceil(percent * (x["n"] + y["n"]) / (100 + percent))
        return shared - F.ceil(percent * F.greatest(x["n"], y["n"]) / 100) + 1

    def recognise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                hashes, bounds = shingle_sets(rows.column("text"))
                bits = pa.array(sketches(hashes, bounds).view(np.int64).ravel())
                starts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * SKETCH_WORDS)
                sketch = pa.StructArray.from_arrays(
                    [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(starts, bits)], names=["n", "bits"])
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(hashes, bounds)), sketch, rows.column("text")],
                                                 names=["node", "sketch", "text"])

    def texts_of(nodes: DataFrame) -> DataFrame:
        """The text of one document for each set, known by the set that it has."""
        holders = written(sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key")), "holders")
        return rows_among(docs, holders, "key").select("text").mapInArrow(
            recognise, "node long, sketch struct<n: long, bits: array<long>>, text string")

    def close(x: Column, y: Column) -> Column:
        """Whether no more shingles are known to be in one set only than similar sets may have."""
        apart = F.aggregate(F.zip_with(x["bits"], y["bits"], lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0),
                            lambda total, bits: total + bits)
        return (100 + percent) * apart <= (100 - percent) * (x["n"] + y["n"])

    def similar(one: pa.Array, other: pa.Array) -> list[bool]:
        both = pa.concat_arrays([one, other]).dictionary_encode()
        hashes, bounds = shingle_sets(both.dictionary)
        part = lambda i: hashes[bounds[i]:bounds[i + 1]]
        return [_similar(part(i), part(j), percent) for i, j in np.asarray(both.indices).reshape(2, -1).T]

    groups = similar_components(members, possible, texts_of, similar, folder, enough, order="place", close=close)

    # Sets without shingles are equal but link with nothing.
    placed = (sets.join(groups, "node", "left")
              .withColumn("group", F.when(F.col("n") > 0, F.coalesce("component", "node"))))
    least = placed.where("n > 0").groupBy("group").agg(F.min("key").alias("least"))
    return (placed.join(least, "group", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("least", "key").alias("component_id")))
