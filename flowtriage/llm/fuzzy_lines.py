"""Repeated lines across a corpus, also with small changes.

Lines are normalised to lower-case words without punctuation.  Each is known by its
longest words, and lines that have two of these in common are compared by length and by a 64-bit
SimHash of all words, then verified by edit similarity.  While no more than ``FIRST_WORDS - 2``
words differ, two lines always have such a pair.  Of each connected group of lines the
first occurrence (smallest key, then line number) stays.

Odd input: null texts have no lines.  Lines without a word are never repeats.  Equal
lines of one document count as repeats too.  Rows with the same key are told apart by
nothing, so their lines are repeats of each other.  An empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from flowtriage.llm.batches import text_slices
from flowtriage.llm.grouping import similar_components
from flowtriage.llm.key_filter import rows_with
from flowtriage.session import run_folder

#: How many of its longest words a line is found by, and a line of ``LONG_LINE`` words or more.
FIRST_WORDS, MORE_WORDS, LONG_LINE = 5, 7, 24
#: Bits in which the hashes of similar lines may differ; those of unrelated lines differ in about 32.
MAX_DISTANCE = 28
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _PRIME
    return x ^ (x >> np.uint64(29))


def hash_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Hash of the normalised line, SimHash, number of characters and hashes of the longest words of each line."""
    split = pc.ascii_split_whitespace(lines)
    words = pc.list_flatten(split).dictionary_encode()
    names = pc.replace_substring_regex(pc.utf8_lower(words.dictionary), r"[^\pL\pN]+", "")
    real = np.asarray(pc.greater(pc.binary_length(names), 0))
    hashes = (pd.util.hash_array(names.to_numpy(zero_copy_only=False).astype(object), categorize=False)
              if len(names) else np.zeros(0, np.uint64))
    codes = np.asarray(words.indices)
    owner = np.repeat(np.arange(len(lines)), np.asarray(pc.list_value_length(split), dtype=np.int64))
    owner, codes = owner[real[codes]], codes[real[codes]]
    number = np.bincount(owner, minlength=len(lines))
    filled = np.flatnonzero(number)
    whole, near = np.zeros(len(lines), np.uint64), np.zeros(len(lines), np.uint64)
    letters = np.asarray(pc.utf8_length(names)).astype(np.int64)[codes]
    size = np.bincount(owner, letters, len(lines)).astype(np.int64) + np.maximum(number - 1, 0)
    if len(filled):
        each, starts = hashes[codes], (np.cumsum(number) - number)[filled]
        place = np.arange(len(each)) - np.repeat(starts, number[filled])
        whole[filled] = np.add.reduceat(_mix(each + place.astype(np.uint64) * _PRIME), starts)
        # Longer words weigh more, as all lines of a language share the short ones.
        weight = np.asarray(pc.binary_length(names)).astype(np.uint64)
        total = np.add.reduceat(weight[codes], starts)
        # Several bits are counted at once, in parts of a number that hold the largest total.
        width = 16 if total.max() < 1 << 16 else 32
        for first in range(0, 64, 64 // width):
            places = [(np.uint64(first + k), np.uint64(k * width)) for k in range(64 // width)]
            spread = sum(((hashes >> bit) & np.uint64(1)) * (weight << shift) for bit, shift in places)
            counts = np.add.reduceat(spread[codes], starts)
            for bit, shift in places:
                ones = (counts >> shift) & np.uint64((1 << width) - 1)
                near[filled] |= (2 * ones > total).astype(np.uint64) << bit
    # Longest words first, each once; the order is the same for all lines.
    ranked = np.lexsort((hashes, -np.asarray(pc.utf8_length(names)).astype(np.int64)))
    rank = np.empty(len(ranked), np.int64)
    rank[ranked] = np.arange(len(ranked))
    owner, place = np.divmod(np.sort(owner * len(ranked) + rank[codes]), max(len(ranked), 1))
    each = hashes[ranked][place]
    fresh = np.ones(len(each), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (each[1:] != each[:-1])
    owner, each = owner[fresh], each[fresh]
    first = np.arange(len(each)) - np.searchsorted(owner, owner) < np.where(
        number >= LONG_LINE, MORE_WORDS, FIRST_WORDS)[owner]
    bounds = np.searchsorted(owner[first], np.arange(len(lines) + 1)).astype(np.int32)
    longest = pa.ListArray.from_arrays(pa.array(bounds), pa.array(each[first].view(np.int64)))
    return whole.view(np.int64), near.view(np.int64), size, longest


def edit_distance(a: str, b: str, most: float = float("inf")) -> float:
    """Levenshtein distance, with one bit per character of the shorter rest (Myers' algorithm).

    Once the distance must exceed ``most``, the result is infinite.
    """
    start = len(os.path.commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return len(b)
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    most += len(b)  # each character still to come lowers the distance by one at best
    for c in b:
        equal = at.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(more & top) - bool(less & top)
        most -= 1
        if distance > most:
            return float("inf")
        more, less = (more << 1 | 1) & full, (less << 1) & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
    return distance


def common_lengths(line: str, others: list[str]) -> list[int]:
    """Length of the longest common subsequence of ``line`` with each of ``others``.

    All others lie side by side in one number with a bit per character, so each step serves all of them.
    The free bit behind each takes its carry.
    """
    letters = np.frombuffer("".join(f"{other}\0" for other in others).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(other) for other in others])
    ends = np.cumsum(sizes + 1) - 1
    used = np.ones(len(letters), bool)
    used[ends] = False

    def number(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    at = {c: number((letters == ord(c)) & used) for c in set(line)}
    left = full = number(used)
    for c in line:
        met = left & at[c]
        left = (left + met | left - met) & full
    rest = np.unpackbits(np.frombuffer(left.to_bytes(len(letters) // 8 + 1, "little"), np.uint8), bitorder="little")
    return (sizes - np.add.reduceat(rest[:len(letters)], ends - sizes, dtype=np.int64)).tolist()


def similar_lines(one: pa.Array, other: pa.Array, similarity: float) -> list[bool]:
    """Whether the edit similarity of each pair reaches the threshold.

    Each character of the longer line outside the longest common subsequence costs an edit, and removing and adding
    all such characters of both is enough.  Only pairs between these bounds need their edit distance.
    """
    shared = one.dictionary_encode()
    lines, codes = shared.dictionary.to_pylist(), np.asarray(shared.indices)
    others, out = other.to_pylist(), [False] * len(other)
    order = np.argsort(codes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1) if len(order) else []:
        a = lines[codes[rows[0]]]
        least = {i: similarity * max(len(a), len(others[i])) for i in rows.tolist()}
        rows = [i for i, n in least.items() if min(len(a), len(others[i])) >= n]
        for i, common in zip(rows, common_lengths(a, [others[i] for i in rows]) if rows else []):
            if common >= least[i]:
                most = (1 - similarity) * max(len(a), len(others[i]))
                out[i] = len(a) + len(others[i]) - 2 * common <= most or edit_distance(a, others[i], most) <= most
    return out


def _normal(line: str) -> str:
    return " ".join(filter(None, ("".join(filter(str.isalnum, word)) for word in line.lower().split())))


def repeated_lines(docs: DataFrame, similarity: float = 0.75, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: key, ``n_lines``, ``n_removed`` and ``removed`` (line numbers from 1 that repeat an earlier line)."""
    spark = docs.sparkSession
    folder = run_folder(spark, "lines")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                split = pc.split_pattern(rows.column("text"), "\n")
                number = np.asarray(pc.fill_null(pc.list_value_length(split), 0), dtype=np.int64)
                owner = np.repeat(np.arange(len(rows)), number)
                whole, near, size, longest = hash_lines(pc.list_flatten(split))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(owner)),
                     pa.array(np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number) + 1),
                     pa.array(whole), pa.array(near), pa.array(size), longest],
                    names=["key", "line", "node", "near", "size", "longest"])

    docs.mapInArrow(describe, f"key {kind}, line long, node long, near long, size long, longest array<long>").write.parquet(
        os.path.join(folder, "all"))
    lines = spark.read.parquet(os.path.join(folder, "all"))
    distinct = lines.where("size > 0").groupBy("node").agg(
        F.min(F.struct("key", "line")).alias("first"), F.first("near").alias("near"), F.first("size").alias("size"),
        F.first("longest").alias("longest"))
    distinct.write.parquet(os.path.join(folder, "distinct"))
    distinct = spark.read.parquet(os.path.join(folder, "distinct"))

    keys = [F.when(F.size("longest") > j, F.xxhash64(F.col("longest")[i], F.col("longest")[j]))
            for i, j in combinations(range(MORE_WORDS), 2)]
    members = distinct.select(F.explode(F.array_compact(F.array(*keys))).alias("key"),
                              F.struct("node").alias("m"))

    def possible(x: Column, y: Column) -> Column:
        return ((F.bit_count(x["near"].bitwiseXOR(y["near"])) <= MAX_DISTANCE)
                & (F.least(x["size"], y["size"]) >= similarity * F.greatest(x["size"], y["size"])))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines as they are compared; each is in many pairs."""
        for batch in batches:
            lines = [_normal(line) for line in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(lines, pa.string())], names=["node", "text"])

    def texts_of(nodes: DataFrame) -> DataFrame:
        places = distinct.join(nodes, "node", "left_semi").select("first.key", "first.line", "node")
        places.groupBy("key").agg(F.collect_list(F.struct("line", "node")).alias("wanted")).write.parquet(
            os.path.join(folder, "places"))
        by_text = spark.read.parquet(os.path.join(folder, "places"))
        found = (rows_with(docs, by_text, "key").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
                 .select("w.node", F.element_at("lines", F.col("w.line").cast("int")).alias("text")))
        return found.mapInArrow(normalise, "node long, text string")

    groups = similar_components(members, possible, texts_of, partial(similar_lines, similarity=similarity), folder,
                                details=distinct.select("node", "near", "size"))
    named = distinct.join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("group"))
    kept = named.groupBy("group").agg(F.min("first").alias("kept"))
    kept = named.join(kept, "group").select("node", "kept")
    repeats = F.when((F.col("kept.key") != F.col("key")) | (F.col("kept.line") != F.col("line")), F.col("line"))
    by_text = (lines.join(kept, "node", "left").groupBy("key")
               .agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list(repeats)).alias("removed")))
    return docs.select("key").join(by_text, "key", "left").select(
        F.col("key").alias(key), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<long>")).alias("removed"))


def remove_lines(docs: DataFrame, found: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` lists; texts without repeats stay as they are."""
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("removed", (i + 1).cast("long"))), "\n")
    columns = docs.columns
    return docs.join(found.select(key, "removed"), key).withColumn(
        text, F.when(F.size("removed") > 0, left).otherwise(F.col(text))).select(*columns)
