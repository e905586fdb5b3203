"""Text quality from a sparse ensemble of readable rules over text statistics.

1. ``text_statistics`` describes every whole text by a row of numbers.
2. Shallow trees are fitted on labelled texts; every path from a root becomes a
   rule, a conjunction of comparisons.
3. A lasso logistic regression weighs the rules; most weights become zero.
4. The rules left are compiled into one Spark column, the chance of label 1.

Odd input: null and empty texts have statistics of zero and are scored like any
other.  Repeated rows score alike.  Labels other than 0 and 1 are ignored.  If the labels hold
fewer than two classes, every score is the share of label 1, or 0.5 without labels.
Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from flowtriage.llm.batches import raw_bytes, text_slices

#: Byte classes whose shares are statistics.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".!?",
    "comma": b",;:",
    "bar": b"|/\\<>{}[]()=_",
    "sign": b"#$%&*+@^~",
    "line": b"\n",
    "space": b" \t",
}
STATISTICS = ("log_bytes", "words", "word_length", "distinct_words", "repeated_words", "short_words",
              "long_words", *(f"{name}_share" for name in CLASSES), "shout_share")


def describe_texts(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text."""
    data, offsets = raw_bytes(texts)
    sizes = np.diff(offsets)
    owner_of = lambda marks: np.searchsorted(offsets, np.flatnonzero(marks), side="right") - 1
    count = lambda marks: np.bincount(owner_of(marks), minlength=len(texts))
    shares = []
    for members in CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        shares.append(count(table[data]) / np.maximum(sizes, 1))
    shout = count(data == ord("!")) / np.maximum(sizes, 1)
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = pc.list_flatten(split).dictionary_encode()
    codes = np.asarray(words.indices).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(split), dtype=np.int64))
    length = np.asarray(pc.binary_length(words.dictionary))[codes] if len(codes) else codes
    number = np.bincount(owner, minlength=len(texts))
    per_word = np.maximum(number, 1)
    distinct = np.bincount(np.unique(owner * (len(words.dictionary) + 1) + codes) // (len(words.dictionary) + 1),
                           minlength=len(texts))
    again = np.concatenate([[False], (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])])[:len(codes)]
    part = lambda marks: np.bincount(owner[marks], minlength=len(texts)) / per_word
    return np.stack([np.log1p(sizes), np.log1p(number), np.bincount(owner, length, len(texts)) / per_word,
                     distinct / per_word, part(again), part(length <= 3), part(length >= 12), *shares, shout], axis=1)


def text_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and one double column per statistic for every row."""
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                found = describe_texts(rows.column("text"))
                yield pa.RecordBatch.from_arrays([rows.column("key"), *map(pa.array, found.T.copy())],
                                                 names=["key", *STATISTICS])

    schema = ", ".join([f"key {kind}", *(f"{name} double" for name in STATISTICS)])
    return narrow.mapInArrow(describe, schema).withColumnRenamed("key", key)


#: A comparison: index of the statistic, whether it is at most the bound, the bound.
Test = tuple[int, bool, float]
_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def tree_rules(description: str) -> list[tuple[Test, ...]]:
    """Every path from a root in the printed trees of a forest, without repeats."""
    path: list[tuple[int, Test]] = []
    rules = {}
    for line in description.splitlines():
        found = _BRANCH.match(line)
        if not found:
            continue
        depth = len(found[1])
        path = [step for step in path if step[0] < depth]
        path.append((depth, (int(found[2]), found[3] == "<=", float(found[4]))))
        rules[tuple(sorted(test for _, test in path))] = None
    return list(rules)


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    rules: list[tuple[tuple[Test, ...], float]]
    intercept: float

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, [F.when(rule_column(rule), weight).otherwise(0.0)
                                            for rule, weight in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def rule_column(rule: tuple[Test, ...]) -> Column:
    return reduce(lambda a, b: a & b, [
        F.col(STATISTICS[i]) <= bound if at_most else F.col(STATISTICS[i]) > bound for i, at_most, bound in rule])


def fit_rules(labelled: DataFrame, label: str = "quality", trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 5) -> RuleEnsemble:
    """Rules and weights from rows with the statistics and a 0/1 label."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("double").alias("label"), *STATISTICS)
    total, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not ones or ones == total:
        share = (ones or 0) / total if total else 0.5
        share = min(max(share, 1e-6), 1 - 1e-6)
        return RuleEnsemble([], float(np.log(share / (1 - share))))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(
        rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = tree_rules(forest.toDebugString)
    holds = array_to_vector(F.array(*[rule_column(rule).cast("double") for rule in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(
        rows.select("label", holds.alias("features")))
    weights = lasso.coefficients.toArray()
    return RuleEnsemble([(rule, float(w)) for rule, w in zip(rules, weights) if abs(w) > 1e-9],
                        float(lasso.intercept))
