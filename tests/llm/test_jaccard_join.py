import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrameWriter

from flowtriage.llm.jaccard_join import shingle_sets, similar_groups, sketches
from tests.llm.samples import ODD, documents, edited, prose


def brute_force(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def check(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts)).collect()}
    assert got == brute_force(texts)
    return got


def test_groups_equal_brute_force(spark):
    base, passage = prose(1, 150), prose(2, 40)
    near = [edited(base, s, 1 + s % 6) for s in range(70)]  # more than one chunk of near copies
    chain = [prose(3, 100)]
    for s in range(6):
        chain.append(edited(chain[-1], 100 + s, 2))
    sharing = [prose(200 + s, 30 + 5 * s) + " " + passage for s in range(25)]
    short = ["a b", "A  b", "a b c", "one two three four five", "One two three four five"]
    got = check(spark, near + [base] * 5 + chain + sharing + short + ODD)
    assert len({got[i][1] for i in range(75)}) < 40  # most of the near copies did meet


def test_near_copies_that_hold_a_common_passage(spark):
    passage = prose(2, 80)
    texts = [prose(300 + s, 20) + " " + passage for s in range(200)]
    for s in range(60):
        own = prose(600 + s, 20)
        texts += [own + " " + passage, edited(own, s, 2) + " " + passage]
    got = check(spark, texts)
    assert len({got[i][1] for i in range(200, 320)}) == 60


def test_empty_table(spark):
    assert similar_groups(documents(spark, [])).collect() == []


def test_only_texts_of_pairs_are_shuffled(spark, monkeypatch):
    plans = {}
    write = DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        plans[os.path.basename(path)] = self._df._jdf.queryExecution().executedPlan().toString()
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        base = [prose(s, 400) for s in range(60)]
        check(spark, base + [edited(text, 1, 3) for text in base])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for name in ("first-links", "more-links", "other-links"):
        assert re.search("BroadcastHashJoin .*LeftSemi", plans[name]), plans[name]


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    texts = [edited(prose(1, 300), s, 4 * s) for s in range(40)] + ODD
    hashes, bounds = shingle_sets(pa.array(texts))
    sets = [set(hashes[i:j].tolist()) for i, j in zip(bounds[:-1], bounds[1:])]
    bits = np.unpackbits(sketches(hashes, bounds).view(np.uint8), axis=1)
    apart = [[int((a != b).sum()) for a in bits] for b in bits]
    assert all(apart[i][j] <= len(a ^ b) for i, a in enumerate(sets) for j, b in enumerate(sets))
    assert apart[0][39] > 300


def test_texts_of_pairs_that_differ_too_much_stay_in_place(spark, monkeypatch):
    paths = {}
    write = DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        paths[os.path.basename(path)] = path
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    base = [prose(s, 100) for s in range(60)]
    check(spark, base + [edited(text, 1, 7) for text in base])
    assert spark.read.parquet(paths["first-pairs"]).count() > 30
    assert spark.read.parquet(paths["first-links-tried"]).count() < 5
