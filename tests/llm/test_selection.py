"""Benchmark leaks, source mixing and vector search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtriage.llm.decontamination import find_leaks
from flowtriage.llm.source_mixing import mix_sources
from flowtriage.llm.vector_search import nearest_vectors
from tests.llm.samples import ODD, documents, prose

QUESTION = ("A farmer named Tomas sells 12 crates of pears for 30 dollars each and keeps 5 kg for himself, "
            "so how much money does Tomas bring home after he pays the market fee of 12 dollars?")


def test_leaks(spark):
    changed = QUESTION.replace("Tomas", "Ingrid").replace("12", "48").replace("30", "7.5").replace("5 kg", "9 lb")
    mixed_up = QUESTION.replace("12 crates", "3 crates")  # 12 stands for two values, the rest is copied
    texts = [prose(1) + " " + QUESTION, changed + " " + prose(2), QUESTION[:90] + prose(3), mixed_up, prose(4)] + ODD
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "short"), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(documents(spark, texts), items).collect()}
    assert {(0, 7), (1, 7), (3, 7)} <= set(found) and set(found) <= {(0, 7), (1, 7), (2, 7), (3, 7)}
    assert found[0, 7].share == 1 and found[1, 7].n_slots >= 5


def test_short_items_and_text_of_the_same_shape(spark):
    items = spark.createDataFrame([(1, "What is 12 + 35 + 7 + 9?"), (2, "name the largest planet"), (3, QUESTION)],
                                  "item_id long, text string")
    shape = ("A teacher named Olga reads 3 pages of verse for 20 children each and keeps 2 kg for herself, "
             "but why does Olga go home before she pays the bus fare of 4 dollars?")
    texts = [prose(1) + " What is 12 + 35 + 7 + 9? " + prose(2), "So name the largest planet.", shape,
             "What is 12 + 36 + 7 + 9?", "name the largest known planet"]
    found = find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 2)}


def test_no_leaks_without_items(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents(spark, [QUESTION]), items).collect() == []
    assert find_leaks(documents(spark, []), items).collect() == []


def test_mixing_keeps_all_and_limits_repeats(spark):
    sources = ["big"] * 300 + ["small"] * 30 + [None] * 20
    docs = documents(spark, [prose(i, 20) for i in range(350)], sources=sources)
    mixed = mix_sources(docs, max_repeats=2.5)
    rows = mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("d"), F.max("epoch").alias("e"))
    got = {r.source: (r.n, r.d, r.e) for r in rows.collect()}
    assert got["big"] == (300, 300, 1) and got[None][1:] == (20, 3)
    assert 48 <= got[None][0] <= 50 and 60 <= got["small"][0] <= 70 and got["small"][1] == 30
    assert mixed.select("epoch", "doc_id").distinct().count() == mixed.count()


def test_mixing_to_a_budget(spark):
    docs = documents(spark, [prose(i, 10) for i in range(400)], sources=["a", "b"] * 200)
    counts = mix_sources(docs, budget=1000).groupBy("source").count().collect()
    assert all(49 <= r["count"] <= 50 for r in counts) and len(counts) == 2


def test_mixing_limits_passes_whatever_the_budget(spark):
    docs = documents(spark, [prose(i, 10) for i in range(60)], sources=["a"] * 50 + ["b"] * 10)
    clashing = docs.selectExpr("*", "1 as of", "2 as whole", "3 as cut_at")
    mixed = mix_sources(clashing, budget=6000, max_repeats=2)
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] == 2
    assert mixed.columns[:-3] == clashing.columns


def test_mixing_meets_a_target_entropy(spark):
    docs = documents(spark, [prose(i, 10) for i in range(110)], sources=["a"] * 100 + ["b"] * 10)
    entropy = {}
    for limit in (None, 0.5):
        counts = [r["count"] for r in mix_sources(docs, max_repeats=50, max_entropy=limit).groupBy("source").count().collect()]
        entropy[limit] = -sum(c / sum(counts) * np.log(c / sum(counts)) for c in counts)
    assert entropy[None] == pytest.approx(np.log(2), abs=0.01) and entropy[0.5] == pytest.approx(0.5, abs=0.02)


def test_mixing_odd_rows(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    rows = mix_sources(documents(spark, ODD, sources=list("abcabcd"))).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD)))


def test_nearest_vectors_recall_and_order(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)).round(3)
    vectors[100:600] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = unit @ unit[q]
        near[q] = -2
        best = np.lexsort((np.arange(3000), -near.round(12)))[:5].tolist()
        ids = [v for v, _ in found[q]]
        hits += len(set(ids) & set(best))
        assert [s for _, s in found[q]] == pytest.approx(near[ids].tolist())
    assert len(found) == 60 and hits >= 0.9 * 300
    assert [v for v, _ in found[200]] == [100, 101, 102, 103, 104]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in rows] == [(0, 1, 1)]
    assert nearest_vectors(table.limit(0), F.lit(True)).collect() == []


def test_very_large_and_small_values_keep_their_angles(spark):
    rng = np.random.default_rng(5)
    plain = rng.normal(size=(60, 8))
    factor = np.where(np.arange(60) % 3 == 0, 2.0 ** 700, np.where(np.arange(60) % 3 == 1, 2.0 ** -700, 1))
    answers = []
    for vectors in (plain, plain * factor[:, None]):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        rows = nearest_vectors(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
        answers.append([tuple(r) for r in rows])
    assert len(answers[0]) == 30 and answers[0] == answers[1]
