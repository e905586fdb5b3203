"""Each stage of the corpus pipeline on odd rows, and the order that reaches the token store."""


import pytest

import corpus_pipeline as pipeline
from flowtriage.session import run_folder
from tests.llm.samples import ODD, documents, prose

COLUMNS = "doc_id", "text", "lang", "source", "n_chars"


def reread(spark, docs):
    path = run_folder(spark, "stage-test")
    docs.write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = ODD + [prose(i, 30) for i in range(40)]
    docs = documents(spark, texts, langs=["xx", None] * (len(texts) // 2) + ["xx"] * (len(texts) % 2),
                     sources=[None, "a", "b"] * (len(texts) // 3) + ["a"] * (len(texts) % 3)).select(*COLUMNS)
    return reread(spark, docs.union(docs.where("doc_id < 20")))


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, sf001, odd_docs, name, stage):
    ids = {r.doc_id for r in odd_docs.collect()}
    out = stage(spark, odd_docs, sf001)
    if name != "tokens":
        assert out.columns == odd_docs.columns
    rows = out.collect()
    assert {r.doc_id for r in rows} <= ids
    clean = set(range(len(ODD), len(ODD) + 40))
    assert clean <= {r.doc_id for r in rows}, "clean documents stay"
    if name == "language":
        assert {r.lang for r in rows} == {"xx"} and not {0, 1, 2} & {r.doc_id for r in rows}
    assert stage(spark, reread(spark, odd_docs.limit(0)), sf001).collect() == []


def test_passes_over_a_document_are_apart(spark, sf001):
    docs = documents(spark, [prose(i, 20) for i in range(330)], sources=["big"] * 300 + ["small"] * 30).select(*COLUMNS)
    mixed = reread(spark, pipeline.mix(spark, reread(spark, docs), sf001))
    places = {}
    for place, row in enumerate(pipeline.tokenize(spark, mixed, sf001).orderBy("start").collect()):
        places.setdefault(row.doc_id, []).append(place)
    twice = [p[1] - p[0] for p in places.values() if len(p) == 2]
    assert len(places) == 330 and len(twice) >= 25 and min(twice) > 1
    assert [p[0] for _, p in sorted(places.items())] != sorted(p[0] for p in places.values())
