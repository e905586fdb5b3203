"""Picking and dropping rows by key: exact, and without shuffling the other rows."""

import pytest

from flowtriage.llm import key_filter


@pytest.mark.parametrize("mark_rows", [1, 1 << 19])
def test_rows_are_picked_and_dropped_by_key(spark, monkeypatch, mark_rows):
    monkeypatch.setattr(key_filter, "MARK_ROWS", mark_rows)
    rows = spark.createDataFrame([(i % 500 if i else None, str(i)) for i in range(1000)], "key long, text string")
    wanted = spark.createDataFrame([(k, -k) for k in range(0, 900, 7)] + [(None, 1)], "key long, other long")
    picked = sorted(map(tuple, key_filter.rows_with(rows, wanted, "key").select("key", "text", "other").collect()))
    assert picked == sorted((i % 500, str(i), -(i % 500)) for i in range(1, 1000) if i % 500 % 7 == 0)
    among = key_filter.rows_among(rows, wanted.select("key"), "key")
    assert among.columns == ["key", "text"]
    assert sorted(map(tuple, among.collect())) == [row[:2] for row in picked]
    left = key_filter.rows_without(rows, wanted.select("key"), "key")
    assert left.columns == ["key", "text"]
    assert sorted(r.text for r in left.collect()) == sorted(str(i) for i in range(1000) if not i or i % 500 % 7)


def test_other_rows_are_not_shuffled(spark, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spark.range(20_000).selectExpr("id AS key", "repeat('x', 10) AS text").write.parquet(str(tmp_path / "rows"))
        rows = spark.read.parquet(str(tmp_path / "rows"))
        seen = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        found, marked = key_filter._marked(rows, spark.range(20).selectExpr("id * 900 AS key"), "key")
        found.where(marked).select("key", "text").mapInArrow(count, "key long, text string").count()
        assert 20 <= seen.value < 40
        assert key_filter.rows_with(rows, spark.range(20).selectExpr("id * 900 AS key"), "key").count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
