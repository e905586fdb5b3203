import collections
import os

import pytest

from flowtriage.operators import cleaning
from flowtriage.plans import captures, splits
from flowtriage.sources import capture_csv
from tests.helpers import assert_same_rows, duck, normalise

CASES = [
    ("normalize_headers", captures.NORMALIZE_HEADERS_SQL),
    ("read_flow_csv", captures.READ_FLOW_CSV_SQL),
    ("union_flows", captures.UNION_FLOWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_capture_jobs_match_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(captures, name)(spark, data_dir), sql, data_dir)


def test_headers_bind_by_name(spark):
    # Made-up capture files: padded, reordered and repeated headers, odd cells.
    lines = [
        ("a.csv", 1, " Flow Duration , Label,Flow Bytes/s, Fwd Header Length,Fwd Header Length"),
        ("a.csv", 2, "10,BENIGN,inf,5,6"),
        ("a.csv", 3, ",,,,"),
        ("b.csv", 1, "Flow Bytes/s,Label,Flow Duration"),
        ("b.csv", 2, "-Infinity,Bot,NA"),
        ("b.csv", 3, "NaN,DDoS,x12"),
        ("b.csv", 4, ""),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {(r.file_name, r.line_no): r for r in capture_csv.read_flow_csv(df).collect()}
    assert len(rows) == 4
    a2 = rows[("a.csv", 2)]
    assert (a2.flow_duration, a2.label, a2.flow_bytes_s, a2.fwd_header_length,
            a2.fwd_header_length_1) == (10, "BENIGN", float("inf"), 5, 6)
    assert all(v is None for k, v in rows[("a.csv", 3)].asDict().items()
               if k not in ("file_name", "line_no"))
    b2 = rows[("b.csv", 2)]
    assert (b2.flow_bytes_s, b2.label, b2.flow_duration) == (float("-inf"), "Bot", None)
    b3 = rows[("b.csv", 3)]
    assert (b3.flow_bytes_s, b3.label, b3.flow_duration) == (None, "DDoS", None)


def test_empty_capture_table_fails(spark):
    df = spark.createDataFrame([], "file_name string, line_no long, line string")
    with pytest.raises(ValueError):
        capture_csv.read_flow_csv(df)


def test_prepare_flow_splits_counts(spark, sf001):
    out = captures.prepare_flow_splits(spark, sf001)
    assert out.columns[-2:] == ["fwd_header_length_1", "split"]
    con = duck(sf001)
    parsed = captures.read_flow_csv(spark, sf001).drop("file_name", "line_no")
    clean = cleaning.clean_flows(parsed)
    want = normalise([tuple(r) for r in clean.collect()])
    got = normalise([tuple(r) for r in out.drop("split").collect()])
    assert got == want
    counts = collections.Counter(clean.groupBy("label").count().collect())
    total = sum(c for _, c in counts)
    assert out.where("split = 'test'").count() == (total + 4) // 5


def test_capture_files_keep_line_order_across_splits(spark, tmp_path):
    # Made-up capture files, latin-1 encoded, long enough to be split.
    files = {
        "a.csv": ["Flow Duration, Label"] + [f"{i},Web Attack ï¿½ XSS" for i in range(300)],
        "b.csv": ["Label,Flow Duration"] + [f"BENIGN\t,{i}" for i in range(200)] + [",,", ""],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(("\n".join(lines) + "\n").encode("latin-1"))
    (tmp_path / "notes.txt").write_text("not a capture\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = capture_csv.read_capture_lines(spark, str(tmp_path))
        got = {}
        for r in lines.collect():
            got.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
        assert lines.rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    for name, want in files.items():
        kept = [x for x in want if x != ""]
        assert got[name] == {i + 1: x for i, x in enumerate(kept)}
    rows = capture_csv.read_capture_files(spark, str(tmp_path)).collect()
    assert len(rows) == 300 + 201
    assert {r.label for r in rows if r.flow_duration == 5} == {"Web Attack ï¿½ XSS", "BENIGN\t"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_capture_file_summary_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(captures.capture_file_summary(spark, data_dir),
                     captures.CAPTURE_FILE_SUMMARY_SQL, data_dir)
