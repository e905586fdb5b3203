import os

import pytest
from pyspark.sql import functions as F

from flowtriage.operators import cleaning
from flowtriage.session import run_folder
from flowtriage.sources import capture_csv
from flowtriage.sources.tables import read_table
from flowtriage.streaming import ingestion
from tests.helpers import normalise


def same_rows(got, want):
    assert got.columns == want.columns
    rows = normalise([tuple(r) for r in got.collect()])
    assert rows == normalise([tuple(r) for r in want.collect()])
    return len(rows)


def at_once(lines):
    return cleaning.clean_flows(capture_csv.read_flow_csv(lines).drop("file_name", "line_no"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_equals_one_pass(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert same_rows(ingestion.ingest_captures_stream(spark, data_dir), at_once(read_table(spark, data_dir, "flow_csv")))


def test_any_order_and_restarts_give_the_same_table(spark, sf01):
    work = run_folder(spark, "ingestion-test")
    lines = read_table(spark, sf01, "flow_csv").cache()
    source = os.path.join(work, "source")
    # Headers arrive in the second of four parts, after some of their data lines.
    part = F.when(F.col("line_no") == 1, 1).otherwise(F.pmod(F.xxhash64("file_name", "line_no"), F.lit(4)))

    def arrive(numbers):
        for number in numbers:
            lines.where(part == number).coalesce(1).write.parquet(os.path.join(source, f"part-{number}"))
        stream = (spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(source))
        ingestion.start_ingestion_stream(spark, stream, os.path.join(work, "out")).awaitTermination()
        return ingestion.FlowTable(spark, os.path.join(work, "out", "flows"))

    assert arrive([0]).read().count() == 0
    assert arrive([1, 2]).read().count() > 0
    table = arrive([3])
    assert same_rows(table.read(), at_once(lines))
    # A micro-batch that runs again, as after a crash, replaces its own rows; a later copy of all lines adds none.
    table.add(lines.where(part == 3), 3)
    table.add(lines, 4)
    same_rows(table.read(), at_once(lines))


def test_lines_without_a_header_wait(spark):
    table = ingestion.FlowTable(spark, run_folder(spark, "ingestion-test"))
    table.add(spark.createDataFrame([("a.csv", 2, "1,2"), ("a.csv", 3, "")], "file_name string, line_no long, line string"), 0)
    assert table.read().count() == 0


def test_small_files_are_taken_together(spark, sf001):
    work = run_folder(spark, "ingestion-test")
    read_table(spark, sf001, "flow_csv").repartition(5).write.parquet(os.path.join(work, "in", "flow_csv.parquet"))
    ingestion.ingest_captures_stream(spark, os.path.join(work, "in"), os.path.join(work, "out"))
    assert spark.read.parquet(os.path.join(work, "out", "flows", "headers")).select("epoch").distinct().count() == 1
    epochs = os.listdir(os.path.join(work, "out", "flows", "waiting").removeprefix("file:"))
    assert [e for e in epochs if e.startswith("epoch=")] == ["epoch=0"]
