"""Jobs that split, sample and engineer the clean flows, and write the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowtriage.operators import features, labels, sampling
from flowtriage.plans.flows import CLEAN_FLOWS_SQL, clean_rows
from flowtriage.session import run_folder
from flowtriage.sources import splits as split_store


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flows split 80/20 by class, seed 42."""
    return sampling.stratified_split(clean_rows(spark, data_dir))


def split_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows per class under the 80/20 split."""
    return sampling.split_label_shares(clean_rows(spark, data_dir))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal numbers of benign and attack flows, for a balanced replay."""
    return sampling.balanced_sample(clean_rows(spark, data_dir))


def write_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the split clean flows (replacing earlier output) and report rows
    written per split and class, read back from the table."""
    target = out_dir or run_folder(spark, "splits")
    split_store.write_splits(sampling.stratified_split(clean_rows(spark, data_dir)), target)
    written = split_store.read_splits(spark, target)
    return written.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def engineer_flow_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, split and engineer the flows; write both splits and the feature list."""
    target = out_dir or run_folder(spark, "features")
    engineered = features.engineer_features(sampling.stratified_split(clean_rows(spark, data_dir)))
    names = features.feature_columns(engineered)
    split_store.write_splits(engineered, target, feature_names=names)
    out = split_store.read_splits(spark, target)
    return out.select(*names, "label", "split")


def read_splits(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Write the engineered splits, then load one side with features and labels."""
    target = run_folder(spark, "features")
    engineer_flow_features(spark, data_dir, out_dir=target)
    return split_store.read_splits(spark, target, split)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label dictionary of the clean flows."""
    return labels.label_dictionary(clean_rows(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), where the result is fixed.


SPLIT_LABEL_SHARES_SQL = f"""
WITH c AS (SELECT label, count(*) AS total FROM ({CLEAN_FLOWS_SQL}) x GROUP BY label),
n AS (SELECT sum(total) AS big_n, (sum(total) + 4) // 5 AS big_t FROM c),
q AS (SELECT label, total, (total * big_t) // big_n AS fl, (total * big_t) % big_n AS rem, big_t
      FROM c, n),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk,
             big_t - sum(fl) OVER () AS extra FROM q)
SELECT label, total, CAST(fl + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS BIGINT) AS test,
       CAST(total - fl - CASE WHEN rk <= extra THEN 1 ELSE 0 END AS BIGINT) AS train
FROM r
"""

WRITE_SPLITS_SQL = f"""
SELECT 'test' AS split, label, test AS rows FROM ({SPLIT_LABEL_SHARES_SQL}) s WHERE test > 0
UNION ALL
SELECT 'train', label, train FROM ({SPLIT_LABEL_SHARES_SQL}) s WHERE train > 0
"""

ENCODE_LABELS_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index
FROM (SELECT DISTINCT label FROM ({CLEAN_FLOWS_SQL}) x) d
"""
