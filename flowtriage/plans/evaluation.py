"""Jobs over held-out predictions: metrics, gates and the experiment log.

Each reads ``holdout_predictions`` from the data folder.  The ``*_SQL``
constants give the same results in SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtriage.operators import evaluation as ev
from flowtriage.session import run_folder
from flowtriage.sources.tables import read_table


def confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(read_table(spark, data_dir, "holdout_predictions"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per run, true class and predicted class."""
    return confusion(spark, data_dir)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy(confusion(spark, data_dir))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.weighted_f1(confusion(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(confusion(spark, data_dir))


def false_negative_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.false_negative_rate(confusion(spark, data_dir))


def missing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.missing_classes(confusion(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.quality_gate(confusion(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of each run's confidence on the held-out rows."""
    return ev.confidence_calibration(read_table(spark, data_dir, "holdout_predictions"))


def compare_models(spark: SparkSession, data_dir: str, experiments_dir: str | None = None) -> DataFrame:
    """Experiment-log rows for every run, appended to the experiments table."""
    rows = ev.compare_models(confusion(spark, data_dir))
    target = experiments_dir or run_folder(spark, "experiments")
    rows.write.mode("append").parquet(target)
    return rows


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_CONF = ("SELECT run_name, label, prediction, count(*) AS rows "
         "FROM holdout_predictions GROUP BY run_name, label, prediction")

CONFUSION_MATRIX_SQL = _CONF

ACCURACY_SQL = """
SELECT run_name, count(*) AS rows,
       count(*) FILTER (WHERE label = prediction)::DOUBLE / count(*) AS accuracy
FROM holdout_predictions GROUP BY run_name
"""

_PER_CLASS = """
WITH cls AS (SELECT run_name, label AS class FROM holdout_predictions
             UNION SELECT run_name, prediction FROM holdout_predictions),
cnt AS (
  SELECT c.run_name, c.class,
         (SELECT count(*) FROM holdout_predictions h
           WHERE h.run_name = c.run_name AND h.label = c.class AND h.prediction = c.class) AS tp,
         (SELECT count(*) FROM holdout_predictions h
           WHERE h.run_name = c.run_name AND h.prediction = c.class) AS predicted,
         (SELECT count(*) FROM holdout_predictions h
           WHERE h.run_name = c.run_name AND h.label = c.class) AS support
  FROM cls c),
pr AS (
  SELECT run_name, class, support,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp::DOUBLE / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp::DOUBLE / support END AS recall
  FROM cnt),
pc AS (
  SELECT run_name, class, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0
              ELSE 2 * precision * recall / (precision + recall) END AS f1, support
  FROM pr)
"""

WEIGHTED_F1_SQL = _PER_CLASS + """
SELECT run_name, sum(f1 * support) / sum(support) AS weighted_f1 FROM pc GROUP BY run_name
"""

CLASSIFICATION_REPORT_SQL = _PER_CLASS + """
, tot AS (SELECT run_name, count(*) AS rows,
                 count(*) FILTER (WHERE label = prediction)::DOUBLE / count(*) AS acc
          FROM holdout_predictions GROUP BY run_name)
SELECT run_name, class, precision, recall, f1, support FROM pc
UNION ALL
SELECT run_name, 'accuracy', NULL, NULL, acc, rows FROM tot
UNION ALL
SELECT p.run_name, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(t.rows)
FROM pc p JOIN tot t USING (run_name) GROUP BY p.run_name
UNION ALL
SELECT p.run_name, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), any_value(t.rows)
FROM pc p JOIN tot t USING (run_name) GROUP BY p.run_name
"""

FALSE_NEGATIVE_RATE_SQL = """
SELECT run_name, count(*) FILTER (WHERE label <> 'BENIGN') AS attacks,
       count(*) FILTER (WHERE label <> 'BENIGN' AND prediction = 'BENIGN') AS misses,
       count(*) FILTER (WHERE label <> 'BENIGN' AND prediction = 'BENIGN')::DOUBLE
         / nullif(count(*) FILTER (WHERE label <> 'BENIGN'), 0) AS false_negative_rate
FROM holdout_predictions GROUP BY run_name
"""

_EXPECTED = ("(SELECT unnest(['BENIGN', 'DDoS', 'PortScan', 'Bot', 'FTP-Patator', "
             "'SSH-Patator', 'Web Attack']) AS class)")

MISSING_CLASSES_SQL = f"""
SELECT r.run_name, e.class
FROM (SELECT DISTINCT run_name FROM holdout_predictions) r, {_EXPECTED} e
WHERE NOT EXISTS (SELECT 1 FROM holdout_predictions h
                  WHERE h.run_name = r.run_name AND h.prediction = e.class)
"""

QUALITY_GATE_SQL = f"""
WITH a AS ({ACCURACY_SQL}),
w AS ({WEIGHTED_F1_SQL}),
f AS ({FALSE_NEGATIVE_RATE_SQL}),
m AS (SELECT r.run_name, count(e.class) AS n
      FROM (SELECT DISTINCT run_name FROM holdout_predictions) r
      LEFT JOIN ({MISSING_CLASSES_SQL}) e USING (run_name) GROUP BY r.run_name),
v AS (
  SELECT run_name, 'accuracy' AS "check", accuracy AS value, 0.98 AS threshold FROM a
  UNION ALL SELECT run_name, 'weighted_f1', weighted_f1, 0.98 FROM w
  UNION ALL SELECT run_name, 'false_negative_rate', false_negative_rate, 0.02 FROM f
  UNION ALL SELECT run_name, 'missing_classes', n::DOUBLE, 0.0 FROM m)
SELECT run_name, "check", value, threshold,
       coalesce(CASE WHEN "check" = 'false_negative_rate' OR "check" = 'missing_classes'
                     THEN value <= threshold ELSE value >= threshold END, false) AS passed
FROM v
"""

COMPARE_MODELS_SQL = f"""
WITH a AS ({ACCURACY_SQL}), w AS ({WEIGHTED_F1_SQL}), f AS ({FALSE_NEGATIVE_RATE_SQL})
SELECT a.run_name,
       CASE a.run_name WHEN 'boosted' THEN 'rounds=300,depth=8,rate=0.1,subsample=0.8,seed=42'
                       WHEN 'forest' THEN 'trees=200,depth=20,seed=42' END AS parameters,
       a.rows, a.accuracy, w.weighted_f1, f.false_negative_rate
FROM a JOIN w USING (run_name) JOIN f USING (run_name)
"""

CONFIDENCE_CALIBRATION_SQL = """
SELECT run_name, bin, bin / 10.0 AS lower, (bin + 1) / 10.0 AS upper, count(*) AS rows,
       count(*) FILTER (WHERE label = prediction)::DOUBLE / count(*) AS accuracy,
       avg(confidence) AS mean_confidence,
       avg(confidence) - count(*) FILTER (WHERE label = prediction)::DOUBLE / count(*) AS gap
FROM (SELECT *, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin
      FROM holdout_predictions) h
GROUP BY run_name, bin
"""
