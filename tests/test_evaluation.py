import os

import pytest
from flowtriage.plans import evaluation
from tests.helpers import assert_same_rows

CASES = [
    ("confusion_matrix", evaluation.CONFUSION_MATRIX_SQL),
    ("accuracy", evaluation.ACCURACY_SQL),
    ("weighted_f1", evaluation.WEIGHTED_F1_SQL),
    ("classification_report", evaluation.CLASSIFICATION_REPORT_SQL),
    ("false_negative_rate", evaluation.FALSE_NEGATIVE_RATE_SQL),
    ("missing_classes", evaluation.MISSING_CLASSES_SQL),
    ("quality_gate", evaluation.QUALITY_GATE_SQL),
    ("compare_models", evaluation.COMPARE_MODELS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evaluation_jobs_match_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(evaluation, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_calibration_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(evaluation.confidence_calibration(spark, data_dir),
                     evaluation.CONFIDENCE_CALIBRATION_SQL, data_dir)
