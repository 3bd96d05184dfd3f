"""Metric jobs against their reference SQL, and metric operators on hand-made pairs."""

import pytest

from table_checks import assert_same_rows, duck
from credkit.plans import scoring

CASES = [
    ("accuracy_and_error", scoring.accuracy_and_error, scoring.ACCURACY_AND_ERROR_SQL),
    ("weighted_f1", scoring.weighted_f1, scoring.WEIGHTED_F1_SQL),
    ("confusion_matrix", scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    ("per_class_metrics", scoring.per_class_metrics, scoring.PER_CLASS_METRICS_SQL),
    ("accuracy_by_segment", scoring.accuracy_by_segment, scoring.ACCURACY_BY_SEGMENT_SQL),
    ("sort_predictions", scoring.sort_predictions, scoring.SORT_PREDICTIONS_SQL),
    ("preview_rows", scoring.preview_rows, scoring.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


PAIRS = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (2, 1)]  # (prediction, label)
