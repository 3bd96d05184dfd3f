"""Evaluation jobs over scored rows.

The scored rows are the labelled joined records (non-null STATUS) with a
prediction from a fixed rule (see :func:`credkit.functions.columns.rule_prediction`),
which exercises every metric with exact, model-free expectations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.functions.columns import rule_prediction
from credkit.operators.metrics import (
    accuracy_from_counts,
    confusion_counts,
    per_class_from_counts,
    weighted_f1_from_counts,
)
from credkit.operators.ordering import asc, desc, number_rows
from credkit.plans.dataset import joined_table, label_records
from credkit.plans.sql_common import SCORED_CTE


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled joined records with the rule prediction."""
    return label_records(joined_table(spark, data_dir)).withColumn("prediction", rule_prediction())


def accuracy_and_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions and its complement."""
    return accuracy_from_counts(confusion_counts(scored_rows(spark, data_dir)))


ACCURACY_AND_ERROR_SQL = f"""WITH {SCORED_CTE}
SELECT count(*) AS n,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) END AS accuracy,
       CASE WHEN count(*) > 0 THEN 1 - sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) END AS error
FROM scored"""


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 weighted by true-class share."""
    return weighted_f1_from_counts(confusion_counts(scored_rows(spark, data_dir)))


_PER_CLASS_CTE = f"""{SCORED_CTE},
classes AS (SELECT label AS c FROM scored UNION SELECT prediction AS c FROM scored),
per AS (
  SELECT c AS class,
         (SELECT count(*) FROM scored WHERE label = c) AS support,
         (SELECT count(*) FROM scored WHERE prediction = c) AS predicted,
         (SELECT count(*) FROM scored WHERE label = c AND prediction = c) AS correct
  FROM classes
),
pr AS (
  SELECT class, support, predicted,
         CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall
  FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr)"""

WEIGHTED_F1_SQL = f"""WITH {_PER_CLASS_CTE}
SELECT CAST(sum(support) AS BIGINT) AS n, sum(f1 * support) / sum(support) AS weighted_f1 FROM f"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows counted by (label, prediction), including classes only predicted."""
    return confusion_counts(scored_rows(spark, data_dir))


CONFUSION_MATRIX_SQL = f"WITH {SCORED_CTE} SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction"


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class."""
    return per_class_from_counts(confusion_counts(scored_rows(spark, data_dir)))


PER_CLASS_METRICS_SQL = f"WITH {_PER_CLASS_CTE} SELECT class, support, predicted, precision, recall, f1 FROM f"


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per NAME_INCOME_TYPE value (null is its own segment)."""
    scored = scored_rows(spark, data_dir)
    return scored.groupBy("NAME_INCOME_TYPE").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)).cast("long").alias("n_correct"),
        (F.sum(F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)) / F.count(F.lit(1))).alias("accuracy"),
    )


ACCURACY_BY_SEGMENT_SQL = f"""WITH {SCORED_CTE}
SELECT NAME_INCOME_TYPE, count(*) AS n, CAST(sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM scored GROUP BY NAME_INCOME_TYPE"""


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction-label pairs ordered by prediction, with a gapless 1-based position."""
    scored = scored_rows(spark, data_dir).select("ID", "MONTHS_BALANCE", "STATUS", "prediction", "label")
    order = [asc("prediction"), asc("ID"), desc("MONTHS_BALANCE"), asc("STATUS"), asc("label")]
    numbered, _ = number_rows(scored, order, "position")
    return numbered.select("position", "ID", "MONTHS_BALANCE", "STATUS", "prediction", "label")


SORT_PREDICTIONS_SQL = f"""WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY prediction, ID, MONTHS_BALANCE DESC, STATUS ASC NULLS FIRST, label) AS position,
       ID, MONTHS_BALANCE, STATUS, prediction, label
FROM scored"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` scored rows in key order (a top-n: each task keeps n rows, then one merge)."""
    scored = scored_rows(spark, data_dir).select("ID", "MONTHS_BALANCE", "STATUS", "prediction", "label")
    order = [asc("ID"), desc("MONTHS_BALANCE"), asc("STATUS"), asc("prediction"), asc("label")]
    return scored.orderBy(*order).limit(n)


PREVIEW_ROWS_SQL = f"""WITH {SCORED_CTE}
SELECT ID, MONTHS_BALANCE, STATUS, prediction, label FROM scored
ORDER BY ID, MONTHS_BALANCE DESC, STATUS ASC NULLS FIRST, prediction, label LIMIT 5"""
