"""Operator edge cases on small hand-built rows."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credkit.operators.encoding import apply_vocabulary, learn_vocabulary
from credkit.operators.joins import join_records, orphan_credit_rows, orphan_ids
from credkit.operators.ordering import asc, number_rows, ordered_split, train_count
from credkit.operators.vectors import anova_f_table, l1_normalize, principal_axes
from credkit.plans.dataset import keep_present_rows, label_records
from credkit.plans.features import prepare_from_split, select_by_anova
from credkit.sources.tables import APPLICATION_SCHEMA, CREDIT_SCHEMA, JOINED_COLUMNS, JOINED_SCHEMA


def test_vocabulary_codes_and_keep_mode(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    vocab = learn_vocabulary(df, ["x"])
    assert {r["value"]: r["code"] for r in vocab.collect()} == {"c": 0, "a": 1, "b": 2}
    assert sorted(r["x_facto"] for r in apply_vocabulary(df, vocab, ["x"]).collect()) == [0, 0, 1, 2]
    other = spark.createDataFrame([("z",), (None,), ("a",)], "x string")
    kept = apply_vocabulary(other, vocab, ["x"], handle_invalid="keep").collect()
    assert sorted(r["x_facto"] for r in kept) == [1, 3, 3]


def test_presence_threshold_counts_nan_as_missing(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, nan), (1, None), (1, 2.0)], "a int, b double")
    assert [tuple(r) for r in keep_present_rows(df, ["a", "b"], 1.0).collect()] == [(1, 2.0)]


def test_l1_normalize_rows(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([-1.0, 3.0],)], "features array<double>")
    got = [r[0] for r in df.select(l1_normalize("features")).collect()]
    assert got == [[0.0, 0.0], [-0.25, 0.75]]


def test_pca_wider_than_vectors_is_an_error():
    with pytest.raises(ValueError):
        principal_axes(np.eye(2), 3)


def test_vector_indexer_codes(spark):
    df = spark.createDataFrame([([-1.0, 1.0, 7.0],), ([0.0, 2.0, 7.0],), ([0.0, 3.0, 7.0],)], "f array<double>")
    v = df.select(array_to_vector("f").alias("v"))
    model = VectorIndexer(inputCol="v", outputCol="o", maxCategories=2).fit(v)
    out = [r[0] for r in model.transform(v).select(vector_to_array("o")).collect()]
    assert out == [[1.0, 1.0, 0.0], [0.0, 2.0, 0.0], [0.0, 3.0, 0.0]]


@pytest.mark.parametrize("n,train", [(10, 8), (0, 0), (1, 1), (3, 2), (5, 4)])
def test_ordered_split_sizes(spark, n, train):
    df = spark.createDataFrame([(i % 3, i) for i in range(n)], "k int, v int")
    out = ordered_split(df, [asc("k"), asc("v")]).collect()
    assert sum(r["SPLIT"] == "train" for r in out) == train == train_count(n, 0.8)
    assert len(out) == n
    last_train = max([(r["k"], r["v"]) for r in out if r["SPLIT"] == "train"], default=None)
    first_test = min([(r["k"], r["v"]) for r in out if r["SPLIT"] == "test"], default=None)
    if last_train and first_test:
        assert last_train < first_test


def test_row_numbers_are_gapless_across_partitions(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(13)
    numbered, n = number_rows(df, [asc("v")])
    rows = numbered.collect()
    assert n == 5000 and sorted(r["row_index"] for r in rows) == list(range(1, 5001))
    assert all(r["row_index"] == r["v"] + 1 for r in rows)


def _app(i):
    return (i, "F", "Y", "N", 0, 100.0, "Working", "Higher", "Married", "House", -1000, 10, 1, 0, 0, 0, "Nurse", 2.0)


def test_join_multiplies_repeats_and_drops_unmatched(spark):
    apps = spark.createDataFrame([_app(1), _app(1), _app(2), (None,) + _app(3)[1:]], APPLICATION_SCHEMA)
    credit = spark.createDataFrame([(1, 0, "C"), (1, -1, "X"), (None, 0, "C"), (9, 0, "C")], CREDIT_SCHEMA)
    out = join_records(apps, credit)
    assert out.columns == JOINED_COLUMNS
    assert sorted(r["ID"] for r in out.collect()) == [1, 1, 1, 1]


def test_anova_prefers_the_separating_feature(spark):
    rows = []
    for i in range(60):
        label = i % 2
        rows.append((label, [1.0, float(i % 7), label + 0.01 * (i % 3)]))
    df = spark.createDataFrame(rows, "label int, features array<double>")
    table = {r["feature_index"]: r for r in anova_f_table(df, 3).collect()}
    assert table[2]["rank"] == 1 and table[0]["f_value"] is None and table[0]["rank"] == 3
    prepared = df.withColumn("SPLIT", F.lit("train"))
    assert select_by_anova(prepared, 1, 3) == [2]
    assert len(select_by_anova(prepared, 1, 3, mode="p_value")) == 1


def _joined_row(i, status, split):
    return _app(i) + (-(i % 5), status) + (split,)


def test_labels_follow_the_train_ranking(spark):
    train = [_joined_row(i, "C" if i % 3 else "0", "train") for i in range(30)] + [_joined_row(100, "X", "train")]
    # Made-up test rows whose status frequencies are reversed.
    test = [_joined_row(200 + i, "X", "test") for i in range(20)] + [_joined_row(300, "C", "test")]
    schema = T.StructType(JOINED_SCHEMA.fields + [T.StructField("SPLIT", T.StringType())])
    split = spark.createDataFrame(train + test, schema)
    prepared = {(r["ID"], r["SPLIT"]): r["label"] for r in prepare_from_split(split).collect()}
    assert prepared[(300, "test")] == 1 and prepared[(200, "test")] == 0


def test_named_positive_statuses(spark):
    joined = spark.createDataFrame([_app(1) + (0, s) for s in ["C", "C", "X", "0", None]], JOINED_SCHEMA)
    out = label_records(joined, positive_statuses=["0"]).collect()
    assert sorted((r["STATUS"], r["label"]) for r in out) == [("0", 1), ("C", 0), ("C", 0), ("X", 0)]


def test_norm_is_summed_once_per_row(spark):
    rows = spark.createDataFrame([([1.0, -3.0],)], "features array<double>").select(l1_normalize("features").alias("f"))
    assert rows._jdf.queryExecution().analyzed().toString().count("aggregate(") == 1
    assert rows.first().f == [0.25, -0.75]


def test_credit_rows_are_joined_without_sorting_them(spark):
    apps = spark.createDataFrame([_app(1), _app(2)], APPLICATION_SCHEMA)
    credit = spark.createDataFrame([(1, 0, "0"), (3, 0, "1"), (3, -1, "1")], CREDIT_SCHEMA)
    for joined, ids in ((join_records(apps, credit), [1]), (orphan_credit_rows(apps, credit), [3, 3]), (orphan_ids(apps, credit), [2, 3])):
        assert sorted(r.ID for r in joined.collect()) == ids
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
