"""Feature jobs against their reference SQL, plus NumPy cross-checks for PCA."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck
from credkit.operators.vectors import class_moments
from credkit.plans import features
from credkit.plans.dataset import split_joined_table
from credkit.sources.tables import APPLICATION_SCHEMA, CATEGORY_COLUMNS, CREDIT_SCHEMA

CASES = [
    ("prepare_features", features.prepare_features, features.PREPARE_FEATURES_SQL),
    ("category_vocabulary", features.category_vocabulary, features.CATEGORY_VOCABULARY_SQL),
    ("unseen_category_counts", features.unseen_category_counts, features.UNSEEN_CATEGORY_COUNTS_SQL),
    ("assemble_features", features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    ("normalize_l1", features.normalize_l1, features.NORMALIZE_L1_SQL),
    ("slice_features", features.slice_features, features.SLICE_FEATURES_SQL),
    ("label_distribution", features.label_distribution, features.LABEL_DISTRIBUTION_SQL),
    ("majority_baseline", features.majority_baseline, features.MAJORITY_BASELINE_SQL),
    ("index_label", features.index_label, features.INDEX_LABEL_SQL),
    ("feature_correlation", features.feature_correlation, features.FEATURE_CORRELATION_SQL),
    ("anova_f_scores", features.anova_f_scores, features.ANOVA_F_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_mid, name, job, sql):
    digits = 6 if name in ("feature_correlation", "anova_f_scores") else 9
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql, digits=digits)


def test_covariance_matches_sql_cell_by_cell(spark, sf_mid):
    want = {(i, j): c for i, j, c in duck(sf_mid).execute(features.FEATURE_COVARIANCE_SQL).fetchall()}
    got = {(r.i, r.j): r.covariance for r in features.feature_covariance(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    # Relative to the spread of the two features, which differs by orders of magnitude.
    for (i, j), c in want.items():
        assert abs(got[i, j] - c) <= 1e-9 * (want[i, i] * want[j, j]) ** 0.5


def test_moments_match_numpy_however_rows_are_dealt(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 4)) * [1, 1e-6, 1e6, 0] + [0, 1, 1e9, 0.1]
    labels = [None if i % 7 == 0 else i % 3 for i in range(500)]
    data = spark.createDataFrame([(y, x.tolist()) for x, y in zip(rows, labels)], "label int, features array<double>")
    for parts in (1, 13):
        found = class_moments(data.repartition(parts))
        assert set(found) == {None, "0", "1", "2"}
        for label, m in found.items():
            own = rows[[str(y) == str(label) for y in labels]]
            assert m.n == len(own)
            np.testing.assert_allclose(m.mean, own.mean(axis=0), rtol=1e-12)
            spread = np.sqrt(np.diag(np.cov(own, rowvar=False)))
            np.testing.assert_allclose(m.scatter / (m.n - 1), np.cov(own, rowvar=False), rtol=0, atol=1e-9 * max(spread) ** 2)
            np.testing.assert_allclose(np.diag(m.scatter)[:3] / (m.n - 1), spread[:3] ** 2, rtol=1e-7)
            assert m.scatter[3, 3] == 0


def test_pca_matches_numpy(spark, sf_small):
    comps = features.pca_components(spark, sf_small).collect()
    train = np.array(
        [r[0] for r in features.prepare_features(spark, sf_small).where("SPLIT = 'train'").select("features").collect()]
    )
    cov = np.cov(train, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    top = np.argsort(values)[::-1][:3]
    for j, idx in enumerate(top):
        v = vectors[:, idx]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        got = np.array([r["loading"] for r in sorted(comps, key=lambda r: r["feature_index"]) if r["component"] == j])
        np.testing.assert_allclose(got, v, atol=1e-8)
        ratio = [r["explained_variance_ratio"] for r in comps if r["component"] == j][0]
        assert ratio == pytest.approx(values[idx] / values.sum(), rel=1e-8)
    axes = np.array([[r["loading"] for r in sorted(comps, key=lambda r: r["feature_index"]) if r["component"] == j] for j in range(3)])
    np.testing.assert_allclose(axes @ axes.T, np.eye(3), atol=1e-9)
    key = ["ID", "MONTHS_BALANCE", "SPLIT", "label", "features"]
    whole = sorted(tuple(r) for r in features.prepare_features(spark, sf_small).select(*key).collect())
    projected = sorted(tuple(r) for r in features.pca_features(spark, sf_small).select(*key).collect())
    assert [r[:4] for r in projected] == [r[:4] for r in whole]
    want = sorted((r[:4], tuple(axes @ np.array(r[4]))) for r in whole)
    np.testing.assert_allclose([r[4] for r in sorted(projected)], [w[1] for w in want], atol=1e-9)


def test_vector_categories_are_recoded_slot_by_slot(spark, sf_small):
    key = ["ID", "MONTHS_BALANCE", "features"]
    plain = features.assemble_features(spark, sf_small).select(*key).collect()
    coded = features.index_vector_categories(spark, sf_small).select(*key).collect()
    assert len(plain) == len(coded)
    for slot in range(features.WIDTH):
        before = sorted((r.ID, r.MONTHS_BALANCE, r.features[slot]) for r in plain)
        after = sorted((r.ID, r.MONTHS_BALANCE, r.features[slot]) for r in coded)
        values = sorted({b[2] for b in before}, key=lambda v: (v != 0, v))  # zero keeps code 0
        codes = {v: float(i) for i, v in enumerate(values)} if len(values) <= 2 else {v: v for v in values}
        assert after == sorted((i, m, codes[v]) for i, m, v in before)


def test_anova_select_keeps_rank_one(spark, sf_small):
    best = [r for r in features.anova_f_scores(spark, sf_small).collect() if r["rank"] == 1][0]["feature_index"]
    want = sorted(
        (r["ID"], r["MONTHS_BALANCE"], r["SPLIT"], r["features"][best])
        for r in features.prepare_features(spark, sf_small).collect()
    )
    got = sorted(
        (r["ID"], r["MONTHS_BALANCE"], r["SPLIT"], r["features"][0]) for r in features.anova_select(spark, sf_small).collect()
    )
    assert got == want


def test_anova_select_prepares_its_rows_once(spark, sf_small):
    plan = features.anova_select(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_applications_are_coded_once_as_in_every_month(spark, scratch_dir):
    # Made-up tables: repeated IDs, gaps, a value that only test rows have, and a cut inside the months of ID 8.
    texts = [F.when(F.col("id") % (7 + i) != 3, F.concat(F.lit("v"), (F.col("id") * (i + 3) % 4).cast("string"))).alias(c) for i, c in enumerate(CATEGORY_COLUMNS)]
    numbers = [F.when(F.col("id") % 11 != 5, F.col("id") % 5).alias(c) for c in features.APPLICATION_NUMBERS]
    apps = spark.range(12).select((F.col("id") - F.col("id") % 6 % 2).alias("ID"), *texts, *numbers)
    apps = apps.withColumn("CODE_GENDER", F.when(F.col("ID") == 10, "late").otherwise(F.col("CODE_GENDER")))
    credit = spark.range(120).select((F.col("id") % 12).alias("ID"), (-(F.col("id") % 10)).alias("MONTHS_BALANCE"), F.element_at(F.array(*map(F.lit, "CX01")), (F.col("id") % 13 % 4 + 1).cast("int")).alias("STATUS"))
    credit = credit.withColumn("STATUS", F.when(F.col("MONTHS_BALANCE") != -9, F.col("STATUS")))
    folder = f"{scratch_dir}/coded-once"
    for name, rows, schema in (("application_record", apps, APPLICATION_SCHEMA), ("credit_record", credit, CREDIT_SCHEMA)):
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{folder}/{name}.parquet")
    for fraction, presence in ((0.77, 0.8), (0.5, 1.0), (0.0, 0.8), (1.0, 0.9)):
        got = features.prepared_features(spark, folder, "l1", fraction, presence)
        want = features.prepare_from_split(split_joined_table(spark, folder, fraction), "l1", presence)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        assert got.count() > 0 or fraction == 0.0
    split = features.split_records(spark, folder, 0.77)
    assert split.inside is not None and {r.SPLIT for r in split.inside.collect()} == {"train", "test"}
