"""Profiling jobs against reference SQL, and approximate jobs against exact answers."""

import random

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck
from credkit.plans import profiling

CASES = [
    ("summary_statistics", profiling.summary_statistics, profiling.SUMMARY_STATISTICS_SQL),
    ("distinct_values", profiling.distinct_values, profiling.DISTINCT_VALUES_SQL),
    ("null_profile", profiling.null_profile, profiling.NULL_PROFILE_SQL),
    ("table_shape", profiling.table_shape, profiling.TABLE_SHAPE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql, digits=6)


def test_approx_quartiles_within_rank_error(spark, sf_mid):
    con = duck(sf_mid)
    exact = {(r[0], r[1]): r for r in con.execute(profiling.SUMMARY_STATISTICS_SQL).fetchall()}
    for r in profiling.approx_summary_statistics(spark, sf_mid).collect():
        t, c = r["table_name"], r["column_name"]
        e = exact[(t, c)]
        assert r["n"] == e[2] and r["min"] == e[5] and r["max"] == e[9]
        assert r["mean"] == pytest.approx(e[3]) and r["stddev"] == pytest.approx(e[4])
        n = r["n"]
        values = sorted(
            v[0]
            for v in con.execute(f"SELECT CAST({c} AS DOUBLE) FROM {t} WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))").fetchall()
        )
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = r[name]
            assert v in values
            lo = values.index(v) + 1
            hi = len(values) - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_distinct_within_error(spark, sf_mid):
    con = duck(sf_mid)
    for r in profiling.approx_distinct_counts(spark, sf_mid).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r['column_name']}) FROM {r['table_name']}").fetchall()[0][0]
        allowed = 2 if exact < 100 else 0.05 * exact
        assert abs(r["approx_distinct"] - exact) <= allowed, (r, exact)


def test_quartiles_are_exact_on_ties_and_wherever_brackets_lie(spark, monkeypatch):
    rng = random.Random(9)
    columns = {"ties": [float(rng.choice([1, 2, 2, 2, 7])) for _ in range(999)], "one": [5.0], "spread": [rng.gauss(0, 1e6) for _ in range(3001)], "same": [3.0] * 50}
    values = spark.createDataFrame([("t", c, v) for c, vs in columns.items() for v in vs], "table_name string, column_name string, value double")

    def ranked(vs, q):
        return sorted(vs)[-(-len(vs) * q // 4) - 1]

    want = {c: tuple(ranked(vs, q) for q in (1, 2, 3)) for c, vs in columns.items()}
    for accuracy in (10_000, 100, 12):
        got = {r.column_name: (r.p25, r.p50, r.p75) for r in profiling.exact_quartiles(values, accuracy).collect()}
        assert got == want
    # Brackets that miss a quartile are noticed, and everything is sorted.
    located = profiling._located_quartiles
    monkeypatch.setattr(profiling, "_located_quartiles", lambda v, b: located(v, b.withColumn("edges", F.expr("IF(edges[0] = double('-inf'), edges, array(9e9D, 9e9D, 9e9D, 9e9D, 9e9D, 9e9D))"))))
    assert {r.column_name: (r.p25, r.p50, r.p75) for r in profiling.exact_quartiles(values).collect()} == want
