"""Versions of applications, month-end training rows and drift: against SQL, and on rows made up for these tests."""

import datetime
import math

import pytest

from credkit.operators.binning import binned, tenth_edges
from credkit.plans import drift
from credkit.sources.tables import APPLICATION_ATTRIBUTES, APPLICATION_SCHEMA
from table_checks import assert_same_rows, duck

UTC = datetime.timezone.utc


def _attributes(children):
    return ("F", "Y", "N", children, 100.0, "Working", "Higher", "Married", "House", -9000, -10, 1, 0, 0, 0, None, 2.0)


def _change(change_id, i, at, op, children=0):
    return (change_id, i, datetime.datetime(*at, tzinfo=UTC), op, *(_attributes(children) if op.upper() == "U" else [None] * 17))


@pytest.mark.parametrize(
    "job, sql",
    [
        (drift.attribute_drift, drift.ATTRIBUTE_DRIFT_SQL),
    ],
)
def test_jobs_match_their_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck(sf_small), sql)


def test_numbers_fall_into_tenths_of_the_reference_rows(spark):
    values = [3.0, 1.0, 1.0, 1.0, 7.0, 9.0, 2.0, None, math.nan, 5.0, 5.0, -4.0, 8.0]
    rows = spark.createDataFrame([(v, None) for v in values], "a double, b int")
    edges = tenth_edges(rows, ["a", "b"])
    numbers = [v for v in values if v is not None and v == v]
    asked = spark.createDataFrame([(v / 2, 3) for v in range(-12, 24)] + [(None, None)], "a double, b int")
    for r in binned(asked, [], edges, []).collect():
        if r.number is None:
            assert r.bin is None
        elif r.attribute == "a":
            assert r.bin == str(min(9, 10 * sum(v < r.number for v in numbers) // len(numbers)))
        else:
            assert r.bin == "0"


def test_equal_populations_do_not_drift(spark):
    rows = spark.createDataFrame([(i, *_attributes(i % 3)) for i in range(30)], APPLICATION_SCHEMA)
    moved = rows.replace({"Working": "Pensioner"})
    none = rows.limit(0)
    assert {r.psi for r in drift.population_stability(rows, rows).collect()} == {0.0}
    psi = {r.attribute: r.psi for r in drift.population_stability(rows, moved).collect()}
    share = 30.5 / 31
    assert psi.pop("NAME_INCOME_TYPE") == pytest.approx(2 * (2 * share - 1) * math.log(share / (1 - share)))
    assert set(psi.values()) == {0.0}
    empty = drift.population_stability(none, none).collect()
    assert len(empty) == len(APPLICATION_ATTRIBUTES) and {(r.n_bins, r.psi) for r in empty} == {(0, 0.0)}
