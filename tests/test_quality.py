"""Cleaning and validation jobs against reference SQL, plus change-feed laws."""

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, rows_of_spark
from credkit.plans import dataset, quality
from credkit.plans.changes import ChangeMergedTable
from credkit.sources import storage
from credkit.sources.tables import APPLICATION_CHANGES_SCHEMA, APPLICATION_SCHEMA

CASES = [
    ("dedupe_credit_records", quality.dedupe_credit_records, quality.DEDUPE_CREDIT_RECORDS_SQL),
    ("status_mix_by_month", quality.status_mix_by_month, quality.STATUS_MIX_BY_MONTH_SQL),
    ("account_status_summary", quality.account_status_summary, quality.ACCOUNT_STATUS_SUMMARY_SQL),
    ("applicant_bad_flag", quality.applicant_bad_flag, quality.APPLICANT_BAD_FLAG_SQL),
    ("vintage_delinquency", quality.vintage_delinquency, quality.VINTAGE_DELINQUENCY_SQL),
    ("status_roll_rates", quality.status_roll_rates, quality.STATUS_ROLL_RATES_SQL),
    ("arrears_episodes", quality.arrears_episodes, quality.ARREARS_EPISODES_SQL),
    ("validate_credit_records", quality.validate_credit_records, quality.VALIDATE_CREDIT_RECORDS_SQL),
    ("resolve_duplicate_applications", quality.resolve_duplicate_applications, quality.RESOLVE_DUPLICATE_APPLICATIONS_SQL),
    ("validate_applications", quality.validate_applications, quality.VALIDATE_APPLICATIONS_SQL),
    ("upsert_application_changes", quality.upsert_application_changes, quality.UPSERT_APPLICATION_CHANGES_SQL),
    ("late_report_audit", quality.late_report_audit, quality.LATE_REPORT_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, name, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_vintages_count_delinquency_within_a_year(spark):
    rows = [
        (1, -20, "0"), (1, -8, " 2"), (1, -8, " 2"),  # bad in the twelfth month
        (2, -20, "c"), (2, -7, "5"),  # bad a month too late
        (3, -20, "X"), (3, -30, "bad"), (3, 1, "3"),  # an invalid status and a month to come do not count
        (4, -3, "4"), (5, -3, None),
    ]
    got = quality.vintages(spark.createDataFrame(rows, "ID long, MONTHS_BALANCE int, STATUS string"))
    assert dict(got.dtypes) == {"first_month": "int", "n_applicants": "bigint", "n_bad": "bigint", "bad_share": "double"}
    assert sorted(map(tuple, got.collect())) == [(-20, 3, 1, 1 / 3), (-3, 1, 1, 1.0)]


def _app(i, gender="F", income=100.0):
    return (i, gender, "Y", "N", 0, income, "Working", "Higher", "Married", "House", -1000, 10, 1, 0, 0, 0, "Nurse", 2.0)


def test_resolution_is_idempotent(spark):
    nan = float("nan")
    rows = [_app(1), _app(1), _app(2, income=nan), _app(2, income=nan), _app(3), _app(3, gender="M"), _app(4, gender=None)]
    apps = spark.createDataFrame(rows, APPLICATION_SCHEMA)
    resolved, quarantined = quality.resolve_applications(apps)
    assert sorted(r["ID"] for r in resolved.collect()) == [1, 2, 4]
    assert sorted(r["ID"] for r in quarantined.collect()) == [3, 3]
    again, _ = quality.resolve_applications(resolved)
    assert rows_of_spark(again) == rows_of_spark(resolved)


def test_change_feed_any_order_any_batches(spark, scratch_dir):
    import datetime as dt
    import uuid

    target = spark.createDataFrame([_app(1), _app(2), _app(3)], APPLICATION_SCHEMA)
    t = lambda d: dt.datetime(2026, 1, d)

    def change(cid, i, day, op, gender="F"):
        attrs = list(_app(i, gender=gender))[1:] if op.upper() == "U" else [None] * 17
        return (cid, i, t(day), op, *attrs)

    changes = [
        change(10, 1, 5, "U", "M"),
        change(11, 1, 3, "D"),
        change(12, 2, 4, "d"),
        change(13, 9, 2, "U"),
        change(14, 3, 6, "U", "X"),
        change(15, 3, 6, "U", "Y"),
        change(15, 3, 6, "U", "Y"),
    ]
    df = spark.createDataFrame(changes, APPLICATION_CHANGES_SCHEMA)
    expected = rows_of_spark(quality.merge_changes(target, df))
    assert sorted(r[0] for r in expected) == [1, 3, 9]
    assert [r for r in expected if r[0] == 3][0][1] == "Y"
    for batches in ([df], [df.where("CHANGE_ID >= 13"), df.where("CHANGE_ID < 13")], [df, df]):
        table = ChangeMergedTable(spark, f"{scratch_dir}/changes-{uuid.uuid4().hex}")
        table.initialize(target)
        for b in batches:
            table.apply(b)
        assert rows_of_spark(table.current()) == expected


def test_roll_rates_stop_at_gaps_and_unclear_months(spark):
    rows = [
        (1, -5, "0"), (1, -4, " 1"), (1, -4, "1 "), (1, -3, "c"),  # 0 -> 1 -> C, one month reported twice
        (1, -1, "C"), (1, 0, "C"), (1, 1, "5"),  # a missing month before, a month to come after
        (2, -3, "0"), (2, -2, "0"), (2, -2, "2"), (2, -1, "0"),  # the middle month is unclear
        (3, -3, "0"), (3, -2, "?"), (3, -2, None), (3, -1, "0"),  # and here it has no valid status
        (4, -2, "0"), (4, -1, "0"), (4, -1, "N/A"),
    ]
    got = quality.roll_rates(spark.createDataFrame(rows, "ID long, MONTHS_BALANCE int, STATUS string")).collect()
    assert sorted(map(tuple, got)) == [("0", "0", 1, 0.5), ("0", "1", 1, 0.5), ("1", "C", 1, 1.0), ("C", "C", 1, 1.0)]


@pytest.mark.parametrize(
    "job", [quality.resolve_duplicate_applications, quality.validate_applications, quality.validate_credit_records, dataset.quarantine_orphan_records]
)
def test_jobs_with_two_outputs_resume_after_a_stop(spark, sf_small, scratch_dir, monkeypatch, job):
    out, write, written = f"{scratch_dir}/stopped-{job.__name__}", storage.write_output, []

    def stops_after_one(df, path, **options):
        if written:
            raise InterruptedError("stopped")
        written.append(write(df, path, **options))

    monkeypatch.setattr(storage, "write_output", stops_after_one)
    with pytest.raises(InterruptedError):
        job(spark, sf_small, out)
    assert not storage.is_complete(spark, out)
    monkeypatch.setattr(storage, "write_output", write)
    assert rows_of_spark(job(spark, sf_small, out)) == rows_of_spark(job(spark, sf_small))
    with pytest.raises(FileExistsError):
        job(spark, sf_small, out)
    assert job(spark, sf_small, out, overwrite=True).count() > 0


def test_arrears_end_at_gaps_and_cures(spark):
    rows = [
        (1, -9, "1"), (1, -8, " 3"), (1, -8, "C"), (1, -7, "0"),  # cured; a second status of a month does not end it
        (1, -5, "5"), (1, -3, "2"),  # a missing month between, and no row after the second
        (2, -4, "1"), (2, -3, "?"), (2, -2, "1"), (2, -1, "x"),  # an invalid status is no row
        (3, 0, "2"), (3, 1, "2"), (4, -1, "0"),
    ]
    got = quality.late_periods(spark.createDataFrame(rows, "ID long, MONTHS_BALANCE int, STATUS string")).collect()
    assert sorted(map(tuple, got)) == [
        (1, -9, -8, 2, 3, "cured"), (1, -5, -5, 1, 5, "unknown"), (1, -3, -3, 1, 2, "open"),
        (2, -4, -4, 1, 1, "unknown"), (2, -2, -2, 1, 1, "cured"), (3, 0, 0, 1, 2, "open"),
    ]
