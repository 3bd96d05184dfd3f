"""Streaming jobs: equal to the batch result, and restart-safe."""

import datetime
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, rows_of_spark
from credkit.plans import quality
from credkit.sources.tables import read_table
from credkit.streaming import feed, sinks
from credkit.streaming.sinks import KeyedTableSink

CASES = [
    ("stream_dedupe_events", feed.stream_dedupe_events, quality.STREAM_DEDUPE_EVENTS_SQL),
    ("stream_latest_monthly_status", feed.stream_latest_monthly_status, quality.STREAM_LATEST_MONTHLY_STATUS_SQL),
    ("stream_status_counts_by_day", feed.stream_status_counts_by_day, quality.STREAM_STATUS_COUNTS_BY_DAY_SQL),
    ("reconcile_feed_with_records", feed.reconcile_feed_with_records, quality.RECONCILE_FEED_WITH_RECORDS_SQL),
    ("append_feed_to_credit_record", feed.append_feed_to_credit_record, quality.APPEND_FEED_TO_CREDIT_RECORD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


def _feed_in_files(spark, sf_small, folder, n_files=4):
    """The feed split into arrival-ordered files, as a landing folder would receive it."""
    events = read_table(spark, sf_small, "status_feed")
    cuts = list(events.select(F.percentile_approx("INGESTED_AT", [i / n_files for i in range(1, n_files)])).collect()[0][0])
    bounds = [None] + cuts + [None]
    for i in range(n_files):
        part = events
        if bounds[i] is not None:
            part = part.where(F.col("INGESTED_AT") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("INGESTED_AT") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return events


@pytest.mark.parametrize("runner,name", [(feed.run_dedupe_events, "events"), (feed.run_latest_status, "latest"), (feed.run_status_counts, "counts")])
def test_restart_between_batches_repeats_nothing(spark, scratch_dir, sf_small, runner, name):
    staging = f"{scratch_dir}/feed-{uuid.uuid4().hex}"
    events = _feed_in_files(spark, sf_small, staging)
    landing = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    os.makedirs(landing)
    root = f"{scratch_dir}/stream-{uuid.uuid4().hex}"
    files = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(staging) for f in fs if f.endswith(".parquet")
    )
    # Deliver the files in two rounds with a stop (a new query on the same checkpoint) in between.
    stamp = 1_700_000_000
    for round_files in (files[:2], files[2:]):
        for f in round_files:
            dest = os.path.join(landing, os.path.basename(os.path.dirname(f)) + ".parquet")
            shutil.copy(f, dest)
            # Files land in arrival order: later files carry later modification times.
            stamp += 60
            os.utime(dest, (stamp, stamp))
        sink = runner(feed.feed_stream(spark, landing, max_files_per_trigger=1), root)
    once_root = f"{scratch_dir}/stream-once-{uuid.uuid4().hex}"
    once = runner(feed.feed_stream(spark, landing), once_root)
    schema = {"latest": [feed.LATEST_SCHEMA], "counts": [feed.DAILY_SCHEMA]}.get(name, [])
    got = sink.table(spark, *schema)
    want = once.table(spark, *schema)
    if name == "counts":
        got, want = feed.rollup_daily_counts(got), feed.rollup_daily_counts(want)
    assert rows_of_spark(got) == rows_of_spark(want)
    if name == "events":
        assert got.count() == events.select("EVENT_ID").distinct().count()


def test_feed_and_records_differ_in_three_ways(spark):
    latest = [(1, -1, " c"), (1, -2, None), (1, -3, "0"), (2, -1, None), (3, 0, "?")]
    credit = [
        (1, -1, "C "), (1, -1, "0"), (1, -1, " 0"), (1, -1, None),  # one status agrees, two do not
        (1, -2, None), (1, -3, "0"),  # these agree
        (2, -1, "x"), (4, -1, None), (4, -1, "1"),
    ]
    columns = "ID long, MONTHS_BALANCE int, STATUS string"
    got = feed.feed_differences(spark.createDataFrame(latest, columns), spark.createDataFrame(credit, columns)).collect()
    assert sorted(map(tuple, got), key=repr) == [
        (1, -1, "conflict", "C", "0", 2),
        (1, -1, "conflict", "C", None, 1),
        (2, -1, "conflict", None, "X", 1),
        (3, 0, "not_in_records", "?", None, 0),
        (4, -1, "not_in_feed", None, "1", 1),
        (4, -1, "not_in_feed", None, None, 1),
    ]


def test_batches_rewrite_only_the_buckets_they_touch(spark, scratch_dir):
    schema = "key long, value string"
    sink = KeyedTableSink(f"{scratch_dir}/keyed", ["key"], buckets=16)
    rows = lambda pairs: spark.createDataFrame(pairs, schema)
    sink(rows([(k, "first") for k in range(200)] + [(None, "first")]), 0)
    sink(rows([(7, "second"), (None, "second"), (900, "second")]), 1)
    sink(rows([(7, "a replay is not taken")]), 1)
    sink(rows([]), 2)
    want = {k: "first" for k in range(200)} | {7: "second", None: "second", 900: "second"}
    got = sink.table(spark, schema).collect()
    assert len(got) == len(want) and {r.key: r.value for r in got} == want
    written = [n for n in os.listdir(f"{scratch_dir}/keyed/data/v=1") if n.startswith("_bucket=")]
    assert 1 <= len(written) <= 3 and sink.versions(spark) == [0, 1, 2]


def test_a_stopped_batch_is_finished_by_its_replay(spark, scratch_dir, monkeypatch):
    schema = "key long, value string"
    sink = KeyedTableSink(f"{scratch_dir}/keyed-stopped", ["key"], buckets=4)
    sink(spark.createDataFrame([(1, "old"), (2, "old")], schema), 0)
    write = sinks.write_output
    monkeypatch.setattr(sinks, "write_output", lambda df, path, **o: write(df, path, **o) if "/data/" in path else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        sink(spark.createDataFrame([(1, "new")], schema), 1)
    assert {r.key: r.value for r in sink.table(spark, schema).collect()} == {1: "old", 2: "old"}
    monkeypatch.setattr(sinks, "write_output", write)
    sink(spark.createDataFrame([(1, "new")], schema), 1)
    assert {r.key: r.value for r in sink.table(spark, schema).collect()} == {1: "new", 2: "old"}


def test_a_grown_feed_changes_the_merged_table(spark, scratch_dir, sf_small):
    folder, out = f"{scratch_dir}/growing", f"{scratch_dir}/growing-out"
    credit = [(1, -1, "0"), (1, -2, "0"), (2, -1, "C")]
    spark.createDataFrame(credit, "ID long, MONTHS_BALANCE int, STATUS string").write.parquet(f"{folder}/credit_record.parquet")
    fields = read_table(spark, sf_small, "status_feed").schema

    def report(event, applicant, status, day):
        at = datetime.datetime(2026, 12, day, tzinfo=datetime.timezone.utc)
        values = {"EVENT_ID": event, "ID": applicant, "MONTHS_BALANCE": -1, "STATUS": status, "REPORTED_AT": at, "INGESTED_AT": at, "SOURCE": "bureau"}
        spark.createDataFrame([tuple(values[f.name] for f in fields)], fields).write.mode("append").parquet(f"{folder}/status_feed.parquet")

    def merged():
        return sorted(map(tuple, feed.append_feed_to_credit_record(spark, folder, out).collect()))

    report(1, 1, "1", 1)
    assert merged() == merged() == [(1, -2, "0"), (1, -1, "1"), (2, -1, "C")]
    report(2, 1, "2", 5)
    report(3, 3, "X", 5)
    assert merged() == [(1, -2, "0"), (1, -1, "2"), (2, -1, "C"), (3, -1, "X")]
