"""Structured Streaming jobs over the bureau status feed.

The feed is read with Spark's file source (explicit schema, files in arrival
order). Progress lives in each job's checkpoint folder on shared storage, so
a stopped job restarts from its last committed batch:

* events are deduplicated by EVENT_ID, each emitted once with its earliest
  arrival, into committed per-batch folders
  (:class:`~credkit.streaming.sinks.AppendOnceSink`);
* the latest status per applicant-month and the per-day report counts are
  streaming aggregations over those distinct events, read back as a second
  file stream; their per-key aggregates are kept in the checkpoint's state
  store and their changed rows update a keyed table
  (:class:`~credkit.streaming.sinks.KeyedTableSink`).

No watermark is set: late events are counted however late they arrive, and
re-sends are recognized however much later they come. A deployment with
bounded lateness can add ``withWatermark`` on REPORTED_AT to bound state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from credkit.functions.columns import normalized_status, normalized_text, utc_date
from credkit.plans.quality import first_arrivals
from credkit.sources.storage import is_file, list_children, new_run_dir, path_exists, write_output
from credkit.sources.tables import STATUS_FEED_SCHEMA, credit_records, table_path
from credkit.streaming.sinks import AppendOnceSink, KeyedTableSink

_EVENT_COLUMNS = ["EVENT_ID", "ID", "MONTHS_BALANCE", "STATUS", "REPORTED_AT", "INGESTED_AT", "SOURCE"]
DAILY_SCHEMA = "report_date date, source string, ID bigint, n_events bigint, n_bad_status bigint"
LATEST_SCHEMA = "ID bigint, MONTHS_BALANCE int, STATUS string, REPORTED_AT timestamp, EVENT_ID bigint, n_reports bigint"


def feed_stream(
    spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None, schema: StructType = STATUS_FEED_SCHEMA
) -> DataFrame:
    """The status feed, or another table by its schema, as a stream; ``feed_path`` is a folder of Parquet files or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = feed_path.rstrip("/")
    if is_file(spark, path):
        # A single file: address it through a one-file glob under its folder.
        folder, name = os.path.split(path)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available, in as many micro-batches as the source yields, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_dedupe_events(stream: DataFrame, root: str) -> AppendOnceSink:
    sink = AppendOnceSink(f"{root}/events", "EVENT_ID", lambda b: first_arrivals(b).select(*_EVENT_COLUMNS))
    run_to_end(stream.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return sink


def distinct_event_stream(stream: DataFrame, root: str) -> DataFrame:
    """Deduplicate the feed into ``<root>/dedupe`` and return those distinct events as a new stream.

    The first query keeps each EVENT_ID's earliest arrival; the second stream
    reads the committed batch folders of the first as a file source, so
    downstream state sees every event exactly once.
    """
    run_dedupe_events(stream, f"{root}/dedupe")
    spark = stream.sparkSession
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATUS_FEED_SCHEMA.fields)
    return spark.readStream.schema(schema).parquet(f"{root}/dedupe/events")


def latest_status_updates(distinct_events: DataFrame) -> DataFrame:
    """Per (ID, MONTHS_BALANCE) of distinct events: the winning report (latest REPORTED_AT, null lowest, then larger EVENT_ID)."""
    agg = distinct_events.groupBy("ID", "MONTHS_BALANCE").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.max(F.struct("REPORTED_AT", "EVENT_ID", "STATUS")).alias("w"),
    )
    return agg.select(
        "ID", "MONTHS_BALANCE", "w.STATUS", "w.REPORTED_AT", "w.EVENT_ID", F.col("n_reports").cast("long")
    )


def run_latest_status(stream: DataFrame, root: str) -> KeyedTableSink:
    sink = KeyedTableSink(f"{root}/latest", ["ID", "MONTHS_BALANCE"])
    events = distinct_event_stream(stream, root)
    writer = latest_status_updates(events).writeStream.outputMode("update").foreachBatch(sink)
    run_to_end(writer, f"{root}/checkpoint")
    return sink


def daily_id_counts(distinct_events: DataFrame) -> DataFrame:
    """Per UTC reporting day, normalized source and applicant: distinct events and bad-status events."""
    distinct_events = distinct_events.where(F.col("REPORTED_AT").isNotNull())
    bad = F.when(normalized_status("STATUS").isNull(), 1).otherwise(0)
    agg = distinct_events.groupBy(
        F.window("REPORTED_AT", "1 day").alias("day"), F.lower(F.trim("SOURCE")).alias("source"), "ID"
    ).agg(F.count(F.lit(1)).alias("n_events"), F.sum(bad).alias("n_bad_status"))
    return agg.select(utc_date(F.col("day.start")).alias("report_date"), "source", "ID", "n_events", "n_bad_status")


def run_status_counts(stream: DataFrame, root: str) -> KeyedTableSink:
    sink = KeyedTableSink(f"{root}/daily_ids", ["report_date", "source", "ID"])
    events = distinct_event_stream(stream, root)
    writer = daily_id_counts(events).writeStream.outputMode("update").foreachBatch(sink)
    run_to_end(writer, f"{root}/checkpoint")
    return sink


def rollup_daily_counts(per_id: DataFrame) -> DataFrame:
    return per_id.groupBy("report_date", "source").agg(
        F.sum("n_events").cast("long").alias("n_events"),
        F.count(F.lit(1)).cast("long").alias("n_ids"),
        F.sum("n_bad_status").cast("long").alias("n_bad_status"),
    )


# ---------------------------------------------------------------- jobs


def stream_dedupe_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each bureau event once, with its earliest arrival time, from the streamed feed."""
    root = output_dir or new_run_dir(spark, "stream_dedupe_events")
    sink = run_dedupe_events(feed_stream(spark, table_path(data_dir, "status_feed")), root)
    return sink.table(spark).select(*_EVENT_COLUMNS)


def stream_latest_monthly_status(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current status of every applicant-month from the streamed feed; corrections replace earlier reports."""
    root = output_dir or new_run_dir(spark, "stream_latest_monthly_status")
    sink = run_latest_status(feed_stream(spark, table_path(data_dir, "status_feed")), root)
    return sink.table(spark, LATEST_SCHEMA).select("ID", "MONTHS_BALANCE", "STATUS", "REPORTED_AT", "EVENT_ID", "n_reports")


def stream_status_counts_by_day(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct reports, applicants and bad statuses per UTC reporting day and bureau, from the stream."""
    root = output_dir or new_run_dir(spark, "stream_status_counts_by_day")
    sink = run_status_counts(feed_stream(spark, table_path(data_dir, "status_feed")), root)
    return rollup_daily_counts(sink.table(spark, DAILY_SCHEMA))


def merge_latest_into_credit(credit: DataFrame, latest: DataFrame) -> DataFrame:
    """Credit rows with every fed (ID, MONTHS_BALANCE) replaced by one row holding the fed status."""
    keys = ["ID", "MONTHS_BALANCE"]
    kept = credit.join(latest.select(*keys), keys, "left_anti").select("ID", "MONTHS_BALANCE", "STATUS")
    return kept.unionByName(latest.select("ID", "MONTHS_BALANCE", "STATUS"))


def append_feed_to_credit_record(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly credit table with the latest streamed status folded in; the merged table is written.

    The merged table is a function of credit_record and the feed's final
    state only. It is stored by the number of feed batches it includes: a
    rerun without new events reuses it, and a grown feed gives a new merge.
    """
    root = output_dir or new_run_dir(spark, "append_feed_to_credit_record")
    latest = stream_latest_monthly_status(spark, data_dir, f"{root}/feed")
    batches = sum(name.isdigit() for name in list_children(spark, f"{root}/feed/checkpoint/commits"))
    target = f"{root}/credit_record/batches={batches}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        write_output(merge_latest_into_credit(credit_records(spark, data_dir), latest), target)
    return spark.read.parquet(target)


def feed_differences(latest: DataFrame, credit: DataFrame) -> DataFrame:
    """Applicant-months on which the feed's latest statuses and the credit rows disagree, or which only one side has.

    Statuses are compared without outer spaces and in upper case; a null status
    equals only null. One row per differing record status, with the number of
    credit rows that hold it; a month that only the feed has gives one row.
    """
    keys = ["ID", "MONTHS_BALANCE"]
    fed = latest.select(*keys, normalized_text("STATUS").alias("feed_status"), F.lit(True).alias("_fed"))
    records = credit.groupBy(*keys, normalized_text("STATUS").alias("record_status")).agg(F.count(F.lit(1)).alias("n_records"))
    both = records.join(fed, keys, "full_outer")
    difference = (
        F.when(F.col("_fed").isNull(), "not_in_feed")
        .when(F.col("n_records").isNull(), "not_in_records")
        .when(~F.col("feed_status").eqNullSafe(F.col("record_status")), "conflict")
    )
    return both.withColumn("difference", difference).where("difference IS NOT NULL").select(
        *keys, "difference", "feed_status", "record_status", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records")
    )


def reconcile_feed_with_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Applicant-months on which the streamed bureau feed and the monthly credit table differ."""
    root = output_dir or new_run_dir(spark, "reconcile_feed_with_records")
    latest = stream_latest_monthly_status(spark, data_dir, root)
    return feed_differences(latest, credit_records(spark, data_dir))
