"""Idempotent micro-batch sinks for ``foreachBatch``.

Structured Streaming may replay the last micro-batch after a restart (its
offsets are logged before the sink commits). Both sinks here make a replay
harmless: every write is addressed by the batch id, and a batch's output is a
pure function of the previous committed output and the batch's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.sources.storage import checkpointed, is_complete, list_children, write_output


class AppendOnceSink:
    """Appends each batch's rows that are new by ``key`` as the folder ``<path>/batch=N``.

    ``prepare`` reduces a raw batch to one row per key (for example the
    earliest arrival of each event). Rows whose key an earlier batch already
    emitted are dropped with an anti-join against the committed output (key
    column only). Each batch folder is one committed write; a replayed batch
    whose folder is already committed is skipped (its content is a function of
    the earlier, immutable folders and the same input rows), and a folder left
    uncommitted by a stop is rewritten. Other streams can read ``<path>`` as a
    file source and see each batch's rows exactly once.
    """

    def __init__(self, path: str, key: str, prepare: Callable[[DataFrame], DataFrame]):
        self.path, self.key, self.prepare = path.rstrip("/"), key, prepare

    def committed_batches(self, spark: SparkSession) -> list[int]:
        out = []
        for name in list_children(spark, self.path):
            if name.startswith("batch=") and is_complete(spark, f"{self.path}/{name}"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.path}/batch={batch_id}"
        if is_complete(spark, target):
            return
        rows = self.prepare(batch)
        earlier = [f"{self.path}/batch={b}" for b in self.committed_batches(spark) if b < batch_id]
        if earlier:
            seen = spark.read.schema(rows.schema).parquet(*earlier).select(self.key)
            rows = rows.join(seen, self.key, "left_anti")
        write_output(rows, target)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop("batch")


class KeyedTableSink:
    """Maintains a table keyed by ``keys`` from the updated rows of each micro-batch.

    Rows lie in ``buckets`` buckets by a hash of their keys. Batch N writes
    only the buckets that its keys fall in: their latest rows with the batch's
    keys replaced (copy-on-write, like a MERGE), under ``<path>/data/v=N``. A
    small table ``<path>/versions/v=N`` then tells for every bucket which batch
    wrote it last, and publishes the batch. A replayed batch builds the same
    buckets from the same predecessors; published ones are never rewritten, so
    readers of an earlier version are not disturbed.
    """

    def __init__(self, path: str, keys: list[str], buckets: int = 64):
        self.path, self.keys, self.buckets = path.rstrip("/"), keys, buckets

    def versions(self, spark: SparkSession) -> list[int]:
        """Published batches, in order."""
        folder = f"{self.path}/versions"
        names = [name for name in list_children(spark, folder) if name.startswith("v=") and is_complete(spark, f"{folder}/{name}")]
        return sorted(int(name[2:]) for name in names)

    def _written_by(self, spark: SparkSession, version: int) -> dict[int, int]:
        """For each bucket that holds rows, the batch that wrote it last; one row per bucket."""
        rows = spark.read.schema("bucket int, version long").parquet(f"{self.path}/versions/v={version}").collect()
        return {r["bucket"]: r["version"] for r in rows}

    def _rows(self, spark: SparkSession, written_by: dict[int, int], schema) -> DataFrame:
        paths = [f"{self.path}/data/v={version}/_bucket={bucket}" for bucket, version in sorted(written_by.items())]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self.versions(spark)
        if batch_id in earlier:
            return
        batch = checkpointed(batch)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = {r[0] for r in batch.select(bucket).distinct().collect()}
        written_by = self._written_by(spark, earlier[-1]) if earlier else {}
        previous = self._rows(spark, {b: v for b, v in written_by.items() if b in touched}, batch.schema)
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
        kept = previous.alias("old").join(batch.select(*self.keys).alias("new"), same, "left_anti")
        merged = kept.unionByName(batch).withColumn("_bucket", bucket)
        target = f"{self.path}/data/v={batch_id}"
        if not is_complete(spark, target):
            write_output(merged.repartition("_bucket"), target, partition_by=["_bucket"])
        published = {**written_by, **dict.fromkeys(touched, batch_id)}
        write_output(spark.createDataFrame(list(published.items()), "bucket int, version long").coalesce(1), f"{self.path}/versions/v={batch_id}")

    def table(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows of the latest published version."""
        versions = self.versions(spark)
        return self._rows(spark, self._written_by(spark, versions[-1]) if versions else {}, schema)
