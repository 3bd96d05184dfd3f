"""A merge-on-write application table fed by the change feed.

The table lives in a folder of immutable versions (``versions/v=N``), each a
complete snapshot written with Spark's commit protocol, plus a log of applied
CHANGE_IDs (``applied/v=N``). Each stored row carries the CHANGED_AT and
CHANGE_ID of the change that produced it, and deletes are kept as tombstones,
so applying changes is idempotent and order-independent: per ID the row with
the latest (CHANGED_AT, CHANGE_ID) wins, and rows that never changed rank
below every change. A run that stops mid-write leaves an uncommitted version
that the next run replaces; a run that stops after writing a version but
before logging its change IDs simply re-applies them to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.sources.storage import is_complete, list_children, write_output
from credkit.sources.tables import APPLICATION_ATTRIBUTES, APPLICATION_COLUMNS

_META = ["_changed_at", "_change_id", "_deleted"]


class ChangeMergedTable:
    """Versioned application table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        found = []
        for name in list_children(self.spark, f"{self.root}/versions"):
            if name.startswith("v=") and is_complete(self.spark, f"{self.root}/versions/{name}"):
                found.append(int(name[2:]))
        return sorted(found)

    def _version_path(self, v: int) -> str:
        return f"{self.root}/versions/v={v:06d}"

    def _stored(self, v: int) -> DataFrame:
        return self.spark.read.parquet(self._version_path(v))

    def initialize(self, target: DataFrame) -> None:
        """Create version 0 from ``target`` unless the table already exists."""
        if self._versions():
            return
        rows = target.select(
            *APPLICATION_COLUMNS,
            F.lit(None).cast("timestamp").alias("_changed_at"),
            F.lit(None).cast("long").alias("_change_id"),
            F.lit(False).alias("_deleted"),
        )
        write_output(rows, self._version_path(0))

    def applied_change_ids(self) -> DataFrame:
        if not list_children(self.spark, f"{self.root}/applied"):
            return self.spark.createDataFrame([], "CHANGE_ID bigint")
        return self.spark.read.schema("CHANGE_ID bigint").parquet(f"{self.root}/applied/*")

    def apply(self, changes: DataFrame) -> int:
        """Apply a batch of changes; returns the new version number."""
        versions = self._versions()
        if not versions:
            raise RuntimeError(f"table at {self.root} is not initialized")
        current = versions[-1]
        fresh = changes.dropDuplicates(["CHANGE_ID"]).join(self.applied_change_ids(), "CHANGE_ID", "left_anti")
        fresh = fresh.withColumn("OP", F.upper(F.col("OP"))).where(F.col("OP").isin("U", "D"))
        incoming = fresh.select(
            "ID",
            *[F.when(F.col("OP") == "U", F.col(c)).alias(c) for c in APPLICATION_ATTRIBUTES],
            F.col("CHANGED_AT").alias("_changed_at"),
            F.col("CHANGE_ID").alias("_change_id"),
            (F.col("OP") == "D").alias("_deleted"),
        )
        stored = self._stored(current).select(*APPLICATION_COLUMNS, *_META)
        both = stored.unionByName(incoming)
        # Latest change per ID wins; an unchanged row (null change time) ranks lowest.
        best = both.groupBy("ID").agg(
            F.max(F.struct("_changed_at", "_change_id", "_deleted", *APPLICATION_ATTRIBUTES)).alias("w")
        )
        merged = best.select("ID", *[F.col(f"w.{c}").alias(c) for c in APPLICATION_ATTRIBUTES + _META])
        nxt = current + 1
        write_output(merged, self._version_path(nxt), overwrite=False)
        ids = fresh.select("CHANGE_ID").distinct()
        write_output(ids, f"{self.root}/applied/v={nxt:06d}")
        return nxt

    def current(self) -> DataFrame:
        """The live rows (tombstones removed) of the latest committed version."""
        versions = self._versions()
        if not versions:
            raise RuntimeError(f"table at {self.root} is not initialized")
        return self._stored(versions[-1]).where(~F.col("_deleted")).select(*APPLICATION_COLUMNS)
