"""Exact deduplication as a stream with durable state.

Documents are equal when their texts are, apart from white space. The stream
reads one narrow row per document and keeps, for every SHA-256 digest ever
seen, the identifier of the row that stays, where its content lies and the
size of its group. The state never expires; RocksDB holds it on disk and the
query's checkpoint folder makes it durable, so new documents can be held
against all earlier ones. Equal digests are only a hit: the full texts behind
them are compared as well, and if they ever differ, the texts themselves
become the keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.llm.selection import apply_verdicts
from credkit.llm.text import SPACES, text_of
from credkit.sources.storage import checkpointed, tables_dir

# State on disk; files are not allocated ahead, which takes megabytes for each of many small partitions.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _normalised(text_col: str) -> Column:
    return F.regexp_replace(text_of(text_col), SPACES, "")


def track_groups(prints: DataFrame, checkpoint: str, output: str) -> None:
    """Run a stream of fingerprints (key, doc_id, n_chars, row_id) against the groups known in ``checkpoint``.

    Everything available is processed; groups that changed are written under
    ``output`` by batch, so a batch that is replayed after a stop replaces only itself.
    """
    spark = prints.sparkSession
    # The longest text stays, then the smallest id; a missing id only if there is no other.
    best = F.struct(F.col("n_chars"), F.col("doc_id").isNotNull(), F.bitwise_not("doc_id").alias("before"), F.bitwise_not("row_id").alias("row"))
    groups = prints.groupBy("key").agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        "key",
        F.bitwise_not("best.before").alias("keep_id"),
        F.bitwise_not("best.row").alias("keep_row"),
        "group_size",
    )

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/batch={batch}")

    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        writer = groups.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
        query = writer.trigger(availableNow=True).start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    query.awaitTermination()


def known_groups(spark: SparkSession, output: str) -> DataFrame:
    """The latest state of every group written by :func:`track_groups`."""
    schema = "key string, keep_id bigint, keep_row bigint, group_size bigint, batch bigint"
    latest = spark.read.schema(schema).parquet(output).groupBy("key")
    last = F.max_by(F.struct("keep_id", "keep_row", "group_size"), "batch").alias("g")
    return latest.agg(last).select("key", "g.*")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Which document stays for each text.

    Returns one row per input row: doc_id, keep_id (doc_id of the row that
    stays: the one with the most characters, then the smallest id), group_size,
    kept, text_sha256 of the text without white space, and row_id. Null texts
    are empty; texts without characters are equal to each other. Of rows that
    agree in everything one is kept. ``row_col`` names a column of numbers that
    tells rows with equal ids apart and comes back as row_id (rows that agree in
    both are kept together); without it, rows are numbered here. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = _normalised(text_col)
    rows = docs.select(
        digest(text).alias("key"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.char_length(text_of(text_col)).cast("long").alias("n_chars"),
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row_id"),
    )
    folder = f"{tables_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/prints")
    prints = spark.read.schema(rows.schema).parquet(f"{folder}/prints")
    stream = spark.readStream.schema(rows.schema).parquet(f"{folder}/prints")
    # An empty batch still writes a schema, so that the groups can always be read.
    spark.createDataFrame([], "key string, keep_id bigint, keep_row bigint, group_size bigint").write.parquet(f"{folder}/groups/batch=-1")
    track_groups(stream, f"{folder}/state", f"{folder}/groups")
    groups = checkpointed(known_groups(spark, f"{folder}/groups"))

    hits = checkpointed(groups.where("group_size > 1").select(F.xxhash64("key").alias("hit")))
    hit = docs.select(text.alias("t")).withColumn("key", digest(F.col("t"))).withColumn("hit", F.xxhash64("key"))
    seen = hit.join(hits, "hit", "left_semi").groupBy("key").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    if seen.where("lo != hi").limit(1).count():
        if digest is _itself:
            raise AssertionError("equal texts differ")
        exact = exact_duplicates(docs, id_col, text_col, row_col, digest=_itself)
        return exact
    sha = F.col("key") if digest is sha256 else (sha256(F.col("key")) if digest is _itself else F.lit(None).cast("string"))
    kept = (F.col("row_id") == F.col("keep_row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return prints.join(groups, "key").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), sha.alias("text_sha256"), "row_id"
    )


def _itself(text: Column) -> Column:
    return text


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows and columns, one document of each group of equal texts."""
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_of(text_col)).alias("text_hash"))
    found = exact_duplicates(read, "id", "text", "text_hash").where("group_size > 1")
    return apply_verdicts(docs, found.select("doc_id", F.col("row_id").alias("text_hash"), "kept"), id_col, text_col)
