"""Applying verdicts about documents to the rows they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.llm.text import text_of
from credkit.sources.storage import checkpointed


# So many hash buckets at most are broadcast, whatever the size of the tables.
BUCKETS = 1 << 20


def part_by_keys(rows: DataFrame, named: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``keys`` are surely not in ``named``, and the others, which may or may not be.

    Keys are told apart by hash bucket, without a shuffle; where few rows are
    named, only few have to be joined by their exact keys. Null keys count as equal.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("bucket")
    full = F.broadcast(named.select(bucket).distinct())
    dealt = rows.select("*", bucket)
    return dealt.join(full, "bucket", "left_anti").drop("bucket"), dealt.join(full, "bucket", "left_semi").drop("bucket")


def apply_verdicts(docs: DataFrame, verdicts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows and columns of ``docs`` without those that ``verdicts`` reject.

    Verdicts (doc_id, text_hash, kept) name a row by its id and the xxhash64 of
    its text (empty for null), so no copy of the documents has to be stored to
    tell rows apart. Rows without a verdict stay. Of rows that agree in id and
    text, and are named as often as they come, one stays if they are kept.
    """
    times = verdicts.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    named = checkpointed(times.where("n > 1 OR NOT kept").select("doc_id", "text_hash", "kept"))
    held = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_of(text_col)).alias("text_hash"),
    )
    clear, rest = (part.alias("d") for part in part_by_keys(held, named, ["doc_id", "text_hash"]))
    same = F.col("d.doc_id").eqNullSafe(F.col("v.doc_id")) & (F.col("d.text_hash") == F.col("v.text_hash"))
    alone = rest.join(named.alias("v"), same, "left_anti")
    repeated = rest.join(named.where("kept").alias("v"), same, "left_semi").groupBy("doc_id", "text_hash").agg(F.first("row").alias("row"))
    return clear.select("row").union(alone.select("row")).union(repeated.select("row")).select("row.*")
