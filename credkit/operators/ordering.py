"""Global order, gapless row numbers and ordered splits without a one-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the global sort is Spark's range-partitioned ``orderBy`` instead: each range
partition is numbered locally, the (few) partition sizes become offsets, and
offset plus local position is the global row number. The sorted, tagged rows
are checkpointed to shared storage first, so the partition sizes and the rows
they describe come from one materialization even if executors are lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_FLOOR, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credkit.sources.storage import checkpointed

_PART = "_part"
_MID = "_mid"
_TIE = "_tie"


def asc(name: str) -> Column:
    """Ascending, nulls first (NaN sorts after every number)."""
    return F.col(name).asc_nulls_first()


def desc(name: str) -> Column:
    """Descending, nulls last (the exact reverse of ``asc``)."""
    return F.col(name).desc_nulls_last()


def _tag_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    # Equal rows are interchangeable; the last sort key lets the range partitioner split a large group of them.
    tagged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .orderBy(*order, F.col(_TIE))
        .drop(_TIE)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    return checkpointed(tagged)


def _partition_offsets(tagged: DataFrame, weight: str | None) -> tuple[Column, int]:
    """Offsets of each range partition (a literal array indexed by partition) and the total."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    sizes = {r[0]: int(r[1] or 0) for r in tagged.groupBy(_PART).agg(agg).collect()}
    n_parts = (max(sizes) + 1) if sizes else 0
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += sizes.get(p, 0)
    if not offsets:
        return F.lit(0).cast("long"), 0
    return F.element_at(F.lit(offsets).cast("array<bigint>"), F.col(_PART) + 1), running


def number_rows(df: DataFrame, order: list[Column], name: str = "row_index") -> tuple[DataFrame, int]:
    """Add ``name`` = 1, 2, ..., n in the order ``order``; returns the numbered rows and n.

    Rows equal in every sort key get consecutive numbers in an unspecified order.
    """
    tagged = _tag_sorted(df, order)
    offset, total = _partition_offsets(tagged, None)
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    out = tagged.withColumn(name, offset + local + F.lit(1)).drop(_PART, _MID)
    return out, total


def running_total(df: DataFrame, order: list[Column], weight: str, name: str = "running") -> DataFrame:
    """Inclusive running sum of ``weight`` in the global order ``order`` (see :func:`running_total_with_sum`)."""
    return running_total_with_sum(df, order, weight, name)[0]


def running_total_with_sum(
    df: DataFrame, order: list[Column], weight: str, name: str = "running"
) -> tuple[DataFrame, int]:
    """Inclusive running sum of ``weight`` in the global order ``order``.

    Within each range partition the sum is taken batch by batch in pandas
    (``mapInPandas`` keeps the partitioning and row order); partition totals
    become offsets exactly as in :func:`number_rows`.
    """
    sorted_df = df.orderBy(*order).withColumn(_PART, F.spark_partition_id())
    local_name = "_local_running"
    out_schema = T.StructType(sorted_df.schema.fields + [T.StructField(local_name, T.LongType(), True)])

    def cumulate(batches):
        carried = 0
        for pdf in batches:
            sums = pdf[weight].fillna(0).astype("int64").cumsum() + carried
            if len(sums):
                carried = int(sums.iloc[-1])
            pdf[local_name] = sums.astype("int64")
            yield pdf

    tagged = checkpointed(sorted_df.mapInPandas(cumulate, out_schema))
    offset, total = _partition_offsets(tagged, weight)
    return tagged.withColumn(name, offset + F.col(local_name)).drop(_PART, local_name), total


def train_count(n: int, fraction: float) -> int:
    """floor(n * fraction + 0.5), computed in exact decimal arithmetic."""
    if n <= 0:
        return 0
    cut = (Decimal(n) * Decimal(repr(fraction)) + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR)
    return max(0, min(n, int(cut)))


def ordered_split(
    df: DataFrame,
    order: list[Column],
    fraction: float = 0.8,
    split_col: str = "SPLIT",
    keep_index: str | None = None,
) -> DataFrame:
    """Label the first floor(n*fraction + 0.5) rows in ``order`` 'train' and the rest 'test'.

    Every row lands in exactly one part, and no train row sorts after a test row.
    """
    numbered, n = number_rows(df, order, "_row_index")
    cut = train_count(n, fraction)
    out = numbered.withColumn(split_col, F.when(F.col("_row_index") <= F.lit(cut), "train").otherwise("test"))
    if keep_index:
        return out.withColumnRenamed("_row_index", keep_index)
    return out.drop("_row_index")


def zip_by_position(
    left: DataFrame,
    left_order: list[Column],
    right: DataFrame,
    right_order: list[Column],
    index: str = "row_index",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (each in its own order).

    Both sides are numbered with :func:`number_rows`, then equi-joined on the
    number; the result has min(|left|, |right|) rows.
    """
    lnum, _ = number_rows(left, left_order, index)
    rnum, _ = number_rows(right, right_order, index)
    return lnum.join(rnum, index, "inner")


@dataclass
class LeadingCut:
    """Where a table in the order of a key is cut: inside the rows of one key."""

    #: 'train' for the keys before that one, else 'test'.
    side: Column
    #: Whether a row has that key.
    inside: Column
    #: How many of that key's rows are 'train'; None if no key's rows are parted.
    n_inside: int | None


def leading_cut(sizes: DataFrame, key: str, fraction: float) -> LeadingCut:
    """The cut after the leading ``fraction`` of all rows, from the number of rows ``n`` of each key."""
    cum, n = running_total_with_sum(sizes.select(key, F.col("n").alias("_w")), [asc(key)], "_w", "_cum")
    cut = train_count(int(n), fraction)
    if cut == 0 or cut >= n:
        return LeadingCut(F.lit("test" if cut == 0 else "train"), F.lit(False), None)
    found = cum.where((F.col("_cum") - F.col("_w") < F.lit(cut)) & (F.col("_cum") >= F.lit(cut)))
    value, before = found.select(key, (F.col("_cum") - F.col("_w")).alias("_before")).collect()[0]
    k = F.col(key)
    earlier = F.lit(False) if value is None else k.isNull() | (k < F.lit(value))
    return LeadingCut(F.when(earlier, "train").otherwise("test"), k.eqNullSafe(F.lit(value)), cut - int(before))


def split_inside(df: DataFrame, cut: LeadingCut, rest_order: list[Column], split_col: str = "SPLIT") -> DataFrame:
    """The rows of the parted key, with the side of each by its place in ``rest_order``."""
    numbered, _ = number_rows(df.where(cut.inside), rest_order, "_local_index")
    side = F.when(F.col("_local_index") <= F.lit(cut.n_inside), "train").otherwise("test")
    return numbered.withColumn(split_col, side).drop("_local_index")


def split_by_leading_key(
    df: DataFrame,
    key: str,
    rest_order: list[Column],
    fraction: float = 0.8,
    split_col: str = "SPLIT",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Same result as :func:`ordered_split` for the order ``[asc(key)] + rest_order``, without a global sort.

    Rows are counted per key (map-side partial aggregation), and a running
    total over the distinct keys, in key order, finds the one key whose rows
    straddle the cut. Rows of earlier keys are train and rows of later keys
    are test by comparison alone; only the boundary key's rows are numbered
    (range-partitioned by ``rest_order``, so even a hot key is spread over
    tasks). Null keys sort first. ``sizes`` (key, n), if known, saves the count.
    """
    cut = leading_cut(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")) if sizes is None else sizes, key, fraction)
    others = df.where(~cut.inside).withColumn(split_col, cut.side)
    return others if cut.n_inside is None else others.unionByName(split_inside(df, cut, rest_order, split_col))
