"""Binning attributes: each text is a bin of its own, numbers fall into tenths learned from reference rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credkit.operators.ordering import asc, running_total

TENTHS = 10


def _number(name: str) -> Column:
    """The column as a double, null for NaN."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def tenth_edges(rows: DataFrame, numbers: list[str]) -> dict[str, list[float]]:
    """For each numeric column, the 1/10, 2/10, ... 9/10 quantiles of its numbers (no edges without numbers).

    Equal numbers are counted before anything is sorted, and the running total
    over the sorted counts is spread over the cluster, so no task sees a whole
    column. Only the edges come to the driver.
    """
    values = rows.select(*[_number(c).alias(c) for c in numbers]).unpivot([], numbers, "attribute", "value")
    counts = values.where("value IS NOT NULL").groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_total(counts, [asc("attribute"), asc("value")], "n", "upto")
    base = ranked.groupBy("attribute").agg(F.min(F.col("upto") - F.col("n")).alias("base"), F.sum("n").alias("total"))
    placed = ranked.join(F.broadcast(base), "attribute").withColumn("upto", F.col("upto") - F.col("base"))
    # The edge of j tenths is the number of rank ceil(j * total / 10).
    ranks = [F.ceil(F.lit(j) * F.col("total") / TENTHS) for j in range(1, TENTHS)]
    holds = [F.max(F.when((F.col("upto") - F.col("n") < r) & (r <= F.col("upto")), F.col("value"))) for r in ranks]
    found = placed.groupBy("attribute").agg(F.array(*holds).alias("edges")).collect()
    return {c: [] for c in numbers} | {r["attribute"]: list(r["edges"]) for r in found}


def binned(rows: DataFrame, texts: list[str], edges: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """One row per row and attribute: ``keep``, attribute, bin (text; null for null and NaN), number (null for texts).

    A number's bin counts the edges below it, from 0 to 9; a number beyond all
    reference numbers falls into the first or last bin.
    """
    cells = [F.struct(F.lit(c).alias("attribute"), F.col(c).alias("bin"), F.lit(None).cast("double").alias("number")) for c in texts]
    for c, column_edges in edges.items():
        number = _number(c)
        place = sum(((number > F.lit(float(e))).cast("int") for e in column_edges), F.lit(0))
        cells.append(F.struct(F.lit(c).alias("attribute"), F.when(number.isNotNull(), place.cast("string")).alias("bin"), number.alias("number")))
    return rows.select(*keep, F.explode(F.array(*cells)).alias("cell")).select(*keep, "cell.*")
