"""Joins between the application and credit tables.

The application-credit join is an inner equi-join on ``ID``. One applicant
(for example a bulk test account) may hold a large share of the credit rows;
Spark's adaptive execution splits such a skewed join partition across tasks
(``spark.sql.adaptive.skewJoin.enabled``). A task keeps the applications, or the
distinct IDs, of its partition in a hash table and lets the many credit rows
stream by, so these are never sorted or held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.sources.tables import JOINED_COLUMNS

#: Join hint for the side whose rows a task holds while the other side's stream by.
HASHED = "shuffle_hash"


def join_records(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """One row per (application row, credit row) pair with equal, non-null ID.

    Repeated IDs multiply (a rows times b rows); unmatched IDs vanish. The key
    appears once; column order is ID, the application attributes, MONTHS_BALANCE, STATUS.
    """
    return applications.hint(HASHED).join(credit, "ID", "inner").select(*JOINED_COLUMNS)


def joined_sizes(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """(ID, n): how many rows :func:`join_records` gives for each ID, without joining the rows."""
    a = applications.select("ID", F.lit(1).alias("a"), F.lit(0).alias("c"))
    c = credit.select("ID", F.lit(0).alias("a"), F.lit(1).alias("c"))
    # Counted together, an ID takes one entry in memory; two counts and their join would take four.
    both = a.union(c).where("ID IS NOT NULL").groupBy("ID").agg((F.sum("a") * F.sum("c")).alias("n"))
    return both.where("n > 0")


def orphan_ids(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """IDs present on only one side: (ID, side, n_rows).

    Row counts per ID are aggregated before the anti-joins (map-side partial
    aggregation), so a hot ID costs one row per partition, not its whole volume.
    """
    a = applications.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("n_rows"))
    c = credit.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("n_rows"))
    credit_only = c.join(a.select("ID").hint(HASHED), "ID", "left_anti").withColumn("side", F.lit("credit_only"))
    app_only = a.join(c.select("ID").hint(HASHED), "ID", "left_anti").withColumn("side", F.lit("application_only"))
    return credit_only.unionByName(app_only).select("ID", "side", F.col("n_rows").cast("long"))


def orphan_credit_rows(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """Credit rows whose ID has no application row (what the inner join drops)."""
    return credit.join(applications.select("ID").distinct().hint(HASHED), "ID", "left_anti")


def applications_without_records(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """Application rows whose ID has no credit row."""
    return applications.join(credit.select("ID").distinct().hint(HASHED), "ID", "left_anti")
