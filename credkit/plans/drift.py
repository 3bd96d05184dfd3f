"""How far newly uploaded applicants differ from the stored ones, as a sign that a model needs retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.operators.binning import binned, tenth_edges
from credkit.plans.ingest import INGEST_APPLICATION_CSV_SQL
from credkit.plans.quality import resolve_applications
from credkit.plans.risk import NUMBER_ATTRIBUTES, TEXT_ATTRIBUTES
from credkit.plans.sql_common import APPLICATION_COLUMN_LIST
from credkit.sources.storage import checkpointed, new_run_dir
from credkit.sources.tables import APPLICATION_ATTRIBUTES, APPLICATION_SCHEMA, applications, read_table
from credkit.sources.uploads import UploadLoader


def population_stability(base: DataFrame, new: DataFrame) -> DataFrame:
    """The population stability index of every application attribute between two sets of rows.

    Numbers are binned by tenths of ``base``; null and NaN share a bin. Half a
    row is added to each bin, so a value that one side lacks counts without
    making the index infinite. 0 means equal shares; above 0.25 is usually taken
    as a different population. An attribute without any row has no bins and 0.
    """
    edges = tenth_edges(base, NUMBER_ATTRIBUTES)
    sides = [
        binned(rows.withColumn("is_new", F.lit(side)), TEXT_ATTRIBUTES, edges, ["is_new"]) for side, rows in enumerate((base, new))
    ]
    n_base, n_new = (F.count(F.when(F.col("is_new") == side, 1)) for side in (0, 1))
    bins = checkpointed(sides[0].unionByName(sides[1]).groupBy("attribute", "bin").agg(n_base.alias("n_base"), n_new.alias("n_new")))
    missing = [F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col(n))), F.lit(0)).alias(m) for n, m in (("n_base", "base_missing"), ("n_new", "new_missing"))]
    totals = bins.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_bins"), F.sum("n_base").alias("all_base"), F.sum("n_new").alias("all_new"), *missing
    )
    share = {side: (F.col(f"n_{side}") + 0.5) / (F.col(f"all_{side}") + 0.5 * F.col("n_bins")) for side in ("base", "new")}
    moved = (share["new"] - share["base"]) * F.log(share["new"] / share["base"])
    index = bins.join(totals, "attribute").groupBy("attribute").agg(F.sum(moved).alias("psi"))
    names = base.sparkSession.createDataFrame([(c,) for c in APPLICATION_ATTRIBUTES], "attribute string")
    found = names.join(totals, "attribute", "left").join(index, "attribute", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_bins", "base_missing", "new_missing")]
    return found.select("attribute", *counts, F.coalesce("psi", F.lit(0.0)).alias("psi"))


def latest_uploads(lines: DataFrame) -> DataFrame:
    """The lines of each file's last upload."""
    last = lines.groupBy("FILE_NAME").agg(F.max("UPLOAD_ID").alias("UPLOAD_ID"))
    return lines.join(last, ["FILE_NAME", "UPLOAD_ID"], "left_semi")


def attribute_drift(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How far the applicants in uploaded files differ from the stored ones, attribute by attribute.

    A file that was uploaded again counts once. The parsed uploads are kept
    under the output folder.
    """
    resolved, _ = resolve_applications(applications(spark, data_dir))
    loader = UploadLoader(spark, output_dir or new_run_dir(spark, "attribute_drift"), "application_record", APPLICATION_SCHEMA)
    loader.load(latest_uploads(read_table(spark, data_dir, "raw_upload_lines")))
    return population_stability(checkpointed(resolved), loader.rows())


_LATEST_LINES_SQL = "FROM (SELECT * FROM raw_upload_lines QUALIFY UPLOAD_ID = max(UPLOAD_ID) OVER (PARTITION BY FILE_NAME)) l"
_CELLS_SQL = " UNION ALL ".join(
    [f"SELECT is_new, '{c}' AS attribute, {c} AS t, CAST(NULL AS DOUBLE) AS v FROM sides" for c in TEXT_ATTRIBUTES]
    + [f"SELECT is_new, '{c}', NULL, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END FROM sides" for c in NUMBER_ATTRIBUTES]
)
ATTRIBUTE_DRIFT_SQL = f"""WITH d AS (SELECT DISTINCT {APPLICATION_COLUMN_LIST} FROM application_record),
uploaded AS ({INGEST_APPLICATION_CSV_SQL.replace("FROM raw_upload_lines", _LATEST_LINES_SQL)}),
sides AS (
  SELECT 0 AS is_new, {APPLICATION_COLUMN_LIST} FROM d WHERE ID IN (SELECT ID FROM d GROUP BY ID HAVING count(*) = 1)
  UNION ALL SELECT 1, {APPLICATION_COLUMN_LIST} FROM uploaded
),
cells AS ({_CELLS_SQL}),
base AS (SELECT attribute, v FROM cells WHERE is_new = 0 AND v IS NOT NULL),
places AS (
  SELECT a.attribute, a.v, count(b.v) FILTER (WHERE b.v < a.v) AS k, count(b.v) AS n
  FROM (SELECT DISTINCT attribute, v FROM cells WHERE v IS NOT NULL) a LEFT JOIN base b USING (attribute) GROUP BY ALL
),
bins AS (
  SELECT attribute, CASE WHEN c.v IS NULL THEN t WHEN n = 0 THEN '0' ELSE CAST(least(9, 10 * k // n) AS VARCHAR) END AS bin,
         count(*) FILTER (WHERE is_new = 0) AS n_base, count(*) FILTER (WHERE is_new = 1) AS n_new
  FROM cells c LEFT JOIN places p USING (attribute, v) GROUP BY ALL
),
shares AS (
  SELECT *, count(*) OVER w AS b, (n_base + 0.5) / (sum(n_base) OVER w + 0.5 * count(*) OVER w) AS p,
         (n_new + 0.5) / (sum(n_new) OVER w + 0.5 * count(*) OVER w) AS q
  FROM bins WINDOW w AS (PARTITION BY attribute)
)
SELECT attribute, count(*) AS n_bins, CAST(coalesce(sum(n_base) FILTER (WHERE bin IS NULL), 0) AS BIGINT) AS base_missing,
       CAST(coalesce(sum(n_new) FILTER (WHERE bin IS NULL), 0) AS BIGINT) AS new_missing, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY attribute"""
