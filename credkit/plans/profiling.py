"""Profiles of the raw tables: summaries, missing values, distinct values, shapes.

Per-column statistics are computed for all columns in one pass by unpivoting
to (table_name, column_name, value) and grouping, so adding a column adds no
job. Exact quartiles avoid collecting any column's values in one task: only
values close to a quartile are counted one by one (map-side combine), then a
distributed running total over the range-sorted counts locates each quartile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.operators.ordering import asc, running_total
from credkit.plans.features import prepared_features
from credkit.sources.storage import checkpointed
from credkit.sources.tables import APPLICATION_COLUMNS, CREDIT_COLUMNS, applications, credit_records

# Numeric columns profiled per table.
PROFILED_NUMERIC = {
    "application_record": [
        "ID",
        "CNT_CHILDREN",
        "AMT_INCOME_TOTAL",
        "DAYS_BIRTH",
        "DAYS_EMPLOYED",
        "FLAG_MOBIL",
        "FLAG_WORK_PHONE",
        "FLAG_PHONE",
        "FLAG_EMAIL",
        "CNT_FAM_MEMBERS",
    ],
    "credit_record": ["ID", "MONTHS_BALANCE"],
}
# Application columns whose name contains NAME: listed value by value.
NAME_COLUMNS = ["NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE"]

_KEYS = ["table_name", "column_name"]


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"application_record": applications(spark, data_dir), "credit_record": credit_records(spark, data_dir)}


def numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, column_name, value double) for every present numeric value."""
    parts = []
    for table, df in _raw_tables(spark, data_dir).items():
        cols = PROFILED_NUMERIC[table]
        long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
        parts.append(long.withColumn("table_name", F.lit(table)))
    values = parts[0].unionByName(parts[1])
    return values.where(F.col("value").isNotNull() & ~F.isnan("value")).select("table_name", "column_name", "value")


def _profiled_keys(spark: SparkSession) -> DataFrame:
    rows = [(t, c) for t, cols in PROFILED_NUMERIC.items() for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def exact_quartiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(table_name, column_name, p25, p50, p75): pq is the smallest v with at least q*n values <= v.

    Approximate percentiles a little below and above each quartile bracket it.
    Only the distinct values within the brackets are sorted; what lies between
    is counted. Should a quartile lie outside after all, everything is sorted.
    """
    near = [q + side * 3 / accuracy for q in (0.25, 0.5, 0.75) for side in (-1, 1)]
    brackets = values.groupBy(*_KEYS).agg(F.percentile_approx("value", near, accuracy).alias("edges"))
    found = checkpointed(_located_quartiles(values, brackets))
    if not found.where("p25 IS NULL OR p50 IS NULL OR p75 IS NULL").limit(1).count():
        return found
    everything = brackets.withColumn("edges", F.lit([-float("inf"), float("inf")] * 3))
    return _located_quartiles(values, everything)


def _located_quartiles(values: DataFrame, brackets: DataFrame) -> DataFrame:
    """Quartiles that lie in a bracket (null: not in one); ``edges`` holds lower and upper ends in turn."""
    edges, v = F.col("edges"), F.col("value")
    entered = sum((v >= edges[i]).cast("int") for i in (0, 2, 4))
    left = sum((v > edges[i]).cast("int") for i in (1, 3, 5))
    # The stretch of a value grows with it; the values of one stretch are all inside or all outside.
    dealt = values.join(F.broadcast(brackets), _KEYS).select(*_KEYS, (entered + left).alias("stretch"), F.when(entered > left, v).alias("value"))
    counts = dealt.groupBy(*_KEYS, "stretch", "value").agg(F.count(F.lit(1)).alias("w"))
    order = [asc("table_name"), asc("column_name"), asc("stretch"), asc("value")]
    cum = running_total(counts, order, "w", "cum")
    base = cum.groupBy(*_KEYS).agg(F.min(F.col("cum") - F.col("w")).alias("_base"), F.sum("w").alias("_n"))
    local = cum.join(F.broadcast(base), _KEYS).select(
        *_KEYS,
        "value",
        (F.col("cum") - F.col("_base")).alias("upto"),
        (F.col("cum") - F.col("_base") - F.col("w")).alias("before"),
        F.col("_n").alias("n"),
    )
    # Rank of the q-quantile among n sorted values: ceil(q * n), in integer arithmetic.
    targets = {
        "p25": F.expr("(n + 3) div 4"),
        "p50": F.expr("(n + 1) div 2"),
        "p75": F.expr("(3 * n + 3) div 4"),
    }
    aggs = [
        F.max(F.when((F.col("before") < t) & (t <= F.col("upto")), F.col("value"))).alias(name)
        for name, t in targets.items()
    ]
    return local.groupBy(*_KEYS).agg(*aggs)


_SUMMARY_COLUMNS = ["table_name", "column_name", "n", "mean", "stddev", "min", "p25", "p50", "p75", "max"]


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max of every numeric column of both raw tables."""
    values = numeric_values(spark, data_dir)
    stats = _moments(values).join(exact_quartiles(values), _KEYS, "left")
    return (
        _profiled_keys(spark)
        .join(stats, _KEYS, "left")
        .select(*[F.coalesce("n", F.lit(0)).cast("long").alias("n") if c == "n" else F.col(c) for c in _SUMMARY_COLUMNS])
    )


def _values_sql() -> str:
    parts = []
    for t, cols in PROFILED_NUMERIC.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {t} "
                f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
            )
    keys = " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name" for t, cols in PROFILED_NUMERIC.items() for c in cols)
    return f"vals AS ({' UNION ALL '.join(parts)}), profiled AS ({keys})"


SUMMARY_STATISTICS_SQL = f"""WITH {_values_sql()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY table_name, column_name) AS cnt
  FROM vals
),
stats AS (
  SELECT table_name, column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
         max(CASE WHEN rn = (cnt + 3) // 4 THEN value END) AS p25,
         max(CASE WHEN rn = (cnt + 1) // 2 THEN value END) AS p50,
         max(CASE WHEN rn = (3 * cnt + 3) // 4 THEN value END) AS p75,
         max(value) AS max
  FROM ranked GROUP BY table_name, column_name
)
SELECT p.table_name, p.column_name, coalesce(s.n, 0) AS n, s.mean, s.stddev, s.min, s.p25, s.p50, s.p75, s.max
FROM profiled p LEFT JOIN stats s USING (table_name, column_name)"""


def approx_summary_statistics(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As :func:`summary_statistics`, with quartiles from ``percentile_approx`` (rank error <= n / accuracy)."""
    values = numeric_values(spark, data_dir)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = values.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    stats = stats.select(*_KEYS, "n", "mean", "stddev", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")
    return (
        _profiled_keys(spark)
        .join(stats, _KEYS, "left")
        .select(*[F.coalesce("n", F.lit(0)).cast("long").alias("n") if c == "n" else F.col(c) for c in _SUMMARY_COLUMNS])
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (null included) of each NAME column of application_record, with their row counts."""
    apps = applications(spark, data_dir)
    long = apps.select(*NAME_COLUMNS).unpivot([], NAME_COLUMNS, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM application_record GROUP BY {c}" for c in NAME_COLUMNS
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts of every column of both raw tables."""
    parts = []
    for table, df in _raw_tables(spark, data_dir).items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        cells = []
        for f in df.schema.fields:
            aggs.append(F.sum(F.when(F.col(f.name).isNull(), 1).otherwise(0)).alias(f"null_{f.name}"))
            if f.dataType.typeName() in ("double", "float"):
                aggs.append(F.sum(F.when(F.isnan(f.name), 1).otherwise(0)).alias(f"nan_{f.name}"))
                nan = F.col(f"nan_{f.name}")
            else:
                nan = F.lit(0)
            cells.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.coalesce(F.col(f"null_{f.name}"), F.lit(0)).cast("long").alias("n_null"),
                    F.coalesce(nan, F.lit(0)).cast("long").alias("n_nan"),
                )
            )
        wide = df.agg(*aggs)
        parts.append(
            wide.select(F.lit(table).alias("table_name"), F.col("n_rows").cast("long"), F.explode(F.array(*cells)).alias("c"))
        )
    out = parts[0].unionByName(parts[1]).select("table_name", "c.column_name", "n_rows", "c.n_null", "c.n_nan")
    share = F.when(F.col("n_rows") > 0, (F.col("n_null") + F.col("n_nan")) / F.col("n_rows"))
    return out.withColumn("missing_share", share)


def _null_profile_sql() -> str:
    doubles = {"AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"}
    parts = []
    for table, cols in (("application_record", APPLICATION_COLUMNS), ("credit_record", CREDIT_COLUMNS)):
        for c in cols:
            nan = f"CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT)" if c in doubles else "CAST(0 AS BIGINT)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, {nan} AS n_nan FROM {table}"
            )
    return (
        "WITH p AS (" + " UNION ALL ".join(parts) + ") SELECT table_name, column_name, n_rows, n_null, n_nan, "
        "CASE WHEN n_rows > 0 THEN (n_null + n_nan) / n_rows END AS missing_share FROM p"
    )


NULL_PROFILE_SQL = _null_profile_sql()


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column.

    ``rsd`` 0.015 gives 2^13 registers per column (standard error about 1.15%),
    so a 5% error bound is more than four standard errors wide.
    """
    parts = []
    for table, df in _raw_tables(spark, data_dir).items():
        cells = [
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"d_{f.name}").cast("long").alias("approx_distinct"))
            for f in df.schema.fields
        ]
        wide = df.agg(*[F.approx_count_distinct(f.name, rsd).alias(f"d_{f.name}") for f in df.schema.fields])
        parts.append(wide.select(F.lit(table).alias("table_name"), F.explode(F.array(*cells)).alias("c")))
    return parts[0].unionByName(parts[1]).select("table_name", "c.column_name", "c.approx_distinct")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns at each stage of building and preparing the dataset.

    The join size is the sum over IDs of (application rows x credit rows),
    computed from per-ID counts without materializing the join; the split
    sizes follow from it (train = floor((8n + 5) / 10)).
    """
    apps = applications(spark, data_dir)
    credit = credit_records(spark, data_dir)
    a = apps.groupBy("ID").agg(F.count(F.lit(1)).alias("a"))
    c = credit.groupBy("ID").agg(F.count(F.lit(1)).alias("c"))
    joined_n = a.join(c, "ID").agg(F.coalesce(F.sum(F.col("a") * F.col("c")), F.lit(0)).alias("n"))

    def stage(df: DataFrame, name: str, width: int) -> DataFrame:
        return df.select(F.lit(name).alias("stage"), F.col("n").cast("long").alias("n_rows"), F.lit(width).alias("n_columns"))

    prepared = prepared_features(spark, data_dir).groupBy().agg(
        F.sum(F.when(F.col("SPLIT") == "train", 1).otherwise(0)).alias("tr"),
        F.sum(F.when(F.col("SPLIT") == "test", 1).otherwise(0)).alias("te"),
    )
    parts = [
        stage(apps.agg(F.count(F.lit(1)).alias("n")), "application_record", 18),
        stage(credit.agg(F.count(F.lit(1)).alias("n")), "credit_record", 3),
        stage(joined_n, "joined", 20),
        stage(joined_n.select(F.expr("(8 * n + 5) div 10").alias("n")), "train", 20),
        stage(joined_n.select(F.expr("n - (8 * n + 5) div 10").alias("n")), "test", 20),
        stage(prepared.select(F.coalesce("tr", F.lit(0)).alias("n")), "prepared_train", 5),
        stage(prepared.select(F.coalesce("te", F.lit(0)).alias("n")), "prepared_test", 5),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _table_shape_sql() -> str:
    from credkit.plans.features import PREPARED_CTE

    return f"""{PREPARED_CTE},
j AS (SELECT count(*) AS n FROM joined)
SELECT 'application_record' AS stage, (SELECT count(*) FROM application_record) AS n_rows, 18 AS n_columns
UNION ALL SELECT 'credit_record', (SELECT count(*) FROM credit_record), 3
UNION ALL SELECT 'joined', n, 20 FROM j
UNION ALL SELECT 'train', (8 * n + 5) // 10, 20 FROM j
UNION ALL SELECT 'test', n - (8 * n + 5) // 10, 20 FROM j
UNION ALL SELECT 'prepared_train', (SELECT count(*) FROM prepared WHERE SPLIT = 'train'), 5
UNION ALL SELECT 'prepared_test', (SELECT count(*) FROM prepared WHERE SPLIT = 'test'), 5"""


TABLE_SHAPE_SQL = _table_shape_sql()
