"""Jobs that build the labelled, split dataset from the two raw tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs under
``data_dir`` and returns a DataFrame. The ``*_SQL`` constants state in DuckDB
SQL what the matching job returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.functions.columns import present_count, presence_threshold
from credkit.operators.encoding import apply_vocabulary, learn_vocabulary, status_label
from credkit.operators.joins import join_records as join_tables
from credkit.operators.joins import (
    joined_sizes,
    applications_without_records,
    orphan_credit_rows,
    orphan_ids,
)
from credkit.operators.ordering import asc, desc, number_rows, split_by_leading_key
from credkit.plans.sql_common import (
    APPLICATION_COLUMN_LIST,
    JOINED_CTE,
    JOINED_ORDER_SQL,
    LABELLED_CTE,
    SPLIT_CTE,
)
from credkit.sources.storage import checkpointed, new_run_dir, write_output, write_tables
from credkit.sources.tables import (
    APPLICATION_ATTRIBUTES,
    APPLICATION_COLUMNS,
    CATEGORY_COLUMNS,
    JOINED_COLUMNS,
    JOINED_SCHEMA,
    NUMERIC_FEATURES,
    applications,
    credit_records,
)

# Sort order of the joined rows used by every ordered split: ID ascending,
# month descending, then all other columns ascending with nulls first.
def joined_order():
    return [asc("ID"), desc("MONTHS_BALANCE")] + [asc(c) for c in JOINED_COLUMNS if c not in ("ID", "MONTHS_BALANCE")]


# Sort order of credit_record rows for its own split and for positional pairing.
def credit_order():
    return [asc("ID"), desc("MONTHS_BALANCE"), asc("STATUS")]
# The string columns of the join that get frequency-ranked codes.
ENCODED_COLUMNS = CATEGORY_COLUMNS + ["STATUS"]


# ---------------------------------------------------------------- operators


def joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application-credit join."""
    return join_tables(applications(spark, data_dir), credit_records(spark, data_dir))


def label_records(joined: DataFrame, positive_statuses: list[str] | None = None) -> DataFrame:
    """Rows with non-null STATUS plus ``status_code`` (frequency rank) and ``label``.

    By default a record is good (label 1) when its status is one of the two
    most frequent; ``positive_statuses`` names the good statuses instead.
    """
    vocab = learn_vocabulary(joined.where(F.col("STATUS").isNotNull()), ["STATUS"])
    coded = apply_vocabulary(joined, vocab, ["STATUS"], suffix="_code").withColumnRenamed("STATUS_code", "status_code")
    if positive_statuses is not None:
        return coded.withColumn("label", F.when(F.col("STATUS").isin(*positive_statuses), 1).otherwise(0))
    return coded.withColumn("label", status_label("status_code"))


def split_joined_table(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """The application-credit join with SPLIT 'train' for the leading share in join order, else 'test'.

    The cut follows from the rows per ID of both tables, so the join runs once.
    The result is materialized in the shared checkpoint folder, since every
    consumer reads it more than once (vocabulary learning, then encoding).
    """
    apps, credit = applications(spark, data_dir), credit_records(spark, data_dir)
    split = split_by_leading_key(join_tables(apps, credit), "ID", joined_order()[1:], fraction, sizes=joined_sizes(apps, credit))
    return checkpointed(split)


def keep_present_rows(df: DataFrame, columns: list[str], fraction: float) -> DataFrame:
    """Keep rows with at least floor(len(columns) * fraction + 0.5) present values."""
    need = presence_threshold(len(columns), fraction)
    return df.where(present_count(df, columns) >= F.lit(need))


# ---------------------------------------------------------------- jobs


def join_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications inner-joined to monthly credit records on ID, one copy of the key."""
    return joined_table(spark, data_dir)


JOIN_RECORDS_SQL = f"WITH {JOINED_CTE} SELECT * FROM joined"


def good_bad_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined records per label: 1 when STATUS is one of the two most frequent statuses."""
    labelled = label_records(joined_table(spark, data_dir))
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


GOOD_BAD_RECORD_COUNTS_SQL = f"WITH {LABELLED_CTE} SELECT label, count(*) AS n FROM labelled GROUP BY label"


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each joined record with its status frequency code and good/bad label."""
    labelled = label_records(joined_table(spark, data_dir))
    return labelled.select("ID", "MONTHS_BALANCE", "STATUS", F.col("status_code").cast("int"), "label")


DERIVE_LABEL_SQL = f"WITH {LABELLED_CTE} SELECT ID, MONTHS_BALANCE, STATUS, status_code, label FROM labelled"


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each text column of the join with its frequency-ranked code (as double).

    Codes are learned per column over all joined rows with a value; rows with
    a null in any text column are dropped.
    """
    joined = joined_table(spark, data_dir)
    vocab = learn_vocabulary(joined, ENCODED_COLUMNS)
    coded = apply_vocabulary(joined, vocab, ENCODED_COLUMNS)
    return coded.select(
        "ID", *NUMERIC_FEATURES, *[F.col(f"{c}_facto").cast("double").alias(f"{c}_facto") for c in ENCODED_COLUMNS]
    )


def _vocab_sql(column: str, source: str) -> str:
    return (
        f"SELECT {column} AS v, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS code "
        f"FROM {source} WHERE {column} IS NOT NULL GROUP BY {column}"
    )


ENCODE_CATEGORIES_SQL = (
    f"WITH {JOINED_CTE}, "
    + ", ".join(f"v_{c} AS ({_vocab_sql(c, 'joined')})" for c in ENCODED_COLUMNS)
    + " SELECT j.ID, "
    + ", ".join(f"j.{c}" for c in NUMERIC_FEATURES)
    + ", "
    + ", ".join(f"CAST(v_{c}.code AS DOUBLE) AS {c}_facto" for c in ENCODED_COLUMNS)
    + " FROM joined j "
    + " ".join(f"JOIN v_{c} ON j.{c} = v_{c}.v" for c in ENCODED_COLUMNS)
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-text columns of the join except ID, chosen by type, in table order."""
    joined = joined_table(spark, data_dir)
    keep = [f.name for f in joined.schema.fields if f.dataType.typeName() != "string" and f.name != "ID"]
    return joined.select(*keep)


PROJECT_COLUMNS_SQL = f"WITH {JOINED_CTE} SELECT {', '.join(NUMERIC_FEATURES)} FROM joined"


def drop_sparse_rows(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Joined rows with at least 80% of their 20 values present (not null, not NaN)."""
    joined = joined_table(spark, data_dir)
    return keep_present_rows(joined, JOINED_COLUMNS, fraction)


def _present_sql(c: str) -> str:
    if c in ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"):
        return f"(CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)"


PRESENT_COUNT_SQL = " + ".join(_present_sql(c) for c in JOINED_COLUMNS)
DROP_SPARSE_ROWS_SQL = f"WITH {JOINED_CTE} SELECT * FROM joined WHERE {PRESENT_COUNT_SQL} >= 16"


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with every feature column present; ID and STATUS may be null."""
    joined = joined_table(spark, data_dir)
    features = NUMERIC_FEATURES + CATEGORY_COLUMNS
    return joined.where(present_count(joined, features) == F.lit(len(features)))


DROP_INCOMPLETE_ROWS_SQL = (
    f"WITH {JOINED_CTE} SELECT * FROM joined WHERE "
    + " AND ".join(
        f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS") else "")
        for c in NUMERIC_FEATURES + CATEGORY_COLUMNS
    )
)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """STATUS as an integer where it is one, and the label as a float, never failing on bad text."""
    joined = joined_table(spark, data_dir)
    vocab = learn_vocabulary(joined.where(F.col("STATUS").isNotNull()), ["STATUS"])
    # Left join: rows with null STATUS stay, with a null label.
    lk = vocab.where(F.col("column_name") == "STATUS").select(F.col("value").alias("_v"), F.col("code").alias("_code"))
    with_code = joined.join(lk, joined["STATUS"] == F.col("_v"), "left")
    trimmed = F.trim(F.col("STATUS"))
    status_int = F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("int"))
    label = F.when(F.col("_code").isNull(), F.lit(None)).when(F.col("_code") <= 1, F.lit(1.0)).otherwise(F.lit(0.0))
    return with_code.select(
        "ID", "MONTHS_BALANCE", "STATUS", status_int.cast("int").alias("status_int"), label.cast("float").alias("label_float")
    )


CAST_COLUMNS_SQL = f"""WITH {JOINED_CTE},
status_codes AS (
  SELECT STATUS, row_number() OVER (ORDER BY count(*) DESC, STATUS) - 1 AS status_code
  FROM joined WHERE STATUS IS NOT NULL GROUP BY STATUS
)
SELECT j.ID, j.MONTHS_BALANCE, j.STATUS,
       CASE WHEN regexp_full_match(trim(j.STATUS), '[+-]?[0-9]+') THEN TRY_CAST(trim(j.STATUS) AS INTEGER) END AS status_int,
       CAST(CASE WHEN s.status_code IS NULL THEN NULL WHEN s.status_code <= 1 THEN 1.0 ELSE 0.0 END AS FLOAT) AS label_float
FROM joined j LEFT JOIN status_codes s ON j.STATUS = s.STATUS"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the joined rows 1..n without gaps in the split's join order."""
    numbered, _ = number_rows(joined_table(spark, data_dir), joined_order(), "row_index")
    return numbered.select("row_index", *JOINED_COLUMNS)


ROW_INDEX_SQL = f"WITH {JOINED_CTE} SELECT row_number() OVER (ORDER BY {JOINED_ORDER_SQL}) AS row_index, * FROM joined"


def ordered_split(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """credit_record cut into a leading train share and a trailing test part in (ID, month desc, STATUS) order."""
    credit = credit_records(spark, data_dir)
    return split_by_leading_key(credit, "ID", credit_order()[1:], fraction).select("ID", "MONTHS_BALANCE", "STATUS", "SPLIT")


ORDERED_SPLIT_SQL = """WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY ID ASC NULLS FIRST, MONTHS_BALANCE DESC NULLS LAST, STATUS ASC NULLS FIRST) AS rn,
         count(*) OVER () AS n_all
  FROM credit_record
)
SELECT ID, MONTHS_BALANCE, STATUS, CASE WHEN rn <= (8 * n_all + 5) // 10 THEN 'train' ELSE 'test' END AS SPLIT
FROM numbered"""


def build_train_test_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.8,
    overwrite: bool = False,
) -> DataFrame:
    """Join, cut in join order into train (leading share) and test, and store both tables.

    Writes ``<output_dir>/train`` and ``<output_dir>/test`` (Parquet). An
    existing committed table is never replaced unless ``overwrite``; a rerun
    after an interrupted attempt writes what is missing. Returns the stored
    rows read back, with SPLIT.
    """
    out = output_dir or new_run_dir(spark, "build_train_test_tables")
    split = split_joined_table(spark, data_dir, fraction)
    parts = {part: split.where(F.col("SPLIT") == part).select(*JOINED_COLUMNS) for part in ("train", "test")}
    write_tables(parts, out, overwrite=overwrite)
    return read_split_tables(spark, out)


def read_split_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored split tables of ``folder``, with SPLIT from the table they came from."""
    train = spark.read.schema(JOINED_SCHEMA).parquet(f"{folder}/train").withColumn("SPLIT", F.lit("train"))
    test = spark.read.schema(JOINED_SCHEMA).parquet(f"{folder}/test").withColumn("SPLIT", F.lit("test"))
    return train.unionByName(test)


BUILD_TRAIN_TEST_TABLES_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split"


def split_overlap_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants with rows on both sides of the train-test cut."""
    split = split_joined_table(spark, data_dir)
    per_id = split.groupBy("ID").agg(
        F.sum(F.when(F.col("SPLIT") == "train", 1).otherwise(0)).cast("long").alias("n_train_rows"),
        F.sum(F.when(F.col("SPLIT") == "test", 1).otherwise(0)).cast("long").alias("n_test_rows"),
    )
    return per_id.where((F.col("n_train_rows") > 0) & (F.col("n_test_rows") > 0))


SPLIT_OVERLAP_APPLICANTS_SQL = f"""WITH {SPLIT_CTE},
per_id AS (
  SELECT ID, CAST(sum(CASE WHEN SPLIT = 'train' THEN 1 ELSE 0 END) AS BIGINT) AS n_train_rows,
             CAST(sum(CASE WHEN SPLIT = 'test' THEN 1 ELSE 0 END) AS BIGINT) AS n_test_rows
  FROM split GROUP BY ID
)
SELECT * FROM per_id WHERE n_train_rows > 0 AND n_test_rows > 0"""


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the i-th application row with the i-th credit row, each side in its own full order."""
    from credkit.operators.ordering import zip_by_position as zip_rows

    apps = applications(spark, data_dir)
    credit = credit_records(spark, data_dir)
    left = apps.select(*[F.col(c) for c in APPLICATION_COLUMNS]).withColumnRenamed("ID", "left_ID")
    left_order = [asc("left_ID")] + [asc(c) for c in APPLICATION_ATTRIBUTES]
    right = credit.select(
        F.col("ID").alias("right_ID"),
        F.col("MONTHS_BALANCE").alias("right_MONTHS_BALANCE"),
        F.col("STATUS").alias("right_STATUS"),
    )
    right_order = [asc("right_ID"), desc("right_MONTHS_BALANCE"), asc("right_STATUS")]
    paired = zip_rows(left, left_order, right, right_order, "row_index")
    return paired.select("row_index", "left_ID", "right_ID", "right_MONTHS_BALANCE", "right_STATUS")


ZIP_BY_POSITION_SQL = f"""WITH l AS (
  SELECT ID AS left_ID, row_number() OVER (ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in APPLICATION_COLUMN_LIST.split(', '))}) AS row_index
  FROM application_record
), r AS (
  SELECT ID AS right_ID, MONTHS_BALANCE AS right_MONTHS_BALANCE, STATUS AS right_STATUS,
         row_number() OVER (ORDER BY ID ASC NULLS FIRST, MONTHS_BALANCE DESC NULLS LAST, STATUS ASC NULLS FIRST) AS row_index
  FROM credit_record
)
SELECT l.row_index, l.left_ID, r.right_ID, r.right_MONTHS_BALANCE, r.right_STATUS FROM l JOIN r USING (row_index)"""


def quarantine_orphan_records(spark: SparkSession, data_dir: str, output_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Applicants on only one side of the join; their rows are written to quarantine tables."""
    apps = applications(spark, data_dir)
    credit = credit_records(spark, data_dir)
    out = output_dir or new_run_dir(spark, "quarantine_orphan_records")
    quarantined = {"orphan_credit_rows": orphan_credit_rows(apps, credit), "applications_without_records": applications_without_records(apps, credit)}
    write_tables(quarantined, out, overwrite=overwrite)
    return orphan_ids(apps, credit)


QUARANTINE_ORPHAN_RECORDS_SQL = """WITH a AS (SELECT ID, count(*) AS n FROM application_record GROUP BY ID),
c AS (SELECT ID, count(*) AS n FROM credit_record GROUP BY ID)
SELECT ID, 'credit_only' AS side, n AS n_rows FROM c WHERE ID NOT IN (SELECT ID FROM a)
UNION ALL
SELECT ID, 'application_only' AS side, n AS n_rows FROM a WHERE ID NOT IN (SELECT ID FROM c)"""


def label_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every value of every text attribute: labelled rows holding it and the share that is good."""
    labelled = label_records(joined_table(spark, data_dir))
    long = labelled.select("label", *CATEGORY_COLUMNS).unpivot(["label"], CATEGORY_COLUMNS, "column_name", "value")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").cast("long").alias("n_good"),
        (F.sum("label") / F.count(F.lit(1))).alias("good_rate"),
    )


LABEL_RATE_BY_CATEGORY_SQL = f"WITH {LABELLED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, CAST(sum(label) AS BIGINT) AS n_good, "
    f"sum(label) / count(*) AS good_rate FROM labelled GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)
