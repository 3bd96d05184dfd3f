"""Schemas and readers for the credit tables.

Every table is read with an explicit schema so that nothing depends on
inference, and only the requested columns are scanned (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Application attributes in table order, after the ID key.
APPLICATION_ATTRIBUTES = [
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "CNT_CHILDREN",
    "AMT_INCOME_TOTAL",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "FLAG_MOBIL",
    "FLAG_WORK_PHONE",
    "FLAG_PHONE",
    "FLAG_EMAIL",
    "OCCUPATION_TYPE",
    "CNT_FAM_MEMBERS",
]
APPLICATION_COLUMNS = ["ID"] + APPLICATION_ATTRIBUTES
CREDIT_COLUMNS = ["ID", "MONTHS_BALANCE", "STATUS"]
# Columns of the application-credit join: ID, the attributes, then the month and status.
JOINED_COLUMNS = APPLICATION_COLUMNS + ["MONTHS_BALANCE", "STATUS"]

# Text attributes that become category codes, in feature order.
CATEGORY_COLUMNS = [
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
    "OCCUPATION_TYPE",
]
# Numeric columns of the join that enter the feature vector unchanged, in table order.
NUMERIC_FEATURES = [
    "CNT_CHILDREN",
    "AMT_INCOME_TOTAL",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "FLAG_MOBIL",
    "FLAG_WORK_PHONE",
    "FLAG_PHONE",
    "FLAG_EMAIL",
    "CNT_FAM_MEMBERS",
    "MONTHS_BALANCE",
]
# Names of the 18 feature slots: the numeric columns, then the category codes.
FEATURE_NAMES = NUMERIC_FEATURES + CATEGORY_COLUMNS

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()

_APPLICATION_TYPES = {
    "ID": _L,
    "CODE_GENDER": _S,
    "FLAG_OWN_CAR": _S,
    "FLAG_OWN_REALTY": _S,
    "CNT_CHILDREN": _I,
    "AMT_INCOME_TOTAL": _D,
    "NAME_INCOME_TYPE": _S,
    "NAME_EDUCATION_TYPE": _S,
    "NAME_FAMILY_STATUS": _S,
    "NAME_HOUSING_TYPE": _S,
    "DAYS_BIRTH": _I,
    "DAYS_EMPLOYED": _I,
    "FLAG_MOBIL": _I,
    "FLAG_WORK_PHONE": _I,
    "FLAG_PHONE": _I,
    "FLAG_EMAIL": _I,
    "OCCUPATION_TYPE": _S,
    "CNT_FAM_MEMBERS": _D,
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPLICATION_SCHEMA = _struct([(c, _APPLICATION_TYPES[c]) for c in APPLICATION_COLUMNS])
CREDIT_SCHEMA = _struct([("ID", _L), ("MONTHS_BALANCE", _I), ("STATUS", _S)])
JOINED_SCHEMA = _struct(
    [(c, _APPLICATION_TYPES[c]) for c in APPLICATION_COLUMNS] + [("MONTHS_BALANCE", _I), ("STATUS", _S)]
)
STATUS_FEED_SCHEMA = _struct(
    [
        ("EVENT_ID", _L),
        ("ID", _L),
        ("MONTHS_BALANCE", _I),
        ("STATUS", _S),
        ("REPORTED_AT", _TS),
        ("INGESTED_AT", _TS),
        ("SOURCE", _S),
    ]
)
APPLICATION_CHANGES_SCHEMA = _struct(
    [("CHANGE_ID", _L), ("ID", _L), ("CHANGED_AT", _TS), ("OP", _S)]
    + [(c, _APPLICATION_TYPES[c]) for c in APPLICATION_ATTRIBUTES]
)
RAW_UPLOAD_LINES_SCHEMA = _struct([("UPLOAD_ID", _L), ("FILE_NAME", _S), ("LINE_NO", _I), ("LINE", _S)])
EXPERIMENT_GRID_SCHEMA = _struct(
    [
        ("RUN_ID", _L),
        ("REDUCER", _S),
        ("CLASSIFIER", _S),
        ("N_COMPONENTS", _I),
        ("SLICE_INDICES", T.ArrayType(_I)),
        ("N_SELECTED", _I),
        ("MAX_ITER", _I),
        ("MAX_CATEGORIES", _I),
        ("HIDDEN_LAYERS", T.ArrayType(_I)),
        ("NORMALIZE", _S),
        ("TRAIN_FRACTION", _D),
        ("PRESENCE_FRACTION", _D),
        ("SEED", _L),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "application_record": APPLICATION_SCHEMA,
    "credit_record": CREDIT_SCHEMA,
    "status_feed": STATUS_FEED_SCHEMA,
    "application_changes": APPLICATION_CHANGES_SCHEMA,
    "raw_upload_lines": RAW_UPLOAD_LINES_SCHEMA,
    "experiment_grid": EXPERIMENT_GRID_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_record")


def credit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_record")
