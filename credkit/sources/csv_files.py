"""Comma-separated files: writing split tables, reading them back, inferring types.

Files are written in parallel part files of bounded size with a header line.
Options are chosen so a round trip is exact: nulls are written as nothing and
empty strings as ``""``, NaN as ``NaN``, embedded quotes are doubled, and
leading or trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credkit.sources.storage import write_output

# Options for both directions of an exact round trip.
ROUND_TRIP_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field is null and a quoted empty field ("") is
# first read as a NUL marker, then turned back into the empty string (Spark
# would otherwise read both as null when nullValue is empty).
EMPTY_MARKER = "\u0000"
READ_OPTIONS = dict(ROUND_TRIP_OPTIONS, emptyValue=EMPTY_MARKER, multiLine="true", mode="FAILFAST")

#: A text may hold line breaks, so one task reads a whole file; this keeps the file small.
ROWS_PER_FILE = 500_000

INTEGER_LITERAL = r"^[+-]?[0-9]+$"
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def write_csv(df: DataFrame, path: str, overwrite: bool = False, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``df`` as a folder of header-bearing CSV part files; fails on an existing folder unless ``overwrite``.

    No file gets more than ``rows_per_file`` rows, however many a task writes.
    """
    options = dict(ROUND_TRIP_OPTIONS, maxRecordsPerFile=str(rows_per_file))
    return write_output(df, path, fmt="csv", overwrite=overwrite, options=options)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a known schema."""
    reader = spark.read.schema(schema)
    for k, v in READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def infer_csv_types(spark: SparkSession, path: str) -> DataFrame:
    """(position, column_name, inferred_type) for a header-bearing CSV folder.

    A column is 'int' when every non-empty value is an integer literal within
    32 bits, 'bigint' when such literals need 64 bits, 'double' when every
    non-empty value is an integer or decimal literal or NaN and some are not
    integer literals, and 'string' otherwise (also when no value is non-empty).
    All columns are decided in one aggregation over the text values.
    """
    reader = spark.read
    for k, v in READ_OPTIONS.items():
        reader = reader.option(k, v)
    raw = reader.option("inferSchema", "false").csv(path)
    names = raw.columns
    raw = raw.select(*[F.when(F.col(f"`{n}`") == EMPTY_MARKER, F.lit("")).otherwise(F.col(f"`{n}`")).alias(n) for n in names])
    aggs = []
    for i, name in enumerate(names):
        v = F.col(f"`{name}`")
        nonempty = v.isNotNull() & (v != "")
        is_int = v.rlike(INTEGER_LITERAL)
        fits32 = is_int & v.try_cast("int").isNotNull()
        fits64 = is_int & v.try_cast("bigint").isNotNull()
        is_num = is_int | v.rlike(DECIMAL_LITERAL) | (F.lower(v) == "nan")

        def count(cond):
            return F.sum(F.when(nonempty & cond, 1).otherwise(0))

        aggs += [
            count(F.lit(True)).alias(f"n{i}"),
            count(~fits32).alias(f"not32_{i}"),
            count(~fits64).alias(f"not64_{i}"),
            count(~is_num).alias(f"notnum_{i}"),
            count(~is_int).alias(f"nonint_{i}"),
        ]
    wide = raw.agg(*aggs)
    cells = []
    for i, name in enumerate(names):
        n = F.coalesce(F.col(f"n{i}"), F.lit(0))
        kind = (
            F.when(n == 0, "string")
            .when(F.col(f"not32_{i}") == 0, "int")
            .when(F.col(f"not64_{i}") == 0, "bigint")
            .when((F.col(f"notnum_{i}") == 0) & (F.col(f"nonint_{i}") > 0), "double")
            .otherwise("string")
        )
        cells.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), kind.alias("inferred_type")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.position", "c.column_name", "c.inferred_type")


def schema_from_types(types: list[tuple[str, str]]) -> T.StructType:
    mapping = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
    return T.StructType([T.StructField(n, mapping[t], True) for n, t in types])
