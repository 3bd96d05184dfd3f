"""Upload parsing, restartable loading and exact CSV round trips."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, rows_of_spark
from credkit.sources.csv_files import read_csv, write_csv
from credkit.sources.tables import CREDIT_SCHEMA, JOINED_SCHEMA


def test_csv_round_trip_is_exact(spark, scratch_dir):
    nan = float("nan")
    # Made-up rows with awkward text for the test.
    rows = [
        (1, " F", "Y ", "", 0, nan, 'a "quoted", value', "é ü 日勤", None, "x", -1, 2, 1, 0, 0, 1, "line", 1.5, -3, "C"),
        (2, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, 0, None),
    ]
    df = spark.createDataFrame(rows, JOINED_SCHEMA)
    path = f"{scratch_dir}/csv-{uuid.uuid4().hex}"
    write_csv(df, path)
    assert rows_of_spark(read_csv(spark, path, JOINED_SCHEMA)) == rows_of_spark(df)
    with pytest.raises(FileExistsError):
        write_csv(df, path)
    write_csv(df, path, overwrite=True)


def test_one_task_writes_files_of_bounded_length(spark, scratch_dir):
    rows = spark.range(0, 25, 1, 1).selectExpr("id AS ID", "CAST(id AS INT) AS MONTHS_BALANCE", "'two\nlines' AS STATUS")
    path = write_csv(rows, f"{scratch_dir}/bounded-{uuid.uuid4().hex}", rows_per_file=10)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert sorted(map(tuple, read_csv(spark, path, CREDIT_SCHEMA).collect())) == [(i, i, "two\nlines") for i in range(25)]
