"""Column expressions shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Monthly status codes of the credit bureau: 0-5 days-past-due bands, C paid off, X no loan.
VALID_STATUS_CODES = ["0", "1", "2", "3", "4", "5", "C", "X"]
DIGIT_STATUS_CODES = ["0", "1", "2", "3", "4", "5"]


def normalized_text(c: Column | str) -> Column:
    """Text with outer spaces removed, upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def normalized_status(c: Column | str = "STATUS") -> Column:
    """STATUS trimmed of spaces and upper-cased; null when it is not a valid code."""
    n = normalized_text(c)
    return F.when(n.isin(*VALID_STATUS_CODES), n)


def is_present(df: DataFrame, name: str) -> Column:
    """Value is neither null nor NaN (NaN only exists in floating columns)."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def present_count(df: DataFrame, names: list[str]) -> Column:
    """Number of present (non-null, non-NaN) values among ``names`` in each row."""
    total = F.lit(0)
    for n in names:
        total = total + F.when(is_present(df, n), 1).otherwise(0)
    return total


def presence_threshold(n_columns: int, fraction: float) -> int:
    """floor(n_columns * fraction + 0.5): the fewest present values a row must have."""
    from credkit.operators.ordering import train_count

    return train_count(n_columns, fraction)


def is_number(c: Column | str) -> Column:
    """Non-null and not NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def rule_prediction(id_col: str = "ID", income_col: str = "AMT_INCOME_TOTAL") -> Column:
    """Fixed scoring rule used to exercise the metric jobs without a trained model.

    2 when ID mod 97 = 0, else 1 when income is at least 150000 (null or NaN never is), else 0.
    """
    income = F.col(income_col)
    return (
        F.when(F.col(id_col) % 97 == 0, F.lit(2))
        .when(is_number(income) & (income >= 150000), F.lit(1))
        .otherwise(F.lit(0))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000)).cast("long")
