"""Feature-vector operators on ``array<double>`` columns.

Vectors are kept as plain arrays so that every step per row is a JVM-side
expression; they become ML vectors only at the boundary to ``pyspark.ml``
estimators (``array_to_vector``). Covariances, principal axes and F scores all
come from the same moments per class, which NumPy takes batch by batch in one
pass; only d x d results reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credkit.functions.columns import is_number


def assemble(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    """Pack ``columns`` (as doubles, in order) into one array, dropping rows with a null or NaN among them."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_number(F.col(c).cast("double"))
    return df.where(cond).withColumn(out, F.array(*[F.col(c).cast("double") for c in columns]))


def l1_normalize(features: Column | str) -> Column:
    """Row-wise L1 normalization of an array column (zero vectors unchanged)."""
    arr = F.col(features) if isinstance(features, str) else features
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    # Taken through a one-entry array, the total is summed once per row and not again for every entry.
    return F.transform(F.array(total), lambda t: F.when(t > 0, F.transform(arr, lambda x: x / t)).otherwise(arr))[0]


def slice_array(features: Column | str, indices: list[int], width: int | None = None) -> Column:
    """Entries at ``indices`` (0-based, in the given order). Raises if an index is out of range."""
    if any(i < 0 for i in indices):
        raise ValueError(f"negative slice index in {indices}")
    if width is not None and any(i >= width for i in indices):
        raise ValueError(f"slice index out of range for width {width}: {indices}")
    arr = F.col(features) if isinstance(features, str) else features
    return F.array(*[arr[i] for i in indices])


def dot_rows(features: Column | str, axes: np.ndarray) -> Column:
    """Array whose entry j is the dot product of the vector with row j of ``axes``."""
    arr = F.col(features) if isinstance(features, str) else features
    out = []
    for axis in axes:
        total = None
        for i, w in enumerate(axis):
            term = arr[i] * F.lit(float(w))
            total = term if total is None else total + term
        out.append(total)
    return F.array(*out)


#: Partitions' results are merged in so many tasks before they reach the driver.
MERGES = 64
_MOMENTS = "label string, n bigint, mean array<double>, scatter array<double>"


@dataclass
class Moments:
    """Number of rows, means and scatter matrix (sums of products of deviations from the means) of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        # Differences to the first row keep entries that never change free of rounding.
        shifted = rows - rows[0]
        centre = shifted.mean(axis=0)
        shifted -= centre
        return cls(len(rows), rows[0] + centre, shifted.T @ shifted)

    def merged(self, other: Moments) -> Moments:
        n, apart = self.n + other.n, other.mean - self.mean
        scatter = self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n)
        return Moments(n, self.mean + apart * (other.n / n), scatter)


def _merge(into: dict[str | None, Moments], label: str | None, found: Moments) -> None:
    into[label] = into[label].merged(found) if label in into else found


def _moment_rows(found: dict[str | None, Moments]) -> pa.RecordBatch:
    columns = [list(found), [m.n for m in found.values()], [m.mean for m in found.values()], [m.scatter.ravel() for m in found.values()]]
    types = [pa.string(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["label", "n", "mean", "scatter"])


def _read_moments(rows: pa.RecordBatch | pa.Table, into: dict[str | None, Moments]) -> None:
    for r in rows.to_pylist():
        mean = np.array(r["mean"])
        _merge(into, r["label"], Moments(r["n"], mean, np.array(r["scatter"]).reshape(len(mean), len(mean))))


def class_moments(df: DataFrame, features: str = "features", label: str | None = "label") -> dict[str | None, Moments]:
    """:class:`Moments` of the feature arrays for each label (as text), from one pass over the rows.

    Every partition gives one small result per label; these are merged in
    MERGES tasks and then on the driver, however many partitions there are.
    """

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str | None, Moments] = {}
        for batch in batches:
            if batch.num_rows:
                labels, rows = batch.column(0), batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                for value in labels.unique():
                    same = pc.is_null(labels) if value.as_py() is None else pc.fill_null(pc.equal(labels, value), False)
                    _merge(found, value.as_py(), Moments.of(rows[same.to_numpy(zero_copy_only=False)]))
        yield _moment_rows(found)

    def of_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str | None, Moments] = {}
        for batch in batches:
            _read_moments(batch, found)
        yield _moment_rows(found)

    text = F.lit(None) if label is None else F.col(label)
    parts = df.select(text.cast("string").alias("label"), F.col(features).cast("array<double>")).mapInArrow(of_rows, _MOMENTS)
    out: dict[str | None, Moments] = {}
    _read_moments(parts.repartition(MERGES).mapInArrow(of_moments, _MOMENTS).toArrow(), out)
    return out


def feature_moments(df: DataFrame, width: int, features: str = "features") -> dict:
    """Row count, means, sample variances, covariance and correlation matrices of the array entries.

    Undefined entries (fewer than two rows, or a zero-variance entry in a
    correlation) are NaN.
    """
    all_rows = class_moments(df, features, None).get(None)
    if all_rows is None or all_rows.n < 2:
        nan = np.full((width, width), np.nan)
        return {"n": 0 if all_rows is None else all_rows.n, "mean": nan[0], "var": nan[0], "cov": nan, "corr": nan.copy()}
    cov = all_rows.scatter / (all_rows.n - 1)
    var = np.diag(cov).copy()
    sd = np.where(var > 0, np.sqrt(var), np.nan)
    return {"n": all_rows.n, "mean": all_rows.mean, "var": var, "cov": cov, "corr": cov / np.outer(sd, sd)}


def covariance_aggregates(df: DataFrame, width: int, features: str = "features") -> dict:
    """Sample covariance matrix of the array entries: {"n": rows, "cov": d x d (NaN when n < 2)}."""
    m = feature_moments(df, width, features)
    return {"n": m["n"], "cov": m["cov"]}


def _matrix_table(spark, matrix: np.ndarray, name: str) -> DataFrame:
    rows = [
        (i, j, None if np.isnan(matrix[i, j]) else float(matrix[i, j]))
        for i in range(matrix.shape[0])
        for j in range(matrix.shape[1])
    ]
    return spark.createDataFrame(rows, f"i int, j int, {name} double")


def covariance_table(df: DataFrame, width: int, features: str = "features") -> DataFrame:
    """(i, j, covariance) for every ordered pair of entries; null when fewer than 2 rows."""
    m = feature_moments(df, width, features)
    return _matrix_table(df.sparkSession, m["cov"], "covariance")


def correlation_table(df: DataFrame, width: int, features: str = "features") -> DataFrame:
    """(i, j, correlation): Pearson correlation; null when n < 2 or a standard deviation is 0."""
    m = feature_moments(df, width, features)
    corr = m["corr"].copy()
    for i in range(width):
        if not np.isnan(corr[i, i]):
            corr[i, i] = 1.0
    return _matrix_table(df.sparkSession, corr, "correlation")


def principal_axes(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k eigenvectors (rows) of a covariance matrix and their explained-variance ratios.

    Each axis is signed so that its entry of largest absolute value is positive.
    """
    d = cov.shape[0]
    if k > d:
        raise ValueError(f"cannot keep {k} principal components of {d}-wide vectors")
    if np.isnan(cov).any():
        raise ValueError("covariance undefined: principal axes need at least two training rows")
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    axes = vectors[:, :k].T.copy()
    for a in axes:
        pivot = int(np.argmax(np.abs(a)))
        if a[pivot] < 0:
            a *= -1.0
    total = float(values.sum())
    ratios = values[:k] / total if total != 0 else np.full(k, np.nan)
    return axes, ratios


def anova_f_table(df: DataFrame, width: int, features: str = "features", label: str = "label") -> DataFrame:
    """(feature_index, f_value, rank): one-way ANOVA F of each entry against the label.

    F = (SSB / (k - 1)) / (SSW / (n - k)) from the moments of each class.
    F is null when k < 2, n <= k or SSW = 0; rank 1 is the largest F, ties by
    smaller index, nulls last.
    """
    classes = list(class_moments(df, features, label).values())
    f_value: list[float | None] = [None] * width
    n, k = sum(m.n for m in classes), len(classes)
    if k >= 2 and n > k:
        grand = sum(m.n * m.mean for m in classes) / n
        between = sum(m.n * (m.mean - grand) ** 2 for m in classes) / (k - 1)
        within = sum(np.diag(m.scatter) for m in classes) / (n - k)
        f_value = [float(b / w) if w > 0 else None for b, w in zip(between, within)]
    best_first = sorted(range(width), key=lambda i: (f_value[i] is None, -(f_value[i] or 0.0), i))
    rows = [(i, f_value[i], best_first.index(i) + 1) for i in range(width)]
    return df.sparkSession.createDataFrame(rows, "feature_index int, f_value double, rank int")
