"""Jobs that turn the split dataset into labelled feature vectors and study them.

Everything learned (category codes, the label rule, principal axes, ANOVA
scores) is fitted on training rows only and then applied to both splits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import UnivariateFeatureSelector, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credkit.operators.encoding import (
    apply_label_index,
    apply_vocabulary,
    label_index,
    learn_vocabulary,
    status_label,
    vocabulary_sizes,
)
from credkit.operators.joins import HASHED, join_records, joined_sizes
from credkit.operators.ordering import LeadingCut, leading_cut, split_inside
from credkit.operators.vectors import (
    anova_f_table,
    assemble,
    correlation_table,
    covariance_aggregates,
    covariance_table,
    dot_rows,
    l1_normalize,
    principal_axes,
    slice_array,
)
from credkit.plans.dataset import (
    ENCODED_COLUMNS,
    PRESENT_COUNT_SQL,
    encode_categories,
    joined_order,
    joined_table,
    keep_present_rows,
    split_joined_table,
)
from credkit.plans.sql_common import JOINED_CTE, SPLIT_CTE
from credkit.sources.storage import checkpointed
from credkit.sources.tables import (
    CATEGORY_COLUMNS,
    FEATURE_NAMES,
    JOINED_COLUMNS,
    NUMERIC_FEATURES,
    applications,
    credit_records,
)

WIDTH = len(FEATURE_NAMES)
CODED_FEATURES = NUMERIC_FEATURES + [f"{c}_facto" for c in CATEGORY_COLUMNS]
APPLICATION_NUMBERS = [c for c in NUMERIC_FEATURES if c != "MONTHS_BALANCE"]
PREPARED_COLUMNS = ["ID", "MONTHS_BALANCE", "SPLIT", "label", "features"]


# ---------------------------------------------------------------- operators


def prepare_from_split(split: DataFrame, normalize: str = "l1", presence_fraction: float = 0.8) -> DataFrame:
    """Labelled feature vectors for both splits of ``split`` (the joined rows with SPLIT).

    Per split, rows need floor(20 * presence_fraction + 0.5) present values.
    Category codes and the status ranking are learned from the surviving train
    rows; rows with a null or unseen category or status are dropped, as are
    rows with a null or NaN feature. ``normalize`` is 'l1' or 'none'.
    """
    kept = keep_present_rows(split, JOINED_COLUMNS, presence_fraction)
    vocab = learn_vocabulary(kept.where(F.col("SPLIT") == "train"), ENCODED_COLUMNS)
    rows = kept.where(_known(NUMERIC_FEATURES))
    return _vectors(apply_vocabulary(rows, vocab, ENCODED_COLUMNS, sizes=vocabulary_sizes(vocab)), normalize)


def _known(numbers: list[str]) -> Column:
    """Whether none of the columns is null or NaN."""
    return reduce(Column.__and__, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in numbers])


def _vectors(coded: DataFrame, normalize: str) -> DataFrame:
    if normalize not in ("l1", "none"):
        raise ValueError(f"unknown normalization {normalize!r}; use 'l1' or 'none'")
    features = F.array(*[F.col(c).cast("double") for c in CODED_FEATURES])
    rows = coded.select("ID", "MONTHS_BALANCE", "SPLIT", status_label("STATUS_facto").alias("label"), features.alias("features"))
    return rows.withColumn("features", l1_normalize("features")) if normalize == "l1" else rows


@dataclass
class SplitRecords:
    """Both tables, the cut of their join, and the joined rows of the applicant inside whose rows it falls (None if there is none)."""

    applications: DataFrame
    credit: DataFrame
    cut: LeadingCut
    inside: DataFrame | None

    def vocabulary(self, presence_fraction: float) -> DataFrame:
        """Codes learned from the train rows with enough values present.

        An applicant's months with the same status differ in nothing that
        counts here, so they are joined once, by their number.
        """
        month = F.when(F.col("MONTHS_BALANCE").isNotNull(), 0).alias("MONTHS_BALANCE")
        alike = self.credit.where(~self.cut.inside).groupBy("ID", month, "STATUS").agg(F.count(F.lit(1)).alias("n"))
        rows = self.applications.hint(HASHED).join(alike, "ID").withColumn("SPLIT", self.cut.side)
        if self.inside is not None:
            rows = rows.unionByName(self.inside.withColumn("n", F.lit(1).cast("long")))
        train = keep_present_rows(rows, JOINED_COLUMNS, presence_fraction).where(F.col("SPLIT") == "train")
        return learn_vocabulary(train, ENCODED_COLUMNS, "n")


def split_records(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> SplitRecords:
    """The split of :func:`split_joined_table` without its rows."""
    apps, credit = applications(spark, data_dir), credit_records(spark, data_dir)
    cut = leading_cut(joined_sizes(apps, credit), "ID", fraction)
    inside = None
    if cut.n_inside is not None:
        inside = split_inside(join_records(apps.where(cut.inside), credit.where(cut.inside)), cut, joined_order()[1:])
    return SplitRecords(apps, credit, cut, inside)


def prepared_features(
    spark: SparkSession,
    data_dir: str,
    normalize: str = "l1",
    train_fraction: float = 0.8,
    presence_fraction: float = 0.8,
) -> DataFrame:
    """What :func:`prepare_from_split` gives for the joined table, with each application coded once and not in every month.

    A complete row has all values present, so the presence filter only matters for what is learned.
    """
    split = split_records(spark, data_dir, train_fraction)
    vocab = split.vocabulary(presence_fraction)
    sizes = vocabulary_sizes(vocab)
    coded = apply_vocabulary(split.applications.where(_known(APPLICATION_NUMBERS)), vocab, CATEGORY_COLUMNS, sizes=sizes)
    months = apply_vocabulary(split.credit.where(F.col("MONTHS_BALANCE").isNotNull() & ~split.cut.inside), vocab, ["STATUS"], sizes=sizes)
    attributes = coded.select("ID", *[c for c in CODED_FEATURES if c != "MONTHS_BALANCE"])
    rows = _vectors(attributes.hint(HASHED).join(months, "ID").withColumn("SPLIT", split.cut.side), normalize)
    if split.inside is None:
        return rows
    inside = apply_vocabulary(split.inside.where(_known(NUMERIC_FEATURES)), vocab, ENCODED_COLUMNS, sizes=sizes)
    return rows.unionByName(_vectors(inside, normalize))


def fit_pca(train: DataFrame, k: int, width: int = WIDTH):
    """Principal axes (k x width) and explained-variance ratios learned from ``train`` features."""
    stats = covariance_aggregates(train, width)
    if stats["n"] == 0:
        raise ValueError("no training rows to learn principal axes from")
    return principal_axes(stats["cov"], k)


def select_by_anova(prepared: DataFrame, n_selected: int = 1, width: int = WIDTH, mode: str = "f") -> list[int]:
    """Indices of the ``n_selected`` best features on train, in index order.

    ``mode='f'`` ranks by the ANOVA F statistic (ties by smaller index);
    ``mode='p_value'`` uses Spark's ``UnivariateFeatureSelector``, which ranks
    by p-value and can tie strong features whose p-values both round to 0.
    """
    train = prepared.where(F.col("SPLIT") == "train")
    if mode == "p_value":
        selector = UnivariateFeatureSelector(
            featuresCol="_v", outputCol="_selected", labelCol="label", selectionMode="numTopFeatures"
        ).setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(n_selected)
        model = selector.fit(train.select(array_to_vector("features").alias("_v"), F.col("label").cast("double")))
        return sorted(int(i) for i in model.selectedFeatures)
    if mode != "f":
        raise ValueError(f"unknown ANOVA selection mode {mode!r}")
    table = anova_f_table(train, width)
    best = table.where(F.col("rank") <= n_selected).select("feature_index").collect()
    return sorted(int(r[0]) for r in best)


# ---------------------------------------------------------------- jobs


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows as labelled, L1-normalized 18-entry feature vectors."""
    return prepared_features(spark, data_dir)


def _prepared_sql(normalize: bool = True, threshold: int = 16) -> str:
    vocabs = ",\n".join(
        f"v_{c} AS (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS code "
        f"FROM train_kept WHERE {c} IS NOT NULL GROUP BY {c})"
        for c in ENCODED_COLUMNS
    )
    xs = [f"CAST(k.{c} AS DOUBLE)" for c in NUMERIC_FEATURES] + [f"CAST(v_{c}.code AS DOUBLE)" for c in CATEGORY_COLUMNS]
    total = " + ".join(f"abs({x})" for x in xs)
    plain = "[" + ", ".join(xs) + "]"
    scaled = "[" + ", ".join(f"{x} / ({total})" for x in xs) + "]"
    feats = f"CASE WHEN ({total}) > 0 THEN {scaled} ELSE {plain} END" if normalize else plain
    numeric_ok = " AND ".join(f"k.{c} IS NOT NULL AND NOT isnan(CAST(k.{c} AS DOUBLE))" for c in NUMERIC_FEATURES)
    joins = " ".join(f"JOIN v_{c} ON k.{c} = v_{c}.v" for c in ENCODED_COLUMNS)
    return f"""WITH {SPLIT_CTE},
kept AS (SELECT * FROM split WHERE {PRESENT_COUNT_SQL} >= {threshold}),
train_kept AS (SELECT * FROM kept WHERE SPLIT = 'train'),
{vocabs},
prepared AS (
  SELECT k.ID, k.MONTHS_BALANCE, k.SPLIT, CASE WHEN v_STATUS.code <= 1 THEN 1 ELSE 0 END AS label, {feats} AS features
  FROM kept k {joins}
  WHERE {numeric_ok}
)"""


PREPARED_CTE = _prepared_sql()
PREPARE_FEATURES_SQL = f"{PREPARED_CTE} SELECT * FROM prepared"


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned category codes per text column with their train frequencies."""
    return split_records(spark, data_dir).vocabulary(0.8)


CATEGORY_VOCABULARY_SQL = (
    f"WITH {SPLIT_CTE}, train AS (SELECT * FROM split WHERE SPLIT = 'train' AND {PRESENT_COUNT_SQL} >= 16) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, "
        f"CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS INTEGER) AS code "
        f"FROM train WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in ENCODED_COLUMNS
    )
)


def unseen_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: test rows (and distinct values) whose value never occurs in train."""
    split = split_joined_table(spark, data_dir)
    kept = keep_present_rows(split, JOINED_COLUMNS, 0.8)
    long = kept.select("SPLIT", *ENCODED_COLUMNS).unpivot(["SPLIT"], ENCODED_COLUMNS, "column_name", "value")
    long = long.where(F.col("value").isNotNull())
    seen = long.where(F.col("SPLIT") == "train").select("column_name", "value").distinct()
    unseen = long.where(F.col("SPLIT") == "test").join(seen, ["column_name", "value"], "left_anti")
    counts = unseen.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_unseen"), F.countDistinct("value").alias("n_distinct_unseen")
    )
    every = spark.createDataFrame([(c,) for c in ENCODED_COLUMNS], "column_name string")
    return every.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("n_unseen", F.lit(0)).cast("long").alias("n_unseen"),
        F.coalesce("n_distinct_unseen", F.lit(0)).cast("long").alias("n_distinct_unseen"),
    )


UNSEEN_CATEGORY_COUNTS_SQL = (
    f"WITH {SPLIT_CTE}, kept AS (SELECT * FROM split WHERE {PRESENT_COUNT_SQL} >= 16) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_unseen, count(DISTINCT {c}) AS n_distinct_unseen "
        f"FROM kept WHERE SPLIT = 'test' AND {c} IS NOT NULL "
        f"AND {c} NOT IN (SELECT {c} FROM kept WHERE SPLIT = 'train' AND {c} IS NOT NULL)"
        for c in ENCODED_COLUMNS
    )
)


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = encode_categories(spark, data_dir)
    return assemble(encoded, CODED_FEATURES).select("ID", "MONTHS_BALANCE", "features")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and coded columns of each encoded row packed into one 18-entry vector."""
    return assembled_features(spark, data_dir)


def _encoded_vector_sql() -> str:
    from credkit.plans.dataset import ENCODE_CATEGORIES_SQL

    xs = [f"CAST({c} AS DOUBLE)" for c in CODED_FEATURES]
    ok = " AND ".join(f"{x} IS NOT NULL AND NOT isnan({x})" for x in xs)
    return f"assembled AS (SELECT ID, MONTHS_BALANCE, [{', '.join(xs)}] AS features FROM ({ENCODE_CATEGORIES_SQL}) e WHERE {ok})"


ASSEMBLED_CTE = _encoded_vector_sql()
ASSEMBLE_FEATURES_SQL = f"WITH {ASSEMBLED_CTE} SELECT * FROM assembled"


def normalize_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assembled vector divided by the sum of its absolute values (zero vectors unchanged)."""
    assembled = assembled_features(spark, data_dir)
    return assembled.select("ID", "MONTHS_BALANCE", l1_normalize("features").alias("features"))


_L1_TOTAL_SQL = "list_reduce(list_transform(features, lambda x: abs(x)), lambda a, b: a + b)"
NORMALIZED_CTE = (
    ASSEMBLED_CTE
    + f""",
normalized AS (
  SELECT ID, MONTHS_BALANCE,
         CASE WHEN {_L1_TOTAL_SQL} > 0 THEN list_transform(features, lambda x: x / {_L1_TOTAL_SQL}) ELSE features END AS features
  FROM assembled
)"""
)
NORMALIZE_L1_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM normalized"


def slice_features(spark: SparkSession, data_dir: str, indices: tuple[int, ...] = (1,)) -> DataFrame:
    """Chosen positions (default the second, AMT_INCOME_TOTAL) of each normalized vector."""
    normalized = normalize_l1(spark, data_dir)
    return normalized.select("ID", "MONTHS_BALANCE", slice_array("features", list(indices), WIDTH).alias("features"))


SLICE_FEATURES_SQL = f"WITH {NORMALIZED_CTE} SELECT ID, MONTHS_BALANCE, [features[2]] AS features FROM normalized"


def index_vector_categories(spark: SparkSession, data_dir: str, max_categories: int = 2) -> DataFrame:
    """Slots with at most ``max_categories`` distinct values recoded as categories (0.0 keeps code 0)."""
    assembled = assembled_features(spark, data_dir).withColumn("_vec", array_to_vector("features"))
    indexer = VectorIndexer(inputCol="_vec", outputCol="_indexed", maxCategories=max_categories, handleInvalid="keep")
    model = indexer.fit(assembled)
    return model.transform(assembled).select("ID", "MONTHS_BALANCE", vector_to_array("_indexed").alias("features"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows per split and label."""
    return prepared_features(spark, data_dir).groupBy("SPLIT", "label").agg(F.count(F.lit(1)).alias("n"))


LABEL_DISTRIBUTION_SQL = f"{PREPARED_CTE} SELECT SPLIT, label, count(*) AS n FROM prepared GROUP BY SPLIT, label"


def majority_rate(prepared: DataFrame) -> DataFrame:
    """Most frequent train label (ties to the smaller) and its share among test rows."""
    per = prepared.groupBy("label").agg(
        F.sum(F.when(F.col("SPLIT") == "train", 1).otherwise(0)).alias("n_train"),
        F.sum(F.when(F.col("SPLIT") == "test", 1).otherwise(0)).alias("hits"),
    )
    # Windows over the per-class table only (one row per label value).
    everything = Window.partitionBy()
    ranked = per.withColumn("n_test", F.sum("hits").over(everything)).withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.desc("n_train"), F.asc("label")))
    )
    return ranked.where((F.col("_rank") == 1) & (F.col("n_train") > 0)).select(
        F.col("label").cast("int").alias("majority_label"),
        F.col("n_test").cast("long"),
        F.when(F.col("n_test") > 0, F.col("hits") / F.col("n_test")).alias("accuracy"),
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the most frequent training label."""
    return majority_rate(prepared_features(spark, data_dir))


MAJORITY_BASELINE_SQL = f"""{PREPARED_CTE},
best AS (SELECT label FROM prepared WHERE SPLIT = 'train' GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
t AS (SELECT count(*) AS n_test, count(*) FILTER (WHERE label = (SELECT label FROM best)) AS hits FROM prepared WHERE SPLIT = 'test')
SELECT (SELECT label FROM best) AS majority_label, n_test, CASE WHEN n_test > 0 THEN hits / n_test END AS accuracy FROM t"""


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared row's label recoded so the most frequent training class is 0."""
    prepared = prepared_features(spark, data_dir)
    index = label_index(prepared.where(F.col("SPLIT") == "train"))
    return apply_label_index(prepared, index).select("ID", "MONTHS_BALANCE", "SPLIT", "label", "indexed_label")


INDEX_LABEL_SQL = f"""{PREPARED_CTE},
idx AS (SELECT CAST(label AS VARCHAR) AS t, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS indexed_label
        FROM prepared WHERE SPLIT = 'train' GROUP BY label)
SELECT p.ID, p.MONTHS_BALANCE, p.SPLIT, p.label, idx.indexed_label FROM prepared p JOIN idx ON CAST(p.label AS VARCHAR) = idx.t"""


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of every pair of prepared features over the train rows."""
    train = prepared_features(spark, data_dir).where(F.col("SPLIT") == "train")
    return covariance_table(train, WIDTH)


def _pairs_sql(fn: str, alias: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {i} AS i, {j} AS j, {fn}(features[{i + 1}], features[{j + 1}]) AS {alias} FROM train"
        for i in range(WIDTH)
        for j in range(WIDTH)
    )


FEATURE_COVARIANCE_SQL = (
    f"{PREPARED_CTE}, train AS (SELECT * FROM prepared WHERE SPLIT = 'train') {_pairs_sql('covar_samp', 'covariance')}"
)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of prepared features over the train rows."""
    train = prepared_features(spark, data_dir).where(F.col("SPLIT") == "train")
    return correlation_table(train, WIDTH)


FEATURE_CORRELATION_SQL = f"{PREPARED_CTE}, train AS (SELECT * FROM prepared WHERE SPLIT = 'train') " + " UNION ALL ".join(
    f"SELECT {i} AS i, {j} AS j, CASE WHEN count(*) >= 2 AND stddev_samp(features[{i + 1}]) > 0 "
    f"AND stddev_samp(features[{j + 1}]) > 0 THEN "
    + ("1.0" if i == j else f"covar_samp(features[{i + 1}], features[{j + 1}]) / (stddev_samp(features[{i + 1}]) * stddev_samp(features[{j + 1}]))")
    + " END AS correlation FROM train"
    for i in range(WIDTH)
    for j in range(WIDTH)
)


def pca_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Principal axes learned from the train vectors, with each axis's explained-variance ratio."""
    prepared = prepared_features(spark, data_dir)
    axes, ratios = fit_pca(prepared.where(F.col("SPLIT") == "train"), k)
    rows = [
        (j, i, float(axes[j][i]), float(ratios[j]))
        for j in range(axes.shape[0])
        for i in range(axes.shape[1])
    ]
    return spark.createDataFrame(
        rows, "component int, feature_index int, loading double, explained_variance_ratio double"
    )


def pca_features(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Every prepared row projected (not centred) onto the top-k train principal axes."""
    prepared = prepared_features(spark, data_dir)
    axes, _ = fit_pca(prepared.where(F.col("SPLIT") == "train"), k)
    return prepared.select("ID", "MONTHS_BALANCE", "SPLIT", "label", dot_rows("features", axes).alias("features"))


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA F of every prepared feature against the label on train, ranked."""
    train = prepared_features(spark, data_dir).where(F.col("SPLIT") == "train")
    return anova_f_table(train, WIDTH).select("feature_index", "f_value", "rank")


def _anova_sql() -> str:
    per = " UNION ALL ".join(
        f"SELECT {i} AS feature_index, label, count(*) AS n_k, avg(features[{i + 1}]) AS m, var_pop(features[{i + 1}]) AS v "
        f"FROM train GROUP BY label"
        for i in range(WIDTH)
    )
    return f"""{PREPARED_CTE},
train AS (SELECT * FROM prepared WHERE SPLIT = 'train'),
per AS ({per}),
tot AS (SELECT feature_index, sum(n_k) AS n, count(*) AS k, sum(n_k * m) / sum(n_k) AS g FROM per GROUP BY feature_index),
parts AS (
  SELECT p.feature_index, t.n, t.k, sum(p.n_k * (p.m - t.g) * (p.m - t.g)) AS ssb, sum(p.n_k * p.v) AS ssw
  FROM per p JOIN tot t USING (feature_index) GROUP BY p.feature_index, t.n, t.k
),
f AS (
  SELECT feature_index, CASE WHEN k >= 2 AND n > k AND ssw <> 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f_value
  FROM parts
),
allf AS (SELECT CAST(r.i AS INTEGER) AS feature_index, f.f_value FROM range({WIDTH}) r(i) LEFT JOIN f ON f.feature_index = r.i)"""


ANOVA_CTE = _anova_sql()
ANOVA_F_SCORES_SQL = (
    f"{ANOVA_CTE} SELECT feature_index, f_value, "
    "CAST(row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature_index) AS INTEGER) AS rank FROM allf"
)


def anova_select(spark: SparkSession, data_dir: str, n_selected: int = 1) -> DataFrame:
    """Both splits reduced to the features with the strongest train ANOVA F (kept in index order)."""
    prepared = checkpointed(prepared_features(spark, data_dir))
    chosen = select_by_anova(prepared, n_selected)
    return prepared.select(
        "ID", "MONTHS_BALANCE", "SPLIT", "label", slice_array("features", chosen, WIDTH).alias("features")
    )

