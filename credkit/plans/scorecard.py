"""A scorecard: points for every attribute value, whose sum tells how likely an applicant is to repay."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.operators.binning import binned, tenth_edges
from credkit.plans.risk import NUMBER_ATTRIBUTES, TEXT_ATTRIBUTES, applicants_with_outcomes, held_out_report
from credkit.sources.storage import checkpointed, new_run_dir, write_tables
from credkit.sources.tables import APPLICATION_ATTRIBUTES


def evidence(cells: DataFrame) -> DataFrame:
    """Good and bad applicants of every bin, and its weight of evidence: log share of the good less log share of the bad."""
    bad = F.col("bad_flag") == 1
    bins = cells.groupBy("attribute", "bin").agg(
        F.min("number").alias("lowest"), F.count(F.when(~bad, 1)).alias("n_good"), F.count(F.when(bad, 1)).alias("n_bad")
    )
    totals = bins.groupBy("attribute").agg(F.sum("n_good").alias("good"), F.sum("n_bad").alias("bad"))
    weight = F.log((F.col("n_good") + 0.5) / (F.col("good") + 0.5)) - F.log((F.col("n_bad") + 0.5) / (F.col("bad") + 0.5))
    return bins.join(totals, "attribute").select("attribute", "bin", "lowest", "n_good", "n_bad", weight.alias("woe"))


def per_applicant(cells: DataFrame, card: DataFrame, value: str) -> DataFrame:
    """One row per applicant: ID, SPLIT, bad_flag and, for every attribute, ``value`` of its bin (null: bin not on the card)."""
    same_bin = (F.col("c.attribute") == F.col("s.attribute")) & F.col("c.bin").eqNullSafe(F.col("s.bin"))
    found = cells.alias("c").join(card.alias("s"), same_bin, "left").select("c.ID", "SPLIT", "c.bad_flag", "c.attribute", value)
    columns = [F.max(F.when(F.col("attribute") == a, F.col(value))).alias(a) for a in APPLICATION_ATTRIBUTES]
    return found.groupBy("ID", "SPLIT", "bad_flag").agg(*columns)


def build_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Points for every attribute value; an applicant's points add up to the log-odds of not turning out bad.

    Texts are bins of their own, numbers fall into tenths of the training
    applicants. Logistic regression weighs each attribute's evidence; its
    constant is shared out evenly. A value that no training applicant had counts
    as no evidence. If all training applicants turned out alike, points are
    infinite. Writes ``scorecard`` and ``report`` (accuracy and error on the test
    applicants) under the output folder.
    """
    out = output_dir or new_run_dir(spark, "build_scorecard")
    rows = applicants_with_outcomes(spark, data_dir).where("SPLIT <> 'new'")
    train = F.col("SPLIT") == "train"
    edges = tenth_edges(rows.where(train), NUMBER_ATTRIBUTES)
    cells = binned(rows, TEXT_ATTRIBUTES, edges, ["ID", "SPLIT", "bad_flag"])
    card = checkpointed(evidence(cells.where(train)))
    weighed = checkpointed(per_applicant(cells, card, "woe").na.fill(0.0, APPLICATION_ATTRIBUTES))
    features = VectorAssembler(inputCols=APPLICATION_ATTRIBUTES, outputCol="features")
    labelled = features.transform(weighed.where(train)).select("features", (1 - F.col("bad_flag")).alias("good"))
    model = LogisticRegression(labelCol="good").fit(labelled)
    slopes = {a: float(c) for a, c in zip(APPLICATION_ATTRIBUTES, model.coefficients)}
    constant = F.lit(float(model.intercept))
    slope = F.element_at(F.create_map(*[F.lit(x) for pair in slopes.items() for x in pair]), F.col("attribute"))
    points = card.withColumn("points", slope * F.col("woe") + constant / len(slopes))
    odds = sum((F.lit(s) * F.col(a) for a, s in slopes.items()), constant)
    judged = weighed.select("SPLIT", "bad_flag", (odds < 0).cast("int").alias("prediction"))
    write_tables({"scorecard": points, "report": held_out_report(judged)}, out)
    return spark.read.parquet(f"{out}/scorecard")
