"""Frequency-ranked category codes, the status label and label indexing.

A vocabulary is a small table (column_name, value, n, code): code 0 is the most
frequent non-null value, ties broken by value ascending; text is compared
exactly. Vocabularies are learned with one distributed aggregation over all
columns at once and ranked with the distributed numbering of
:mod:`credkit.operators.ordering` and stored, then applied with joins; Spark
knows the stored size and broadcasts a vocabulary only if it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.operators.ordering import asc, desc, number_rows
from credkit.sources.storage import checkpointed


def learn_vocabulary(df: DataFrame, columns: list[str], weight: str | None = None) -> DataFrame:
    """Vocabulary of the string ``columns`` of ``df``: (column_name, value, n, code). A row counts ``weight`` times, if given."""
    kept = [] if weight is None else [weight]
    long = df.select(*columns, *kept).unpivot(kept, columns, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("n"))
    numbered, _ = number_rows(counts, [asc("column_name"), desc("n"), asc("value")], "_pos")
    starts = numbered.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    return checkpointed(
        numbered.join(starts, "column_name")
        .select(
            "column_name",
            "value",
            F.col("n").cast("long").alias("n"),
            (F.col("_pos") - F.col("_start")).cast("int").alias("code"),
        )
    )


def vocabulary_sizes(vocab: DataFrame) -> dict[str, int]:
    """Number of codes per column (one small aggregate collected to the driver)."""
    return {r[0]: int(r[1]) for r in vocab.groupBy("column_name").count().collect()}


def apply_vocabulary(
    df: DataFrame,
    vocab: DataFrame,
    columns: list[str],
    suffix: str = "_facto",
    sizes: dict[str, int] | None = None,
    handle_invalid: str = "skip",
) -> DataFrame:
    """Add ``<col><suffix>`` = code (int) for each column.

    ``handle_invalid='skip'`` drops rows whose value is null or not in the
    vocabulary; ``'keep'`` gives them the extra code k (the vocabulary size).
    """
    if handle_invalid not in ("skip", "keep"):
        raise ValueError(f"handle_invalid must be 'skip' or 'keep', not {handle_invalid!r}")
    sizes = sizes if sizes is not None else vocabulary_sizes(vocab)
    out = df
    for c in columns:
        lk = vocab.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}")
        )
        how = "inner" if handle_invalid == "skip" else "left"
        out = out.join(lk, out[c] == F.col(f"_v_{c}"), how).drop(f"_v_{c}")
        if handle_invalid == "keep":
            out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(sizes.get(c, 0))))
    return out


def status_label(code_col: str = "STATUS_facto"):
    """Label 1 when the status is one of the two most frequent (code 0 or 1), else 0."""
    return F.when(F.col(code_col) <= 1, F.lit(1)).otherwise(F.lit(0))


def label_index(train: DataFrame, label_col: str = "label") -> DataFrame:
    """Ranking of label values, as text, by train row count descending, ties by text.

    Returns (label_text, indexed_label double); a few rows, one per class.
    """
    counts = train.groupBy(F.col(label_col).cast("string").alias("label_text")).agg(F.count(F.lit(1)).alias("n"))
    numbered, _ = number_rows(counts, [desc("n"), asc("label_text")], "_pos")
    return numbered.select("label_text", (F.col("_pos") - 1).cast("double").alias("indexed_label"))


def apply_label_index(df: DataFrame, index: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``indexed_label``; a label absent from the index raises an error when evaluated."""
    joined = df.withColumn("_label_text", F.col(label_col).cast("string")).join(
        index.withColumnRenamed("label_text", "_label_text"), "_label_text", "left"
    )
    checked = F.when(
        F.col("indexed_label").isNull(),
        F.raise_error(F.concat(F.lit("label not seen in training rows: "), F.col("_label_text"))),
    ).otherwise(F.col("indexed_label"))
    return joined.withColumn("indexed_label", checked.cast("double")).drop("_label_text")
