"""Quality rules: repetition and length limits, then distance from the language's usual text.

A document's character classes and common words are two histograms. Each is
compared with that of its language, summed over all documents of the language,
by Jensen-Shannon distance (0: alike, 1: nothing in common). Text in capitals,
tables or symbol noise lies far out; ordinary prose on any subject lies close.
Short texts have ragged histograms, so their character classes may lie further
out, and common words are compared from a least length on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credkit.llm.selection import part_by_keys
from credkit.llm.text import text_of, word_array
from credkit.sources.storage import checkpointed

WINDOW = 8

#: The commonest words of running text; other languages are judged by their character classes alone.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}


def _joined(hashes: str, by: int) -> Column:
    """Each hash combined with the one ``by`` places further on."""
    n = F.greatest(F.size(hashes) - by, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + by, n), lambda a, b: F.xxhash64(a, b))


def _with_windows(read: DataFrame) -> DataFrame:
    """Add ``_windows``, hashes of all runs of WINDOW (8) words: pairs of words, pairs of pairs, pairs of those.

    Each step is a column of its own, so that it is computed once per text.
    """
    read = read.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    for name, of, by in (("_pairs", "_hashes", 1), ("_fours", "_pairs", 2), ("_windows", "_fours", 4)):
        read = read.withColumn(name, _joined(of, by))
    return read


def _covered(windows: str) -> Column:
    """Words that lie in a window whose hash occurs more than once."""
    sorted_ = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Each window next to its neighbours in order of hash: equal neighbours are repeats.
    pairs = F.filter(
        F.transform(
            F.arrays_zip(
                sorted_.alias("s"),
                F.concat(F.array(F.lit(None)), F.slice(sorted_, 1, F.size(windows) - 1)).alias("p"),
                F.concat(F.slice(sorted_, 2, F.size(windows)), F.array(F.lit(None))).alias("n"),
            ),
            lambda x: F.when(x["s"]["h"].eqNullSafe(x["p"]["h"]) | x["s"]["h"].eqNullSafe(x["n"]["h"]), x["s"]["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    seen = F.aggregate(
        F.array_sort(pairs),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
    )
    return seen["n"]


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of counts (null if either is empty)."""

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)

    def entropy_terms(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    n, r = total(counts), total(reference)
    terms = F.zip_with(
        counts,
        reference,
        lambda a, b: entropy_terms(a / n, (a / n + b / r) / 2) + entropy_terms(b / r, (a / n + b / r) / 2),
    )
    return F.when((n > 0) & (r > 0), F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2)))


def measured(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *carried: Column) -> DataFrame:
    """Counts of each text that the rules need, with the ``carried`` columns."""
    common = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.lit(v))])
    read = docs.select(*carried, text_of(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    read = read.withColumn("_words", word_array(F.col("_text")))
    read = _with_windows(read)
    read = read.withColumn("_common", F.try_element_at(common, F.coalesce("_lang", F.lit(""))))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    read = read.withColumn("_lines", lines)
    n_words = F.size("_words")
    repeated = F.size("_windows") > F.size(F.array_distinct("_windows"))
    kept = [c for c in read.columns if not c.startswith("_") or c == "_lang"]
    counted = read.select(
        *kept,
        n_words.cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeated, _covered("_windows")).otherwise(0).cast("long").alias("n_repeat_words"),
        F.char_length("_text").alias("_chars"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("_capitals"),
        F.regexp_count("_text", F.lit("[0-9]")).alias("_digits"),
        F.regexp_count("_text", F.lit(r"[!-/:-@\[-`{-~]")).alias("_marks"),
        *[
            F.coalesce(n_words - F.size(F.array_remove("_words", F.element_at("_common", k + 1))), F.lit(0)).alias(f"_c{k}")
            for k in range(10)
        ],
    )
    marks, spaces = F.col("_marks") - F.col("n_symbols"), F.col("_chars") - F.col("word_chars")
    letters = F.col("word_chars") - F.col("_capitals") - F.col("_digits") - F.col("_marks")
    named = [F.col(f"_c{k}") for k in range(10)]
    other = F.col("n_words") - reduce(Column.__add__, named)
    classes = [letters, F.col("_capitals"), F.col("_digits"), marks, F.col("n_symbols"), spaces]
    return counted.select(
        *[c for c in counted.columns if not c.startswith("_") or c == "_lang"],
        F.array(*[c.cast("double") for c in classes]).alias("_classes"),
        F.when(reduce(Column.__add__, named) >= 0, F.array(*[c.cast("double") for c in [*named, other]])).alias("_usage"),
    )


def judged(
    counts: DataFrame,
    least_words: int = 20,
    most_repeated: float = 0.30,
    most_class_distance: float = 0.22,
    class_words: int = 100,
    most_short_class_distance: float = 0.32,
    most_usage_distance: float = 0.20,
    usage_words: int = 200,
) -> DataFrame:
    """Add base_failed, class_distance, usage_distance and kept to materialized counts of :func:`measured`.

    Texts of fewer than ``class_words`` words may be as far as
    ``most_short_class_distance`` from the usual character classes; common words
    are judged only from ``usage_words`` words on.
    """
    bins = {"_classes": 6, "_usage": 11}
    sums = [F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(f"_ref{c}") for c, n in bins.items()]
    references = checkpointed(counts.groupBy(F.coalesce("_lang", F.lit("")).alias("_of")).agg(*sums))
    joined = counts.join(references, F.coalesce("_lang", F.lit("")) == F.col("_of"))
    joined = joined.withColumns(
        {
            "base_failed": (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")),
            "class_distance": _distance(F.col("_classes"), F.col("_ref_classes")),
            "usage_distance": F.when(F.col("_lang").isin(*COMMON_WORDS), _distance(F.col("_usage"), F.col("_ref_usage"))),
        }
    )
    most = F.when(F.col("n_words") >= class_words, most_class_distance).otherwise(most_short_class_distance)
    far = F.col("class_distance") > most
    far = far | ((F.col("n_words") >= usage_words) & (F.col("usage_distance") > most_usage_distance))
    joined = joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
    return joined.select(*[c for c in joined.columns if not c.startswith("_")])


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **limits) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, both distances and kept.

    Null texts have no words and fail the base rules; a null or unknown
    language is a group of its own, judged by character classes. Repeated rows
    are judged alike; other columns are ignored; an empty table gives an empty
    result.
    """
    return judged(checkpointed(measured(docs, text_col, lang_col, F.col(id_col).alias("doc_id"))), **limits)


def good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", **limits) -> DataFrame:
    """The input's rows and columns without the documents that the rules reject."""
    # The verdict depends on text and language alone, so these find the rejected rows again.
    key = [F.md5(text_of(text_col).cast("binary")).alias("text_md5"), F.coalesce(F.col(lang_col), F.lit("")).alias("language")]
    verdicts = judged(checkpointed(measured(docs, text_col, lang_col, *key)), **limits)
    rejected = checkpointed(verdicts.where("NOT kept").select("text_md5", "language").distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *key)
    clear, rest = part_by_keys(rows, rejected, ["text_md5", "language"])
    return clear.union(rest.join(rejected, ["text_md5", "language"], "left_anti").select(*clear.columns)).select("row.*")
