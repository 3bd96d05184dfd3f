"""Removing lines that occurred before, exactly or with one word changed.

Two lines are near-equal when one word inserted, deleted or replaced turns one
into the other. Each line emits its variants with one word deleted, as hashed
keys; lines with a common variant are candidates, and their edit distance is
verified. A line goes if an earlier one is equal or near-equal to it. In short
lines one word is much of the content, so they go only if an equal one came before.

Most lines have no partner, and a cheap test finds them first: one edit leaves
the first or the second half of a line as it was, so only lines that share a
half with another emit variants. The variants of a line of n words take running
sums, not n copies of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credkit.llm.selection import part_by_keys
from credkit.llm.text import text_of, word_array
from credkit.sources.storage import checkpointed


def _read(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_of(text_col)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _lines(rows: DataFrame) -> DataFrame:
    """One row per line with a word: where it stands (``at``), its words and its identity."""
    split = rows.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line").alias("at")
    return split.select(at, word_array(F.col("raw")).alias("words")).where(F.size("words") > 0).withColumn(
        "id", F.unhex(F.md5(F.array_join("words", " ").cast("binary")))
    )


def _half_keys(words: Column) -> Column:
    """Hashes of the halves that a line has in common with any line one edit away, as the shorter or the longer of them."""

    def halves(n: Column) -> list[Column]:
        first = F.floor(n / 2).cast("int")
        rest = (n - first).cast("int")
        return [
            F.xxhash64(F.lit("first"), n, F.slice(words, F.lit(1), first)),
            F.xxhash64(F.lit("last"), n, F.slice(words, F.size(words) - rest + 1, rest)),
        ]

    return F.array(*halves(F.size(words)), *halves(F.size(words) - 1))


def _word_hash(word: Column, place: Column, seed: int) -> Column:
    """A 38-bit hash of a word at a place; sums over the longest lines stay within a long."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), word, place), 26)


def _variants(lines: DataFrame) -> DataFrame:
    """Keys of each line (id, first, n, words): with the word at each place left out, and of the whole line.

    ``replaced`` holds the place as well, so all lines with this key differ in that one word.
    """
    words = lines.select("id", "first", "n", F.posexplode("words").alias("i", "w"))
    place = Window.partitionBy("id").orderBy("i")
    whole = Window.partitionBy("id")
    sums, keys = {}, {"replaced": [F.lit("r"), F.col("n"), F.col("i")], "shorter": [F.col("n") - 1], "itself": [F.col("n")]}
    for seed in (1, 2):
        here, moved = _word_hash(F.col("w"), F.col("i"), seed), _word_hash(F.col("w"), F.col("i") - 1, seed)
        sums |= {f"all{seed}": F.sum(here).over(whole), f"upto{seed}": F.sum(here).over(place), f"here{seed}": here}
        sums |= {f"after{seed}": F.sum(moved).over(whole) - F.sum(moved).over(place)}
        keys["replaced"].append(F.col(f"all{seed}") - F.col(f"here{seed}"))
        keys["shorter"].append(F.col(f"upto{seed}") - F.col(f"here{seed}") + F.col(f"after{seed}"))
        keys["itself"].append(F.col(f"all{seed}"))
    return words.withColumns(sums).select("id", "first", "i", *[F.xxhash64(*v).alias(k) for k, v in keys.items()])


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one word edit, or none, turns the words ``a`` into ``b`` (which is as long, or one longer)."""
    differ = F.filter(F.zip_with(a, F.slice(b, F.lit(1), F.size(a)), lambda x, y: x != y), lambda d: d)
    same = F.aggregate(F.zip_with(a, F.slice(b, F.lit(1), F.size(a)), lambda x, y: x == y), F.struct(F.lit(0).alias("n"), F.lit(True).alias("on")), lambda s, e: F.struct((s["n"] + F.when(s["on"] & e, 1).otherwise(0)).alias("n"), (s["on"] & e).alias("on")))["n"]
    inserted = F.slice(a, same + 1, F.size(a)) == F.slice(b, same + 2, F.size(b))
    return F.when(F.size(a) == F.size(b), F.size(differ) <= 1).otherwise(inserted)


def repeated_lines(docs: DataFrame, least_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to remove: doc_id, text_hash (xxhash64 of the text), dropped (array of line numbers from 0).

    Earlier means a smaller doc_id (null last), then a smaller text_hash, then
    a smaller line number. Lines of fewer than ``least_words`` words go only as
    exact repeats, and are not compared with longer ones. Blank lines stay.
    Documents without such lines have no row.
    """
    rows = _read(docs, id_col, text_col)
    halves = F.when(F.size("words") >= least_words, _half_keys(F.col("words")))
    lines = checkpointed(_lines(rows).select("id", "at", halves.alias("halves")))
    distinct = lines.groupBy("id").agg(F.min("at").alias("first"), F.first("halves").alias("halves"), F.count(F.lit(1)).alias("n"))
    distinct = checkpointed(distinct)
    halves = distinct.select("id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo != hi").select("half")
    partnered = halves.join(shared, "half", "left_semi").select("id").distinct()
    held = checkpointed(partnered.join(distinct.select("id", "first"), "id").withColumnRenamed("id", "of"))
    # Only documents in which such a line stands first are read again, for its words.
    _, holders = part_by_keys(rows, held.select("first.doc_id", "first.text_hash"), ["doc_id", "text_hash"])
    texts = _lines(holders).join(held, (F.col("id") == F.col("of")) & (F.col("at") == F.col("first")))
    texts = checkpointed(texts.select("id", "first", F.size("words").alias("n"), "words").dropDuplicates(["id"]))
    variants = checkpointed(_variants(texts))

    # Lines with one word replaced at the same place are all one edit apart: the earliest stands for the group.
    best = F.min(F.struct("first", "id")).alias("best")
    groups = variants.groupBy("replaced").agg(best, F.count(F.lit(1)).alias("size")).where("size > 1")
    replaced = variants.join(groups, "replaced").select("id", F.col("best.id").alias("other"))
    itself = variants.where("i = 0").select(F.col("itself").alias("shorter"), F.col("id").alias("other"))
    inserted = variants.join(itself, "shorter").select("id", "other")
    pairs = replaced.union(inserted).where("id != other").distinct()
    one, two = texts.alias("one"), texts.alias("two")
    checked = pairs.join(one, F.col("one.id") == pairs["id"]).join(two, F.col("two.id") == F.col("other"))
    checked = checked.where(_one_edit(F.col("two.words"), F.col("one.words")))
    later = F.when(F.col("one.first") > F.col("two.first"), F.col("one.id")).otherwise(F.col("two.id"))
    near = checkpointed(checked.select(later.alias("id")).distinct().withColumn("near", F.lit(True)))

    known = distinct.select("id", "first", "n").join(near, "id", "left").where("n > 1 OR near").drop("n")
    gone = lines.select("id", "at").join(known, "id").where(F.col("near") | (F.col("at") != F.col("first")))
    return gone.groupBy("at.doc_id", "at.text_hash").agg(F.array_sort(F.collect_set("at.line")).alias("dropped"))


def line_report(docs: DataFrame, least_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and dropped, the numbers of the lines that go.

    Null texts are one empty line. Rows that agree in id and text lose the same
    lines. Other columns are ignored; an empty table gives an empty result.
    """
    found = repeated_lines(docs, least_words, id_col, text_col).withColumnRenamed("doc_id", "of")
    text = text_of(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.size(F.split(text, "\n")).alias("n_lines"))
    joined = rows.join(found, (F.col("doc_id").eqNullSafe(F.col("of"))) & (rows["text_hash"] == found["text_hash"]), "left")
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    return joined.select("doc_id", "n_lines", F.size(dropped).alias("n_dropped"), dropped.alias("dropped"))


def without_repeated_lines(docs: DataFrame, least_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows and columns, with repeated lines taken out of the texts (a null text stays null)."""
    found = repeated_lines(docs, least_words, id_col, text_col)
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).alias("d")
    same = F.col("d.row")[id_col].cast("long").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64(F.coalesce(F.col("d.row")[text_col], F.lit(""))) == F.col("f.text_hash"))
    kept = F.filter(F.split(F.col("row")[text_col], "\n"), lambda _, i: ~F.array_contains(F.col("dropped"), i))
    text = F.when(F.col("dropped").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    joined = held.join(found.alias("f"), same, "left")
    return joined.select(F.col("row").withField(f"`{text_col}`", text).alias("row")).select("row.*")
