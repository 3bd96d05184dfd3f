"""Mixing sources to target weights by Pareto order sampling.

Every document expects a number of copies: its source's target divided by its
source's size, shifted within the source by a document weight. The
whole copies are certain; the rest is an inclusion probability p, and Pareto
order sampling settles who gets one more: documents are ranked by random odds
u / (1 - u) divided by inclusion odds p / (1 - p), and the first in that order
are taken until the source's words are used up. The sample size is thus fixed
in words, not left to chance.

The place where a source's order ends is found with sums over slices of the
ranking, then among the documents of the slices around it, so no source is ever
gathered or sorted in one task. The order seldom ends exactly at the target:
of the few documents on both sides of the end, the fewest are then swapped in
or out that bring the source's words to its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from credkit.llm.text import text_of, word_count
from credkit.sources.storage import checkpointed

SLICES = 1 << 16
#: Documents on each side of the end of a source's order that may change sides to meet the target.
MARGIN = 12


def source_targets(sizes: DataFrame, weights: list[int], most: float) -> DataFrame:
    """Targets of sources: (source, source_size) in, (source, source_size, target) out.

    Sources in code point order, null last, take the weights in turn, over and
    over, and share the total size by weight. No target exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight. All uncut
    targets are then one level times their weight; with sources ordered by the
    level at which they are cut, that level shows in running sums. There is one
    row per source, so one task orders them.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn.cast("int")))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(most)))
    by_cut = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, all_rows = by_cut.rowsBetween(Window.unboundedPreceding, -1), by_cut.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rest = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rest_weight = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", rest / rest_weight)
    uncut = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    levels = levels.withColumn("level", F.first(uncut, ignorenulls=True).over(all_rows))
    # Rounding can leave the last source a hair under its share; then every source is at its limit.
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def _uniform(seed: int, *columns: Column) -> Column:
    """A random number over 0 and under 1, fixed by the seed and the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") + 0.5) / float(1 << 53)


def prose_share(text: Column) -> Column:
    """The share of letters and blanks among the characters; 1 for a text without characters."""
    others = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.when(F.length(text) > 0, 1 - others / F.length(text)).otherwise(1.0)


def with_copies(
    docs: DataFrame,
    weights: list[int] | None = None,
    most: float = 3.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight: Column | None = None,
) -> DataFrame:
    """Each row with the copies the mix takes of it: (row struct, size, source_size, target, copies).

    ``row`` holds the input's columns untouched, so their names cannot clash.
    ``size`` counts words (0 for null). ``weight``, from 0 to 1, shifts copies
    to the documents of a source that have more of it (by default prose outweighs
    symbols and numbers, see :func:`prose_share`); no document gets more than
    ``most`` copies. Null sources form one source. Rows that agree in id and
    text share their random number and are taken together. Taken words differ
    from the target by half the source's shortest document at most, if swaps
    around the end of its order can achieve that, and else by as little as they
    can. An empty table gives an empty result; a source without words is not
    taken.
    """
    weights = weights or [5, 2, 1]
    text = text_of(text_col)
    columns = docs.columns
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.col(source_col).alias("source"),
        word_count(text).alias("size"),
        _uniform(seed, F.col(id_col), F.octet_length(text), F.crc32(text.cast("binary"))).alias("u"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), (weight if weight is not None else prose_share(text)).cast("double"))).alias("share"),
    )
    sized = checkpointed(keyed.drop("row"))
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Decimals add up to the same sum in any order, so that reruns agree.
        (F.sum((F.col("size") * F.col("share")).cast("decimal(28,6)")).cast("double") / F.sum("size")).alias("mean_share"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"),
    )
    totals = checkpointed(totals)
    targets = source_targets(totals.select("source", "source_size"), weights, most)
    targets = checkpointed(
        targets.alias("t").join(totals.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "s.mean_share", "s.shortest")
    )
    ranked = _ranked(sized, targets, most)
    cuts = checkpointed(_cuts(ranked, targets))
    out = _ranked(keyed, cuts, most)
    chosen = (F.col("rank") <= F.col("last")) != F.array_contains("swapped", F.col("rank"))
    copies = F.col("whole") + F.when(F.coalesce(chosen, F.lit(False)) & (F.col("size") > 0), 1).otherwise(0)
    return out.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def _ranked(rows: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Rows with their certain copies (whole) and their rank, from 0 to 1, in the Pareto order (null: no more copies).

    The rank is q / (1 + q) for the ratio q of random odds and inclusion odds, which keeps the order of q.
    """
    joined = rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).drop(F.col("t.source"))
    # Documents gain or lose in proportion to their distance from the source's mean weight, at most
    # as much as leaves every one between no copies and the most, so the source expects its target.
    even = F.col("target") / F.col("source_size")
    shifted = even + F.least(even, F.lit(float(most)) - even) * (F.col("share") - F.col("mean_share"))
    expected = F.when(F.col("source_size") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), shifted))).otherwise(0.0)
    joined = joined.withColumn("expected", expected).withColumn("whole", F.floor("expected"))
    p = F.col("expected") - F.col("whole")
    odds, inclusion = F.col("u") / (1 - F.col("u")), p / (1 - p)
    return joined.withColumn("rank", F.when(p > 0, odds / (odds + inclusion)))


def swaps_to_meet(changes: list[int], gap: float, near: float) -> list[int]:
    """Positions of the fewest ``changes`` whose sum differs from ``gap`` by ``near`` at most, else of those that come closest.

    All sums of each half of the changes are formed, by how many changes they
    hold; a binary search finds the best partner of each sum in the other half.
    """
    halves = []
    for half in (changes[: len(changes) // 2], changes[len(changes) // 2 :]):
        sums, sizes = np.zeros(1), np.zeros(1, dtype=int)
        for change in half:
            sums, sizes = np.concatenate([sums, sums + change]), np.concatenate([sizes, sizes + 1])
        by_size = [np.flatnonzero(sizes == n) for n in range(len(half) + 1)]
        halves.append([(sums[at][order], at[order]) for at in by_size for order in [np.argsort(sums[at], kind="stable")]])
    first, second = halves
    best, found = np.inf, (0, 0)
    for n in range(len(changes) + 1):
        for m in range(max(0, n - len(second) + 1), min(n, len(first) - 1) + 1):
            (left, left_sets), (right, right_sets) = first[m], second[n - m]
            place = np.searchsorted(right, gap - left)
            for at in (np.maximum(place - 1, 0), np.minimum(place, len(right) - 1)):
                off = np.abs(left + right[at] - gap)
                i = int(np.argmin(off))
                if off[i] < best:
                    best, found = off[i], (int(left_sets[i]), int(right_sets[at[i]]))
        if best <= near:
            break
    members = found[0] | found[1] << (len(changes) // 2)
    return [i for i in range(len(changes)) if members >> i & 1]


@F.pandas_udf(ArrayType(DoubleType()))
def _swapped(margin: pd.Series, gap: pd.Series, near: pd.Series) -> pd.Series:
    """Ranks that change sides, from (rank, change in words) around the end of each source's order."""
    found = []
    for units, words, bound in zip(margin, gap, near):
        units = sorted((u["rank"], u["change"]) for u in units)
        found.append([units[i][0] for i in swaps_to_meet([c for _, c in units], words, bound)])
    return pd.Series(found)


def _cuts(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the last rank its order takes, and the ranks that change sides (``swapped``) to meet the target."""
    slices = ranked.where(F.col("size") > 0).withColumn(
        "slice", F.when(F.col("rank").isNotNull(), F.least(F.floor(F.col("rank") * SLICES), F.lit(SLICES - 1)))
    )
    sums = checkpointed(
        slices.groupBy("source", "slice").agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.sum(F.col("size") * F.col("whole")).alias("certain")
        )
    )
    certain = sums.groupBy("source").agg(F.sum("certain").alias("certain"))
    open_words = checkpointed(
        targets.alias("t")
        .join(certain.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select("t.*", (F.col("t.target") - F.coalesce("c.certain", F.lit(0))).alias("open"))
    )
    along = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sums.where(F.col("slice").isNotNull())
        .withColumn("before", F.coalesce(F.sum("size").over(along), F.lit(0)))
        .withColumn("n_before", F.coalesce(F.sum("n").over(along), F.lit(0)))
    )
    before = before.alias("b").join(open_words.alias("o"), F.col("b.source").eqNullSafe(F.col("o.source")))
    before = before.select("b.*", "o.open", "o.shortest")
    # The order ends in the first slice that exceeds the open words, or after the last one.
    whole_source = Window.partitionBy("source")
    fits = F.col("before") + F.col("size") <= F.col("open")
    end = F.coalesce(F.sum(F.when(fits, F.col("n"))).over(whole_source), F.lit(0))
    end_slice = F.coalesce(F.min(F.when(~fits, F.col("n_before") + F.col("n"))).over(whole_source), end)
    around = before.withColumn("end", end).withColumn("end_slice", end_slice).where(
        (F.col("n_before") + F.col("n") > F.col("end") - MARGIN) & (F.col("n_before") < F.col("end_slice") + MARGIN)
    )
    around = checkpointed(
        around.groupBy("source").agg(
            F.min("slice").alias("low"), F.max("slice").alias("high"), F.min("before").alias("before"), F.first("open").alias("open"), F.first("shortest").alias("shortest")
        )
    )
    units = (
        slices.alias("r")
        .join(around.alias("a"), F.col("r.source").eqNullSafe(F.col("a.source")) & F.col("slice").between(F.col("low"), F.col("high")))
        .groupBy("a.source", "rank", "before", "open", "a.shortest")
        .agg(F.sum("size").alias("size"))
    )
    order = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    units = units.withColumn("used", F.col("before") + F.sum("size").over(order)).withColumn("place", F.row_number().over(Window.partitionBy("source").orderBy("rank")))
    taken = F.col("used") <= F.col("open")
    units = units.withColumn("n_taken", F.count(F.when(taken, 1)).over(whole_source))
    margin = units.where((F.col("place") > F.col("n_taken") - MARGIN) & (F.col("place") <= F.col("n_taken") + MARGIN))
    ends = margin.groupBy("source").agg(
        # Nothing around the end is taken: the order ends before its first rank.
        F.coalesce(F.max(F.when(taken, F.col("rank"))), F.lit(-1.0)).alias("last"),
        (F.first("open") - F.coalesce(F.max(F.when(taken, F.col("used"))), F.first("before"))).alias("gap"),
        (F.first("shortest") / 2).alias("near"),
        F.collect_list(F.struct("rank", F.when(taken, -F.col("size")).otherwise(F.col("size")).alias("change"))).alias("margin"),
    )
    ends = ends.select("source", "last", _swapped("margin", "gap", "near").alias("swapped"))
    return (
        open_words.alias("o")
        .join(ends.alias("e"), F.col("o.source").eqNullSafe(F.col("e.source")), "left")
        .select("o.source", "o.source_size", "o.mean_share", "o.target", "e.last", F.coalesce("e.swapped", F.array().cast("array<double>")).alias("swapped"))
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows repeated by their copies, with the input's columns. Options as in :func:`with_copies`."""
    copied = with_copies(docs, **options).where(F.col("copies") > 0)
    return copied.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken (words, repeats counted)."""
    id_col = options.get("id_col", "doc_id")
    return with_copies(docs, **options).select(
        F.col("row").getField(id_col).alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).cast("long").alias("taken"),
    )
