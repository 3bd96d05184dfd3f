"""Packing tokenized documents into sequences of a fixed length.

Only the lengths matter for the plan, and there are no more lengths than the
sequence has tokens. So the plan is made from the counts of each length,
however many documents there are: for the longest length left, one, two or
three others that fill the gap exactly are looked up by their sum, and the
combination is used as often as its lengths are available. What has no exact
complement is placed best fit, longest first. Each length of each combination
is a slot for a run of documents; documents sorted by length then find their
sequence from their place in that order.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.llm.text import small_batches, text_of
from credkit.llm.tokens import encoder
from credkit.operators.ordering import number_rows
from credkit.sources.storage import checkpointed

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _pair(free: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths that add up to ``total``, as unequal as possible."""
    if total < 2:
        return None
    small = np.arange(1, total // 2 + 1)
    fits = (free[small] > 0) & (free[total - small] > 0)
    if total % 2 == 0 and free[total // 2] < 2:
        fits[-1] = False
    found = int(np.argmax(fits))
    return (total - found - 1, found + 1) if fits[found] else None


def _complement(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap`` exactly."""
    if gap == 0:
        return ()
    if free[gap] > 0:
        return (gap,)
    if (pair := _pair(free, gap)) is not None:
        return pair
    for longest in range(gap - 2, (gap + 2) // 3 - 1, -1):
        if free[longest] > 0:
            free[longest] -= 1
            pair = _pair(free, gap - longest)
            free[longest] += 1
            if pair is not None:
                return (longest, *pair)
    return None


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences hold each; ``counts[n]`` pieces have length n."""
    left, plan = counts.astype(np.int64).copy(), []
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            left[length] -= 1
            rest = _complement(left, capacity - length)
            left[length] += 1
            if rest is None:
                break
            uses = Counter((length, *rest))
            times = min(int(left[n]) // k for n, k in uses.items())
            for n, k in uses.items():
                left[n] -= k * times
            plan.append(((length, *rest), times))
    # Best fit: open sequences by the gap they have left.
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    gaps: list[int] = []

    def put(parts: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(parts)
        if gap not in open_by_gap:
            open_by_gap[gap] = []
            bisect.insort(gaps, gap)
        open_by_gap[gap].append((parts, times))

    for length in range(capacity, 0, -1):
        while left[length] > 0:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, int(left[length]))
                times = int(left[length]) // each
                put((length,) * each, times)
                left[length] -= each * times
                continue
            gap = gaps[at]
            parts, there = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                del open_by_gap[gap], gaps[at]
            times = min(there, int(left[length]))
            if there > times:
                put(parts, there - times)
            put((*parts, length), times)
            left[length] -= times
    return plan + [entry for gap in gaps for entry in open_by_gap[gap]]


def _slots(plan: list[tuple[tuple[int, ...], int]], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of pieces, sorted by length: where each run begins, its first sequence and its offset there."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for parts, times in plan:
        offset = 0
        for n in parts:
            runs.setdefault(n, []).append((times, sequence, offset))
            offset += n
        sequence += times
    starts, first, offsets, at = [], [], [], 0
    for n in sorted(runs):
        for times, sequence, offset in runs[n]:
            starts.append(at)
            first.append(sequence)
            offsets.append(offset)
            at += times
    if at != int(counts.sum()):
        raise AssertionError("the packing plan does not hold every piece once")
    return np.array(starts, np.int64), np.array(first, np.int64), np.array(offsets, np.int64)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids with the end id, in pieces of ``capacity``; the first piece takes what is over."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(encode.ids(text), encode.dtype).astype("<u4").tobytes() + end
                n, start = len(ids) // 4, 0
                stop = (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + capacity
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), text_of(text_col).cast("binary")).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the plan finds.

    A document is its ids and an end id (a null or empty text: the end id
    alone). Only longer documents are cut. Returns one row per piece: doc_id,
    piece, start (the document's ids before it), length, ids_crc32,
    sequence_id, offset (its place in the sequence, gapless from 0). Repeated
    rows are packed as often as they come; null ids stay null; other columns
    are ignored; an empty table gives an empty result.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    starts, first, offsets = _slots(packing_plan(counts, capacity), counts)
    order = [F.asc("length"), F.asc_nulls_first("doc_id"), F.asc("piece"), F.asc("ids_crc32")]
    numbered, _ = number_rows(pieces, order, "_place")

    @F.pandas_udf("sequence_id long, offset long")
    def place(places: pd.Series) -> pd.DataFrame:
        at = places.to_numpy() - 1
        run = np.searchsorted(starts, at, side="right") - 1
        return pd.DataFrame({"sequence_id": first[run] + at - starts[run], "offset": offsets[run]})

    return numbered.withColumn("_at", place("_place")).select(*pieces.columns, "_at.sequence_id", "_at.offset")
