"""A reproducible shuffle into shards whose every place can be computed.

Rows are numbered 0 to n-1 in a global order, and a Feistel network permutes
the numbers. The network works on a power of two at least as large as n;
results outside 0 to n-1 are sent through it again (cycle walking) until they
fall inside, so the permutation is exactly one-to-one on the rows. Position p
of the shuffled order lies in shard ``p % shards`` at slot ``p // shards``:
shard sizes differ by one row at most, and :func:`row_at` tells, without any
data, which row lies at a given place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.llm.text import text_of
from credkit.operators.ordering import number_rows
from credkit.sources.storage import checkpointed

ROUNDS = 6


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each half block under a round key."""
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _feistel(x: np.ndarray, bits: int, keys: list[int], inverse: bool) -> np.ndarray:
    low_bits = bits // 2
    low_mask, high_mask = np.uint64((1 << low_bits) - 1), np.uint64((1 << (bits - low_bits)) - 1)
    high, low = x >> np.uint64(low_bits), x & low_mask
    for i in reversed(range(len(keys))) if inverse else range(len(keys)):
        if i % 2 == 0:
            high = high ^ (_mixed(low, keys[i]) & high_mask)
        else:
            low = low ^ (_mixed(high, keys[i]) & low_mask)
    return (high << np.uint64(low_bits)) | low


def permuted(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The place of each row number in a shuffle of 0 to n-1 (``inverse``: the row number at each place)."""
    if n < 2:
        return numbers.astype(np.int64)
    keys = [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]
    bits = max(2, int(n - 1).bit_length())
    out = _feistel(numbers.astype(np.uint64), bits, keys, inverse)
    outside = np.flatnonzero(out >= n)
    while len(outside):
        out[outside] = _feistel(out[outside], bits, keys, inverse)
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, n: int, seed: int) -> int:
    """The number of the row that lies in ``shard`` at ``slot``."""
    return int(permuted(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def shuffled_shards(numbered: DataFrame, n: int, shards: int, seed: int, number: str = "row_number") -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long) to rows numbered 0 to n-1 in the column ``number``."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn("slot", place(F.col(number)))
    return placed.withColumns(
        {"shard": (F.col("slot") % shards).cast("int"), "slot": F.floor(F.col("slot") / shards).cast("long")}
    )


def shard_documents(
    docs: DataFrame, shards: int = 16, seed: int = 17, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal documents to shards in a shuffled order with equal row counts.

    Returns doc_id, size (UTF-8 bytes plus 1; 1 for a null text), text_crc32,
    law (``rows``: shard counts differ by one at most), shard, slot (gapless
    from 0 in each shard) and grown_shard (null: under this law a new shard
    moves rows of all others). Rows are numbered by id, then by size and
    checksum of the text, nulls first, so reruns agree whatever the input's
    layout; identical rows are interchangeable. An empty table gives an empty
    result. Other columns of the input are ignored.
    """
    text = text_of(text_col)
    sized = checkpointed(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    order = [F.asc_nulls_first("doc_id"), F.asc("size"), F.asc("text_crc32")]
    numbered, n = number_rows(sized, order, "row_number")
    placed = shuffled_shards(numbered.withColumn("row_number", F.col("row_number") - 1), n, shards, seed)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
