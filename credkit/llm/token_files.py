"""Token ids in compressed files: canonical, length-limited Huffman codes.

The codes come from the counts of every id over all documents. A file is a
Parquet dataset: ``codebook`` holds each id's code length, from which the
canonical codes follow, and ``tokens`` one row per document, in ascending
doc_id order by folder (``part``) and within it: the number of ids, the packed
bits, and checkpoints, the bit at which each block of ids begins. Blocks are
decoded independently, all of a batch at once, with one table lookup per id.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.llm.text import small_batches, text_of
from credkit.llm.tokens import encoder
from credkit.operators.ordering import running_total
from credkit.sources.storage import checkpointed, output_root

BLOCK = 256
#: The longest code, in bits, unless there are more ids than such codes can tell apart.
MAX_BITS = 16
IDS_PER_PART = 1 << 24


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits``, or what that many ids need, for ids with these counts (0: no code).

    Package-merge: at each bit depth the ids, sorted by count, are merged with
    pairs from the depth below; walking back down, every id among the cheapest
    items of a depth gets one bit more.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, (len(used) - 1).bit_length())
    by_count = used[np.argsort(counts[used], kind="stable")]
    single = counts[by_count].astype(np.float64)
    depths, below = [], np.zeros(0)
    for _ in range(max_bits):
        pairs = below[: len(below) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([single, pairs])
        order = np.argsort(items, kind="stable")
        depths.append(order < len(single))
        below = items[order]
    take = 2 * len(used) - 2
    for is_single in reversed(depths):
        singles = int(is_single[:take].sum())
        lengths[by_count[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id, as numbers of ``lengths`` bits."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    longest = lengths.max(initial=1)
    spans = np.left_shift(1, longest - lengths[order])  # the share of the code space that each code takes
    codes[order] = (np.cumsum(spans) - spans) >> (longest - lengths[order])
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of the next bits, as many as the longest code has: the id and its code length."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    longest = int(lengths.max(initial=1))
    spans = np.left_shift(1, longest - lengths[order])
    ids, bits = np.zeros(1 << longest, np.uint32), np.ones(1 << longest, np.int64)
    ids[: spans.sum()] = np.repeat(order, spans)
    bits[: spans.sum()] = np.repeat(lengths[order], spans)
    return ids, bits


def pack_bits(ids: np.ndarray, ends: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts lying one after another in ``ids`` (``ends``: where each ends), each from a full byte on.

    Returns the packed bytes, the byte at which each text begins (and the end), and the bit position of every id.
    """
    bits = lengths[ids]
    total = np.concatenate([[0], np.cumsum(bits)])
    first = np.concatenate([[0], ends])
    text_bits = np.diff(total[first])
    text_bytes = (text_bits + 7) // 8
    begins = np.concatenate([[0], np.cumsum(text_bytes)])
    positions = total[:-1] + np.repeat(begins[:-1] * 8 - total[first[:-1]], np.diff(first))
    words = np.zeros(begins[-1] // 8 + 2, np.uint64)
    if len(ids):
        word, over = positions >> 6, (positions & 63) + bits - 64
        code = codes[ids]
        high = np.where(over > 0, code >> np.maximum(over, 0).astype(np.uint64), code << np.maximum(-over, 0).astype(np.uint64))
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[starts]] = np.bitwise_or.reduceat(high, starts)
        split = np.flatnonzero(over > 0)  # at most one id crosses the end of each word
        words[word[split] + 1] |= code[split] << (64 - over[split]).astype(np.uint64)
    return words.astype(">u8").view(np.uint8)[: begins[-1]], begins, positions


def unpack_blocks(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Decode blocks that begin at the bits ``starts`` and hold ``sizes`` ids each; returns their ids in a row."""
    ids, bits = table
    data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
    window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    mask, last = len(ids) - 1, 32 - (len(ids).bit_length() - 1)
    out = np.zeros(int(sizes.sum()), np.uint32)
    place = np.cumsum(sizes) - sizes
    at, order = starts.copy(), np.argsort(-sizes, kind="stable")
    at, place, left = at[order], place[order], sizes[order]
    for step in range(int(left[0]) if len(left) else 0):
        live = int(np.searchsorted(-left, -step, side="left"))  # blocks with more than `step` ids come first
        now = at[:live]
        peek = (window[now >> 3] >> (last - (now & 7))) & mask
        out[place[:live] + step] = ids[peek]
        at[:live] += bits[peek]
    return out


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in small_batches(batches):
            ids = [encode.ids(t) + end for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).cast("binary").alias("t")).mapInArrow(
        run, "doc_id bigint, ids binary"
    )


def _id_counts(encoded: DataFrame, dtype: np.dtype, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all documents; one number per id of the vocabulary comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in small_batches(batches):
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for token, n in encoded.select("ids").mapInArrow(count, "id int, n bigint").groupBy("id").agg(F.sum("n")).collect():
        counts[token] = n
    return counts


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the ids under ``path`` in ascending doc_id order.

    Null texts are empty, null ids come first, repeated rows are written as
    often as they come, and an empty table gives files without documents.
    """
    spark = docs.sparkSession
    codec = encoder(tokenizer)
    dtype, vocabulary = codec.dtype, max(codec.tokenizer.get_vocab_size(), end_id + 1)
    encoded = checkpointed(_encoded(docs, tokenizer, end_id, id_col, text_col), compression="zstd")
    counts = _id_counts(encoded, dtype, vocabulary)
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    book = spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int")
    book.coalesce(1).write.parquet(f"{path}/codebook")

    parts = max(1, -(-int(counts.sum()) // IDS_PER_PART))
    cuts = encoded.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = np.array(sorted(set(cuts)))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            ends = np.cumsum([len(t) // dtype.itemsize for t in texts])
            packed, begins, positions = pack_bits(np.frombuffer(b"".join(texts), dtype), ends, codes, lengths)
            data, first = packed.tobytes(), np.concatenate([[0], ends])
            blocks = [positions[a:b:BLOCK] - 8 * s for a, b, s in zip(first, ends, begins)]
            doc_ids = batch.column(0)
            part = np.searchsorted(cuts, np.nan_to_num(doc_ids.to_numpy(zero_copy_only=False).astype(float), nan=-np.inf), "left")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part, pa.int32()),
                    doc_ids,
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(blocks, pa.list_(pa.int64())),
                    pa.array([data[a:b] for a, b in zip(begins, begins[1:])], pa.binary()),
                ],
                ["part", "doc_id", "n_tokens", "checkpoints", "bits"],
            )

    rows = encoded.mapInArrow(compress, "part int, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary")
    rows.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id", "n_tokens").write.partitionBy("part").parquet(
        f"{path}/tokens"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: part, doc_id, n_tokens and ids (array of int), decoded from the bits."""
    return _decoded(spark, path, lambda ids: ids.tolist(), pa.list_(pa.int32()), "ids", "array<int>")


def _decoded(spark: SparkSession, path: str, result, arrow_type: pa.DataType, name: str, sql_type: str) -> DataFrame:
    book = spark.read.parquet(f"{path}/codebook").collect()  # one row per id of the vocabulary
    lengths = np.zeros(max([r["id"] for r in book], default=0) + 1, np.int64)
    for r in book:
        lengths[r["id"]] = r["bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in small_batches(batches):
            n = batch.column("n_tokens").to_numpy()
            bits = batch.column("bits").to_pylist()
            begins = np.cumsum([0] + [len(b) for b in bits])
            blocks = -(-n // BLOCK)
            starts = batch.column("checkpoints").flatten().to_numpy() + np.repeat(8 * begins[:-1], blocks)
            nth = np.arange(len(starts)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            sizes = np.minimum(BLOCK, np.repeat(n, blocks) - nth * BLOCK)
            ids = unpack_blocks(np.frombuffer(b"".join(bits), np.uint8), starts, sizes, table)
            texts = [result(t) for t in np.split(ids, np.cumsum(n)[:-1])]
            kept = [batch.column(c) for c in ("part", "doc_id", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, arrow_type)], ["part", "doc_id", "n_tokens", name])

    schema = "part int, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
    rows = spark.read.schema(schema).parquet(f"{path}/tokens").select("part", "doc_id", "n_tokens", "checkpoints", "bits")
    return rows.mapInArrow(run, f"part int, doc_id bigint, n_tokens bigint, {name} {sql_type}")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, from its decoded ids: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    crcs = _decoded(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64(), "ids_crc32", "bigint")
    total = running_total(checkpointed(crcs), [F.asc_nulls_first("doc_id"), F.asc("n_tokens"), F.asc("ids_crc32")], "n_tokens", "end")
    return total.select("doc_id", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_index(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """Write the documents' ids to fresh files under the job output folder and index them from what is read back."""
    spark = docs.sparkSession
    path = f"{output_root(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer, **options)
    return token_file_index(spark, path)
