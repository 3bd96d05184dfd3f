"""N-gram Jaccard join: which documents share most of their word shingles.

Documents first meet in blocks. The hash range is cut into as many parts as two
documents of their size may differ in, so similar documents agree in whole
parts; a hash of each part's shingles is a key, and documents with a common key
meet at the smallest of them. Sizes are dealt with in overlapping classes. Of
many parts the first PARTS are used: two documents just at the limit agree in
one of them but for a chance of about one in a hundred million. Common words and
passages make no large blocks, as a part holds other shingles too.

Within a block a signature tree finds the links: items are leaves with a bitmap
of their shingles, nodes hold the OR of their bitmaps and their range of sizes,
and a walk over pairs of nodes turns back where sizes or the largest possible
overlap rule a link out, or where everything is connected already. What is left
is compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.llm.components import components
from credkit.llm.selection import apply_verdicts, part_by_keys
from credkit.llm.text import small_batches, text_of
from credkit.sources.storage import checkpointed

PARTS = 48
CLASS_RATIO = 1.6
BLOCK_ROWS = 8192
LEAF = 8
BITMAP_WORDS = 32


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, A-Z in lower case.

    A shorter text is one shingle of all its words; without words the set is empty.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    joined = np.zeros(n, np.uint64)
    for i in range(width):
        joined = _mixed(joined + hashes[i : i + n])
    return np.unique(joined)


def _size_class(n: float) -> int:
    return int(math.log(n) / math.log(CLASS_RATIO) + 1e-9)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys that documents of at least ``percent`` similarity have in common."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    own = _size_class(len(shingles))
    keys = []
    for size_class in {own, _size_class(len(shingles) * 100 / percent + 1e-6)}:
        differ = 2 * CLASS_RATIO ** (size_class + 1) * (100 - percent) / (100 + percent)
        parts = max(32, int(differ) + 1)
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        used = int(np.searchsorted(part, PARTS))
        starts = np.flatnonzero(np.diff(part[:used], prepend=np.uint64(1 << 40)))
        if used:
            sums = np.add.reduceat(_mixed(shingles[:used]), starts)
            keys.append(_mixed(sums + part[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size_class)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


class SignatureTree:
    """Links among shingle sets; ``root`` leads each set to the first one that it is connected with."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.sets = [sets[i] for i in self.order]
        self.parent = list(range(len(sets)))
        size = np.array([len(s) for s in self.sets])
        bitmap = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for i, s in enumerate(self.sets):
            bit = s % np.uint64(64 * BITMAP_WORDS)
            np.bitwise_or.at(bitmap[i], (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        # Shingles that share a bit with another of their set may overlap without showing in common bits.
        hidden = size - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
        self.levels = [(size, size, bitmap, hidden)]
        while len(self.levels[-1][0]) > 1:
            low, high, bits, hid = self.levels[-1]
            at = np.arange(0, len(low), LEAF)
            self.levels.append(
                (np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.bitwise_or.reduceat(bits, at), np.maximum.reduceat(hid, at))
            )

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _union(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def _possible(self, level: int, i: int, j: int) -> bool:
        low, high, bits, hidden = self.levels[level]
        if 100 * high[i] < self.percent * low[j] or 100 * high[j] < self.percent * low[i]:
            return False
        most = min(int(np.bitwise_count(bits[i] & bits[j]).sum()) + int(max(hidden[i], hidden[j])), int(high[i]), int(high[j]))
        return (100 + self.percent) * most >= self.percent * int(low[i] + low[j])

    def _linked(self, i: int, j: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= self.percent * (len(a) + len(b) - both)

    def _connected(self, level: int, i: int, j: int) -> bool:
        span = LEAF**level
        items = {*range(i * span, min((i + 1) * span, len(self.sets))), *range(j * span, min((j + 1) * span, len(self.sets)))}
        first = self.root(next(iter(items)))
        return all(self.root(x) == first for x in items)

    def link(self) -> list[int]:
        """Join all linked sets; returns for each set, in the given order, the set that stands for its component."""
        for i in range(1, len(self.sets)):  # neighbours in size are often copies of each other
            if self._possible(0, i - 1, i) and self._linked(i - 1, i):
                self._union(i - 1, i)
        pairs = [(len(self.levels) - 1, 0, 0)]
        while pairs:
            level, i, j = pairs.pop()
            if (i != j and not self._possible(level, i, j)) or self._connected(level, i, j):
                continue
            if level == 0:
                if self._linked(i, j):
                    self._union(i, j)
                continue
            n = len(self.levels[level - 1][0])
            left, right = range(i * LEAF, min((i + 1) * LEAF, n)), range(j * LEAF, min((j + 1) * LEAF, n))
            pairs += [(level - 1, a, b) for a in left for b in right if a <= b and not (level == 1 and a == b)]
        out = [0] * len(self.sets)
        for i, given in enumerate(self.order):
            out[given] = self.order[self.root(i)]
        return out


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, a 128-bit signature of its set, and its block keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(t, width) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets], pa.string()),
                    pa.array([block_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "n_shingles", "signature", "keys"],
            )

    return docs.mapInArrow(run, "doc_id bigint, text_hash bigint, n_shingles bigint, signature string, keys array<bigint>")


def _block_links(blocks: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) of the documents of each block; rows of (block, node, text) come sorted by block."""

    def links(nodes: list[int], texts: list[bytes]) -> list[tuple[int, int]]:
        stands = SignatureTree([shingle_set(t, width) for t in texts], percent).link()
        return [(nodes[i], nodes[s]) for i, s in enumerate(stands) if nodes[i] != nodes[s]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        now, nodes, texts = None, [], []
        for batch in small_batches(batches):
            found = []
            for block, node, text in zip(*(c.to_pylist() for c in batch.columns)):
                if block != now:
                    found += links(nodes, texts) if len(nodes) > 1 else []
                    now, nodes, texts = block, [], []
                nodes.append(node)
                texts.append(text)
            yield result(found)
        yield result(links(nodes, texts) if len(nodes) > 1 else [])

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a bigint, b bigint")


def _grouped(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The columns of :func:`similar_documents`, and ``component``, the node that stands for the component (null without shingles)."""
    text = text_of(text_col)
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    sets = checkpointed(_sets(read, width, percent))
    # Equal sets are one node, known by the smallest hash among its texts.
    nodes = sets.where("n_shingles > 0").groupBy("signature").agg(F.min("text_hash").alias("node"), F.min("doc_id").alias("first_id"))
    nodes = checkpointed(nodes)
    own = sets.join(nodes.select("signature", F.col("node").alias("text_hash")).distinct(), ["signature", "text_hash"], "left_semi")
    # Dealt by key once, for the counts and for the join.
    keyed = own.select(F.col("text_hash").alias("node"), F.explode("keys").alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub != other").drop("other")
    members = checkpointed(keyed.join(shared, "key").select("hub", "node").distinct())
    # Very large blocks are cut, and every pair of their cuts is a block.
    sizes = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("cuts"))
    dealt = members.join(sizes, "hub").withColumn("i", F.pmod(F.xxhash64("node"), F.col("cuts")))
    dealt = dealt.withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    block = F.xxhash64("hub", F.least("i", "j"), F.greatest("i", "j")).alias("block")
    dealt = checkpointed(dealt.select(block, "node"))
    # Most documents meet no other: only the texts of those that do are dealt out, each once.
    met = checkpointed(dealt.select(F.col("node").alias("text_hash")).distinct())
    _, may_meet = part_by_keys(read, met, ["text_hash"])
    met_texts = may_meet.join(met, "text_hash", "left_semi").select("text_hash", "text").dropDuplicates(["text_hash"])
    texts = met_texts.join(dealt, F.col("text_hash") == F.col("node")).select("block", "node", "text")
    linked = components(checkpointed(_block_links(texts, width, percent)))
    grouped = checkpointed(nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("signature", "component", "component_id")
    return sets.join(named, "signature", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", "component"
    )


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links, its own included) and text_hash.
    Documents with equal sets are linked and compared once. Null, empty and
    blank texts have no shingles and link with nothing. Null ids stay null,
    unless another document of the component has an id. Repeated rows are
    reported as often as they come; other columns are ignored; an empty table
    gives an empty result.
    """
    return _grouped(docs, width, percent, id_col, text_col).drop("component")


def without_similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows and columns, one document of each component: the one whose doc_id names it.

    Documents without an id of their own stay only if no other document of
    their component has one; of rows that share the smallest id one stays.
    """
    found = checkpointed(_grouped(docs, width, percent, id_col, text_col).where("component IS NOT NULL"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = found.groupBy("component").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return apply_verdicts(docs, found.join(first, "component").select("doc_id", "text_hash", kept.alias("kept")), id_col, text_col)
