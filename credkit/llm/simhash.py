"""SimHash near-copies: documents whose 64-bit fingerprints differ in few bits.

A covering code supplies the anchors: three perfect cyclic codes side by side,
so that every fingerprint lies within the covering radius of exactly one
anchor. Two fingerprints within the threshold have a point halfway between
them, and the anchor that covers this point lies within the radius and half the
threshold of both. So each fingerprint is sent to every anchor of that range,
and fingerprints are compared anchor by anchor.

Near copies of one text may crowd around an anchor. There every fingerprint is
sent to all points within half the threshold instead: those are the anchors of
the finest code, which has radius 0, and only a few dozen fingerprints can meet
at one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.llm.components import components
from credkit.llm.text import small_batches, text_of
from credkit.sources.storage import checkpointed

BITS = 64
SEED = 42
#: Fingerprints that are compared with each other at one anchor; beyond that the finest code takes over.
CROWD = 16
#: Shingles hashed at a time.
WINDOW = 1 << 16


def fingerprint(text: bytes, width: int = 3) -> int:
    """The SimHash of the runs of ``width`` words, repeats included, A-Z in lower case; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: max(1, len(words) - width + 1)], ends[min(width, len(words)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), WINDOW):
        shingles = [joined[a:b] for a, b in zip(starts[at : at + WINDOW].tolist(), ends[at : at + WINDOW].tolist())]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


class PerfectCode:
    """A cyclic code in which every word of ``width`` bits lies within ``radius`` of exactly one code word."""

    def __init__(self, width: int, generator: int, radius: int, reach: int):
        self.width, self.generator = width, generator
        self.check_bits = generator.bit_length() - 1
        # For each distance beyond the radius and each remainder: the bits to flip to arrive at a code word.
        self.flips = []
        for beyond in range(reach + 1):
            weights = range(radius + 1) if beyond == 0 else [radius + beyond]
            flips = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(width), w)], np.uint64)
            rest = self.remainder(flips).astype(np.int64)
            counts = np.bincount(rest, minlength=1 << self.check_bits)
            self.flips.append((np.cumsum(counts) - counts, counts, flips[np.argsort(rest, kind="stable")]))

    def remainder(self, words: np.ndarray) -> np.ndarray:
        """What is left of each word after division by the generator; 0 for code words."""
        rest = words.copy()
        for bit in range(self.width - 1, self.check_bits - 1, -1):
            high = (rest >> np.uint64(bit)) & np.uint64(1)
            rest ^= high * np.uint64(self.generator << (bit - self.check_bits))
        return rest

    def near(self, words: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the code words that lie ``beyond`` the radius of each word (0: within it), and the word each belongs to."""
        starts, counts, flips = self.flips[beyond]
        rest = self.remainder(words).astype(np.int64)
        many = counts[rest]
        owner = np.repeat(np.arange(len(words)), many)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
        return (words[owner] ^ flips[starts[rest][owner] + nth]) >> np.uint64(self.check_bits), owner


@lru_cache(maxsize=4)
def _codes(reach: int) -> tuple[PerfectCode, ...]:
    """Two Golay codes and a Hamming code; the last three bits of a fingerprint choose no anchor."""
    golay = PerfectCode(23, 0b101011100011, 3, reach)
    return golay, golay, PerfectCode(15, 0b10011, 1, reach)


def anchors(fingerprints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within the covering radius and ``reach`` of each fingerprint, and the place of the fingerprint each belongs to."""
    codes = _codes(reach)
    found, owners = [], []
    for beyond in product(range(reach + 1), repeat=len(codes)):
        if sum(beyond) > reach:
            continue
        anchor, owner, low = np.zeros(len(fingerprints), np.uint64), np.arange(len(fingerprints)), 0
        for code, distance in zip(codes, beyond):
            words = (fingerprints[owner] >> np.uint64(low)) & np.uint64((1 << code.width) - 1)
            numbers, at = code.near(words, distance)
            anchor, owner, low = (anchor[at] << np.uint64(code.width - code.check_bits)) | numbers, owner[at], low + code.width
        found.append(anchor)
        owners.append(owner)
    return np.concatenate(found), np.concatenate(owners)


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([fingerprint(t, width) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _sent(prints: DataFrame, reach: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 8192):
            prints = batch.column(0).to_numpy()
            anchor, owner = anchors(prints.view(np.uint64), reach)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(prints[owner])], ["anchor", "fingerprint"])

    return prints.mapInArrow(run, "anchor bigint, fingerprint bigint")


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values, each given once, that differ in ``distance`` bits or fewer.

    Where many are close together, chains of links stand for some pairs: the
    connected groups are the same as with every pair.
    """
    if distance < 2 or distance % 2:
        raise ValueError("distance must be an even number of bits, 2 at least")
    reach = distance // 2
    sent = _sent(prints.select("fingerprint"), reach)
    met = sent.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = checkpointed(sent.join(met, "anchor"))
    few = met.where(F.col("n") <= CROWD)
    other = few.select("anchor", F.col("fingerprint").alias("b"))
    near = (F.col("fingerprint") < F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= distance)
    pairs = few.join(other, "anchor").where(near).select(F.col("fingerprint").alias("a"), "b")
    flips = [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(BITS), n)]
    flips = F.lit([f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]).cast("array<bigint>")
    crowded = met.where(F.col("n") > CROWD).select("fingerprint").distinct()
    points = crowded.select("fingerprint", F.explode(flips).alias("flip"))
    meeting = points.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_set("fingerprint").alias("all"))
    chains = meeting.where(F.size("all") > 1).select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b")
    return pairs.union(chains).distinct()


def near_fingerprints(docs: DataFrame, width: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by SimHash fingerprints that differ in ``distance`` bits or fewer.

    Returns one row per document: doc_id, fingerprint (a signed 64-bit number)
    and component_id, the smallest doc_id reachable by links, its own included.
    Null, empty and blank texts have the fingerprint 0, which links like any
    other. Null ids stay null, unless another document of the group has an id.
    Repeated rows are reported as often as they come; other columns are
    ignored; an empty table gives an empty result.
    """
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).cast("binary").alias("text"))
    prints = checkpointed(_fingerprints(read, width))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    nodes = checkpointed(nodes)
    linked = components(checkpointed(fingerprint_links(nodes, distance))).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(linked, "fingerprint", "left").where("n > 1 OR component IS NOT NULL")
    grouped = checkpointed(grouped.withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(grouped.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
