"""How the tokens of two tokenizers overlap, text by text and over a whole corpus.

The tokens of both, as byte intervals of all texts of a chunk, are sorted by
start, and a running maximum of their ends is kept: where a start reaches it, no
token spans that place, and a group ends. Within a group every pair of tokens
that overlap is a link.

How often an id pair is linked is counted over all texts. Each chunk sends its
distinct pairs with their counts and gets the totals back for the same pairs, so
what is shuffled follows the distinct pairs of a chunk, not the tokens.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from credkit.llm.text import sized_batches, text_of
from credkit.llm.tokens import encoder
from credkit.sources.storage import checkpointed

#: Bytes of text that share one list of distinct id pairs, and of those whose tokens are aligned at a time.
CHUNK, TOGETHER = 6 << 20, 1 << 17

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
_CHUNKS = (
    "chunk string, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups array<string>, pairs array<bigint>, times array<bigint>, doc_pairs binary, doc_times binary, doc_sizes array<bigint>"
)


class Spellings:
    """The bytes of numbered strings, and whole sequences of them."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings of these numbers in a row, and where each ends."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[numbers] - ends + sizes, sizes)], ends


class PieceIds:
    """Ids that a sentence-piece model gives to texts, a long text part by part."""

    _CUT = re.compile("(?<=[^ ]) ")

    def __init__(self, path: str, long: int = 1 << 20):
        self.model, self.long = SentencePieceProcessor(model_file=path), long
        self.space = self.model.piece_to_id("▁")

    def token_bytes(self) -> list[bytes]:
        """What each id stands for in a text."""
        model, found = self.model, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            found.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
        return found

    def ids(self, text: str) -> np.ndarray:
        """Ids of a space, which the model adds, and the text.

        No piece holds a space after another character, so a text can be cut
        at such a space; the model then puts it back.
        """
        parts, start = [], 0
        while len(text) - start > self.long and (cut := self._CUT.search(text, start + self.long)):
            parts.append(np.array(self.model.encode(text[start : cut.start()]), np.int64))
            start = cut.end()
        # It does not put one before nothing.
        parts.append(np.array(self.model.encode(text[start:]) if start < len(text) else [self.space], np.int64))
        return np.concatenate(parts)


class Aligner:
    """Aligns the ids of a byte-level tokenizer (A) with those of a sentence-piece model (B)."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.encode_a, self.encode_b = encoder(byte_tokenizer, plain_specials=True), PieceIds(piece_model)
        bytes_a, bytes_b = self.encode_a.token_bytes(), self.encode_b.token_bytes()
        self.first_b, self.n_b = len(bytes_a), len(bytes_b)
        self.tokens = Spellings(bytes_a + bytes_b)
        numbers = [b"%d" % i for i in [*range(len(bytes_a)), *range(len(bytes_b))]]
        # Each id with what may follow it: another of its side, the other side, another group, nothing.
        self.written = Spellings([n + after for after in (b",", b"|", b";", b"") for n in numbers])

    def ids(self, text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both for a space and the text, those of B from ``first_b`` on; None if they do not stand for exactly these bytes."""
        if not text:
            return None
        spaced = b" " + text
        found = np.frombuffer(self.encode_a.ids(spaced), self.encode_a.dtype).astype(np.int64), self.encode_b.ids(text.decode()) + self.first_b
        return found if all(self.tokens.joined(ids)[0].tobytes() == spaced for ids in found) else None

    def groups(self, ids: np.ndarray, is_b: np.ndarray, last: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups written in order, and where the part of each document ends; tokens come by group, A before B."""
        after = np.zeros(len(ids), np.int64)
        after[:-1][is_b[1:] > is_b[:-1]] = 1
        after[last] = 2
        after[doc_ends - 1] = 3
        text, ends = self.written.joined(after * len(self.tokens.sizes) + ids)
        return ends[doc_ends - 1], text

    def align(self, texts: list[bytes], describe: Callable[[bytes], str]) -> dict:
        """Counts and groups of each text, and its links: each distinct one with its times, text after text."""
        found = [self.ids(t) for t in texts]
        have = np.array([f is not None for f in found], bool)
        out = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links", "doc_sizes")}
        out |= {"groups": [""] * len(texts), "links": np.zeros(0, np.int64), "doc_times": np.zeros(0, np.int64)}
        if not have.any():
            return out
        n_a, n_b = (np.array([len(f[side]) for f in found if f is not None]) for side in (0, 1))
        ids = np.concatenate([f[side] for side in (0, 1) for f in found if f is not None])
        # Both sides cover the same bytes, text after text.
        a, b = slice(0, n_a.sum()), slice(n_a.sum(), None)
        size = self.tokens.sizes[ids]
        ends = np.concatenate([np.cumsum(size[a]), np.cumsum(size[b])])
        starts = ends - size
        is_b = np.repeat([0, 1], [n_a.sum(), n_b.sum()])
        doc = np.concatenate([np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)])
        order = np.lexsort((is_b, starts))
        reached = np.maximum.accumulate(ends[order])
        begins = np.concatenate([[True], starts[order][1:] >= reached[:-1]])
        group = np.cumsum(begins)
        out["n_a"][have], out["n_b"][have] = n_a, n_b
        out["n_groups"][have] = np.bincount(doc[order][begins], minlength=len(n_a))
        side = 2 * group + is_b[order]
        written = np.argsort(side, kind="stable")
        last = np.flatnonzero(np.diff(group[written], append=-1))
        text_ends, text = self.groups(ids[order][written], side[written] & 1, last, np.cumsum(n_a + n_b))
        for row, start, end in zip(np.flatnonzero(have).tolist(), [0, *text_ends[:-1].tolist()], text_ends.tolist()):
            out["groups"][row] = describe(text[start:end].tobytes())
        # Each A token overlaps a run of B tokens.
        first = np.searchsorted(ends[b], starts[a], side="right")
        many = np.searchsorted(starts[b], ends[a], side="left") - first
        left = np.repeat(np.arange(len(many)), many)
        right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many - first, many)
        out["n_links"][have] = np.bincount(doc[a][left], minlength=len(n_a))
        every = self.first_b * self.n_b
        links, out["doc_times"] = np.unique(doc[a][left] * every + ids[a][left] * self.n_b + ids[b][right] - self.first_b, return_counts=True)
        out["doc_sizes"][have] = np.bincount(links // every, minlength=len(n_a))
        return out | {"links": links % every}

    def align_all(self, batch: pa.RecordBatch, describe: Callable[[bytes], str]) -> dict:
        """:meth:`align` for a chunk, a few texts at a time; links become places among the chunk's distinct ``pairs``."""
        parts = [self.align(part.column(1).to_pylist(), describe) for part in sized_batches([batch], 1, TOGETHER)]
        out = {name: np.concatenate([part[name] for part in parts]) for name in parts[0] if name != "groups"}
        pairs, places = np.unique(out.pop("links"), return_inverse=True)
        times = np.bincount(places, out["doc_times"], len(pairs)).astype(np.int64)
        pairs = (pairs // self.n_b << 32) | pairs % self.n_b
        return out | {"groups": [g for part in parts for g in part["groups"]], "pairs": pairs, "times": times, "doc_pairs": places}


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """This worker's aligner, kept from task to task."""
    return Aligner(byte_tokenizer, piece_model)


def _chunks(docs: DataFrame, byte_tokenizer: str, piece_model: str, describe: Callable[[bytes], str]) -> DataFrame:
    """One row for each chunk of texts: what is known of each text, and the chunk's distinct id pairs."""

    def one(values, kind: pa.DataType) -> pa.Array:
        return pa.array([values], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, longs = _aligner(byte_tokenizer, piece_model), pa.list_(pa.int64())
        for batch in sized_batches(batches, 1, CHUNK):
            out = aligner.align_all(batch, describe)
            columns = {"chunk": one(uuid.uuid4().hex, pa.string()), "doc_id": one(batch.column(0).to_pylist(), longs)}
            columns |= {name: one(out[name], longs) for name in ("n_a", "n_b", "n_groups", "n_links")}
            columns |= {"groups": one(out["groups"], pa.list_(pa.string())), "pairs": one(out["pairs"], longs), "times": one(out["times"], longs)}
            columns |= {name: one(out[name].astype("<u4").tobytes(), pa.binary()) for name in ("doc_pairs", "doc_times")}
            columns["doc_sizes"] = one(out["doc_sizes"], longs)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, _CHUNKS)


def _with_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk, with the sums over their links of what all texts together say about each pair."""
    for batch in batches:
        for row in range(batch.num_rows):
            values = {name: batch.column(name)[row] for name in batch.schema.names}
            total, best = np.zeros((2, len(values["totals"] or [])), np.int64)
            if len(total):
                known = values["totals"].values
                at = known.field("at").to_numpy()
                total[at], best[at] = known.field("total").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
            pairs, times = (np.frombuffer(values[name].as_py(), "<u4").astype(np.int64) for name in ("doc_pairs", "doc_times"))
            ends = np.cumsum(values["doc_sizes"].values.to_numpy())
            sums = [np.concatenate([[0], np.cumsum(times * of[pairs])]) for of in (best, total)]
            starts = np.concatenate([[0], ends[:-1]])
            columns = [values[name].values for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
            columns += [pa.array(s[ends] - s[starts]) for s in sums]
            yield pa.RecordBatch.from_arrays([*columns, values["groups"].values], [c.split()[0] for c in ALIGNED.split(", ")])


def link_totals(chunks: DataFrame) -> DataFrame:
    """(pair, total, best) of all id pairs that are linked anywhere; best: no other A id is linked with the B id more often."""
    sums = chunks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy("p.pairs").agg(F.sum("p.times").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF)))
    return sums.select(F.col("pairs").alias("pair"), "total", (F.col("total") == most).alias("best"))


def align_documents(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: str,
    describe: Callable[[bytes], str] = bytes.decode,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The tokens of each text under two tokenizers, cut into the smallest groups that cover the same bytes.

    Both encode a space and the text; strings of special tokens are plain text.
    Returns one row per document: doc_id, n_a, n_b (tokens), n_groups, n_links
    (overlapping pairs of tokens), n_best (links with the A id that the corpus
    links most often with the B id, ties included), count_sum (over links, how
    often the corpus links the two ids) and groups, such as ``a1,a2|b1;a3|b2``,
    as ``describe`` returns them. Null and empty texts, and texts whose tokens
    do not give back their bytes, have no tokens: zeros and no groups. Repeated
    rows count and are reported as often as they come; null ids stay null;
    other columns are ignored; an empty table gives an empty result. A text is
    aligned whole, however long it is.
    """
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).cast("binary").alias("text"))
    chunks = checkpointed(_chunks(read, byte_tokenizer, piece_model, describe), "zstd")
    totals = checkpointed(link_totals(chunks))
    asked = chunks.select("chunk", F.posexplode("pairs").alias("at", "pair"))
    told = asked.join(totals, "pair").groupBy("chunk").agg(F.collect_list(F.struct("at", "total", "best")).alias("totals"))
    held = chunks.drop("pairs", "times").join(told, "chunk", "left")
    return held.mapInArrow(_with_totals, ALIGNED)
