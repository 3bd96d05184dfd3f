"""Fill-in-the-middle training texts: each document cut into three parts that change places.

A whole batch of texts is moved at once. A difference array marks where a part
begins and by how much its displacement differs from that of the part before;
its running sum is the displacement of every byte, and one scatter writes the
bytes to their places in the outputs. Restoring goes the other way: the running
sum tells for every byte of the text where in the output it is gathered from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credkit.llm.text import sized_batches, text_buffers, text_of

#: Marks before the prefix, the suffix and the middle: one letter between angle brackets.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Bytes whose places are computed at a time, so that they do not outgrow the texts.
WINDOW = 1 << 20

MOVED = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class CodePoints:
    """Converts between places of bytes and of code points in UTF-8 data, 64 bytes at a time."""

    def __init__(self, data: np.ndarray):
        first = np.zeros((len(data) // 64 + 1) * 64, bool)
        np.not_equal(data & 0xC0, 0x80, out=first[: len(data)])
        self.size, self.blocks = len(data), first.reshape(-1, 64)
        self.before = np.concatenate([[0], np.cumsum(self.blocks.sum(axis=1))])

    def until(self, place: np.ndarray) -> np.ndarray:
        """How many code points begin before each byte place."""
        block, rest = place >> 6, place & 63
        return self.before[block] + (self.blocks[block] & (np.arange(64) < rest[:, None])).sum(axis=1)

    def place(self, number: np.ndarray) -> np.ndarray:
        """The byte where each code point begins; the end of the data for the number after the last."""
        block = np.minimum(np.searchsorted(self.before, number, side="right") - 1, len(self.blocks) - 1)
        rest = number - self.before[block]
        within = np.argmax(np.cumsum(self.blocks[block], axis=1) == rest[:, None] + 1, axis=1)
        return np.where(number >= self.before[-1], self.size, 64 * block + within)


def _displaced(begins: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each window of ``size`` places, every place plus the shift of the part it lies in; parts come in order."""
    steps, carried, part = np.diff(shifts, prepend=0), 0, 0
    for start in range(0, size, WINDOW):
        stop = min(start + WINDOW, size)
        until = int(np.searchsorted(begins, stop))
        moves = np.ones(stop - start, np.int64)
        moves[0] = start + carried
        np.add.at(moves, begins[part:until] - start, steps[part:until])
        carried, part = carried + int(steps[part:until].sum()), until
        yield slice(start, stop), np.cumsum(moves)


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the marks within single texts, and the text that each is in."""
    letter = data[1:-1]
    at = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62) & ((letter == PREFIX[1]) | (letter == SUFFIX[1]) | (letter == MIDDLE[1])))
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = at + 3 <= offsets[text + 1]
    return at[inside], text[inside]


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, plain_percent: int, suffix_first_percent: int):
    """Cut and move the texts of a batch; ``draws`` holds four random numbers for each.

    Returns code points, form (0 plain, 1 prefix first, 2 suffix first), code
    points of prefix and middle, and the outputs with their offsets.
    """
    points = CodePoints(data)
    begin, end = offsets[:-1], offsets[1:]
    first = points.until(begin)
    n = points.until(end) - first
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    form = np.where(draws[:, 3] % 100 < suffix_first_percent, 2, 1)
    form[(n == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)] = 0
    form[_marks(data, offsets)[1]] = 0
    moved = form > 0
    # A plain text is all prefix.
    one = np.where(moved, np.minimum(points.place(first + cuts[:, 0]), end), end)
    two = np.where(moved, np.minimum(points.place(first + cuts[:, 1]), end), end)
    prefix, suffix = one - begin, end - two
    out_offsets = np.concatenate([[0], np.cumsum(end - begin + 9 * moved)])
    start = out_offsets[:-1]
    to_prefix = start + np.select([form == 1, form == 2], [3, suffix + 6], 0)
    to_suffix = start + np.where(form == 1, prefix + 6, 3)
    to_middle = start + prefix + suffix + 9
    out = np.empty(out_offsets[-1], np.uint8)
    begins = np.stack([begin, one, two], axis=1).ravel()
    shifts = np.stack([to_prefix - begin, to_middle - one, to_suffix - two], axis=1).ravel()
    for window, places in _displaced(begins, shifts, len(data)):
        out[places] = data[window]
    for mark, place in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        out[place[moved, None] + np.arange(-3, 0)] = np.frombuffer(mark, np.uint8)
    return n, form, cuts[:, 0], cuts[:, 1] - cuts[:, 0], out, out_offsets


def put_back(out: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that :func:`rearrange` made the outputs from, with their offsets."""
    begin, end, moved = offsets[:-1], offsets[1:], form > 0
    at, text = _marks(out, offsets)
    at = at[moved[text]]
    if not np.array_equal(text[moved[text]], np.repeat(np.flatnonzero(moved), 3)):
        raise ValueError("an output that is not plain must hold each of the three marks once")
    parts = np.stack([begin, end, end], axis=1)  # where the output's first, second and third part begin
    parts[moved] = at.reshape(-1, 3) + 3
    one, two, three = parts.T
    first, second = np.where(moved, two - 3 - one, end - begin), np.where(moved, three - 3 - two, 0)
    swapped = form == 2
    prefix, from_prefix = np.where(swapped, second, first), np.where(swapped, two, one)
    from_suffix = np.where(swapped, one, two)
    text_offsets = np.concatenate([[0], np.cumsum(end - begin - 9 * moved)])
    start = text_offsets[:-1]
    to_middle = start + prefix
    to_suffix = to_middle + (end - three)
    begins = np.stack([start, to_middle, to_suffix], axis=1).ravel()
    shifts = np.stack([from_prefix - start, three - to_middle, from_suffix - to_suffix], axis=1).ravel()
    data = np.empty(text_offsets[-1], np.uint8)
    for window, places in _displaced(begins, shifts, len(data)):
        data[window] = out[places]
    return data, text_offsets


def _draws(seed: int, doc_ids: list[int | None]) -> np.ndarray:
    """Four 32-bit numbers for each document, from its id alone."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document as a training text that asks for its middle after its prefix and suffix.

    Returns one row per document: doc_id, n (code points), form, prefix_chars,
    middle_chars (null if plain) and output. ``psm`` outputs hold prefix,
    suffix, middle; ``spm`` outputs suffix, prefix, middle, each after its
    mark. ``plain_percent`` of the documents stay as they are, and so do empty
    and null texts and texts that contain a mark. Cuts depend on the seed and
    the id alone: repeated rows give equal outputs, and documents without an id
    share their draws. Texts of any length are moved whole; other columns are
    ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST])
        for batch in sized_batches(batches, 1):
            data, offsets = text_buffers(batch.column(1))
            draws = _draws(seed, batch.column(0).to_pylist())
            n, form, prefix, middle, out, out_offsets = rearrange(data, offsets, draws, plain_percent, suffix_first_percent)
            plain = form == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(names[form], pa.string()),
                    pa.array(prefix, pa.int64(), mask=plain),
                    pa.array(middle, pa.int64(), mask=plain),
                    _texts(out, out_offsets),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")).mapInArrow(run, MOVED)


def restore_texts(moved: DataFrame, into: str = "text") -> DataFrame:
    """The rows of :func:`fill_in_middle`, or any with its columns form and output, with the original text in ``into``."""
    names = moved.columns
    if into in names:
        raise ValueError(f"there is a column {into!r} already")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, names.index("output")):
            out, offsets = text_buffers(batch.column(names.index("output")))
            form = np.array([(PLAIN, PREFIX_FIRST, SUFFIX_FIRST).index(f) for f in batch.column(names.index("form")).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(*put_back(out, offsets, form))], [*names, into])

    return moved.mapInArrow(run, T.StructType([*moved.schema.fields, T.StructField(into, T.StringType())]))
