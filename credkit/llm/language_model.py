"""Scoring texts with a log-bilinear language model over words.

Every word that training texts hold LEAST_SEEN times or more has vectors of its
own; rarer words share them by spelling. The vectors of the two words before a
token, turned by one matrix per position, predict it. The model is trained by
noise-contrastive estimation: it learns to tell the words of the texts from
words drawn by frequency, which needs no sum over the vocabulary. To score, the
probabilities are normalised in two steps, over classes of words and over the
words of one class, so the cost of a token grows with the root of the
vocabulary. Among rare words of one spelling, each has its add-one share; one
unseen word counts for each spelling.

A sample of bounded size gives the model its start. Then tasks train on their own
part of the texts, and each row of the model becomes the mean of their results,
weighted by use. All training texts are read, so
training grows with the corpus, as the vocabulary does. Word counts are a
distributed table; rare words are looked up in it by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credkit.llm.text import small_batches, text_of
from credkit.sources.storage import checkpointed

LEAST_SEEN = 5
SPELLINGS = 48
WIDTH = 16
STEP = 2048
RATE = 0.2
#: Drawn to contrast with the tokens: classes for a whole step, words for a few tokens of one class.
NOISE_CLASSES, NOISE_WORDS = 64, 4
#: Tokens of one class that share their noise words, so that small matrix products do the work.
TOGETHER = 16
#: Tokens in one matrix product.
PRODUCT = 512
LEAST_STEPS = 400
BLOCK = 1 << 14
START_WORDS = 1_000_000
SENT_BYTES = 64
COUNTED_AT_ONCE = 400_000
#: Words of the vocabulary that a task keeps at hand, about: those it meets first, so the frequent ones.
MET_AT_ONCE = 200_000
END = b""
ASCII = bytes(range(128))


def spelling(word: bytes) -> int:
    """What rare words share vectors by: the first letter beyond ASCII, and whether the word ends in a stop or comma."""
    last = word[-1]
    ending = 1 if last == 46 else 2 if last == 44 else 0
    if word.isascii():
        return ending
    letter = word.translate(None, ASCII)[:2][-1]  # broken text may hold a single such byte
    return 3 * (1 + letter % 15) + ending


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; the end of a text counts as the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                counts.update(text.lower().split())
                counts[END] += 1
            if len(counts) > COUNTED_AT_ONCE:
                yield result()
                counts.clear()
        yield result()

    return texts.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, batch.column(0).to_pylist()), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(1)], ["word", "n"])


class Vocabulary:
    """The words with vectors of their own, known by their 64-bit hashes, and their counts."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self.leaf = np.argsort(hashes)
        self.hashes, self.size = hashes[self.leaf], len(hashes)
        self.log_counts = np.log10(counts + 1.0)
        self.met: dict[bytes, int] = {}

    def _found(self, words: list[bytes]) -> np.ndarray:
        """Leaves looked up by the words' hashes."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        at = np.minimum(np.searchsorted(self.hashes, hashes), self.size - 1)
        leaves = self.leaf[at]
        rare = np.flatnonzero(self.hashes[at] != hashes)
        leaves[rare] = [self.size + spelling(words[i]) for i in rare.tolist()]
        return leaves

    def read(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """The leaf of each token (rare words: one for each spelling, after all others), and the rare words."""
        words = text.lower().split()
        words.append(END)
        leaves = np.fromiter(map(self.met.get, words, repeat(-1)), np.int32, len(words))
        unmet = np.flatnonzero(leaves < 0)
        if len(unmet):
            new = [words[i] for i in unmet.tolist()]
            leaves[unmet] = found = self._found(new)
            if len(self.met) < MET_AT_ONCE:
                self.met.update((w, leaf) for w, leaf in zip(new, found.tolist()) if leaf < self.size)
        return leaves, [words[i] for i in np.flatnonzero(leaves >= self.size).tolist()]


def contexts(texts: list[np.ndarray]) -> np.ndarray:
    """Three rows: the token before the last, the last token, the token; texts begin as if after two ends."""
    if not texts:
        return np.zeros((3, 0), np.int32)
    return np.concatenate([np.stack([np.append([0, 0], t)[:-2], np.append([0], t)[:-1], t]) for t in texts], axis=1).astype(np.int32)


class Classes:
    """Leaves in order of frequency, cut into classes that get larger as their members get rarer.

    Scoring a token costs as much as there are classes and members of its own
    class. The sum is least on average when a class has as many members as
    the root of one over their frequency.
    """

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        self.n = len(counts)
        self.place = np.empty(self.n, np.int32)
        self.place[order] = np.arange(self.n)
        self.until = np.cumsum(counts[order])
        filled = np.cumsum(np.sqrt(counts[order] / self.until[-1]))
        self.of = np.unique((filled - filled[0]).astype(np.int32), return_inverse=True)[1].astype(np.int32)
        self.first = np.flatnonzero(np.diff(self.of, prepend=-1))
        self.sizes = np.diff(self.first, append=self.n)
        self.mass = np.add.reduceat(counts[order], self.first)
        self.before = np.cumsum(self.mass) - self.mass
        self.log_mass = np.log(self.mass / self.mass.sum()).astype(np.float32)
        self.log_share = np.log(counts[order] / self.mass[self.of]).astype(np.float32)

    def draw(self, rng: np.random.Generator, n: int) -> np.ndarray:
        """Classes by their share of all tokens."""
        return np.searchsorted(self.before, rng.random(n) * self.until[-1], side="right") - 1

    def draw_within(self, rng: np.random.Generator, classes: np.ndarray, n: int) -> np.ndarray:
        """For each class, ``n`` places of its members by their share of it."""
        at = self.before[classes, None] + rng.random((len(classes), n)) * self.mass[classes, None]
        last = self.first[classes] + self.sizes[classes] - 1
        return np.clip(np.searchsorted(self.until, at, side="right"), self.first[classes, None], last[:, None])


def _log_normalised(context: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-probability of each context's ``own`` vector among all ``vectors``."""
    scores = context @ vectors.T
    chosen = scores[np.arange(len(own)), own]
    with np.errstate(over="ignore"):
        total = np.exp(scores, out=scores) @ np.ones(len(vectors), np.float32)
    extreme = np.flatnonzero(~((total > 1e-30) & (total < 1e30)))
    if len(extreme):  # beyond what the exponential of a float holds
        scores = context[extreme] @ vectors.T
        highest = scores.max(axis=1)
        chosen[extreme] -= highest
        total[extreme] = np.exp(scores - highest[:, None]).sum(axis=1)
    return chosen - np.log(total)


class WordModel:
    """Vectors of words as context, of words and classes as predictions (with a bias), and a matrix for each of two positions."""

    def __init__(self, classes: Classes, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.3, (classes.n, WIDTH)).astype(np.float32)
        self.turns = np.tile(np.eye(WIDTH), (2, 1)).astype(np.float32)
        self.turns += rng.normal(0, 0.1, self.turns.shape)
        self.outputs = np.zeros((classes.n, WIDTH), np.float32)
        self.classes = np.zeros((len(classes.first), WIDTH), np.float32)
        self.outputs[:, -1], self.classes[:, -1] = classes.log_share, classes.log_mass  # without context: word frequencies

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.words, self.outputs, self.classes, self.turns

    def copy(self) -> WordModel:
        new = object.__new__(WordModel)
        new.words, new.outputs, new.classes, new.turns = (p.copy() for p in self.parts())
        return new

    def predicted(self, before: np.ndarray) -> np.ndarray:
        context = self.words.take(before[0], axis=0) @ self.turns[:WIDTH]
        context += self.words.take(before[1], axis=0) @ self.turns[WIDTH:]
        context[:, -1] = 1  # for the bias
        return context

    def log_probabilities(self, classes: Classes, tokens: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token's leaf; ``tokens`` as from :func:`contexts`.

        First its class among all classes, then the leaf among the members of
        its class, each from one matrix product for many tokens.
        """
        out = np.empty(tokens.shape[1])
        for start in range(0, tokens.shape[1], 1 << 16):
            part = tokens[:, start : start + (1 << 16)]
            place = classes.place[part[2]]
            order = np.argsort(place)
            place, context = place[order], self.predicted(part[:2, order])
            own, logs = classes.of[place], np.empty(len(place))
            for at in range(0, len(place), PRODUCT):
                rows = slice(at, at + PRODUCT)
                logs[rows] = _log_normalised(context[rows], self.classes, own[rows])
            cuts = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                first = int(classes.first[own[begin]])
                members = self.outputs[first : first + int(classes.sizes[own[begin]])]
                for at in range(begin, end, PRODUCT):
                    rows = slice(at, min(at + PRODUCT, end))
                    logs[rows] += _log_normalised(context[rows], members, place[rows] - first)
            out[start + order] = logs
        return out


def _surprise(scores: np.ndarray, log_odds: np.ndarray, real: bool) -> np.ndarray:
    """How far a token's taken side, drawn from the texts or from noise, is from what its score says."""
    with np.errstate(over="ignore"):  # an infinite exponential gives the right limit, zero
        return 1 / (1 + np.exp(scores - log_odds)) if real else -1 / (1 + np.exp(log_odds - scores))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal ``values`` begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each run of rows; differences of running sums, since most runs are short."""
    running = np.zeros((len(rows) + 1, rows.shape[1]))
    np.cumsum(rows, axis=0, out=running[1:])
    return np.diff(running.take(np.append(starts, len(rows)), axis=0), axis=0).astype(np.float32)


class Training:
    """Noise-contrastive estimation on one task's texts, with a rate for each row of the model.

    The model learns to tell each token's class from classes drawn by
    frequency, and the word from words drawn by frequency within its class.
    """

    def __init__(self, classes: Classes, model: WordModel, rate: float = RATE, seed: int = 7):
        self.classes, self.model, self.rate, self.rng = classes, model, rate, np.random.default_rng(seed)
        self.squares = [np.ones(len(p), np.float32) for p in (model.words, model.outputs, model.classes)]
        self.uses = [np.zeros(len(p), np.float32) for p in model.parts()]
        self.turn_squares = np.ones_like(model.turns)

    def _add(self, which: int, rows: np.ndarray, grads: np.ndarray, uses: np.ndarray | None = None) -> None:
        order = np.argsort(rows)
        rows = rows[order]
        first = _starts(rows)
        total, own = _sums(grads.take(order, axis=0), first), rows[first]
        self.uses[which][own] += np.diff(first, append=len(rows)) if uses is None else np.add.reduceat(uses[order], first)
        squares = self.squares[which][own] + np.einsum("ij,ij->i", total, total) / WIDTH
        self.squares[which][own] = squares
        total *= (self.rate / np.sqrt(squares))[:, None]
        part = self.model.parts()[which]
        part[own] = part.take(own, axis=0) + total

    def step(self, tokens: np.ndarray) -> None:
        model, classes = self.model, self.classes
        # In order of place, tokens of one word and of one class lie together.
        place = classes.place[tokens[2]]
        order = np.argsort(place)
        place, tokens = place[order], tokens[:2, order]
        own, context = classes.of[place], model.predicted(tokens)
        words, groups = _starts(place), _starts(own)
        n_words, n_groups = np.diff(words, append=len(place)), np.diff(groups, append=len(place))
        # Every token is contrasted with the same classes: two matrix products.
        noise = classes.draw(self.rng, NOISE_CLASSES)
        log_odds = math.log(NOISE_CLASSES) + classes.log_mass
        vectors, others = model.classes.take(own, axis=0), model.classes[noise]
        right = _surprise(np.einsum("ij,ij->i", context, vectors), log_odds[own], True)[:, None]
        wrong = _surprise(context @ others.T, log_odds[noise], False)
        back = right * vectors + wrong @ others
        class_rows = np.append(own[groups], noise)
        class_grads = np.concatenate([_sums(right * context, groups), wrong.T @ context])
        class_uses = np.append(n_groups, np.ones(NOISE_CLASSES, np.int64))
        vectors = model.outputs.take(place, axis=0)
        right = _surprise(np.einsum("ij,ij->i", context, vectors), math.log(NOISE_WORDS) + classes.log_share[place], True)[:, None]
        back += right * vectors
        # Up to TOGETHER tokens of one class are contrasted with the same words; rows left over are zero.
        n_blocks = -(-n_groups // TOGETHER)
        drawn = classes.draw_within(self.rng, np.repeat(own[groups], n_blocks), NOISE_WORDS)
        row = np.arange(len(place)) + np.repeat((np.cumsum(n_blocks) - n_blocks) * TOGETHER - groups, n_groups)
        blocks = np.zeros((len(drawn) * TOGETHER, WIDTH), np.float32)
        blocks[row] = context
        blocks, others = blocks.reshape(-1, TOGETHER, WIDTH), model.outputs.take(drawn, axis=0)
        log_odds = math.log(NOISE_WORDS) + classes.log_share[drawn]
        wrong = _surprise(blocks @ others.transpose(0, 2, 1), log_odds[:, None], False)
        back += (wrong @ others).reshape(-1, WIDTH).take(row, axis=0)
        contrasted = wrong.transpose(0, 2, 1) @ blocks
        back[:, -1] = 0
        turns = np.concatenate([model.words.take(t, axis=0).T @ back for t in tokens])
        befores = np.concatenate([back @ model.turns[:WIDTH].T, back @ model.turns[WIDTH:].T])
        grads = np.concatenate([_sums(right * context, words), contrasted.reshape(-1, WIDTH)])
        self._add(1, np.append(place[words], drawn), grads, np.append(n_words, np.ones(drawn.size, np.int64)))
        self._add(2, class_rows, class_grads, class_uses)
        self._add(0, tokens.ravel(), befores)
        self.turn_squares += turns**2
        model.turns += self.rate * turns / np.sqrt(self.turn_squares)
        self.uses[3] += tokens.shape[1]

    def run(self, texts: Iterator[np.ndarray]) -> None:
        """One step for every STEP tokens; few texts are gone through again, up to LEAST_STEPS steps."""
        waiting, n, steps, held = [], 0, 0, []

        def learn(tokens: np.ndarray) -> int:
            parts = range(0, tokens.shape[1], STEP)
            for start in parts:
                self.step(tokens[:, start : start + STEP])
            return len(parts)

        for text in texts:
            waiting.append(text)
            n += len(text)
            if n >= 16 * STEP:
                tokens = contexts(waiting)
                steps += learn(tokens)
                if steps < LEAST_STEPS:
                    held.append(tokens)
                waiting, n = [], 0
        if waiting:
            held.append(contexts(waiting))
            steps += learn(held[-1])
        while held and steps < LEAST_STEPS:
            steps += sum(map(learn, held))


def held_out_rows(id_col: str) -> Column:
    """Documents kept out of training: those whose id, as text, has a CRC-32 with remainder 2 by 7."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def _trained(texts: DataFrame, shared, start: WordModel) -> WordModel:
    """The model after every task went through its share of the texts; row by row the mean of the tasks, weighted by use."""
    begin = texts.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocabulary, classes), first = shared.value, begin.value
        training = Training(classes, first.copy())
        training.run(vocabulary.read(t)[0] for batch in small_batches(batches) for t in batch.column(0).to_pylist())
        for part, (old, new, uses) in enumerate(zip(first.parts(), training.model.parts(), training.uses)):
            for block in range(0, len(old), BLOCK):
                rows = block + np.flatnonzero(uses[block : block + BLOCK])
                if len(rows):
                    moved = (new[rows] - old[rows]).astype(np.float16)
                    data = [[x.tobytes()] for x in (rows.astype(np.int32), uses[rows], moved)]
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([block], pa.int32()), *(pa.array(x, pa.binary()) for x in data)], names)

    def mean(group: pa.Table) -> pa.Table:
        part, block = group["part"][0].as_py(), group["block"][0].as_py()
        total, weight = np.zeros((BLOCK, WIDTH)), np.zeros(BLOCK)
        for rows, uses, moved in zip(*(group[c].to_pylist() for c in names[2:])):
            rows, uses = np.frombuffer(rows, np.int32) - block, np.frombuffer(uses, np.float32)
            total[rows] += uses[:, None] * np.frombuffer(moved, np.float16).reshape(-1, WIDTH)
            weight[rows] += uses
        rows = np.flatnonzero(weight)
        moved = (total[rows] / weight[rows, None]).astype(np.float16)
        data = [[(rows + block).astype(np.int32).tobytes()], [weight[rows].astype(np.float32).tobytes()], [moved.tobytes()]]
        return pa.table([pa.array([part], pa.int32()), pa.array([block], pa.int32()), *(pa.array(x, pa.binary()) for x in data)], names=names)

    names = ["part", "block", "rows", "uses", "moved"]
    schema = "part int, block int, rows binary, uses binary, moved binary"
    # One long run for each core: fewer results to send, and each of them is better.
    runs = texts.select("text").coalesce(max(1, texts.sparkSession.sparkContext.defaultParallelism))
    means = runs.mapInArrow(run, schema).groupBy("part", "block").applyInArrow(mean, schema)
    model = start.copy()
    for r in means.select("part", "rows", "moved").toArrow().to_pylist():
        model.parts()[r["part"]][np.frombuffer(r["rows"], np.int32)] += np.frombuffer(r["moved"], np.float16).reshape(-1, WIDTH)
    begin.unpersist()
    return model


def _partial_scores(texts: DataFrame, shared, fitted) -> DataFrame:
    """Each document's sums over the words of the vocabulary, and its rare words for the join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocabulary, classes), (model, log_masses) = shared.value, fitted.value
        for batch in small_batches(batches):
            if not batch.num_rows:
                continue
            leaves, rest = zip(*(vocabulary.read(t) for t in batch.column(2).to_pylist()))
            sizes = np.array([len(x) for x in leaves])
            starts, every = np.cumsum(sizes) - sizes, np.concatenate(leaves)
            scores = model.log_probabilities(classes, contexts(leaves)) / np.log(10)
            known = every < vocabulary.size
            logs = np.zeros(len(every))
            logs[known] = vocabulary.log_counts[every[known]]
            scores[~known] -= log_masses[every[~known] - vocabulary.size]
            sums = [np.add.reduceat(x, starts) for x in (known.astype(np.int64), logs, scores)]
            columns = [pa.array(sizes, pa.int64()), *map(pa.array, sums), pa.array(rest, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = ["doc_id", "held_out", "n_tokens", "common", "base_logs", "score", "others"]
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, common bigint, base_logs double, score double, others array<binary>"
    return texts.select("doc_id", "held_out", "text").mapInArrow(run, schema)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the model and under add-one word frequencies.

    Returns one row per document: doc_id, held_out, n_tokens (words and one
    end), n_known (tokens seen in training), train_tokens, base_score and
    score. Both learn from the documents that are not held out. Null texts are
    empty: an end alone. Repeated rows are scored as often as they come, null
    ids are trained on; other columns are ignored; an empty table gives an
    empty result.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), held_out_rows(id_col).alias("held_out"), text_of(text_col).cast("binary").alias("text")
    )
    training = texts.where("not held_out")
    counts = checkpointed(_word_counts(training))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own = (F.col("n") >= LEAST_SEEN) & (F.octet_length("word") <= SENT_BYTES) & (F.col("word") != F.lit(END))
    common = counts.where(own).mapInArrow(_hashed, "word bigint, n bigint").orderBy(F.desc("n"), "word").toArrow()
    rare = counts.where(~own & (F.col("word") != F.lit(END)))
    ends = training.count()
    hashes = np.append(np.uint64(xxhash.xxh3_64_intdigest(END)), common["word"].to_numpy().view(np.uint64))
    vocabulary = Vocabulary(hashes, np.append(ends, common["n"].to_numpy()))

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SPELLINGS, np.int64)
        for batch in batches:
            for word, k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[spelling(word)] += k + 1
        yield pa.RecordBatch.from_arrays([pa.array(range(SPELLINGS), pa.int32()), pa.array(total)], ["spelling", "mass"])

    # Add-one mass of each spelling: its rare words, and one unseen word.
    mass = np.ones(SPELLINGS)
    for s, m in rare.mapInArrow(masses, "spelling int, mass bigint").groupBy("spelling").agg(F.sum("mass")).collect():
        mass[s] += m
    classes = Classes(np.concatenate([[ends + 1.0], common["n"].to_numpy() + 1.0, mass]))
    shared = sc.broadcast((vocabulary, classes))
    model = WordModel(classes)
    if n:
        share = int(min(1.0, START_WORDS / n) * (1 << 20))
        # By pieces of bounded length, so that one long text does not fill the sample.
        sample = training.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 20)) < share).select(F.substring("text", 1, 1 << 16).alias("text"))
        start = Training(classes, model)
        start.run(vocabulary.read(t)[0] for t in sample.toArrow()["text"].to_pylist())
        model = _trained(training, shared, model)
    fitted = sc.broadcast((model, np.log10(mass)))

    partial = _partial_scores(texts, shared, fitted).withColumn("row", F.monotonically_increasing_id())
    partial = checkpointed(partial)
    others = partial.select("row", F.explode("others").alias("word")).join(rare, "word")
    looked_up = others.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count(F.lit(1)).alias("found"))
    logs = F.coalesce("logs", F.lit(0.0))
    return partial.drop("others").join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_logs") + logs - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
