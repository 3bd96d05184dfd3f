"""Personal data in text: fixed patterns, and a model for what they miss.

Four patterns find e-mail addresses, IP addresses, card numbers and phone
numbers with a country code. A semi-Markov conditional random field then reads
the surroundings of every digit or at-sign. It scores whole candidate spans of up
to MOST_WORDS words (digit counts, grouping, check digit, the word before) and
finds the best division of the surroundings into spans of a kind and other words
at once. It adds what the patterns cannot express, such as phone numbers without
a country code or addresses written ``name [at] site.org``; spans of the patterns
always stay. Words far from a digit or at-sign cannot be part of a span.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.llm.text import small_batches, text_of

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
MOST_WORDS = 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]|[\[(]at[\])]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACES = " \t\n\v\f\r"
_DIGIT = re.compile(r"[^0-9]+")
_CUES = {"email": ("mail", "write"), "ip": ("ip", "host", "server"), "card": ("card", "visa"), "phone": ("phone", "tel", "call", "fax", "mobile")}

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check, in order of start, then kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            free = domain.end()
            found.append((start, 0, free))
        else:
            free = at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _DIGIT.sub("", m.group())) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.sub("", m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def span_features(span: str, before: str) -> np.ndarray:
    """What tells the kinds apart, for a whole candidate span and the word before it."""
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    n, letters = len(digits), any(c.isalpha() for c in span)
    numeric = not letters and re.fullmatch(r"[0-9 ()./+-]+", span) is not None
    address = re.fullmatch(r"[\w.%+-]+ ?(?:@|\[at\]|\(at\)) ?[\w-]+(?: ?(?:\.|\[dot\]|\(dot\)) ?[\w-]+)+", span, re.ASCII)
    cue = before.lower().strip(".,:;")
    return np.array(
        [
            1.0,
            address is not None,
            span.count("@") + span.count("[at]") + span.count("(at)") > 1,
            bool(re.fullmatch(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", span)) and all(int(g) < 256 for g in groups),
            numeric and 14 <= n <= 19 and luhn(digits),
            numeric and 14 <= n <= 19 and not luhn(digits),
            bool(re.fullmatch(r"(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}", span)),
            numeric and 10 <= n <= 13 and len(groups) == 1,
            numeric and n < 7,
            numeric,
            letters,
            " " in span,
            *[numeric and n >= 7 and cue in _CUES[kind] for kind in KINDS],
        ],
        float,
    )


N_FEATURES = 16


class SpanModel:
    """Weights of a semi-Markov conditional random field: span features by kind, and pairs of kinds in a row."""

    def __init__(self) -> None:
        self.weights = np.zeros((OTHER + 1, N_FEATURES))
        self.pairs = np.zeros((OTHER + 1, OTHER + 1))

    @staticmethod
    def candidates(words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """Features of every span [i, j) of up to MOST_WORDS words that holds a digit or at-sign, and of single words."""
        spans = {}
        for i in range(len(words)):
            for j in range(i + 1, min(i + MOST_WORDS, len(words)) + 1):
                if j == i + 1 or _TRIGGER.search(" ".join(words[i:j])):
                    span = " ".join(words[i:j]).rstrip(".,;:!?")
                    spans[i, j] = span_features(span, words[i - 1] if i else "")
        return spans

    def _scores(self, spans: dict[tuple[int, int], np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
        scores = {}
        for (i, j), f in spans.items():
            scores[i, j] = self.weights @ f
            if j > i + 1:
                scores[i, j][OTHER] = -np.inf  # other words stand alone
        return scores

    def best(self, words: list[str]) -> list[tuple[int, int, int]]:
        """The most probable division of the words; returns its spans (first word, last word + 1, kind)."""
        scores = self._scores(self.candidates(words))
        best = [np.full(OTHER + 1, -np.inf) for _ in range(len(words) + 1)]
        best[0][OTHER], back = 0.0, {}
        for j in range(1, len(words) + 1):
            for i in range(max(0, j - MOST_WORDS), j):
                if (i, j) in scores:
                    ways = best[i][:, None] + self.pairs + scores[i, j]
                    for kind in np.flatnonzero(ways.max(axis=0) > best[j]):
                        best[j][kind], back[j, kind] = ways[:, kind].max(), (i, int(ways[:, kind].argmax()))
        # The end is scored like another word, since every training example goes on after its spans.
        out, j, kind = [], len(words), int((best[-1] + self.pairs[:, OTHER]).argmax())
        while j:
            i, before = back[j, kind]
            if kind != OTHER:
                out.append((i, j, kind))
            j, kind = i, before
        return out[::-1]

    def fit(self, examples: list[tuple[list[str], list[tuple[int, int, int]]]], rounds: int = 40, rate: float = 0.5) -> SpanModel:
        """Maximum likelihood by gradient ascent; an example is a list of words and its spans."""
        prepared = [(len(w), self.candidates(w), _division(len(w), s)) for w, s in examples]
        squares = [np.full_like(self.weights, 1e-3), np.full_like(self.pairs, 1e-3)]
        for _ in range(rounds):
            grads = [-0.01 * self.weights, -0.01 * self.pairs]
            for n, spans, truth in prepared:
                scores = self._scores(spans)
                ahead, behind = np.full((n + 1, OTHER + 1), -np.inf), np.full((n + 1, OTHER + 1), -np.inf)
                ahead[0, OTHER], behind[n] = 0.0, 0.0
                for i, j in sorted(scores, key=lambda x: x[1]):
                    ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.pairs, axis=0) + scores[i, j])
                for i, j in sorted(scores, key=lambda x: -x[0]):
                    behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.pairs + scores[i, j] + behind[j], axis=1))
                total, last = np.logaddexp.reduce(ahead[n]), OTHER
                for (i, j), f in spans.items():
                    share = np.exp(ahead[i][:, None] + self.pairs + scores[i, j] + behind[j] - total)
                    grads[0] -= np.outer(share.sum(axis=0), f)
                    grads[1] -= share
                for i, j, kind in truth:
                    grads[0][kind] += spans[i, j]
                    grads[1][last, kind] += 1
                    last = kind
            for p, g, s in zip((self.weights, self.pairs), grads, squares):
                s += g * g
                p += rate * g / np.sqrt(s)
        return self


def _division(n: int, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    inside = {k for i, j, _ in spans for k in range(i, j)}
    return sorted([*spans, *((k, k + 1, OTHER) for k in range(n) if k not in inside)])


def example_windows(n: int = 400, seed: int = 3) -> list[tuple[list[str], list[tuple[int, int, int]]]]:
    """Made-up training examples: each kind in several notations, and numbers that are no personal data."""
    rng = np.random.default_rng(seed)

    def digits(k: int) -> str:
        return "".join(map(str, rng.integers(0, 10, k)))

    def card() -> str:
        body = "4" + digits(14)
        return body + next(c for c in "0123456789" if luhn(body + c))

    def phone() -> str:
        a, b, c = "2" + digits(2), digits(3), digits(4)
        return [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+1 ({a}) {b}-{c}", f"{a} {b} {c}", f"+{digits(2)} {a} {b} {c}", f"{a}.{b}.{c}"][rng.integers(6)]

    def email() -> str:
        name, site = f"user{digits(2)}", f"site{digits(1)}"
        return [f"{name}@{site}.com", f"{name} [at] {site}.org", f"{name} (at) {site} [dot] net"][rng.integers(3)]

    def ip() -> str:
        return ".".join(str(x) for x in rng.integers(0, 256, 4))

    def nothing() -> str:
        notations = [
            digits(4), digits(2) + ".0", "2.0.1", f"19{digits(2)}-0{rng.integers(1, 9)}-1{digits(1)}", f"1{digits(1)}:3{digits(1)}", digits(8),
            "4" + digits(15) if rng.random() < 0.3 else digits(6), "AB" + digits(3) + "X" + digits(8), f"key={digits(5)}ab{digits(6)}",
            f"300.{digits(3)}.999.1", f"{digits(2)} {digits(3)}", f"no@{digits(2)}", digits(12), f"{digits(3)}-{digits(2)}",
        ]
        text = notations[rng.integers(len(notations))]
        return text if not luhn(_DIGIT.sub("", text)) or len(text) < 14 else digits(5)

    makers, filler = [email, ip, card, phone, nothing, nothing, nothing], ["the", "of", "version", "and", "in", "Room", "is", "that."]
    out = []
    for _ in range(n):
        words, spans = [str(rng.choice(filler))], []
        for _ in range(int(rng.integers(1, 3))):
            kind = int(rng.integers(len(makers)))
            if kind < OTHER and rng.random() < 0.3:
                words.append(str(rng.choice(_CUES[KINDS[kind]])))
            new = (makers[kind]() + str(rng.choice(["", "", ".", ","]))).split()
            if kind < OTHER:
                spans.append((len(words), len(words) + len(new), kind))
            words += [*new, str(rng.choice(filler))]
        out.append((words, spans))
    return out


@lru_cache(maxsize=1)
def trained_model() -> SpanModel:
    return SpanModel().fit(example_windows())


def _words_before(text: str, start: int, least: int) -> list[re.Match[str]]:
    """Up to MOST_WORDS - 1 whole words that end before ``start`` and begin at ``least`` or later."""
    begin = start
    for _ in range(MOST_WORDS - 1):
        while begin > least and text[begin - 1] in _SPACES:
            begin -= 1
        while begin > least and text[begin - 1] not in _SPACES:
            begin -= 1
    return list(_WORD.finditer(text, begin, start))


def model_spans(text: str, model: SpanModel) -> list[Span]:
    """Spans that the model finds around the digits and at-signs of a text."""
    found: list[Span] = []
    words: list[re.Match[str]] = []

    def read() -> None:
        for i, j, kind in model.best([w.group() for w in words]):
            end = words[j - 1].end()
            while text[end - 1] in ".,;:!?":
                end -= 1
            found.append((words[i].start(), kind, end))

    position = 0
    while trigger := _TRIGGER.search(text, position):
        covered = words[-1].end() if words else 0
        if trigger.start() >= covered:
            start = trigger.start()
            while start > covered and text[start - 1] not in _SPACES:
                start -= 1
            before = _words_before(text, start, covered)
            if words and len(before) == MOST_WORDS - 1:
                read()
                words = []
            words += [*before, _WORD.match(text, start)]
        # All words that may share a span with the trigger's own word, which may itself lie behind another trigger.
        position = _WORD.match(text, trigger.start()).end()
        covered = words[-1].end()
        words += [w for w in islice(_WORD.finditer(text, position), MOST_WORDS - 1) if w.start() >= covered]
    if words:
        read()
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row per document: doc_id, n_email, n_ip, n_card, n_phone and
    base_sha256 for the patterns' spans, and spans, all spans as
    ``kind:start:end`` (characters, end exclusive), by start, joined with
    commas. Null and empty texts have none. Repeated rows are reported as often
    as they come; other columns are ignored; an empty table gives an empty result.
    """
    model = trained_model()

    def written(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                base, more = [], []
                if _TRIGGER.search(text):
                    base = pattern_spans(text)
                    more = [s for s in model_spans(text, model) if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
                counts = [sum(s[1] == k for s in base) for k in range(OTHER)]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(sorted(base + more))))
            kinds = [pa.int64()] * OTHER + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col)).mapInArrow(run, schema)
