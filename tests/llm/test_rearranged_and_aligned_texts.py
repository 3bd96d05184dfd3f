"""Fill-in-the-middle texts, SimHash groups and token alignment against brute force. All texts are made up for these tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from credkit.llm import alignment, fill_in_middle, simhash

SCHEMA = "doc_id long, text string, source string, form string, anchor int, chunk int"


def _rows():
    rng = random.Random(11)
    words = ["the", "of", "Blue", "river,", "été", "😀", "한국", "42", "a", "straße.", "▁x", "x y", "<|endoftext|>"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [t + " end" for t in texts[:5]] + [texts[0], texts[0].replace(" ", "\n"), None, "", " \t\n", " ", "  two  spaces ", "one <M> mark"]
    texts += ["x" * 5000, " ".join(rng.choices(words, k=30000))]
    long = [f"w{rng.randint(0, 500)}" for _ in range(600)]
    texts += [" ".join([*long[:i], "other", *long[i + 1 :]]) for i in range(0, 600, 50)]
    return [(i, t, "a", "own", 1, 2) for i, t in enumerate(texts)] + [(3, texts[3], None, None, None, None), (None, texts[2], "a", "own", 1, 2)]


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


# ---------------------------------------------------------------- fill in the middle


def _cut_by_hand(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return n, "plain", None, None, text
    start, stop = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(docs, empty):
    got = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs), into="again").collect()
    want = Counter((r[0], *_cut_by_hand(r[0], r[1]), r[1] or "") for r in ROWS)
    assert Counter(tuple(r) for r in got) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(empty)).count() == 0


def test_windows_and_slices_do_not_change_the_texts(monkeypatch):
    import pyarrow as pa

    from credkit.llm.text import text_buffers

    texts = [r[1] or "" for r in ROWS[:-1]]
    whole = fill_in_middle.rearrange(*text_buffers(pa.array(texts)), fill_in_middle._draws(1, list(range(len(texts)))), 10, 20)
    for window in (5, 64):
        monkeypatch.setattr(fill_in_middle, "WINDOW", window)
        data, offsets = text_buffers(pa.array(["other", *texts]).slice(1))
        again = fill_in_middle.rearrange(data, offsets, fill_in_middle._draws(1, list(range(len(texts)))), 10, 20)
        assert all(np.array_equal(a, b) for a, b in zip(whole, again))
        assert np.array_equal(fill_in_middle.put_back(again[4], again[5], again[1])[0], data)


def test_an_output_without_its_marks_is_refused(spark):
    broken = spark.createDataFrame([("psm", "<P>only two<S>")], "form string, output string")
    with pytest.raises(Exception, match="each of the three marks once"):
        fill_in_middle.restore_texts(broken).collect()


# ---------------------------------------------------------------- fingerprints


def _fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(items, linked):
    label = list(range(len(items)))
    for i, a in enumerate(items):
        for j, b in enumerate(items[:i]):
            if label[i] != label[j] and linked(a, b):
                label = [label[j] if x == label[i] else x for x in label]
    return label


def test_fingerprint_groups_match_all_pairs(docs, empty):
    prints = [_fingerprint_by_hand(r[1]) for r in ROWS]
    label = _smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {x: min(r[0] for r, y in zip(ROWS, label) if y == x and r[0] is not None) for x in set(label)}
    got = simhash.near_fingerprints(docs).collect()
    want = Counter((r[0], p, smallest[x]) for r, p, x in zip(ROWS, prints, label))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want
    assert len(set(label)) < len(set(prints))
    assert simhash.near_fingerprints(empty).count() == 0


@pytest.mark.parametrize("distance", [2, 4])
def test_crowded_and_lone_fingerprints_lose_no_link(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(6)]
    # Few near the first centres; crowds around the last two.
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c, n in zip(centres, (3, 3, 3, 3, 60, 150)) for _ in range(n)}
    prints = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance).collect()
    at = {p: i for i, p in enumerate(prints)}
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    assert all(near(a, b) for a, b in links)
    have = {frozenset((at[a], at[b])) for a, b in links}
    grouped = _smallest_reachable(range(len(prints)), lambda i, j: frozenset((i, j)) in have)
    assert grouped == _smallest_reachable(prints, near)


def test_every_word_has_one_anchor_within_the_radius():
    for code in simhash._codes(1):
        _, counts, _ = code.flips[0]
        assert counts.min() == counts.max() == 1


# ---------------------------------------------------------------- alignment


def _align_by_hand(text, tokenizer_a, model, bytes_a, bytes_b):
    """Groups and links of one text, from ends of tokens and pairs of intervals."""
    source = b" " + (text or "").encode()
    a, b = tokenizer_a.encode(source.decode(), add_special_tokens=False).ids, model.encode(text or "")
    if not text or b"".join(bytes_a[i] for i in a) != source or b"".join(bytes_b[i] for i in b) != source:
        return [], [], [], []
    spans = []
    for ids, spelled in ((a, bytes_a), (b, bytes_b)):
        ends = np.cumsum([len(spelled[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    ends_a, ends_b = ({e: i + 1 for i, (_, e) in enumerate(side)} for side in spans)
    cuts = [(0, 0)] + [(ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys())]
    groups = [f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}" for (i, j), (k, m) in zip(cuts, cuts[1:])]
    links = [(a[x], b[y]) for (i, j), (k, m) in zip(cuts, cuts[1:]) for x in range(i, k) for y in range(j, m)
             if spans[0][x][0] < spans[1][y][1] and spans[1][y][0] < spans[0][x][1]]
    return a, b, groups, links


def test_alignment_matches_brute_force(docs, empty):
    from tokenizers import Tokenizer

    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    plain = Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    aligner = alignment.Aligner(*files)
    spelled = aligner.encode_a.token_bytes(), aligner.encode_b.token_bytes()
    known = [_align_by_hand(r[1], plain, aligner.encode_b.model, *spelled) for r in ROWS]
    counts = Counter(link for *_, links in known for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = Counter(
        (r[0], len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for r, (a, b, groups, links) in zip(ROWS, known)
    )
    got = alignment.align_documents(docs, *files).collect()
    assert Counter(tuple(r) for r in got) == want
    assert any(not a and r[1] for r, (a, *_) in zip(ROWS, known)) and any(a for a, *_ in known)
    assert alignment.align_documents(empty, *files).count() == 0
