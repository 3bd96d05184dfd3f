"""Corpus operators against brute force, on small tables with odd rows. All texts are made up for these tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from credkit.llm import exact_dedup, language_model, line_dedup, mixing, packing, personal_data, quality, shuffle, similarity, token_files

SCHEMA = "doc_id long, text string, source string, lang string, row string, rank int, size int"


def _rows():
    rng = random.Random(7)
    words = ["the", "of", "and", "blue", "Stone", "river,", "été", "straße.", "42", "a"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1] + " end", None, "", " \t\n", "x" * 5000, " ".join(rng.choices(words, k=6000))]
    rows = [(i, t, [None, "a", "b", "c"][i % 4], ["en", None, "xx"][i % 3], "own", i, 1) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[2], "a", "en", None, None, None)]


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


def test_shuffle_is_one_to_one_and_computable(docs, empty):
    for n in (1, 2, 3, 100, 1025):
        places = shuffle.permuted(np.arange(n), n, seed=1)
        assert sorted(places) == list(range(n))
        assert [shuffle.row_at(p % 4, p // 4, 4, n, 1) for p in places[:5]] == list(range(min(n, 5)))
    got = shuffle.shard_documents(docs, 4).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(ROWS) and max(counts.values()) - min(counts.values()) <= 1
    for s, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    assert shuffle.shard_documents(empty).count() == 0


def test_mix_comes_near_its_targets(docs, empty):
    got = mixing.mix_report(docs).collect()
    assert len(got) == len(ROWS)
    assert all(r.taken <= 3 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    targets = {(r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for s, t in targets)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mix_report(empty).count() == 0
    # Each source is small enough to try every set of its documents in place of the one taken.
    source = {r[0]: r[2] for r in ROWS}
    for name in set(source.values()):
        rows = [r for r in got if r.doc_id is not None and source[r.doc_id] == name and r["size"]]
        miss = abs(sum(r.taken for r in got if r.source_size == rows[0].source_size) - rows[0].target)
        certain = sum(r["size"] * int(r.target / r.source_size) for r in rows)
        sums = {certain}
        for r in rows:
            sums |= {s + r["size"] for s in sums}
        closest = min(abs(s - rows[0].target) for s in sums)
        assert miss <= max(min(r["size"] for r in rows) / 2, closest + 1e-6)
    assert sorted(mixing.mix_report(docs.repartition(5)).collect(), key=str) == sorted(got, key=str)


def test_swaps_are_the_fewest_that_come_near():
    rng = random.Random(3)
    for _ in range(30):
        changes = [rng.choice([-1, 1]) * rng.randint(1, 90) for _ in range(rng.randint(0, 9))]
        gap, near = rng.uniform(0, 99), rng.choice([0.5, 5])
        sets = [[i for i in range(len(changes)) if m >> i & 1] for m in range(1 << len(changes))]
        off = lambda s: abs(sum(changes[i] for i in s) - gap)
        got = mixing.swaps_to_meet(changes, gap, near)
        close = [len(s) for s in sets if off(s) <= near]
        if close:
            assert off(got) <= near and len(got) == min(close)
        else:
            assert off(got) == pytest.approx(min(map(off, sets)))


def test_documents_are_taken_as_often_as_their_weight_asks(spark):
    from pyspark.sql import functions as F

    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.when(F.col("id") < 6000, "a").otherwise("b").alias("source"),
    )
    weight = F.when(F.col("doc_id") % 2 == 0, 0.8).otherwise(0.2)
    got = mixing.with_copies(docs, weights=[1, 3], weight=weight).groupBy(
        (F.col("row.source")).alias("source"), (F.col("row.doc_id") % 2).alias("odd")
    ).agg(F.avg("copies").alias("copies"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    for r in got.collect():
        even = r.target / r["size"]
        shift = min(even, 3 - even) * (-0.3 if r.odd else 0.3)
        assert r.copies == pytest.approx(even + shift, abs=0.05)


def test_exact_duplicates_match_brute_force(docs, empty):
    groups = {}
    for r in ROWS:
        groups.setdefault(re.sub("[ \t-\r]", "", r[1] or ""), []).append((-len(r[1] or ""), r[0] is None, r[0]))
    got = exact_dedup.exact_duplicates(docs).collect()
    best = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2], len(v)) for k, v in groups.items()}
    assert len(got) == len(ROWS)
    assert all((r.keep_id, r.group_size) == best[r.text_sha256] for r in got)
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.without_exact_duplicates(docs).count() == len(groups)
    assert exact_dedup.without_exact_duplicates(empty).columns == docs.columns


def test_colliding_digests_are_told_apart_by_their_texts(docs):
    from pyspark.sql import functions as F

    weak = exact_dedup.exact_duplicates(docs, digest=lambda t: F.lit("same")).collect()
    exact = exact_dedup.exact_duplicates(docs).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.kept)
    assert [tuple(r)[:5] for r in sorted(weak, key=key)] == [tuple(r)[:5] for r in sorted(exact, key=key)]


def test_similar_documents_match_all_pairs(docs, empty):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(r[1]) for r in ROWS]
    label = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {x: min([r[0] for r, y in zip(ROWS, label) if y == x and r[0] is not None]) for x in set(label)}
    want = Counter((r[0], len(s), smallest[x]) for r, s, x in zip(ROWS, sets, label))
    got = similarity.similar_documents(docs, 4, 85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    kept = similarity.without_similar_documents(docs, 4, 85)
    assert kept.columns == docs.columns
    alone = [r[0] for r, x in zip(ROWS, sets) if not x]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*alone, *{smallest[y] for x, y in zip(sets, label) if x}])
    assert similarity.similar_documents(empty).count() == 0


def test_signature_tree_finds_links_in_large_blocks():
    rng = np.random.default_rng(2)
    base = [np.unique(rng.integers(0, 2**63, 60).astype(np.uint64)) for _ in range(12)]
    sets = [np.unique(np.concatenate([b[: 60 - k % 5], rng.integers(0, 2**63, k % 5).astype(np.uint64)])) for b in base for k in range(15)]
    roots = similarity.SignatureTree(sets, 80).link()
    assert all(roots[i] == roots[15 * (i // 15)] for i in range(len(sets))) and len(set(roots)) == 12


def test_repeated_lines_match_all_earlier_lines(spark, docs, empty):
    rng = random.Random(4)
    texts = ["\n".join(" ".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(3)) for _ in range(100)]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    seen, want = [], {}
    for i, text in enumerate(texts):
        want[i] = []
        for k, line in enumerate(text.split("\n")):
            words = line.split()
            if words in seen or len(words) >= 5 and any(len(v) >= 5 and distance(words, v) <= 1 for v in seen):
                want[i].append(k)
            seen.append(words)
    got = line_dedup.line_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped for r in got} == want
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns
    assert line_dedup.line_report(docs).count() == len(ROWS) and line_dedup.line_report(empty).count() == 0


def test_packing_is_gapless_and_tight(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, capacity=256).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in got) / 256) + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_give_back_what_the_tokenizer_says(docs, empty, spark, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", path)
    got = Counter((r.doc_id, tuple(r.ids)) for r in token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect())
    assert got == Counter((r[0], (*plain.encode(r[1] or "", add_special_tokens=False).ids, 1)) for r in ROWS)
    index = token_files.token_file_index(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [r.start for r in index] == list(np.cumsum([0] + [r.n_tokens for r in index])[:-1])
    assert index[-1].ids_crc32 == zlib.crc32(np.array([*plain.encode(ROWS[index[-1].doc_id][1]).ids, 1], "<u4").tobytes())
    assert token_files.stored_token_index(empty, path).count() == 0


def test_quality_counts_and_rejects_noise(docs, empty):
    def repeated(text):
        words = (text or "").split()
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        return len({i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)})

    got = quality.quality_report(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_repeat_words) for r in got) == Counter((r[0], len((r[1] or "").split()), repeated(r[1])) for r in ROWS)
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and quality.quality_report(empty).count() == quality.good_documents(empty).count() == 0
    assert Counter(r.doc_id for r in good.collect()) == Counter(r.doc_id for r in got if r.kept)


def test_quality_rejects_short_symbol_noise(spark):
    # Made-up prose, and the same with symbols after each word, as corrupted text has them.
    rng = random.Random(8)
    words = ["the", "river", "of", "stone", "and", "a", "blue", "garden", "was", "quiet"]
    clean = [rng.choices(words, k=k) for k in [*range(20, 100, 4), *[300] * 20]]
    noise = [[w + rng.choice(["%%%", "&&&", "$$$"]) for w in rng.choices(words, k=k)] for k in (20, 50, 99)]
    rows = [(i, " ".join(t), "en") for i, t in enumerate(clean + noise)]
    got = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_repeated=1.0).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(len(clean), len(rows)))


def test_model_beats_word_frequencies_on_held_out_texts(spark, empty):
    rng = random.Random(1)
    texts = [" ".join(x for _ in range(30) for x in rng.choice([("red", "fox"), ("old", "tree"), ("été", "à")])) for _ in range(120)]
    got = language_model.score_documents(spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")).collect()
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert language_model.score_documents(empty).count() == 0


def test_word_probabilities_add_up_to_one_in_every_context():
    counts = np.random.default_rng(3).integers(1, 500, 300).astype(float)
    classes = language_model.Classes(counts)
    model = language_model.WordModel(classes)
    every = np.arange(300)
    total = lambda a, b: np.exp(model.log_probabilities(classes, np.stack([every * 0 + a, every * 0 + b, every]))).sum()
    assert total(1, 2) == pytest.approx(1, abs=1e-4)
    language_model.Training(classes, model).run([np.random.default_rng(k).integers(0, 300, 2000) for k in range(5)])
    assert total(1, 2) == pytest.approx(1, abs=1e-4) and total(299, 7) == pytest.approx(1, abs=1e-4)


def test_scoring_a_frequent_word_needs_few_comparisons():
    # Made-up counts that fall with the rank, as those of words do.
    counts = 1e6 / np.arange(1, 50_001)
    classes = language_model.Classes(counts)
    members = np.bincount(np.searchsorted(classes.first, classes.place, side="right") - 1)
    assert members.sum() == len(counts)
    compared = len(members) + (classes.mass * members).sum() / classes.mass.sum()
    assert compared < 1.5 * math.sqrt(len(counts))  # equal classes need twice the root


def test_context_tells_ordinary_words_apart(spark):
    # 400 pairs of made-up words, none of them among the commonest: the first word of a pair settles the second.
    rng = random.Random(6)
    texts = [" ".join(f"left{k} right{k}" for k in rng.choices(range(400), k=60)) for _ in range(900)]
    got = language_model.score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_personal_data_patterns_and_model(docs, empty):
    text = "mail a.b@site.com. ip 10.0.0.255, no 300.1.1.1; call +1 (988) 555-2485 or (988) 555-2485 now"
    base = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert base == [("email", "a.b@site.com"), ("ip", "10.0.0.255"), ("phone", "+1 (988) 555-2485")]
    model = personal_data.trained_model()
    held_out = personal_data.example_windows(200, seed=9)
    assert sum(model.best(w) == sorted(s) for w, s in held_out) >= 190
    found = {text[a:b] for a, _, b in personal_data.model_spans(text, model)}
    assert "(988) 555-2485" in found
    assert [text[5:22] for text in ["mail bob [at] site.org today"] if personal_data.model_spans(text, model) == [(5, 0, 22)]] == ["bob [at] site.org"]
    assert personal_data.model_spans("version 4.0. of 1999", model) == []
    # Made-up addresses and numbers in every notation that the model is trained on, within running text.
    notations = ["bob@site.com", "bob [at] site.org", "bob (at) site [dot] net", "10.0.0.255", "4111111111111111"]
    notations += ["(988) 555-2485", "988-555-2485", "+1 (988) 555-2485", "988 555 2485", "+49 988 555 2485", "988.555.2485"]
    for notation in notations:
        text = f"that is the one of the river and {notation} is in the garden of the house and that was all"
        assert [text[a:b] for a, _, b in personal_data.model_spans(text, model)] == [notation]
    text = "in 1999 the bob (at) site [dot] net and the eve (at) site [dot] net"
    assert [text[a:b] for a, _, b in personal_data.model_spans(text, model)] == ["bob (at) site [dot] net", "eve (at) site [dot] net"]
    assert personal_data.find_personal_data(docs).count() == len(ROWS) and personal_data.find_personal_data(empty).count() == 0


def test_word_counts_and_frequency_scores_match_brute_force(docs):
    texts = [((r[1] or "").encode().lower().split() + [b""], zlib.crc32(("" if r[0] is None else str(r[0])).encode()) % 7 == 2, r[0]) for r in ROWS]
    counts = Counter(w for words, held_out, _ in texts if not held_out for w in words)
    n = sum(counts.values())
    share = lambda w: math.log10((counts[w] + 1) / (n + len(counts) + 1))
    want = Counter((i, held_out, len(words), sum(counts[w] > 0 for w in words), n, round(sum(map(share, words)), 3)) for words, held_out, i in texts)
    got = language_model.score_documents(docs).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == want
    assert all(r.score < 0 for r in got)
