"""Token ids by piece against the tokenizers library itself. All texts are made up for these tests."""

import os
import pathlib
import zlib

import numpy as np
import pytest

from credkit.llm import token_files
from credkit.llm.packing import pack_documents
from credkit.llm.token_files import stored_token_index
from credkit.llm.tokens import PieceEncoder

TEXTS = [
    "one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|><|endoftext|>b", "<|ENDOFTEXT|> Upper", "<|startoftext|>x  y", "<|endof text|>",
    "plain words, and more", "  two  spaces\n\nlines\t", "", "été 😀 한국", " ".join(["long <|endoftext|> text"] * 900),
]


def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]


def _expected(path, plain_specials=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("plain_specials", [False, True])
def test_pieces_give_the_ids_of_whole_texts(plain_specials):
    for path in files():
        encoder = PieceEncoder(path, plain_specials)
        got = [np.frombuffer(encoder.ids(t.encode()), encoder.dtype).tolist() for t in TEXTS]
        assert got == _expected(path, plain_specials)


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_and_stored_ids_are_those_of_the_tokenizer(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    byte_level, word_level = files()
    want = {(i, len(ids) + 1, _crc([*ids, 1])) for i, ids in enumerate(_expected(word_level))}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in stored_token_index(docs, word_level).collect()} == want
    pieces = pack_documents(docs, byte_level).collect()
    ids = [[*found, 0] for found in _expected(byte_level)]
    assert all(_crc(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32 for r in pieces)
    for i, whole in enumerate(ids):
        own = sorted((r.piece, r.start, r.length) for r in pieces if r.doc_id == i)
        assert [p for p, _, _ in own] == list(range(len(own))) and sum(n for *_, n in own) == len(whole)
        assert all(start == sum(n for *_, n in own[:k]) for k, (_, start, _) in enumerate(own))
        assert all(n == 2048 for *_, n in own[1:])


def test_codes_grow_with_the_number_of_ids():
    rng = np.random.default_rng(4)
    for n in (1, 2, 300, 70_000):
        counts = rng.integers(1, 50, n)
        lengths = token_files.code_lengths(counts)
        assert sum(0.5 ** lengths[lengths > 0]) <= 1 and lengths.max() <= 17
        ids = rng.integers(0, n, 1000)
        data, _, positions = token_files.pack_bits(ids, np.array([len(ids)]), token_files.canonical_codes(lengths), lengths)
        starts, sizes = positions[::256], np.array([256, 256, 256, 232])
        assert (token_files.unpack_blocks(data, starts, sizes, token_files.decoding_table(lengths)) == ids).all()


def test_each_part_of_the_token_files_has_its_own_task(spark, scratch_dir, monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_files, "IDS_PER_PART", 1000)
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('river stone ', 10) AS text")
    path = f"{scratch_dir}/dealt-parts"
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tasks = {f.parent.name: f.name.split("-")[1] for f in pathlib.Path(path, "tokens").glob("part=*/*.parquet")}
    assert len(tasks) > 5 and all(int(task) == int(part.split("=")[1]) for part, task in tasks.items())
    assert token_files.token_file_index(spark, path).count() == 400
