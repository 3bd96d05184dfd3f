"""Corpus jobs over the ``documents`` table: each takes a session and the folder of the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credkit.llm.alignment import align_documents
from credkit.llm.exact_dedup import exact_duplicates
from credkit.llm.fill_in_middle import fill_in_middle, restore_texts
from credkit.llm.language_model import score_documents
from credkit.llm.line_dedup import line_report
from credkit.llm.mixing import mix_report
from credkit.llm.packing import pack_documents
from credkit.llm.personal_data import find_personal_data
from credkit.llm.quality import quality_report
from credkit.llm.shuffle import shard_documents as shard
from credkit.llm.simhash import near_fingerprints
from credkit.llm.similarity import similar_documents
from credkit.llm.text import documents
from credkit.llm.token_files import stored_token_index


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mark_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    return find_personal_data(documents(spark, data_dir))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a language model trained on the others."""
    return score_documents(documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed to weights 5, 2, 1 in turn."""
    return mix_report(documents(spark, data_dir))


def mark_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that occurred before, exactly or with one word changed."""
    return line_report(documents(spark, data_dir))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return similar_documents(documents(spark, data_dir), width=4, percent=85).drop("text_hash")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and indexed from what is read back."""
    return stored_token_index(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition, length and distribution measures of each document, and whether it is kept."""
    return quality_report(documents(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle over 16 shards."""
    return shard(documents(spark, data_dir))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each text, white space aside."""
    return exact_duplicates(documents(spark, data_dir)).drop("row_id")


def arrange_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    restored = restore_texts(fill_in_middle(documents(spark, data_dir)), into="restored")
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def group_near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in two bits or fewer."""
    found = near_fingerprints(documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer overlap in each document, with a digest of the groups."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = align_documents(documents(spark, data_dir), *files, describe=lambda groups: hashlib.sha256(groups).hexdigest())
    return found.withColumnRenamed("groups", "groups_sha256")
