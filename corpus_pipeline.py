"""From raw documents to packed training sequences, one written table after another.

``STAGES`` are (name, function) pairs. Each function takes a session, the
documents that the stage before kept, and the folder of the input tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from credkit.llm.exact_dedup import without_exact_duplicates
from credkit.llm.mixing import mixed
from credkit.llm.packing import pack_documents
from credkit.llm.quality import good_documents
from credkit.llm.queries import tokenizer_file
from credkit.llm.similarity import without_similar_documents
from credkit.llm.text import documents
from credkit.sources.storage import tables_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return without_similar_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources mixed to their target weights; a document taken twice is there twice."""
    return mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document, in pieces if it is long, in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = documents(spark, data_dir)
    folder = f"{tables_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
