"""From raw documents to token ids for training, in stages that each store what they keep.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` there. Every stage
works on all documents that its predecessor kept, and stores them below
``corpus-...`` in the session's shared folder, under its number from 0. A new
run can go on from the last stage that an earlier one stored.

A NULL text, one without letters and one that repeats go in the first two
stages. Very long texts, further columns and repeated ids are kept as they are,
and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftoff.llm.common import read_table
from liftoff.llm.decontamination import drop_contaminated
from liftoff.llm.exact_duplicates import drop_exact_duplicates
from liftoff.llm.language_id import drop_undetermined, fit_language_network
from liftoff.llm.near_duplicates import drop_near_duplicates
from liftoff.llm.piece_encoding import encode_pieces
from liftoff.llm.queries import tokenizer_file
from liftoff.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: those without a letter."""
    return drop_undetermined(docs, fit_language_network(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the documents with the same text."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a passage of a benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_documents),
    ("near-duplicate removal", dissimilar_documents),
    ("benchmark decontamination", without_benchmarks),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str, done: int = 0, stored: str | None = None) -> DataFrame:
    """The result of the last stage over all documents of ``sf_dir``.

    To go on after a stop, name the number of stages ``done`` and the folder
    in which the last of them is ``stored``.
    """
    docs, folder = spark.read.parquet(stored) if stored else read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for i, (_, stage) in list(enumerate(STAGES))[done:]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
