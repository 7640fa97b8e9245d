"""Runnable jobs of the corpus operators: each takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import cut, read_table
from liftoff.llm.decontamination import find_benchmark_passages
from liftoff.llm.exact_duplicates import mark_exact_duplicates
from liftoff.llm.language_id import identify_language
from liftoff.llm.lexical_search import search
from liftoff.llm.license_scan import NOTICES, PASSAGES, scan_licenses
from liftoff.llm.near_duplicates import mark_near_duplicates
from liftoff.llm.piece_encoding import encode_pieces
from liftoff.llm.quality import fit_quality_model, grade_documents, rating_sample
from liftoff.llm.quality_rules import apply_quality_rules
from liftoff.llm.token_counts import count_tokens
from liftoff.llm.url_filter import judge_urls, mine_url_rules
from liftoff.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten

#: Rules for parts of the web: host, path, verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of identical texts, and who belongs to it."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return mark_near_duplicates(read_table(spark, folder, "documents"), words=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest are marked held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    found = identify_language(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to the same text."""
    return encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it probably reaches the highest.

    The grades count good marks: one for quality and one for not being toxic.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ratings = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("rating")).filter("rating IS NOT NULL")
    rated = docs.select("doc_id", "text").join(rating_sample(ratings), "doc_id")
    return grade_documents(docs, fit_quality_model(rated))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that documents contain."""
    templates = spark.createDataFrame([*NOTICES.items(), *PASSAGES], "license string, text string")
    return scan_licenses(read_table(spark, folder, "documents"), templates)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items of which documents contain a passage."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to block by their URL: by site rules, else by what the URLs of low-quality or toxic pages share."""
    pages, labels = read_table(spark, folder, "pages"), read_table(spark, folder, "labels")
    bad = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, mine_url_rules(pages.select("page_id", "url").join(bad, "page_id")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents keep to the base rules and to what is usual for their language and source."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "odd_figures"]
    return judged.select("doc_id", *columns)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """The leading whitened components of every embedding, in steps of 1/1024, one row for each.

    ``deviation`` is the squared distance from the mean, times the square of the
    number of vectors; it is NULL where it exceeds a long.
    """
    table = usable_vectors(read_table(spark, folder, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    vectors = table.select("vec_id", steps.alias("x"))
    model = fit_whitening(vectors, "x")
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    n, sums = F.lit(model.n).cast("long"), F.array(*[F.lit(v).cast("long") for v in model.sums])
    squares = F.zip_with("x", sums, lambda x, s: F.try_multiply(n * x - s, n * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: F.try_add(a, b))
    found = cut(whiten(vectors, "x", model, components).select("vec_id", deviation.alias("deviation"), "whitened"))
    count = min(components, found.agg(F.max(F.size("whitened"))).first()[0])
    error = identity_error(found, count) if count else None
    explained = F.array(*[F.lit(v) for v in model.explained[:components]])
    rows = found.select("vec_id", F.posexplode("whitened").alias("i", "whitened"), "deviation")
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        explained[F.col("i")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
