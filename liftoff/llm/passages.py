"""Passages of a few known texts inside many documents, by word shingles in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import small_side

#: Words of a shingle.
WORDS = 5


def words_of(text: str) -> Column:
    """Runs of letters and digits in lower case; NULL for NULL."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_shingles(df: DataFrame, id_col: str, text_col: str, id_name: str, words: int = WORDS) -> DataFrame:
    """(``id_name``, shingles): the shingles of each text in order, as an array of hashes.

    Words are those of ``words_of``. A text with fewer words than a shingle has
    all of them as its only one; NULL and a text without words have none.
    """
    found = df.select(F.col(id_col).alias(id_name), words_of(text_col).alias("words"))
    # A column of its own: inside the loop over its places, the split would run again for each.
    count = F.size("words")
    every = F.transform(F.sequence(F.lit(1), count - words + 1), lambda i: F.xxhash64(F.slice("words", i, words)))
    whole = F.when(count > 0, F.array(F.xxhash64("words")))
    return found.select(id_name, F.when(count > words, every).otherwise(whole).alias("shingles"))


def shared_places(docs: DataFrame, known: DataFrame, *columns: str) -> DataFrame:
    """The places at which shingles of ``docs`` occur in the ``known`` texts.

    ``known`` has one row for each shingle and set of ``columns``, which the
    result carries besides the document's ``doc_id``, ``shingles`` and ``place``
    (from 0). A document's other shingles can't be part of any known passage,
    so all further work is left to these places.
    """
    # The outer form: for the inner one, Spark would compute all shingles once more to filter out empty arrays.
    places = docs.select("doc_id", "shingles", F.posexplode_outer("shingles").alias("place", "shingle"))
    return places.join(small_side(known.select("shingle", *columns).distinct()), "shingle").select("doc_id", "shingles", "place", *columns)
