"""Shared helpers that normalise, sample and filter the inputs of the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``sanitized_text``, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long"), sanitized_text()).filter(
        col("doc_id").isNotNull()
    )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but with ``text`` encoded as UTF-8 bytes."""
    return select_texts(docs).withColumn("text", col("text").cast("binary"))


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Nulls and other values are ignored, and conflicts resolve to 1."""
    typed_labels = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
    valid_labels = typed_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_by_hash(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, prefiltering so the final task sees only about twice that."""
    sample_hash = pmod(xxhash64(key_col), lit(max(1, df.count())))
    return (
        df.filter(sample_hash < 2 * max_rows + 64)
        .orderBy(sample_hash, key_col)
        .limit(max_rows)
    )


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled ids by hash and join their texts to their label columns.

    ``labels`` must have one row per ``doc_id``. The bounded sample is safe to broadcast, which avoids shuffling text.
    """
    matched_labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    return texts.join(
        broadcast(sample_by_hash(matched_labels, "doc_id", max_documents)), "doc_id"
    )


def exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is non-null and not in ``excluded_docs``."""
    valid_docs = docs.filter(col("doc_id").isNotNull()).alias("given")
    excluded_ids = excluded_docs.select("doc_id").alias("unwanted")
    return valid_docs.join(
        excluded_ids, col("given.doc_id") == col("unwanted.doc_id"), "left_anti"
    )
