"""Queries that run the corpus operators with production parameters on full tables in a data directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from forgelake.llm.boilerplate import extract_main_text
from forgelake.llm.decontamination import find_contamination
from forgelake.llm.mixing import Mixture, fit_mixture, compute_tempered_weights
from forgelake.llm.near_duplicates import find_near_duplicate_groups
from forgelake.llm.neighbours import find_nearest_neighbours
from forgelake.llm.pii import find_personal_data
from forgelake.llm.quality import score_quality
from forgelake.llm.repeats import remove_repeats
from forgelake.llm.tasks import checkpoint_result
from forgelake.llm.token_files import read_token_files, write_token_files
from forgelake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from forgelake.llm.vector_index import build_index
from forgelake.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

GOOD_SCORE = 0.7
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
COUNTED_KINDS = ("email", "ip", "card", "phone")
JUNK, JUNK_SHARE = "low_quality", 0.05


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` aliased as ``label``, excluding the 25% held out for evaluation."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the host's template and other boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_repeated", "n_marked")


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates that preserve corpus size, upsample rare languages and limit low-quality text."""
    rates = language_mixture(
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).rates
    return rates.withColumn("posterior", to_json("posterior"))


def language_mixture(
    spark: SparkSession, docs: DataFrame, data_dir: str, **bounds: float
) -> Mixture:
    """Fit a mixture over label-derived domains: one per language for high-quality text, and one for low-quality text.

    Low-quality text gets ``JUNK_SHARE`` of the tokens. Languages split the rest in proportion to the square roots of
    their sizes.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    labelled_docs = docs.select("doc_id", "lang").join(labels, "doc_id")
    domain = when(col("quality") == 0, JUNK).when(
        col("quality") == 1, coalesce("lang", lit("unknown"))
    )
    domain_labels = checkpoint_result(
        labelled_docs.select("doc_id", domain.alias("domain")), "domains"
    )
    weights = compute_tempered_weights(domain_labels.filter(col("domain") != JUNK))
    weights[JUNK] = sum(weights.values()) * JUNK_SHARE / (1 - JUNK_SHARE)
    return fit_mixture(docs, domain_labels, weights, **bounds)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by cosine similarity, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP, card and phone spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and return the location and checksum of each document's token IDs."""
    return export_token_ids(read_table(spark, data_dir, "documents"))


def export_token_ids(
    docs: DataFrame, output_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    By default, writes to a new directory under the checkpoint directory and loads the tokenizer from ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output_dir or (create_scratch_folder(spark, "corpus") / "tokens").path
    write_token_files(
        docs,
        output_dir,
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    log.info("The token files are in %s", output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 75% of the labels."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir, "quality"),
    )
    return _with_prediction(scores, GOOD_SCORE)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a digest of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents"), window=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and offending sentence spans, training on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic")).score(
        docs
    )
    formatted_spans = array_join(
        transform("offending", lambda span: concat_ws(":", span.start, span.end)), ","
    )
    return _with_prediction(
        scores, TOXICITY_THRESHOLD, formatted_spans.alias("offending_sentences")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs that share at least 85% of their five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), percent=85, width=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _with_prediction(
    scores: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
