"""Build token files from raw documents: filter toxicity, deduplicate, decontaminate, mix domains and tokenize.

``sf_dir`` is a directory with ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage consumes the full
output of the previous one, and all but the last return input rows unchanged, including any extra columns. Rows with
a null id are dropped in the first stage. Null and empty texts pass the filters but are dropped during mixing, as they
contain no tokens. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from forgelake.llm.decontamination import drop_contaminated
from forgelake.llm.near_duplicates import drop_near_duplicates
from forgelake.llm.queries import (
    export_token_ids,
    language_mixture,
    read_table,
    training_labels,
)
from forgelake.llm.tasks import ScratchTables, checkpoint_result
from forgelake.llm.toxicity import drop_toxic

# Fraction of the cleaned corpus's tokens to train on. Sampling is without replacement to avoid reintroducing duplicates.
TOKEN_BUDGET = 0.6


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it flags as toxic."""
    return drop_toxic(docs, training_labels(spark, sf_dir, "toxic"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, percent=80, width=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to fill the token budget, matching the domain weights as closely as the data allows."""
    return language_mixture(
        spark, docs, sf_dir, budget=TOKEN_BUDGET, max_rate=1.0
    ).draw(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum."""
    return export_token_ids(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage to read.

    Token files are written to ``token_folder``, which must be new, or by default to a logged path under the
    checkpoint directory.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchTables(spark, "pipeline") as scratch_tables:
        for _, stage in cleaning_stages:
            docs = scratch_tables.save(stage(spark, docs, sf_dir))
        return checkpoint_result(
            last_stage(spark, docs, sf_dir, token_folder), last_name
        )
