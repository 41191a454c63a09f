"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bucket component copies count digest domain hash host key label place rate row score shard size start statistics
    template words
""".split()


def generate_text(seed: int, num_words: int, letters: str = "bdgklmnprst") -> str:
    """Generate sentences of synthetic words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choice(letters) + rng.choice("aeiou") for _ in range(rng.randint(2, 4))
        )

    return " ".join(
        generate_word() + ("." if i % 9 == 8 else "") for i in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a null column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {
            name: lit(None).cast("string")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str | pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types.items()))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs, with the conflicting columns added."""
    return with_conflicting_columns(table(spark, rows, doc_id="int64", text="string"))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a labels DataFrame from (ID, label) pairs."""
    return table(spark, rows, doc_id="int64", label="int32")


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dictionary keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
