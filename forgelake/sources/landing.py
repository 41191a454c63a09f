"""Read the landing directory as a stream of JSON records without a predefined schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    regexp_substr,
    substring_index,
    when,
)

from forgelake.functions.json import parse_json_map_exact
from forgelake.storage.table import MAX_FILE_AGE

FILE_SUFFIX = ".json.gz"

# Parsing a file in a single task always causes a straggler above the upper bound, and never below the lower bound.
_SMALL_FILE_BYTES = 2**20
_HUGE_FILE_BYTES = 256 * 2**20

# The glob filter excludes the temporary files of incomplete downloads.
_LANDING_READ_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": f"*{FILE_SUFFIX}",
    "recursiveFileLookup": True,
}


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def file_date(path: Column | str) -> Column:
    """Extract the date prefix from an hourly file name, or return null if there is none."""
    return regexp_substr(file_name(path), lit(r"\A\d{4}-\d\d-\d\d")).try_cast("date")


def count_lines_per_file(spark: SparkSession, landing: str) -> DataFrame:
    """Count the ``lines`` in each non-empty landing file by ``file_name``, including blank lines."""
    file_names = spark.read.text(landing, **_LANDING_READ_OPTIONS).select(
        "_metadata.file_name"
    )
    return file_names.groupBy("file_name").agg(count("*").alias("lines"))


def stream_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Stream each line as ``value``, with its ``file_path``, ``file_size`` and the batch timestamp as ``_ingest_ts``.

    All new files form one batch and share that timestamp, so only their names indicate the delivery order.
    """
    lines = spark.readStream.option("maxFileAge", MAX_FILE_AGE).text(
        landing, **_LANDING_READ_OPTIONS
    )
    lineage_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        current_timestamp().alias("_ingest_ts"),
    )
    return lines.select("value", *lineage_cols)


def large_file_bytes(batch_bytes: int, cores: int) -> int:
    """Return the large-file threshold: the batch size per core, clamped to the file size bounds."""
    return min(max(batch_bytes // cores, _SMALL_FILE_BYTES), _HUGE_FILE_BYTES)


def parse_lines(lines: DataFrame, batch_bytes: int, max_file_bytes: int) -> DataFrame:
    """Parse each non-blank line of a batch into a record with lineage columns.

    ``fields`` maps the line's top-level fields to their text. If the line is not a JSON object, ``fields`` is null
    and ``_corrupt_record`` holds the line. Gzip files are not splittable, but parsing costs far more than
    decompression, so lines from large files are first repartitioned across all cores. Other lines are not shuffled.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if max_file_bytes > (threshold := large_file_bytes(batch_bytes, cores)):
        is_large = col("file_size") > threshold
        lines = lines.filter(~is_large).unionByName(
            lines.filter(is_large).repartition(cores)
        )
    parsed = lines.filter(col("value").rlike(r"(?U)\S")).withColumn(
        "fields", parse_json_map_exact(col("value"))
    )
    return parsed.select(
        "fields",
        when(col("fields").isNull(), col("value")).alias("_corrupt_record"),
        col("file_path").alias("_ingest_file"),
        "_ingest_ts",
    )
