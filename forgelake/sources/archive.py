"""Backfill the landing directory from the remote archive, which publishes one gzipped JSON Lines file per hour."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, format_string, timestamp_seconds

from forgelake.functions.time import SECONDS_PER_HOUR, as_utc, utc_date, utc_hour
from forgelake.sources import transfer
from forgelake.sources.landing import FILE_SUFFIX, file_name
from forgelake.storage.files import Folder
from forgelake.storage.scratch import materialize

log = logging.getLogger(__name__)
cloudpickle.register_pickle_by_value(transfer)

# A download is aborted if the source sends no data for this long.
TIMEOUT_SECONDS = 60

# Limit concurrent downloads regardless of cluster size to avoid overloading the source.
MAX_CONNECTIONS = 64


@dataclass(frozen=True)
class Backfill:
    """The result of a backfill.

    Attributes:
        hours: One row per hour: ``file_name``, ``path`` within the landing directory, ``status`` and any ``error``.
        counts: The number of hours that were ``downloaded``, ``skipped`` and ``failed``, including zero counts.
    """

    hours: DataFrame
    counts: dict[str, int]


def parse_hour(text: str) -> datetime:
    """Parse a UTC hour in the archive's file name format, such as ``2026-07-08-9``."""
    return datetime.strptime(text, "%Y-%m-%d-%H").replace(tzinfo=UTC)


def hourly_paths(
    spark: SparkSession, first: datetime, last: datetime, tasks: int
) -> DataFrame:
    """Return a ``path`` (``DATE/DATE-H.json.gz``) for each hour in an inclusive range, or no rows if it is reversed."""
    start, end = (
        int(as_utc(hour).timestamp()) // SECONDS_PER_HOUR for hour in (first, last)
    )
    hour = timestamp_seconds(col("id") * SECONDS_PER_HOUR)
    path = format_string(
        f"%1$s/%1$s-%2$d{FILE_SUFFIX}", utc_date(hour).cast("string"), utc_hour(hour)
    )
    return spark.range(start, end + 1, numPartitions=tasks).select(path.alias("path"))


def backfill_hours(
    spark: SparkSession,
    first: datetime,
    last: datetime,
    source: str,
    landing: str,
    timeout: float = TIMEOUT_SECONDS,
    connections: int = MAX_CONNECTIONS,
) -> Backfill:
    """Download the missing hourly files in an inclusive range. Downloads run on the executors.

    ``source`` is the archive's base URL, or a directory that every executor can read. A failed download does not
    affect the others and leaves no file behind, so a rerun retries only the hours that are still missing.
    """
    download_fn = partial(
        transfer.land_files,
        source=(
            source.rstrip("/")
            if urlsplit(source).scheme
            else Path(source).resolve().as_uri()
        ),
        landing=Folder(spark, landing).uri,
        timeout=timeout,
    )
    paths = hourly_paths(
        spark,
        first,
        last,
        tasks=min(connections, spark.sparkContext.defaultParallelism),
    )
    results = paths.mapInArrow(
        download_fn, ", ".join(f"{name} string" for name in transfer.OUTCOME_COLUMNS)
    )
    # Materialize immediately: re-evaluating the plan would report the downloaded files as skipped.
    hours = materialize(
        results.select(file_name("path").alias("file_name"), "*"), "backfill"
    )
    status_counts = hours.agg(
        *(
            count_if(col("status") == status).alias(status)
            for status in transfer.STATUSES
        )
    )
    counts = status_counts.first().asDict()
    log.info("Backfill from %s to %s: %s", first, last, counts)
    return Backfill(hours, counts)


def backfill_days(
    spark: SparkSession, first: date, last: date, source: str, landing: str, **options
) -> Backfill:
    """Run ``backfill_hours`` for every hour in an inclusive range of UTC dates."""
    bounds = datetime.combine(first, time(0), UTC), datetime.combine(
        last, time(23), UTC
    )
    return backfill_hours(spark, *bounds, source, landing, **options)
