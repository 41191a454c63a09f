"""Tests for archive backfills, using a local directory in place of the remote archive."""

import io
import urllib.request
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from forgelake.sources import archive, transfer
from tests.building import write_landing_file, write_gzip_lines
from tests.comparing import collect_rows


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_backfill_across_midnight_handles_existing_missing_and_new_files(
    spark, tmp_path
):
    source = tmp_path / "the source"
    landing = tmp_path / "the landing"
    write_gzip_lines(source / "2026-07-07-23.json.gz", "published later")
    source_bytes = write_gzip_lines(source / "2026-07-08-1.json.gz", "new").read_bytes()
    existing_bytes = write_landing_file(
        landing, "2026-07-07-23.json.gz", "landed before"
    ).read_bytes()

    hours = map(archive.parse_hour, ("2026-07-07-23", "2026-07-08-1"))
    backfill = archive.backfill_hours(spark, *hours, str(source), str(landing))
    assert collect_rows(backfill.hours, "file_name", "status") == [
        ("2026-07-07-23.json.gz", "skipped"),
        ("2026-07-08-0.json.gz", "failed"),
        ("2026-07-08-1.json.gz", "downloaded"),
    ]
    assert read_files(landing) == {
        "2026-07-07/2026-07-07-23.json.gz": existing_bytes,
        "2026-07-08/2026-07-08-1.json.gz": source_bytes,
    }


def test_rerun_downloads_only_missing_files(spark, tmp_path):
    def run_backfill() -> dict[str, int]:
        date_range = date(2026, 7, 7), date(2026, 7, 8)
        return archive.backfill_days(
            spark, *date_range, str(tmp_path / "source"), str(tmp_path / "landing")
        ).counts

    write_gzip_lines(tmp_path / "source/2026-07-07-0.json.gz")
    assert run_backfill() == {"downloaded": 1, "skipped": 0, "failed": 47}
    write_gzip_lines(tmp_path / "source/2026-07-08-23.json.gz")
    assert run_backfill() == {"downloaded": 1, "skipped": 1, "failed": 46}


def test_reversed_date_range_is_noop(spark, tmp_path):
    backfill = archive.backfill_days(
        spark, date(2026, 7, 9), date(2026, 7, 7), str(tmp_path), str(tmp_path)
    )
    assert backfill.counts == {"downloaded": 0, "skipped": 0, "failed": 0}
    assert backfill.hours.isEmpty()


class TruncatedResponse(io.BytesIO):
    """A fake HTTP response whose body is shorter than its Content-Length."""

    def __init__(self):
        super().__init__(b"start")
        self.headers = {"Content-Length": "100"}


class StalledResponse(TruncatedResponse):
    """A fake HTTP response that times out after the first read."""

    def read(self, size=-1):
        if self.tell():
            raise TimeoutError
        return super().read(size)


@pytest.mark.parametrize("response", [TruncatedResponse, StalledResponse])
def test_failed_download_leaves_no_partial_file(tmp_path, monkeypatch, response):
    timeouts = []
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda _, timeout: timeouts.append(timeout) or response(),
    )
    batches = [pa.record_batch({"path": ["2026-07-07/2026-07-07-0.json.gz"]})]
    (results,) = transfer.land_files(
        batches, "https://archive.invalid", tmp_path.as_uri(), archive.TIMEOUT_SECONDS
    )
    assert results["status"].to_pylist() == ["failed"]
    assert timeouts == [60]
    assert read_files(tmp_path) == {}
