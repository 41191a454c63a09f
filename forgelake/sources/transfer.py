"""Download archive files to the landing directory. This is the part of a backfill that runs on the executors.

The module imports nothing else from the library and is pickled by value, so executors do not need it installed.
"""

import contextlib
import http.client
import re
import urllib.request
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

DOWNLOADED = "downloaded"
SKIPPED = "skipped"
FAILED = "failed"
STATUSES = (DOWNLOADED, SKIPPED, FAILED)

OUTCOME_COLUMNS = ("path", "status", "error")

_CHUNK_BYTES = 2**20
_HEADERS = {"User-Agent": "forgelake"}


def land_files(
    batches: Iterable[pa.RecordBatch], source: str, landing: str, timeout: float
) -> Iterator[pa.RecordBatch]:
    """Download the file for each ``path``, relative to the landing directory, and yield its status and any error."""
    filesystem, root = resolve_filesystem(landing)
    schema = pa.schema([(name, pa.string()) for name in OUTCOME_COLUMNS])
    for batch in batches:
        results = []
        for path in batch["path"].to_pylist():
            url = f"{source}/{path.rpartition('/')[2]}"
            try:
                results.append(
                    {
                        "path": path,
                        "status": download_file(
                            url, filesystem, f"{root}/{path}", timeout
                        ),
                    }
                )
            except (OSError, http.client.HTTPException) as error:
                results.append({"path": path, "status": FAILED, "error": repr(error)})
        yield pa.RecordBatch.from_pylist(results, schema)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style directory URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def download_file(
    url: str, filesystem: fs.FileSystem, target_path: str, timeout: float
) -> str:
    """Download ``url`` to ``target_path`` unless it exists, using a temporary file that is renamed once complete."""
    if _exists(filesystem, target_path):
        return SKIPPED
    # Use a unique name per attempt, as a retried or speculative task may overlap with the original.
    temp_path = f"{target_path}.{uuid.uuid4().hex}.tmp"
    try:
        _copy(url, filesystem, temp_path, timeout)
        if _exists(filesystem, target_path):
            return SKIPPED
        filesystem.move(temp_path, target_path)
        return DOWNLOADED
    finally:
        with contextlib.suppress(FileNotFoundError):
            filesystem.delete_file(temp_path)


def _copy(url: str, filesystem: fs.FileSystem, path: str, timeout: float) -> None:
    with urllib.request.urlopen(
        urllib.request.Request(url, headers=_HEADERS), timeout=timeout
    ) as response:
        filesystem.create_dir(path.rpartition("/")[0])
        bytes_copied = 0
        with filesystem.open_output_stream(path, compression=None) as output:
            while chunk := response.read(_CHUNK_BYTES):
                bytes_copied += output.write(chunk)
        # A connection that closes early looks like a normal EOF, so only Content-Length reveals the truncation.
        content_length = response.headers.get("Content-Length", "")
        if content_length.isdigit() and int(content_length) != bytes_copied:
            raise OSError(f"{url} ended after {bytes_copied} of {content_length} bytes")


def _exists(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != fs.FileType.NotFound
