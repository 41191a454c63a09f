"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter

_CRASH_MESSAGE = "crash made up for the test"


@contextmanager
def crashing_at(owner: object, function: str) -> Iterator[None]:
    """Patch a function of a module or class to raise, and assert that the block fails with that error."""
    with patch.object(
        owner, function, side_effect=RuntimeError(_CRASH_MESSAGE)
    ), pytest.raises(Exception, match=_CRASH_MESSAGE):
        yield


@contextmanager
def crashing_before_progress_is_saved() -> Iterator[None]:
    """Crash the stream between its first batch's writes and the checkpoint commit, and assert that the block fails."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, batch_handler):
        def process_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError(_CRASH_MESSAGE)

        return original_foreach_batch(writer, process_then_crash)

    with patch.object(
        DataStreamWriter, "foreachBatch", patched_foreach_batch
    ), pytest.raises(Exception, match=_CRASH_MESSAGE):
        yield
