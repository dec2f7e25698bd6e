"""Fault injection that simulates a node failure at a chosen step of a job."""

from contextlib import contextmanager
from unittest import mock

import pytest

from feewright.storage import filesystem


@contextmanager
def stopped_before_commit(table_folder):
    """Fail the commit to `table_folder` after its data is written, and assert that the block raises."""
    original_write_file = filesystem.write_file

    def fail_on_commit(path, chunks):
        if f"/{table_folder}/_commits/" in path:
            raise OSError("stopped by the test")
        original_write_file(path, chunks)

    with mock.patch.object(filesystem, "write_file", fail_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
