"""Fault injection helpers that fail a job just before or after a commit."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

import pytest

from ledgerloom.sources.files import Folder


def fail_before_commit(table: str, version: int) -> AbstractContextManager:
    """Inject and expect a failure after a table version's files are written but before they are committed."""
    return _inject_commit_failure(table, version, publishes=False)


def fail_after_commit(table: str, version: int) -> AbstractContextManager:
    """Inject and expect a failure right after a table version is committed, before the commit is acknowledged."""
    return _inject_commit_failure(table, version, publishes=True)


@contextmanager
def _inject_commit_failure(table: str, version: int, publishes: bool) -> Iterator[None]:
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(f"/{table}/_pointers") and name == str(
            version
        )
        if publishes or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise OSError("stopped on purpose")

    with mock.patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
