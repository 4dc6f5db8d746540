"""Fault injection that fails a job after its data is written but before it is committed."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from barsignals.sources.files import MetadataFolder

_CRASH_MESSAGE = "stopped before the commit"
_original_publish = MetadataFolder.publish
_crash_targets = set()


def publish_unless_doomed(folder: MetadataFolder, name: str, content: str) -> None:
    """Raise for crash targets, else publish. Replaces ``MetadataFolder.publish`` in all tests."""
    if folder.uri in _crash_targets:
        raise OSError(_CRASH_MESSAGE)
    _original_publish(folder, name, content)


@contextmanager
def crash_at_commit(table: Path):
    """Make commits to ``table`` fail and assert that the block raises the injected error."""
    manifests_uri = f"file:{table}/_manifests"
    _crash_targets.add(manifests_uri)
    try:
        with pytest.raises(Exception, match=_CRASH_MESSAGE):
            yield
    finally:
        _crash_targets.remove(manifests_uri)
