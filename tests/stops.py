"""Simulate a cluster failure by aborting a job just before it commits one of its tables."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from makeready.sources.versions import VersionStore


@contextmanager
def stop_before_merging(table_name):
    original_commit = VersionStore.commit

    def failing_commit(store, name, note):
        if table_name in store.path.rpartition("/")[2]:
            raise OSError("made-up stop")
        return original_commit(store, name, note)

    with patch.object(VersionStore, "commit", failing_commit), pytest.raises(
        Exception, match="made-up stop"
    ):
        yield
