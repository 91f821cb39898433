"""Fault injection for failing a job just before a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shelfcast.sources.table import Table


@contextmanager
def stopped_at(write: str, table_name: str, kind: type = Table) -> Iterator[None]:
    """Fail the first `<kind>.<write>` on the table whose path ends in `table_name`, and expect the block to raise."""
    original_write = getattr(kind, write)

    def inject_failure(table, *args) -> None:
        if table.path.endswith(table_name):
            raise RuntimeError("stopped on purpose")
        original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(kind, write, inject_failure)
        yield
