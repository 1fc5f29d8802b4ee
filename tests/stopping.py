"""Fault injection helpers that simulate a job crashing just before a commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillbook.sources.folders import Draft, Folder


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_before_commit(path_end: str) -> Iterator[None]:
    """Abort the block when a commit to a path ending in ``path_end`` is staged but not yet visible."""
    original_rename = Draft.rename_to

    def rename_or_fail(draft: Draft, target: Folder) -> None:
        if target.path.endswith(path_end):
            raise SimulatedFailure(target.path)
        original_rename(draft, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Draft, "rename_to", rename_or_fail)
        yield
