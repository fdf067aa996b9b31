"""Fault injection that fails a job immediately before or after a commit is published."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from regulars.storage.commits import Pointer, State

_MESSAGE = "stopped by the test"


@contextmanager
def stopped(after_commits: int = 0, once_published: bool = False) -> Iterator[None]:
    """Allow `after_commits` commits, fail the next one, and assert that the block raises.

    If `once_published` is true, that commit is published before the error is raised.
    """
    original_advance = Pointer.advance
    commit_counter = itertools.count()

    def advance_or_fail(pointer: Pointer, version: int, state: State) -> None:
        if next(commit_counter) < after_commits:
            return original_advance(pointer, version, state)
        if once_published:
            original_advance(pointer, version, state)
        raise RuntimeError(_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(Pointer, "advance", advance_or_fail)
        yield
