"""Fault injection that interrupts a job at a chosen file rename to simulate a node failure."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from firmatlas.sources import folders


@contextmanager
def stopping(monkeypatch, at_move: int = 0, containing: str = "") -> Iterator[None]:
    """Inject rename failures and assert that the block raises ``InterruptedError``.

    Of the renames whose target path includes ``containing``, the first ``at_move`` succeed and the rest fail.
    """
    move_counter = itertools.count()
    original_move = folders.move
    original_move_all = folders.move_all

    def failing_move(spark, path: str, target: str) -> None:
        if containing in target and next(move_counter) >= at_move:
            raise InterruptedError
        original_move(spark, path, target)

    def failing_move_all(
        spark, names, folder: str, target: str, prefix: str = ""
    ) -> None:
        for name in names:
            if containing in f"{target}/{name}" and next(move_counter) >= at_move:
                raise InterruptedError
            original_move_all(spark, [name], folder, target, prefix)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", failing_move)
        patch.setattr(folders, "move_all", failing_move_all)
        yield
