"""Fault injection helpers for crash recovery tests."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillhouse.sources.filesystem import Location


@contextmanager
def crash_before_commit(table_name, skip=0):
    """Inject a failure between a table's file writes and its commit, and assert the block raises.

    The first ``skip`` writes to that table succeed.
    """
    original_create_text = Location.create_text
    commits = []

    def failing_create_text(location, text):
        if f"/{table_name}/" in str(location).replace("/_", "/"):
            commits.append(location)
            if len(commits) > skip:
                raise OSError("made-up crash")
        original_create_text(location, text)

    with patch.object(Location, "create_text", failing_create_text):
        with pytest.raises(Exception, match="made-up crash"):
            yield


@contextmanager
def crash_at_move(number):
    """Inject a failure at file or directory move ``number`` (1-based), and assert the block raises."""
    original_move_to, moves = Location.move_to, []

    def failing_move_to(location, target):
        moves.append(location)
        if len(moves) == number:
            raise OSError("made-up crash")
        original_move_to(location, target)

    with patch.object(Location, "move_to", failing_move_to), pytest.raises(
        OSError, match="made-up crash"
    ):
        yield
