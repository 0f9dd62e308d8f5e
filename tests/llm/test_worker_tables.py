"""Python workers give the memory of a lookup table back when a later step needs none, or another one."""

from __future__ import annotations

import weakref

from salesflow.llm import worker


class Table:
    """A table that refers to itself, as the caches of word stretches do."""

    def __init__(self):
        self.unspaced = self


def test_a_table_let_go_is_freed_at_once():
    table = weakref.ref(worker.held("first", Table))
    assert worker.held("first", Table) is table()
    worker.let_go()
    assert table() is None


def test_another_table_takes_the_place_of_the_first():
    table = weakref.ref(worker.held("first", Table))
    worker.held("second", Table)
    assert table() is None
    worker.let_go()
