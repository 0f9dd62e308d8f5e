"""What a Python worker keeps in memory between tasks.

Spark reuses its Python workers.  Large lookup tables are worth keeping from
one task to the next, but those of earlier steps must not add up, so a worker
holds one at a time.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_held: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object made for `key`; if the worker holds another one, that is let go first."""
    if key not in _held:
        let_go()
        _held[key] = make()
    return _held[key]


def let_go() -> None:
    """Free what the worker holds, for steps that need memory of their own and no such table.

    Tables may refer to themselves, and Arrow keeps the buffers of past batches,
    so both are told to give their memory back now.
    """
    if _held:
        _held.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
