"""What Python workers keep in memory from one task to the next.

Spark reuses its Python workers, and memory that a finished task no longer uses stays with the process unless
it is given back. A job of several operators would otherwise need the sum of what each of them took.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa

_kept: dict[tuple[str, str], Any] = {}


def kept(kind: str, name: str, make: Callable[[str], Any]) -> Any:
    """What `make` gives for a name, kept for later tasks of this process until a `lean` step of another kind begins."""
    if (kind, name) not in _kept:
        _kept[kind, name] = make(name)
    return _kept[kind, name]


def release() -> None:
    """Give unused memory back to the machine."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError):  # a C library without it
        pass


def lean(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], kind: str = ""):
    """`step` for `mapInArrow`, which first drops what steps of other kinds kept and gives memory back at its end."""

    def run(batches):
        for key in [x for x in _kept if x[0] != kind]:
            del _kept[key]
        release()
        try:
            yield from step(batches)
        finally:
            release()

    return run
