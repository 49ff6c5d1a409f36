"""What Python workers keep between tasks.

Spark reuses a worker for any later task, so what each operator remembers there would add up.
A worker therefore keeps things for one operator at a time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable

import pyarrow as pa

_KEPT: dict[Hashable, object] = {}


def kept(name: Hashable, make: Callable[[], object]):
    """What ``make`` gives, made once and kept until something of another name is asked for."""
    if name not in _KEPT:
        forget()
        _KEPT[name] = make()
    return _KEPT[name]


def forget() -> None:
    """Drop what the worker keeps, and return its memory to the system."""
    if _KEPT:
        _KEPT.clear()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # in glibc, which else holds on to most of it
        if trim:
            trim(0)
