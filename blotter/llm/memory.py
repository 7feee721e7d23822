"""Release unused memory. Idle Python workers live for the whole application, and their allocators retain it."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return unused memory held by Arrow and, where available, glibc to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch iterator function to release unused memory after its last batch."""

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator:
        yield from task(*args, **kwargs)
        release_memory()

    return wrapper
