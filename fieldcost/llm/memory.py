"""Limit memory use in Python workers, which run outside the JVM heap and are reused by tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def returned_memory() -> Iterator[None]:
    """Switch Arrow to the system allocator, which NumPy uses, and release unused memory on exit.

    With separate allocators, a worker would retain the peak allocation of both.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()
