"""Memory of Python workers, which Spark keeps alive from one task to the next.

What a task has freed stays with the worker's allocators, so a worker would hold
the most that any task before it needed, beside all that the executor's JVM
holds.  ``releasing`` gives it back to the system at the end of each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_unused() -> None:
    """Give freed memory back to the system, that of Arrow and that of the C library."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, a function from batches to batches, that releases its memory after the last one."""
    @wraps(run)
    def released(batches: Iterator) -> Iterator:
        yield from run(batches)
        release_unused()
    return released
