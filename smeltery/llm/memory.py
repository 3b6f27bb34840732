"""Utilities for reducing Python worker memory usage between steps."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def releasing_memory[**Arguments, Result](
    step: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a step to release unused memory to the operating system after it returns.

    Spark reuses Python workers, and allocators retain freed memory. Without this, each worker would keep
    consuming executor memory at its peak usage level, even when idle.
    """

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        result = step(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        # NumPy arrays use the system allocator, so release its unused memory too.
        pa.system_memory_pool().release_unused()
        return result

    return wrapper
