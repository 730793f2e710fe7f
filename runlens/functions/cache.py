"""Reuse of built column expressions.

Building a large expression in Python costs one gateway call per node, which for the
normalization projection adds up to about a second per query. Column expressions refer
to columns by name only, so the same objects can serve every DataFrame; they are built
once per Spark context.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def per_context(build: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``build()`` for the active Spark context (rebuilt after a restart)."""
    cache: dict[int, T] = {}

    @functools.wraps(build)
    def wrapper() -> T:
        key = id(SparkContext._active_spark_context)
        if key not in cache:
            cache.clear()
            cache[key] = build()
        return cache[key]

    return wrapper
