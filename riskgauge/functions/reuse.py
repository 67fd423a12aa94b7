"""Memoization of Column expressions across query plans."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def reusable(func: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds Columns from hashable arguments.

    Each operation in a Column expression is a call into the JVM. A feature plan has thousands of
    them, which every micro-batch would otherwise repeat. The cache is keyed by SparkContext because
    Columns become invalid when its JVM shuts down.
    """

    @lru_cache(maxsize=256)
    def cached_func(context: SparkContext, *args, **kwargs) -> Built:
        return func(*args, **kwargs)

    @wraps(func)
    def wrapper(*args, **kwargs) -> Built:
        return cached_func(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
