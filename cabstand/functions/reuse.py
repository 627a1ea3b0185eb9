"""Memoization of column expressions that are expensive to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the expressions returned by `build`, keyed on its positional arguments.

    Each column operation makes about ten JVM calls, so building the clean layer's expressions takes
    half a second, which a stream would incur on every micro-batch. Expressions are immutable and
    hold no data, but they are backed by JVM objects, so they are cached per SparkContext.
    """

    @lru_cache(maxsize=256)
    def build_cached(_spark_context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
