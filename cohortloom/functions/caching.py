"""Cache large constant expressions, since creating each literal requires a JVM call."""

import functools
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a column builder per SparkContext, because columns are bound to the context's JVM."""

    @functools.lru_cache(maxsize=16)
    def build_for_context(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @functools.wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper
