"""Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently and wait for all of them. Return results in order, or raise the first failure."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe memoized `action`: the first caller runs it, and the others get the cached result."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
