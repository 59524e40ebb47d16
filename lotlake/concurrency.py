"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run all ``steps`` concurrently and return their results keyed by name.

    Every step runs to completion even if another fails. Failures are then raised as one ``ExceptionGroup``.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        with_session = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(copy_context().run, with_session(step))
            for name, step in steps.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(f"failed: {', '.join(failures)}", list(failures.values()))
    return {name: future.result() for name, future in futures.items()}
