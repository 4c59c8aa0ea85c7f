"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, pairwise
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all tasks to completion and return their results in order.

    A failure does not stop the other tasks. The first error is raised once all have finished, with
    a note attached for each additional error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    errors = [error for future in futures if (error := future.exception()) is not None]
    for error in errors[1:]:
        errors[0].add_note(f"Another task failed too: {error}")
    return [future.result() for future in futures]


def run_with_prefetch(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> Iterator[Result]:
    """Yield task results in order, prefetching only the next while the caller consumes one."""
    with ThreadPoolExecutor(1) as pool:
        futures = (
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        )
        for current, _ in pairwise(chain(futures, [None])):
            yield current.result()


def run_named_tasks(
    spark: SparkSession,
    tasks: Mapping[str, Callable[[], object]],
    error_factory: Callable[[list[str]], Exception],
) -> None:
    """Run all named tasks to completion. If any fail, raise ``error_factory(failed_names)``."""
    succeeded = set()

    def run_task(name: str) -> None:
        tasks[name]()
        succeeded.add(name)

    try:
        run_concurrently(spark, [partial(run_task, name) for name in tasks])
    except Exception as error:
        raise error_factory(
            [name for name in tasks if name not in succeeded]
        ) from error
