"""Utilities for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


class BackgroundActions:
    """Context manager that waits for all submitted actions on exit and raises if any of them failed.

    Actions inherit the caller's job group, so stopping a streaming query also cancels them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(max_workers=32)
        self._started: list[Future] = []

    def start(self, action: Callable[[], Result]) -> Future[Result]:
        self._started.append(
            self._pool.submit(inheritable_thread_target(self._spark)(action))
        )
        return self._started[-1]

    def __enter__(self) -> BackgroundActions:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._pool.shutdown()
        if exc_type is None:
            for future in self._started:
                future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently and return their results in input order."""
    with BackgroundActions(spark) as background:
        futures = [background.start(action) for action in actions]
    return [future.result() for future in futures]
