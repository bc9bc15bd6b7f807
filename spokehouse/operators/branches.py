"""Run the independent branches of a job concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Run the branches concurrently and return their results.

    Every branch runs to completion even if another fails; the first failure in argument order is then raised.
    """
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(branch))
            for branch in branches
        ]
    return [future.result() for future in futures]
