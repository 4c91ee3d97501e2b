"""Running independent writes at the same time from driver threads.

A gold build stores several small marts that do not depend on each other.
Written one after another, each job's last stages leave most executors
idle; submitted together, Spark schedules the tasks of all of them on the
same executors. Each action is an ordinary Spark write, so a lost executor
only reruns its tasks, and a failed action fails the whole step.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

R = TypeVar("R")


def run_together(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run actions (functions of no arguments) concurrently; return their results in order.

    Every action runs to its end before the first failure, if any, is raised.
    Threads inherit the session's local properties and tags (job group, pool).
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]
