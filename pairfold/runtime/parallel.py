"""Run independent Spark actions concurrently to use otherwise idle cores."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run each action in its own thread and return the results in order.

    Fails fast: the first exception cancels the other actions' jobs and is re-raised, rather than
    waiting for hours of wasted work. The threads inherit the caller's job group and tags.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    sc = spark.sparkContext
    job_tag = f"pairfold-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        finished, running = wait(futures, return_when=FIRST_EXCEPTION)
        while running:
            sc.cancelJobsWithTag(job_tag)
            running = wait(running, timeout=1).not_done
    for future in futures:
        if future in finished and future.exception():
            raise future.exception()
    return [future.result() for future in futures]
