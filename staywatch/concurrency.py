"""Run independent Spark jobs concurrently, so that cores are not left idle while one job's last tasks finish."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run ``steps`` in threads that inherit the caller's job group and scheduler pool. Return the results in order.

    If a step fails, its exception is raised after all other steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property: one thread computes the value while the others block."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
