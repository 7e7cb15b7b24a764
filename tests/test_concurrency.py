"""Tests for concurrent step execution and thread-safe cached properties."""

import time
from threading import Barrier

import pytest

from staywatch.concurrency import locked_cached_property, run_concurrently


def test_steps_run_concurrently_and_preserve_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty(
            "spark.job.description"
        )

    sc.setJobDescription("counting")
    try:
        assert run_concurrently(
            spark, lambda: count_rows(5), lambda: count_rows(3)
        ) == [(5, "counting"), (3, "counting")]
    finally:
        sc.setJobDescription(None)


def test_exception_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_locked_cached_property_is_computed_once_per_instance(spark):
    class SlowResource:
        @locked_cached_property
        def value(self):
            time.sleep(0.2)
            return object()

    resource = SlowResource()
    other_resource = SlowResource()
    first_value, second_value, other_value = run_concurrently(
        spark,
        lambda: resource.value,
        lambda: resource.value,
        lambda: other_resource.value,
    )
    assert (
        first_value is second_value is resource.value and other_value is not first_value
    )
