from threading import Barrier

import pytest

from tallyplane.concurrency import run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def count_rows(num_rows: int) -> tuple[int, str]:
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("team")

    sc.setLocalProperty("team", "pricing")
    try:
        results = run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2))
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(5, "pricing"), (2, "pricing")]


def test_exception_propagates_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
