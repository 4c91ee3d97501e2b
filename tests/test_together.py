"""Independent writes submitted together: results in order, failures after every action ran."""

from __future__ import annotations

import os

import pytest

from beatgrid.plans.together import run_together


def test_results_come_back_in_action_order(spark, scratch):
    def write(n):
        path = os.path.join(scratch, f"t{n}")
        spark.range(n * 10).write.parquet(path)
        return spark.read.parquet(path).count()

    assert run_together(spark, *[lambda n=n: write(n) for n in (3, 1, 2)]) == [30, 10, 20]


def test_a_failure_is_raised_after_the_other_actions_finish(spark, scratch):
    path = os.path.join(scratch, "other")

    def fail():
        raise ValueError("bad step")

    with pytest.raises(ValueError, match="bad step"):
        run_together(spark, fail, lambda: spark.range(5).write.parquet(path))
    assert spark.read.parquet(path).count() == 5
