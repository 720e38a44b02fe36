"""Tests that the cache budget limits the number of concurrent boosting fits."""

import pytest
from riskloom.runtime import max_concurrent_fits


def test_small_fits_run_concurrently_and_oversized_fit_runs_alone(spark):
    assert [
        max_concurrent_fits(spark, n_bytes, 5) for n_bytes in (0, 2**20, 2**60)
    ] == [5, 5, 1]
