"""Test that training samples are bounded, uniform and independent of partitioning."""

from __future__ import annotations

import pytest

from maltlake.llm.samples import bounded_sample
from tests.support import to_multiset


@pytest.mark.parametrize("rows", [0, 99, 100_000])
def test_samples_up_to_limit_regardless_of_partitioning(spark, rows):
    samples = [
        to_multiset(bounded_sample(spark.range(rows, numPartitions=n), 100))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and samples[0].total() == min(rows, 100)
    assert not rows or 30 < sum(row_id < rows / 2 for (row_id,) in samples[0]) < 70
