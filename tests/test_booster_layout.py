"""Tests that a booster's partition count scales with the square root of its row count."""

import pytest

from actigrade.learning import fitting


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [(3, 2), (200_000, 4), (2_000_000, 14), (400_000_000, 1_000)],
)
def test_partition_count_grows_sublinearly_until_memory_limit(rows, partitions):
    assert fitting.get_booster_partition_count(rows) == partitions
