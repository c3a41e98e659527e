"""Test hash-based sampling of model training data."""

from tallyhour.llm.frames import sample_by_hash
from tests.support import collect_row_counts


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_row_counts(
            sample_by_hash(spark.range(0, 50_000, 1, num_partitions), "id", 100, seed=1)
        )
        for num_partitions in (1, 40)
    )
    assert single_partition == multi_partition and len(single_partition) == 100
    assert 30 < sum(row_id < 25_000 for (row_id,) in single_partition) < 70


def test_returns_all_rows_when_input_fits_sample_size(spark):
    assert [
        sample_by_hash(spark.range(size), "id", 100, seed=1).count()
        for size in (0, 1, 100)
    ] == [0, 1, 100]
