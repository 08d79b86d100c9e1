import numpy as np
import pyarrow as pa
import pytest

from listenlake.llm.shards import flatten_groups, group_by_key, assign_shards


@pytest.mark.parametrize("count", [0, 3000])
def test_group_by_key_preserves_record_order(count):
    numbers = np.arange(count)
    grouped = pa.table(group_by_key("key", numbers % 97 - 40, numbers=numbers))
    expected = {
        start - 40: list(range(start, count, 97)) for start in range(min(count, 97))
    }
    assert dict(zip(*grouped.to_pydict().values())) == expected
    assert flatten_groups(grouped, "numbers")[0].tolist() == sum(expected.values(), [])


@pytest.mark.parametrize("step", [1, 300, -(1 << 40)])
def test_strided_keys_are_distributed_evenly_across_shards(step):
    shard_sizes = np.bincount(assign_shards(np.arange(300_000) * step, 300))
    assert len(shard_sizes) == 300 and shard_sizes.max() < 1.3 * shard_sizes.min()
