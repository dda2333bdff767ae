"""Tests for duplicate hash key detection, compared with brute-force counting."""

from collections import Counter

import numpy as np

from tickertone.llm import shared_keys as sifting
from tickertone.llm.arrays import mix64


def test_finds_all_duplicate_key_occurrences_within_and_across_partitions(spark):
    values = np.random.default_rng(1).zipf(1.2, 5000)

    def extract_keys(batches):
        for batch in batches:
            owner_ids = batch.column("id").to_numpy()
            yield mix64(values[owner_ids]).view(np.int64), owner_ids

    rows = sifting.find_shared_keys(
        spark.range(0, len(values), 1, 3), extract_keys, len(values)
    ).collect()
    value_counts = Counter(values)
    assert sorted(row.owner for row in rows) == [
        owner_id for owner_id, value in enumerate(values) if value_counts[value] > 1
    ]
    key_value_pairs = {(row.key, values[row.owner]) for row in rows}
    assert (
        len(key_value_pairs)
        == len(dict(key_value_pairs))
        == sum(count > 1 for count in value_counts.values())
    )


def test_hot_key_is_distributed_across_shards(monkeypatch):
    monkeypatch.setattr(sifting, "_KEYS_PER_LOAD", 500)
    batches = [
        (np.full(500, 7), owner_ids) for owner_ids in np.arange(10_000).reshape(20, 500)
    ]
    shard_sizes = Counter()
    for shard_ids, _, key_suffixes, _ in sifting._shard_keys(iter, 4, batches):
        shard_sizes.update(
            np.repeat(shard_ids, key_suffixes.value_lengths().to_numpy())
        )
    assert shard_sizes.total() == 10_000
    assert max(shard_sizes.values()) < 500
