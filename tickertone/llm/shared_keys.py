"""Find duplicates in a large set of mostly unique hashes without shuffling one row per hash.

Hashes are sharded and shuffled as one array per task and shard. Each shard is then sorted to find duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickertone.llm.runtime import Batches, Columns, map_batches

_KEYS_PER_SHARD = 1 << 19
# A task flushes its buffer once it holds this many keys.
_KEYS_PER_LOAD = 1 << 20
_TAIL_BITS = 32

# Parallel arrays of 64-bit hashes and their non-negative owner IDs.
OwnedKeys = tuple[np.ndarray, np.ndarray]
KeyExtractor = Callable[[Batches], Iterable[OwnedKeys]]


def _buffer_keys(parts: Iterable[OwnedKeys]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part[0])
        if count >= _KEYS_PER_LOAD:
            yield np.concatenate(buffer, axis=1)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer, axis=1)


def _mark_hot_key_surplus(keys: np.ndarray) -> np.ndarray:
    """Flag all but two occurrences of each key with four or more, so it remains a duplicate in both subsets."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_surplus = np.zeros(len(keys), bool)
    fourth_or_later = np.flatnonzero(sorted_keys[3:] == sorted_keys[:-3]) + 3
    is_surplus[order[fourth_or_later]] = is_surplus[order[fourth_or_later - 1]] = True
    return is_surplus


def _shard_keys(
    keys_of: KeyExtractor, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Group a task's keys by shard. Each buffer's hot-key surplus gets a separate group to avoid shard skew."""
    for keys, owner_ids in _buffer_keys(keys_of(batches)):
        buckets = (
            2 * ((keys >> _TAIL_BITS) % shards) + _mark_hot_key_surplus(keys)
        ).astype(np.min_scalar_type(2 * shards))
        order, counts = np.argsort(buckets, kind="stable"), np.bincount(buckets)
        shard_ids, is_surplus = np.divmod(np.flatnonzero(counts), 2)
        offsets = np.r_[0, counts[counts > 0].cumsum()].astype(np.int32)
        list_columns = [
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (keys.astype(np.int32), owner_ids)
        ]
        yield np.where(
            is_surplus, -1 - owner_ids[0], shard_ids
        ), shard_ids, *list_columns


def _filter_repeated_keys(parcels: pa.Table) -> pa.Table:
    low_bits, owner_ids = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("tails", "owners")
    )
    lengths = pc.list_value_length(parcels["tails"]).to_numpy()
    keys = np.repeat(parcels["shard"].to_numpy() << _TAIL_BITS, lengths) + low_bits
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_duplicate = (counts > 1)[inverse]
    return pa.table({"key": keys[is_duplicate], "owner": owner_ids[is_duplicate]})


def find_shared_keys(
    rows: DataFrame, keys_of: KeyExtractor, key_count: int
) -> DataFrame:
    """Return a (``key``, ``owner``) row for each occurrence of a duplicate key that ``keys_of`` extracts from ``rows``.

    ``key_count`` is the total number of key occurrences and determines the shard count. Keys are reduced to their
    shard ID and low 32 bits. Equal keys stay equal, so there are no false negatives, but about one in 8,000 unique
    keys is a false positive.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_batches = partial(
        _shard_keys, keys_of, max(2 * num_partitions, key_count // _KEYS_PER_SHARD)
    )
    sharded_df = map_batches(
        rows,
        shard_batches,
        "lot long, shard long, tails array<int>, owners array<long>",
    )
    return sharded_df.groupBy("lot").applyInArrow(
        _filter_repeated_keys, "key long, owner long"
    )
