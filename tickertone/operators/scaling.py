"""Join, ranking and aggregation helpers that stay distributed under data skew."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    getbit,
    histogram_numeric,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tickertone.scratch import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 << 20

# Input size per core below which a scan has too few row groups to use the whole cluster,
# and the minimum input size that justifies a separate task.
_SMALL_INPUT_BYTES_PER_CORE = 16 << 20
_MIN_TASK_BYTES = 64 << 10

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33
# Number of low row ID bits that index into a 64-bit mask, and an upper bound on one mask's broadcast size.
_MASK_BITS = 6
_MASK_BYTES = 64

Ordering = Sequence[Column | str]
JoinStrategy = Callable[[DataFrame], DataFrame]


def _salt(rows: DataFrame, *columns: str) -> Column:
    """Return a hash-based salt that spreads the rows of one key evenly across all shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*columns), lit(4 * num_partitions))


def fits_broadcast(size_in_bytes: int) -> bool:
    return size_in_bytes <= BROADCAST_LIMIT_BYTES


def shuffled(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast.

    Spark assumes 20 bytes per string, so it underestimates the size of key tables.
    """
    return table.hint("merge")


def choose_join_strategy(is_small: bool) -> JoinStrategy:
    """Return the join hint to apply: broadcast if the table is known to be small, otherwise sort-merge."""
    return broadcast if is_small else shuffled


def materialize_lookup(table: DataFrame) -> tuple[DataFrame, JoinStrategy]:
    """Materialize a table and return it with the join strategy for its measured size."""
    materialized, metrics = materialize_with_metrics(
        table, size=F.sum(octet_length(to_json(struct(*table.columns))))
    )
    return materialized, choose_join_strategy(fits_broadcast(metrics["size"] or 0))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a lookup table and hint a broadcast join if it is small, otherwise a sort-merge join."""
    materialized, join_strategy = materialize_lookup(table)
    return join_strategy(materialized)


def join_by_hash(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    """Join on the hash of the string column ``key``, for per-token lookups over a corpus.

    Spark probes numeric keys several times faster than string keys. The strings are also compared to rule
    out hash collisions, in a form that Spark does not treat as a second join key.
    """
    lookup = table.withColumnRenamed(key, "_entry")
    is_exact_match = coalesce(col(key) == col("_entry"), lit(False))
    return rows.join(
        lookup, (xxhash64(key) == xxhash64("_entry")) & is_exact_match, how
    ).drop("_entry")


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    plan_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = max(
        int(plan_leaves.apply(index).computeStats().sizeInBytes())
        for index in range(plan_leaves.size())
    )
    num_tasks = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks, *key)
        if num_tasks > 1 and input_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Ordering, limit: int, rank: str
) -> DataFrame:
    """Keep the first ``limit`` rows per key, numbered from 1 in the column ``rank``.

    Spark applies small limits in every task before the shuffle, so a hot key cannot overload one partition.
    Larger limits get the same protection from a salted first pass.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_columns: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(rows, *keys, _salt(rows, *rows.columns))
    return rank_and_limit(rows, *keys)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Keep the first row per key. Null keys are treated as equal."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys``, without moving a group to one partition.

    Each aggregation is a pair of ``F.sum``, ``F.min`` or ``F.max`` and its argument. Groups are salted by
    ``row_id``, and only their partial aggregates are combined. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", _salt(rows, row_id))
    salted_keys = [*keys, "_salt"]
    salted_groups = salted.groupBy(
        *[col(key).alias(f"_of_{key}") for key in salted_keys]
    )
    partial_totals = salted_groups.agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    group_window = Window.partitionBy(*[f"_of_{key}" for key in keys])
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(col(name)).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    join_conditions = [col(key).eqNullSafe(col(f"_of_{key}")) for key in salted_keys]
    return salted.join(shuffled(group_totals), join_conditions).select(
        *rows.columns, *aggregations
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], row_id: str, how: str
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting by ``row_id`` to spread hot keys.

    Each lookup row is replicated only for the salts that its key uses. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", _salt(rows, row_id))
    replicated_lookup = (
        salted.select(*on, "_salt").distinct().join(shuffled(lookup), list(on))
    )
    return salted.join(shuffled(replicated_lookup), [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], row_id: str, how: str
) -> DataFrame:
    """Join ``rows`` to a lookup table, using a broadcast join if it is small and :func:`salted_join` otherwise."""
    materialized, join_strategy = materialize_lookup(table)
    return (
        rows.join(join_strategy(materialized), list(on), how)
        if join_strategy is broadcast
        else salted_join(rows, materialized, on, row_id, how)
    )


def semi_join_by_id(rows: DataFrame, selected_ids: DataFrame, row_id: str) -> DataFrame:
    """Return the ``rows`` whose integer ``row_id`` appears in ``selected_ids``.

    Adjacent IDs are packed into bitmasks. The masks can be broadcast even when a plain list of IDs would be
    far too large, which avoids shuffling wide rows.
    """
    word_index = shiftright(row_id, _MASK_BITS)
    bit_index = col(row_id).bitwiseAND((1 << _MASK_BITS) - 1).cast("int")
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
        "_mask"
    )
    masks, metrics = materialize_with_metrics(
        selected_ids.groupBy(word_index.alias("_word")).agg(mask), count=F.count("*")
    )
    join_strategy = choose_join_strategy(fits_broadcast(metrics["count"] * _MASK_BYTES))
    return rows.join(
        join_strategy(masks),
        (word_index == col("_word")) & (getbit("_mask", bit_index) == 1),
        "left_semi",
    )


def _materialize_range_partitions(
    rows: DataFrame, order: Ordering
) -> tuple[DataFrame, dict[int, int]]:
    """Range-partition, sort and materialize the rows, and return them with each partition's row count.

    Materializing is required because Spark resamples the range boundaries on every evaluation. The counts are
    collected during the write, using a histogram that is exact because it has a bin for each partition.
    """
    num_bins = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    num_bins += int(
        rows.sparkSession.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        or 0
    )
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = partitioned.withColumns(
        {"_place": monotonically_increasing_id(), "_range": spark_partition_id()}
    )
    materialized, metrics = materialize_with_metrics(
        indexed, sizes=to_json(histogram_numeric("_range", lit(num_bins)))
    )
    return materialized, {
        int(bucket["x"]): int(bucket["y"])
        for bucket in json.loads(metrics["sizes"] or "[]")
    }


def _partition_offset(partition_totals: dict[int, int]) -> Column:
    """Return, for each row, the sum of ``partition_totals`` over all preceding partitions."""
    offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return get(from_json(lit(str(list(offsets))), "array<bigint>"), "_range")


def number_rows(
    rows: DataFrame, order: Ordering, name: str, start: int = 1
) -> DataFrame:
    """Sort the rows and assign consecutive row numbers without moving all data to a single partition."""
    partitioned, partition_sizes = _materialize_range_partitions(rows, order)
    local_index = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return partitioned.withColumn(
        name, _partition_offset(partition_sizes) + local_index + start
    ).drop("_place", "_range")


def number_in_file_order(rows: DataFrame, name: str) -> DataFrame:
    """Number rows from 0 by file name, then by position in the file. ``rows`` must come directly from a scan."""
    file_position = struct(
        input_file_name(), input_file_block_start(), monotonically_increasing_id()
    )
    return number_rows(
        rows.withColumn("_in_file", file_position), ["_in_file"], name, start=0
    ).drop("_in_file")


def with_running_total(
    rows: DataFrame, order: Ordering, count: str, name: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``count``, including the current row.

    Collects one value per partition to the driver.
    """
    partitioned, _ = _materialize_range_partitions(rows, order)
    local_running_total = F.sum(count).over(
        Window.partitionBy("_range").orderBy("_place")
    )
    offset = _partition_offset(
        dict(partitioned.groupBy("_range").agg(F.sum(count)).collect())
    )
    return partitioned.withColumn(name, offset + local_running_total).drop(
        "_place", "_range"
    )
