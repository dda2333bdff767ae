"""Exact Jaccard similarity join of documents on word shingles, using parity sketches.

1. Deduplicate identical texts into one node each and compute a sketch per node.
2. Count sketch blocks across the corpus. Two sets that differ in at most d shingles match on one of their
   d + 1 rarest blocks, so only those are used as join keys (prefix filtering). This excludes boilerplate, as
   well as every text with more than d unique blocks.
3. Compare texts that match on a block by Hamming distance, in tiles of bounded size.
4. Verify the candidate pairs against their actual shingles.

Grouping can skip pairs that are already connected. Each text first tries a few close candidates from one
slice of its bucket, which connects a group of near-duplicates of any size in linear time. Only pairs still in
different components are then compared exhaustively, so no edge that changes a group is lost.

A text just below the threshold for a large group passes the sketch filter with many of its members. Later rounds
therefore probe only texts with untried candidates, and their pairs are prefiltered on shingle hashes, in grid
cells that receive and read each text once for all its pairs in that cell.

Texts generated from the same template share buckets without being similar. For buckets that remain oversized, the
shingles exclusive to each text are therefore counted. Each is a difference from every other text there, so two
texts whose exclusive shingles exceed their allowed difference are never paired.

Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a shingle has
one shingle; a null text or one without words has none and matches nothing. Texts are not truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tickertone.llm.arrays import expand_ranges, group_start_offsets
from tickertone.llm.components import connected_components
from tickertone.llm.parity import Similarity, fold_sketches
from tickertone.llm.runtime import (
    Batches,
    Columns,
    add_columns,
    as_bytes,
    keep,
    map_batches,
    pack_extra_columns,
)
from tickertone.llm.shared_keys import OwnedKeys, find_shared_keys
from tickertone.operators.scaling import (
    choose_join_strategy,
    first_per_key,
    fits_broadcast,
    salted_join,
    shuffled,
    top_per_key,
    with_group_totals,
)
from tickertone.scratch import materialize_with_metrics

# Maximum candidates per text in the first round, and the factor by which the limit grows each round.
_INITIAL_CANDIDATE_LIMIT = 2
_CANDIDATE_LIMIT_GROWTH = 16
# Slack of a text whose exclusive shingles have not been counted. Large enough to offset any negative slack.
_UNBOUNDED_SLACK = 1 << 61
# Enough bits to index the bands that a text joins on at the lowest threshold, 1/10,000.
_BAND_BITS = 4
# Conservative upper bound on the size of one node in a broadcast table.
_NODE_BYTES = 64
# Target number of shingles along one side of a prefilter grid cell.
_SHINGLES_PER_SIDE = 1 << 18


def _has_words() -> Column:
    return coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))


def _with_digest(rows: DataFrame) -> DataFrame:
    return rows.withColumn("digest", unhex(sha2("text", 256)))


def _build_node_lookup(nodes: DataFrame) -> DataFrame:
    """Return a ``node`` lookup table for filtering texts, broadcast when small to avoid shuffling the texts."""
    lookup, metrics = materialize_with_metrics(
        nodes.select("node"), keep, count=F.count("*")
    )
    return choose_join_strategy(fits_broadcast(metrics["count"] * _NODE_BYTES))(lookup)


def _compute_sketches(similarity: Similarity, texts: pa.Array) -> Columns:
    """Return each text's size, sketch, block count and number of skippable blocks per band."""
    hashes, sizes = similarity.hashed_sets(as_bytes(texts))
    key_counts = np.array(
        [
            np.bincount(owners, minlength=len(sizes))
            for _, owners in similarity.block_keys(hashes, sizes)
        ]
    )
    blocks_per_band = similarity.band(sizes) >> np.arange(len(key_counts))[:, None]
    skippable_blocks = (
        key_counts - similarity.differences_in_band(sizes, blocks_per_band) - 1
    )
    return (
        sizes,
        similarity.sketches(hashes, sizes),
        key_counts.sum(axis=0),
        skippable_blocks.T.tolist(),
    )


def _generate_block_keys(
    similarity: Similarity, batches: Batches
) -> Iterator[OwnedKeys]:
    """Yield each text's block keys, with owner ids that pack the node and band into one integer."""
    for batch in batches:
        hashes, sizes = similarity.hashed_sets(as_bytes(batch.column("text")))
        for band, (keys, owners) in enumerate(similarity.block_keys(hashes, sizes)):
            yield keys, (batch.column("node").to_numpy()[owners] << _BAND_BITS) + band


def _assign_buckets(
    texts: DataFrame, similarity: Similarity, block_count: int
) -> DataFrame:
    """Assign each node to the buckets that may contain a match. Blocks with the same minimum node share a bucket.

    Only blocks that occur at least twice become rows. Their counts are materialized before being joined back,
    so that adaptive query execution can split the skewed partitions of very common blocks.
    """
    blocks = keep(
        find_shared_keys(
            texts.select("node", "text"),
            partial(_generate_block_keys, similarity),
            block_count,
        )
    )
    node = shiftright("owner", _BAND_BITS)
    band = (col("owner") % (1 << _BAND_BITS)).cast("int")
    key_counts = keep(
        blocks.groupBy("key").agg(
            F.count("*").alias("uses"), F.min(node).alias("bucket")
        )
    )
    by_frequency = sort_array(collect_list(struct("uses", "key", "bucket"))).alias(
        "blocks"
    )
    shared = blocks.join(shuffled(key_counts), "key").withColumn("node", node)
    shared = shared.join(shuffled(texts.select("node", "spares")), "node").withColumn(
        "spare", get("spares", band)
    )
    ranked = (
        shared.groupBy("node", "owner", "spare")
        .agg(by_frequency)
        .filter(size("blocks") > col("spare"))
    )
    rarest = F.slice("blocks.bucket", 1, size("blocks") - col("spare"))
    return ranked.groupBy("node").agg(
        array_distinct(flatten(collect_list(rarest))).alias("buckets")
    )


def _count_shingles(similarity: Similarity, batches: Batches) -> Iterator[Columns]:
    """Yield each batch's distinct shingles, their document frequencies and the first node containing each."""
    for batch in batches:
        hashes, sizes = similarity.hashed_sets(as_bytes(batch.column("text")))
        shingles, first_indices, counts = np.unique(
            hashes.view(np.int64), return_index=True, return_counts=True
        )
        yield shingles, counts, np.repeat(batch.column("node").to_numpy(), sizes)[
            first_indices
        ]


def _count_exclusive_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count each node's shingles that occur nowhere else in ``texts``, as ``own``. Nodes with none are omitted."""
    shingles = map_batches(
        texts,
        partial(_count_shingles, similarity),
        "shingle long, uses long, node long",
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.sum("uses").alias("uses"), F.min("node").alias("node")
    )
    return (
        shingle_counts.filter(col("uses") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )


def _is_peripheral() -> Column:
    """Return whether a text has negative slack, and so can only match a central text (one with non-negative slack)."""
    return col("slack") < 0


def _assign_slices(axis: str) -> tuple[Column, Column]:
    """Return a member's slice along ``axis`` of its bucket's grid, and the slices on that axis to compare it with.

    Central slices come first. Peripheral (``remote``) members are compared only with those.
    """
    central = col(f"central_{axis}")
    peripheral = col(f"remote_{axis}")
    offset = when(_is_peripheral(), central).otherwise(0)
    count = when(_is_peripheral(), peripheral).otherwise(central)
    compared_count = when(_is_peripheral(), central).otherwise(central + peripheral)
    slice_index = offset + pmod(xxhash64("bucket", "node"), greatest(count, lit(1)))
    return slice_index, array_remove(sequence(lit(0), compared_count), compared_count)


def _find_candidate_pairs(
    similarity: Similarity, quota: int | None, tile: dict[str, np.ndarray]
) -> np.ndarray:
    """Return (probe, target, distance) for a tile's cross-component pairs that pass the sketch and slack filters.

    Each probe keeps at most ``quota`` targets: lower node ids first, so that candidates form trees, then by distance.
    """
    nodes, components, sizes, slacks = (
        tile[name] for name in ("node", "component", "size", "slack")
    )
    probes = np.flatnonzero(tile["probe"])
    targets = np.flatnonzero(tile["target"])
    sketches = fold_sketches(tile["sketch"], min(map(len, tile["sketch"])))
    target_sketches = sketches[targets]
    hamming = np.empty((len(probes), len(targets)), np.int64)
    for row, sketch in zip(hamming, sketches[probes]):
        np.bitwise_count(target_sketches ^ sketch).sum(axis=1, dtype=np.int64, out=row)
    distances = np.maximum(hamming, abs(sizes[probes, None] - sizes[targets]))
    is_candidate = distances <= similarity.allowed_difference(
        sizes[probes, None] + sizes[targets]
    )
    is_candidate &= (slacks[probes, None] + slacks[targets] >= 0) & (
        components[probes, None] != components[targets]
    )
    rows, columns = np.nonzero(is_candidate)
    probe_ids, target_ids, distances = pairs = np.stack(
        (nodes[probes[rows]], nodes[targets[columns]], distances[is_candidate])
    )
    if quota is None or len(rows) <= quota:
        return pairs
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return pairs[
        :,
        np.lexsort((target_ids, distances, target_ids > probe_ids, rows))[
            ranks < quota
        ],
    ]


def _compare_sketches(
    similarity: Similarity, quota: int | None, batches: Batches
) -> Iterator[Columns]:
    pairs, pair_count = [], 0
    for batch in batches:
        members, lengths = (
            batch.column("tile").flatten(),
            batch.column("tile").value_lengths().to_numpy(),
        )
        columns = {
            field.name: members.field(field.name).to_numpy(zero_copy_only=False)
            for field in members.type
        }
        for start, end in zip(group_start_offsets(lengths), lengths.cumsum()):
            tile_pairs = _find_candidate_pairs(
                similarity,
                quota,
                {name: values[start:end] for name, values in columns.items()},
            )
            if tile_pairs.size:
                pairs.append(tile_pairs)
                pair_count += tile_pairs.shape[1]
            if pair_count > 100_000:
                yield np.concatenate(pairs, axis=1)
                pairs, pair_count = [], 0
    if pairs:
        yield np.concatenate(pairs, axis=1)


def _filter_cell_candidates(similarity: Similarity, cell: pa.Table) -> pa.Table:
    """Pair each node in a cell with those of its ``others`` that meet the threshold on shingle hashes."""
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    counts = pc.list_value_length(cell["others"]).to_numpy()
    left = np.repeat(np.arange(len(nodes)), counts)
    right = nodes.searchsorted(pc.list_flatten(cell["others"]))
    hashes, sizes = similarity.hashed_sets(as_bytes(cell["text"]))
    shingle_ids = np.unique(hashes, return_inverse=True)[1]
    shingle_starts = group_start_offsets(sizes)
    pair_starts = group_start_offsets(counts)
    last_seen_in = np.full(len(shingle_ids), -1, np.int32)
    overlaps = np.zeros(len(left), np.int64)
    for i in np.flatnonzero(counts):
        last_seen_in[shingle_ids[shingle_starts[i] : shingle_starts[i] + sizes[i]]] = i
        pair_slice = slice(pair_starts[i], pair_starts[i] + counts[i])
        is_shared = (
            last_seen_in[
                shingle_ids[
                    expand_ranges(
                        shingle_starts[right[pair_slice]], sizes[right[pair_slice]]
                    )
                ]
            ]
            == i
        )
        overlaps[pair_slice] = np.add.reduceat(
            is_shared, group_start_offsets(sizes[right[pair_slice]]), dtype=np.int64
        )
    total_sizes = sizes[left] + sizes[right]
    is_similar = total_sizes - 2 * overlaps <= similarity.allowed_difference(
        total_sizes
    )
    return pa.table(
        {"node": nodes[left[is_similar]], "other": nodes[right[is_similar]]}
    )


def _compare_shingles(similarity: Similarity, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        texts = zip(
            as_bytes(batch.column("text")), as_bytes(batch.column("other_text"))
        )
        shingle_sets = (
            (similarity.shingles(left), similarity.shingles(right))
            for left, right in texts
        )
        overlaps, total_sizes = np.array(
            [
                (len(left & right), len(left) + len(right))
                for left, right in shingle_sets
            ]
        ).T
        is_similar = total_sizes - 2 * overlaps <= similarity.allowed_difference(
            total_sizes
        )
        nodes, other_nodes = (
            batch.column(name).to_numpy()[is_similar] for name in ("node", "other")
        )
        yield nodes, other_nodes, (overlaps / (total_sizes - overlaps))[is_similar]


@dataclass(frozen=True)
class _SketchJoin:
    """State of a sketch-based similarity self-join.

    ``texts`` holds the first document for each distinct text, and ``suspects`` the subset that may have a match.
    ``sketches`` holds the ``size``, ``sketch``, ``slack`` and remaining ``buckets`` of each node in that subset.
    Its ``pending`` column is null until an exhaustive round shows whether the node may have untried candidates.
    """

    similarity: Similarity
    tile_size: int
    texts: DataFrame
    suspects: DataFrame
    sketches: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, shingle_words: int, threshold: float, tile_size: int
    ) -> _SketchJoin:
        similarity = Similarity(
            shingle_words, Fraction(threshold).limit_denominator(10_000)
        )
        deduplicated = first_per_key(
            _with_digest(rows.filter(_has_words())),
            ["digest"],
            [asc_nulls_last("doc_id")],
        )
        schema = "size long, sketch binary, block_count long, spares array<int>"
        sketched = add_columns(
            deduplicated, ["text"], partial(_compute_sketches, similarity), schema
        )
        nodes = sketched.withColumn("node", monotonically_increasing_id())
        texts, metrics = materialize_with_metrics(
            nodes, keep, blocks=F.sum("block_count")
        )
        node_buckets = keep(_assign_buckets(texts, similarity, metrics["blocks"] or 0))
        candidate_texts = texts.select("node", "text", "size", "sketch").join(
            _build_node_lookup(node_buckets), "node", "left_semi"
        )
        candidate_texts = keep(candidate_texts.join(shuffled(node_buckets), "node"))
        sketches = candidate_texts.drop("text").withColumn(
            "slack", lit(_UNBOUNDED_SLACK)
        )
        return cls(
            similarity,
            tile_size,
            texts,
            candidate_texts,
            sketches.withColumn("pending", lit(None).cast("boolean")),
        )

    def _members(self, components: DataFrame | None) -> DataFrame:
        """Return one row per bucket and node. Nodes missing from ``components`` are singleton components."""
        nodes = self.sketches.withColumn("component", col("node"))
        if components is not None:
            labelled = self.sketches.join(shuffled(components), "node", "left")
            nodes = labelled.withColumn("component", coalesce("component", "node"))
        return nodes.withColumn("bucket", explode("buckets")).drop("buckets")

    def _open_buckets(self, members: DataFrame) -> DataFrame:
        """Return buckets with probes and multiple components, with their ``largest`` component and slice counts.

        Central and peripheral members are sliced separately. Probes form the rows of a bucket's grid, and all
        members form its columns.
        """
        kinds = {"central": ~_is_peripheral(), "remote": _is_peripheral()}
        component_counts = members.groupBy("bucket", "component").agg(
            *[count_if(kinds[kind]).alias(kind) for kind in kinds],
            *[
                F.sum(col("pending").cast("int") * kinds[kind].cast("int")).alias(
                    f"{kind}_pending"
                )
                for kind in kinds
            ],
        )
        largest = F.max(struct(col("central") + col("remote"), "component", *kinds))
        probe_counts = {
            kind: coalesce(F.sum(f"{kind}_pending"), F.sum(kind) - largest[kind])
            for kind in kinds
        }
        buckets = component_counts.groupBy("bucket").agg(
            F.count("*").alias("parts"),
            largest["component"].alias("largest"),
            *[
                ceil(probe_counts[kind] / self.tile_size).alias(f"{kind}_rows")
                for kind in kinds
            ],
            *[
                ceil(F.sum(kind) / self.tile_size).alias(f"{kind}_columns")
                for kind in kinds
            ],
        )
        return buckets.filter(
            (col("parts") > 1) & (col("central_rows") + col("remote_rows") > 0)
        ).drop("parts")

    def thinned(self, components: DataFrame | None) -> _SketchJoin:
        """Compute slack in buckets with multiple grid rows, and prune members whose slack no other can offset."""
        members = self._members(components)
        hot_buckets = (
            self._open_buckets(members).filter(col("central_rows") > 1).select("bucket")
        )
        hot_nodes = (
            salted_join(members, hot_buckets, ["bucket"], "node", "left_semi")
            .select("node", "size")
            .distinct()
        )
        hot_nodes, metrics = materialize_with_metrics(
            hot_nodes, keep, count=F.count("*")
        )
        if not metrics["count"]:
            return self
        texts = self.suspects.select("node", "text").join(
            shuffled(hot_nodes), "node", "left_semi"
        )
        exclusive_counts = hot_nodes.join(
            shuffled(_count_exclusive_shingles(texts, self.similarity)), "node", "left"
        )
        slacks = exclusive_counts.select(
            "node", self.similarity.slack(col("size"), zeroifnull("own")).alias("slack")
        )
        sketches = self.sketches.drop("slack").join(shuffled(slacks), "node", "left")
        sketches = keep(
            sketches.withColumn("slack", coalesce("slack", lit(_UNBOUNDED_SLACK)))
        )

        memberships = sketches.select(
            explode("buckets").alias("bucket"), "node", "slack"
        )
        max_slack = memberships.groupBy("bucket").agg(F.max("slack").alias("most"))
        eligible = salted_join(
            memberships, max_slack, ["bucket"], "node", "inner"
        ).filter(col("slack") + col("most") >= 0)
        buckets = eligible.groupBy("node").agg(collect_list("bucket").alias("buckets"))
        return replace(
            self,
            sketches=keep(sketches.drop("buckets").join(shuffled(buckets), "node")),
        )

    def _narrowed(self, nodes: DataFrame) -> _SketchJoin:
        """Restrict the probes to ``nodes``. All other nodes remain targets."""
        pending = shuffled(nodes.select("node", lit(True).alias("pending")))
        return replace(
            self,
            sketches=self.sketches.drop("pending")
            .join(pending, "node", "left")
            .fillna(False),
        )

    def _tiles(self, members: DataFrame, exhaustive: bool) -> DataFrame:
        """Split buckets into tiles, each pairing one slice of probes with one slice of all members as targets.

        Probes are the pending members, or initially those outside the bucket's largest component. Unless
        ``exhaustive`` is set, they are compared only with the first slice of targets.
        """
        open_members = salted_join(
            members, self._open_buckets(members), ["bucket"], "node", "inner"
        )
        is_probe = coalesce("pending", col("component") != col("largest"))
        (row, rows), (column, columns) = _assign_slices("rows"), _assign_slices(
            "columns"
        )
        is_target = lit(True) if exhaustive else column == 0
        probe_coords = transform(
            columns if exhaustive else F.slice(columns, 1, 1),
            lambda index: array(row, index),
        )
        target_coords = transform(rows, lambda index: array(index, column))
        tile_coords = array_union(
            when(is_probe, probe_coords).otherwise(array()),
            when(is_target, target_coords).otherwise(array()),
        )
        roles = (is_probe & (col("place")[0] == row)).alias("probe"), (
            col("place")[1] == column
        ).alias("target")
        member = struct("node", "component", "size", "sketch", "slack", *roles)
        tiles = open_members.withColumn("place", explode(tile_coords)).groupBy(
            "bucket", "place"
        )
        return tiles.agg(collect_list(member).alias("tile")).select("tile")

    def candidates(
        self, components: DataFrame | None, quota: int | None, exhaustive: bool
    ) -> DataFrame:
        """Return the (``node``, ``other``) pairs that pass the sketch filter, up to ``quota`` per node."""
        compare_fn = partial(_compare_sketches, self.similarity, quota)
        tiles = self._tiles(self._members(components), exhaustive)
        pairs = map_batches(tiles, compare_fn, "node long, other long, distance long")
        if quota is None:
            return pairs
        pairs = pairs.groupBy("node", "other").agg(F.max("distance").alias("distance"))
        return top_per_key(
            pairs,
            ["node"],
            [col("other") > col("node"), "distance", "other"],
            quota,
            "choice",
        )

    def _screened(self, pairs: DataFrame) -> DataFrame:
        """Prefilter ``pairs`` on shingle hash similarity, partitioning them into a grid by hashing both endpoints."""
        endpoints = _build_node_lookup(
            pairs.select(explode(array("node", "other")).alias("node")).distinct()
        )
        texts = self.suspects.select("node", "text", "size").join(
            endpoints, "node", "left_semi"
        )
        texts, metrics = materialize_with_metrics(texts, keep, shingles=F.sum("size"))
        grid_size = lit((metrics["shingles"] or 0) // _SHINGLES_PER_SIDE + 1)
        cell_id = pmod(xxhash64("node"), grid_size) * grid_size + pmod(
            xxhash64("other"), grid_size
        )
        cell_pairs = pairs.select(cell_id.alias("cell"), "node", "other")
        members = cell_pairs.union(
            cell_pairs.select("cell", "other", lit(None))
        ).groupBy("cell", "node")
        cells = (
            members.agg(collect_list("other").alias("others"))
            .join(shuffled(texts), "node")
            .groupBy("cell")
        )
        similarity = self.similarity
        return cells.applyInArrow(
            lambda cell: _filter_cell_candidates(similarity, cell),
            "node long, other long",
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate ``pairs`` and return those that meet the threshold, with their exact ``similarity``."""
        pairs = pairs.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        endpoints = _build_node_lookup(
            pairs.select(explode(array("node", "other")).alias("node")).distinct()
        )
        texts = self.suspects.select("node", "text").join(
            endpoints, "node", "left_semi"
        )
        with_other_text = salted_join(
            pairs.distinct(),
            texts.toDF("other", "other_text"),
            ["other"],
            "node",
            "inner",
        )
        compare_fn = partial(_compare_shingles, self.similarity)
        return map_batches(
            with_other_text.join(shuffled(texts), "node"),
            compare_fn,
            "node long, other long, similarity double",
        )

    def _components(self) -> DataFrame:
        """Label matched nodes by connected component, iterating until no node reaches its candidate quota."""
        quota = _INITIAL_CANDIDATE_LIMIT
        components = connected_components(
            self.verified(keep(self.candidates(None, quota, exhaustive=False)))
        )
        active_join = pruned_join = self.thinned(components)
        while True:
            quota *= _CANDIDATE_LIMIT_GROWTH
            pairs, metrics = materialize_with_metrics(
                active_join.candidates(components, quota, exhaustive=True),
                keep,
                most=F.max("choice"),
            )
            max_rank = metrics["most"] or 0
            to_verify = pairs.select("node", "other")
            if max_rank >= _INITIAL_CANDIDATE_LIMIT * _CANDIDATE_LIMIT_GROWTH:
                is_top_ranked = col("choice") <= _INITIAL_CANDIDATE_LIMIT
                top_pairs = pairs.filter(is_top_ranked).select("node", "other")
                to_verify = keep(
                    top_pairs.union(self._screened(pairs.filter(~is_top_ranked)))
                )
            if max_rank:
                components = connected_components(
                    self.verified(to_verify).select("node", "other").union(components)
                )
            if max_rank < quota:
                return components
            active_join = pruned_join._narrowed(pairs.filter(col("choice") == quota))

    def groups(self) -> DataFrame:
        """Return each node's ``component_id`` and whether it is the group's representative (``leads``)."""
        nodes = self.texts.select("node", "doc_id", "digest", "size").join(
            shuffled(self._components()), "node", "left"
        )
        sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
        nodes = nodes.withColumn("component", coalesce("component", "node"))
        nodes = with_group_totals(nodes, ["component"], "node", first=(F.min, sort_key))
        is_representative = col("first.digest") == col("digest")
        return nodes.select(
            "node",
            "digest",
            "size",
            col("first.doc_id").alias("component_id"),
            is_representative.alias("leads"),
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to their representatives.

    A text is represented by the smallest id among its exact duplicates. The first result has ``doc_id``,
    ``other_id`` (the larger id) and ``similarity``. The second gives the ``representative_id`` of each row that
    has words. The number of pairs can be quadratic in a group's size; ``with_duplicate_groups`` avoids
    enumerating them.
    """
    rows = docs.select("doc_id", "text")
    join = _SketchJoin.of(rows, shingle_words, threshold, tile_size)
    ids = join.texts.select("node", "doc_id")
    pairs = join.verified(
        keep(join.thinned(None).candidates(None, None, exhaustive=True))
    )
    pairs = pairs.join(shuffled(ids), "node").join(
        shuffled(ids.toDF("other", "other_id")), "other"
    )
    sorted_ids = sort_array(array("doc_id", "other_id"))
    representatives = join.texts.select(
        "digest", col("doc_id").alias("representative_id")
    )
    members = salted_join(
        _with_digest(rows).drop("text"), representatives, ["digest"], "doc_id", "inner"
    )
    return (
        pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        ),
        members.select("doc_id", "representative_id"),
    )


def with_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = 256,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component of similar documents.

    The threshold is inclusive. The output has one row per input row, labelled by its own text, so duplicate
    rows get identical results. A row without words keeps its own id, and a group gets a null id only if all
    its ids are null. Result columns replace input columns of the same name.
    """
    rows, restore = pack_extra_columns(docs)
    groups = _SketchJoin.of(
        rows.drop("rest"), shingle_words, threshold, tile_size
    ).groups()
    labelled = salted_join(_with_digest(rows), groups, ["digest"], "doc_id", "left")
    return restore(
        labelled,
        n_shingles=coalesce("size", lit(0)),
        component_id=coalesce("component_id", "doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = 256,
) -> DataFrame:
    """Deduplicate similar documents, keeping the row with the smallest id (nulls last) in each group.

    Identical rows are reduced to one. Rows without words belong to no group and are all kept. Columns are unchanged.
    """
    rows, restore = pack_extra_columns(docs)
    join = _SketchJoin.of(rows, shingle_words, threshold, tile_size)
    representatives = join.texts.join(
        _build_node_lookup(join.groups().filter(~col("leads"))), "node", "left_anti"
    )
    return restore(
        representatives.select(*rows.columns).union(rows.filter(~_has_words()))
    )
