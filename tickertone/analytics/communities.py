"""Community detection: find groups of tickers that share more articles than expected by chance.

Modularity is optimised as in the Louvain method (Blondel et al., 2008). Nodes move to the neighbouring
community with the highest modularity gain, then communities are aggregated into the nodes of a smaller
graph. This repeats until modularity converges.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickertone.analytics.network import to_bidirectional_edges, shared_coverage
from tickertone.functions.scores import mean_score_from_units
from tickertone.operators.scaling import (
    JoinStrategy,
    broadcast_if_small,
    materialize_lookup,
    with_group_totals,
)
from tickertone.operators.summary import (
    SCORE_METRICS,
    sum_metrics,
    mean_score_from_metrics,
    with_row_metrics,
)
from tickertone.scratch import materialize, materialize_with_metrics, stage

# A level ends when the potential gain of the remaining moves drops to this fraction of its initial value.
# Communities that those moves would have merged can still be merged at the next level.
_LEVEL_REMAINING_GAIN_RATIO = 0.05


@dataclass(frozen=True)
class _CommunityEvaluation:
    """The ``nodes`` with their ``best`` candidate community, plus metrics for the current assignment.

    ``promise`` is the total potential gain of each node's best move. Both it and ``modularity`` are in
    units of edge weight.
    """

    nodes: DataFrame
    modularity: float
    promise: float


def _evaluate_communities(
    nodes: DataFrame,
    edges: DataFrame,
    null_model_scale: float,
    join_strategy: JoinStrategy,
) -> _CommunityEvaluation:
    """Compare the modularity gain of each node's current ``community`` with its neighbours' communities.

    The expected edge weight between two sets of nodes is ``null_model_scale`` times the product of their strengths.
    """
    candidate = col("candidate")
    is_current = col("candidate") == col("community")
    assignments = nodes.select(
        col("node").alias("other"), col("community").alias("candidate"), "strength"
    )
    community_strengths = assignments.groupBy(candidate).agg(
        F.sum("strength").alias("mass")
    )
    neighbour_edges = edges.filter(col("node") != col("other")).join(
        join_strategy(assignments), "other"
    )
    candidate_moves = (
        neighbour_edges.select("node", candidate, "weight")
        .union(nodes.select("node", "community", lit(0)))
        .groupBy("node", candidate)
        .agg(F.sum("weight").alias("weight"))
        .join(join_strategy(community_strengths), "candidate")
        .join(join_strategy(nodes), "node")
    )
    strength_excluding_node = col("mass") - when(is_current, col("strength")).otherwise(
        0
    )
    gain = col("weight") - strength_excluding_node * (
        col("strength") * null_model_scale
    )
    best_moves = candidate_moves.groupBy("node", "strength", "community").agg(
        F.max(
            struct(gain.alias("gain"), is_current, xxhash64(candidate), candidate)
        ).alias("best"),
        F.max(when(is_current, gain)).alias("present"),
    )
    potential_gain = 2 * F.sum(col("best.gain") - col("present"))
    best_moves, metrics = materialize_with_metrics(
        best_moves,
        modularity=zeroifnull(F.sum("present")),
        promise=zeroifnull(potential_gain),
    )
    return _CommunityEvaluation(best_moves, **metrics)


def _move_sampled_nodes(nodes: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Move a sampled ``fraction`` of nodes to their best community, if it hashes lower than their current one.

    All moves follow the same hash order, determined by ``seed``, so no two nodes can swap communities.
    """
    is_sampled = pmod(F.hash("node", lit(seed)), lit(1 << 30)) < fraction * (1 << 30)
    has_lower_hash = xxhash64("best.candidate", lit(seed)) < xxhash64(
        "community", lit(seed)
    )
    new_community = when(is_sampled & has_lower_hash, col("best.candidate")).otherwise(
        col("community")
    )
    return nodes.select("node", "strength", new_community.alias("community"))


def find_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-4
) -> DataFrame:
    """Assign a ``community`` to each ``node`` of the bidirectional ``edges`` (``node``, ``other``, ``weight``).

    A higher ``resolution`` gives smaller communities. An iteration is accepted only if it increases modularity;
    if it decreases modularity, the sampling fraction is halved. The search ends when the potential gain from
    merging communities is at most ``tolerance``.
    """

    def init_singleton_communities(graph: DataFrame) -> DataFrame:
        return (
            graph.groupBy("node")
            .agg(F.sum("weight").alias("strength"))
            .withColumn("community", col("node"))
        )

    edges, metrics = materialize_with_metrics(
        edges, stage, weight=F.sum("weight").cast("double")
    )
    null_model_scale = resolution / (metrics["weight"] or 1)
    min_gain = tolerance * (metrics["weight"] or 1)
    nodes, join_strategy = materialize_lookup(init_singleton_communities(edges))
    memberships = nodes.select("node", "community")
    seeds = count()
    while (
        current := _evaluate_communities(nodes, edges, null_model_scale, join_strategy)
    ).promise > min_gain:
        level_min_gain = max(min_gain, _LEVEL_REMAINING_GAIN_RATIO * current.promise)
        fraction = 1.0
        while current.promise > level_min_gain:
            proposed = _evaluate_communities(
                _move_sampled_nodes(current.nodes, fraction, next(seeds)),
                edges,
                null_model_scale,
                join_strategy,
            )
            improvement = round(
                (proposed.modularity - current.modularity) / min_gain, 6
            )
            current = proposed if improvement > 0 else current
            fraction = fraction / 2 if improvement < 0 else min(2 * fraction, 1)
        assignments = join_strategy(current.nodes.select("node", "community"))
        previous_memberships = memberships.toDF("node", "earlier")
        memberships = materialize(
            previous_memberships.join(
                assignments.toDF("earlier", "community"), "earlier"
            ).drop("earlier")
        )
        community_edges = edges.join(assignments.toDF("node", "start"), "node").join(
            assignments.toDF("other", "end"), "other"
        )
        edges = stage(
            community_edges.groupBy("start", "end")
            .agg(F.sum("weight"))
            .toDF("node", "other", "weight")
        )
        nodes = init_singleton_communities(edges)
    return memberships


def ticker_communities(news: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each ticker's community and compare its mean sentiment score with that of its peers.

    Each community is named after its alphabetically first ticker. A ticker with no shared articles forms a
    singleton community and has null peer metrics.
    """
    memberships = find_communities(
        to_bidirectional_edges(shared_coverage(news), "closeness"), resolution
    )
    ticker_metrics = (
        with_row_metrics(news.filter(col("ticker").isNotNull()))
        .groupBy("ticker")
        .agg(*sum_metrics(SCORE_METRICS))
    )
    with_community = ticker_metrics.join(
        broadcast_if_small(memberships.toDF("ticker", "found")), "ticker", "left"
    )
    with_community_totals = with_group_totals(
        materialize(with_community.withColumn("found", coalesce("found", "ticker"))),
        ["found"],
        "ticker",
        community=(F.min, col("ticker")),
        community_size=(F.sum, lit(1)),
        all_sum=(F.sum, col("score_sum")),
        all_scored=(F.sum, col("scored_count")),
    )
    peer_mean = mean_score_from_units(
        col("all_sum") - col("score_sum"), col("all_scored") - col("scored_count")
    )
    return with_community_totals.select(
        *["ticker", "community", "community_size", "article_count"],
        mean_score_from_metrics().alias("avg_sentiment"),
        peer_mean.alias("peer_avg_sentiment"),
        F.round(mean_score_from_metrics() - peer_mean, 3).alias("sentiment_gap"),
    )
