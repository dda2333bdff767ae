"""Tests for the iterative analyses, using dense linear algebra references and synthetic graphs with known structure."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest

from tests.builders import create_df, create_store_df, make_store_row
from tests.comparing import run_reference_sql
from tickertone.analytics.communities import find_communities, ticker_communities
from tickertone.plans import analyses


def test_centrality_matches_pagerank_fixed_point(spark, any_dir):
    ticker_index = {
        row["ticker"]: index
        for index, row in enumerate(run_reference_sql("ticker_totals", any_dir))
    }
    num_nodes = len(ticker_index)
    weights = np.zeros((num_nodes, num_nodes))
    for edge in run_reference_sql("ticker_co_mentions", any_dir):
        a = ticker_index[edge["ticker_a"]]
        b = ticker_index[edge["ticker_b"]]
        weights[a, b] = weights[b, a] = edge["shared_count"]
    out_weights = np.where(weights.any(axis=0), weights, 1)
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * out_weights / out_weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    actual = sorted(
        analyses.ticker_centrality(spark, any_dir).collect(),
        key=lambda row: ticker_index[row.ticker],
    )
    assert [row.neighbor_count for row in actual] == list(
        np.count_nonzero(weights, axis=0)
    )
    assert [row.centrality for row in actual] == pytest.approx(ranks, rel=4e-5)
    assert sum(row.centrality for row in actual) == pytest.approx(1)


def test_adjusted_effects_solve_ridge_regression(spark, any_dir):
    rows = [
        (row["ticker"], row["source_name"], row["sentiment_score"])
        for row in run_reference_sql("dated_store", any_dir)
    ]
    complete_rows = [row for row in rows if None not in row]
    mean = np.mean([score for *_, score in complete_rows])
    actual = {
        (row.entity_kind, row.entity): row
        for row in analyses.source_adjusted_sentiment(spark, any_dir).collect()
    }

    residuals = defaultdict(list)
    for ticker, source, score in complete_rows:
        entities = [("ticker", ticker), ("source", source)]
        for entity in entities:
            residuals[entity].append(
                score - mean - sum(actual[key].effect for key in entities)
            )
    assert actual.keys() == residuals.keys()
    for entity, row in actual.items():
        assert (row.row_count, row.overall_mean) == (
            len(residuals[entity]),
            pytest.approx(mean),
        )
        assert abs(sum(residuals[entity]) - 10 * row.effect) <= 1e-5 * (
            row.row_count + 10
        )


def test_community_detection_recovers_synthetic_sectors(spark):
    rng = Random(2)
    sector_scores = {"A": 0.5, "B": -0.25, "C": 0.0}
    sectors = {
        score: [f"{name}{i}" for i in range(8)] for name, score in sector_scores.items()
    }
    scores = {
        ticker: score for score, tickers in sectors.items() for ticker in tickers
    } | {"ALONE": 0.1}
    articles = [
        rng.sample(tickers, 2) for tickers in sectors.values() for _ in range(40)
    ]
    articles += [["A0", "B0"], ["B1", "C1"], list(scores)[:-1], ["ALONE"]]
    mentions = [
        (f"u{i}", ticker) for i, tickers in enumerate(articles) for ticker in tickers
    ]
    rows = [
        make_store_row(seq, url=url, ticker=ticker, sentiment_score=scores[ticker])
        for seq, (url, ticker) in enumerate(mentions)
    ]

    community_rows = ticker_communities(
        create_store_df(spark, *rows, make_store_row(-1, ticker=None, url="u0"))
    ).collect()
    expected = {
        ticker: (tickers[0], 8, score, 0.0)
        for score, tickers in sectors.items()
        for ticker in tickers
    }
    actual = {
        row.ticker: (
            row.community,
            row.community_size,
            row.peer_avg_sentiment,
            row.sentiment_gap,
        )
        for row in community_rows
    }
    assert actual == expected | {"ALONE": ("ALONE", 1, None, None)}


def test_equal_weight_path_graph_is_split_with_high_modularity(spark):
    edges = [
        (*endpoints, 1.0)
        for node in range(1500)
        for endpoints in ((node, node + 1), (node + 1, node))
    ]
    membership = dict(
        find_communities(
            create_df(spark, "node int, other int, weight double", edges)
        ).collect()
    )
    internal_fraction = sum(
        membership[node] == membership[neighbor] for node, neighbor, _ in edges
    ) / len(edges)
    expected_fraction = sum(
        (degree_sum / len(edges)) ** 2
        for degree_sum in Counter(membership[node] for node, *_ in edges).values()
    )
    assert internal_fraction - expected_fraction > 0.94


def test_community_modularity_is_comparable_to_greedy_baseline(spark, data_dir):
    membership = {
        row.ticker: row.community
        for row in analyses.ticker_communities(spark, data_dir).collect()
    }
    tickers = sorted(membership)
    nodes_by_url = defaultdict(set)
    for row in run_reference_sql("dated_store", data_dir):
        if row["ticker"] is not None and (row["url"] or "").strip():
            nodes_by_url[row["url"].strip()].add(tickers.index(row["ticker"]))
    weights = np.zeros((len(tickers), len(tickers)))
    for nodes in nodes_by_url.values():
        for pair in permutations(nodes, 2):
            weights[pair] += 1 / (len(nodes) - 1)
    norm_weights = weights / weights.sum()
    modularity_matrix = norm_weights - np.outer(
        norm_weights.sum(axis=0), norm_weights.sum(axis=0)
    )

    groups = np.eye(len(tickers))
    while (gains := np.triu(groups @ modularity_matrix @ groups.T, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        groups[target] += groups[source]
        groups[source] = 0
    labels = np.array([membership[ticker] for ticker in tickers])
    assert (
        modularity_matrix[labels[:, None] == labels].sum()
        > 0.99 * np.trace(groups @ modularity_matrix @ groups.T)
        > 0.3
    )
