"""A toxicity classifier regularised to give similar scores regardless of the identity group mentioned.

The model is a logistic regression on hashed word and prefix features. Toxic text often names its targets, so
such a model would learn to flag the identity terms themselves. Each labelled sentence with an identity term is
therefore paired with counterfactuals that name other groups, and the squared logit difference is added to the
loss (counterfactual logit pairing, Garg et al., 2019).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, log, when

from tickertone.llm.arrays import (
    SPACE,
    combine,
    to_normalized_code_points,
    find_true_runs,
    window_hashes,
    word_hashes,
)
from tickertone.llm.optimize import dot, minimize
from tickertone.llm.runtime import (
    Batches,
    Columns,
    add_columns,
    as_bytes,
    as_strings,
    keep,
    map_batches,
    sample_by_hash,
)
from tickertone.operators.scaling import first_per_key, shuffled
from tickertone.scratch import materialize_with_metrics

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "european",
        "american",
        "mexican",
        "chinese",
        "indian",
    ),
    (
        "asians",
        "africans",
        "arabs",
        "latinos",
        "europeans",
        "americans",
        "mexicans",
        "indians",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "homosexual",
        "heterosexual",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

_PREFIX_LENGTHS = range(3, 11)
_FEATURE_BITS = 40
# Feature selection thresholds: G-test significance at p = 0.01, and a minimum effect size.
_MIN_G_STATISTIC = 6.63
_MIN_LOG_RATIO = 1.0
# The G statistic at which an association is 50% likely to be real, allowing for multiple testing.
_EVIDENCE_MIDPOINT = 14
_MINHASH_SHINGLE_WORDS = 8
_SENTENCE = re.compile(r"[^.!?\n]+")

IdentityGroups = Sequence[Sequence[str]]


def _extract_word_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every word and word prefix occurrence."""
    code_points, text_offsets, _ = to_normalized_code_points(texts, 1)
    starts, ends = find_true_runs(code_points != SPACE)
    positions = np.arange(len(code_points)) - np.repeat(
        np.append(0, starts), np.diff(starts, prepend=0, append=len(code_points))
    )
    prefix_sums = combine(code_points, positions).cumsum()
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    features = [(text_indices, ~(prefix_sums[ends - 1] - prefix_sums[starts - 1]))]
    for prefix_length in _PREFIX_LENGTHS:
        long_enough = ends - starts >= prefix_length
        text_indices = text_indices[long_enough]
        starts = starts[long_enough]
        ends = ends[long_enough]
        features.append(
            (
                text_indices,
                prefix_sums[starts + prefix_length - 1] - prefix_sums[starts - 1],
            )
        )
    text_indices, hashes = map(np.concatenate, zip(*features))
    return text_indices, (hashes >> (64 - _FEATURE_BITS)).astype(np.int64)


def _distinct_per_text(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> pa.ListArray:
    pairs = np.sort(text_indices << _FEATURE_BITS | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs, np.arange(num_texts + 1) << _FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pairs & ((1 << _FEATURE_BITS) - 1)
    )


def _vectorize(vocabulary: np.ndarray, texts: Sequence[str]) -> pa.ListArray:
    """Return the ``vocabulary`` indices of the features in each text."""
    text_indices, features = _extract_word_features(texts)
    vocab_indices = (
        pc.index_in(features, pa.array(vocabulary, pa.int64())).fill_null(-1).to_numpy()
    )
    return _distinct_per_text(
        text_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0], len(texts)
    )


class _SparseBinaryMatrix:
    """A sparse binary matrix built from the non-zero column indices of each row."""

    def __init__(self, indices_by_row: pa.Array | pa.ChunkedArray) -> None:
        self._rows = pc.list_parent_indices(indices_by_row).to_numpy()
        self._columns = pc.list_flatten(indices_by_row).to_numpy()
        self._height = len(indices_by_row)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._height)

    def transposed_times(self, values: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], num_columns)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return _sigmoid(
            self.bias
            + _SparseBinaryMatrix(_vectorize(self.vocabulary, texts)).times(
                self.weights
            )
        )


def swap_identities(
    sentence: str, groups: IdentityGroups = IDENTITY_TERMS
) -> Iterator[str]:
    """Yield every lowercase variant of the sentence with one identity term replaced by another from its group."""
    lowered = sentence.lower()
    words = set(re.findall(r"\w+", lowered))
    for group in groups:
        for term in words.intersection(group):
            yield from (
                re.sub(rf"\b{term}\b", replacement, lowered)
                for replacement in group
                if replacement != term
            )


def _generate_counterfactuals(
    vocabulary: np.ndarray, groups: IdentityGroups, batches: Batches
) -> Iterator[Columns]:
    """Yield the features removed and added by each identity swap that changes a sentence's feature vector."""
    terms = {term for group in groups for term in group}
    term_pattern = rf"(?i)\b(?:{'|'.join(sorted(terms))})\b"
    for batch in batches:
        texts = batch.column("text")
        for text in (
            as_strings(texts.filter(pc.match_substring_regex(texts, term_pattern)))
            if terms
            else []
        ):
            pairs = [
                (sentence, variant)
                for sentence in set(_SENTENCE.findall(text))
                for variant in swap_identities(sentence, groups)
            ]
            if pairs:
                before, after = (
                    map(set, _vectorize(vocabulary, sentences).to_pylist())
                    for sentences in zip(*pairs)
                )
                changes = [
                    (sorted(old - new), sorted(new - old))
                    for old, new in zip(before, after)
                    if old != new
                ]
                yield [lost for lost, _ in changes], [gained for _, gained in changes]


def _compute_minhashes(texts: pa.Array) -> Columns:
    """Compute one MinHash per text over its word shingles. Near-duplicates usually share the same value."""
    hashes, counts = word_hashes(as_bytes(texts))
    hashes_by_text = np.split(hashes, counts.cumsum()[:-1])
    return [
        [
            (
                int(window_hashes(words, min(len(words), _MINHASH_SHINGLE_WORDS)).min())
                >> 1
                if len(words)
                else 0
            )
            for words in hashes_by_text
        ]
    ]


def _count_features_by_class(batches: Batches) -> Iterator[Columns]:
    """Yield each feature's toxic and total document frequency per batch."""
    for batch in batches:
        text_features = _distinct_per_text(
            *_extract_word_features(as_strings(batch.column("text"))), batch.num_rows
        )
        features, inverse, counts = np.unique(
            text_features.values, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            inverse,
            batch.column("toxic").to_numpy()[
                pc.list_parent_indices(text_features).to_numpy()
            ],
        )
        yield features, toxic_counts.astype(np.int64), counts


def _select_features(
    examples: DataFrame, num_toxic: int, num_total: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxic texts (by G-test) and their regularisation scales.

    A larger scale means a weaker penalty. The scale grows with a feature's log-count ratio between the classes
    (after Wang and Manning, 2012) and with the probability that the association is real. It grows steeply so
    that the many weak features of a long non-toxic text do not outweigh a single insult.
    """
    if not 0 < num_toxic < num_total:
        return np.empty(0, np.int64), np.empty(0)
    counts = map_batches(
        examples, _count_features_by_class, "feature long, toxic long, texts long"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    toxic_freq = col("toxic")
    doc_freq = col("texts")
    contingency_cells = (
        (toxic_freq, doc_freq * num_toxic),
        (doc_freq - toxic_freq, doc_freq * (num_total - num_toxic)),
        (num_toxic - toxic_freq, (num_total - doc_freq) * num_toxic),
        (
            num_total - num_toxic - doc_freq + toxic_freq,
            (num_total - doc_freq) * (num_total - num_toxic),
        ),
    )
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed * num_total / margins)).otherwise(0)
        for observed, margins in contingency_cells
    )
    toxic_rate = num_toxic / num_total
    log_ratio = log((toxic_freq + toxic_rate) / num_toxic) - log(
        (doc_freq - toxic_freq + 1 - toxic_rate) / (num_total - num_toxic)
    )
    feature_stats = counts.select(
        "feature", g_statistic.alias("evidence"), log_ratio.alias("ratio")
    )
    significant = feature_stats.filter(
        (col("evidence") >= _MIN_G_STATISTIC) & (col("ratio") >= _MIN_LOG_RATIO)
    )
    top_features = (
        significant.orderBy(desc("evidence"), "feature").limit(max_features).toArrow()
    )
    confidence = _sigmoid(
        (top_features["evidence"].to_numpy() - _EVIDENCE_MIDPOINT) / 2
    )
    return top_features["feature"].to_numpy(), top_features[
        "ratio"
    ].to_numpy() ** 3 / 10 * np.sqrt(confidence)


def _fit(
    texts: pa.Table,
    swaps: pa.Table,
    scales: np.ndarray,
    fairness: float,
    l2_penalty: float,
) -> np.ndarray:
    """Fit the model and return the weights followed by the bias. Each weight is penalised in units of its scale."""
    features = _SparseBinaryMatrix(texts["features"])
    lost = _SparseBinaryMatrix(swaps["lost"])
    gained = _SparseBinaryMatrix(swaps["gained"])
    labels = texts["toxic"].to_numpy()
    text_counts = texts["count"].to_numpy()
    swap_counts = swaps["count"].to_numpy()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = parameters[:-1]
        bias = parameters[-1]
        num_features = len(scales)
        logits = bias + features.times(raw_weights * scales)
        logit_diffs = gained.times(raw_weights * scales) - lost.times(
            raw_weights * scales
        )
        errors = text_counts * (_sigmoid(logits) - labels)
        pairing_grads = fairness * swap_counts * logit_diffs
        loss = dot(text_counts, np.logaddexp(0, logits) - labels * logits)
        loss += (
            dot(pairing_grads, logit_diffs) + l2_penalty * dot(raw_weights, raw_weights)
        ) / 2
        gradient = features.transposed_times(errors, num_features)
        gradient = (
            gradient
            + gained.transposed_times(pairing_grads, num_features)
            - lost.transposed_times(pairing_grads, num_features)
        )
        # A pseudo-example with no features and a label of 0.25 keeps the bias finite when a class is missing.
        loss += np.logaddexp(0, bias) - bias / 4
        return loss, np.append(
            gradient * scales + l2_penalty * raw_weights,
            errors.sum() + _sigmoid(bias) - 1 / 4,
        )

    return minimize(objective, len(scales) + 1, tolerance=1e-8) * np.append(scales, 1)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2_000,
    fairness: float = 1.0,
    l2_penalty: float = 1.0,
    identity_terms: IdentityGroups = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Uses at most ``max_examples`` documents, sampled by id hash, and at most as many distinct identity swaps.
    Spark vectorises them over the top ``max_features`` features, and only those vectors are collected to the
    driver. ``fairness`` is the weight of a swap relative to a labelled text; 0 disables logit pairing.

    Null ids and labels are ignored, and null text is treated as empty. Duplicates and near-duplicates with the
    same label count once, so the model does not learn the harmless words of a frequently copied text. An id with
    conflicting labels is treated as toxic. Without toxic examples, every text scores below 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).filter(col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = valid_labels.join(
        shuffled(docs.select("doc_id")), "doc_id", "left_semi"
    )
    sampled_labels = sample_by_hash(
        valid_labels, max_examples, col("doc_id"), "doc_id", "toxic"
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = first_per_key(
        add_columns(examples, ["text"], _compute_minhashes, "family long"),
        ["family", "toxic"],
        ["text"],
    )
    examples, metrics = materialize_with_metrics(
        examples, keep, toxic=count_if(col("toxic") == 1), total=count("*")
    )
    vocabulary, scales = _select_features(
        examples, metrics["toxic"], metrics["total"], max_features
    )

    vectorized = add_columns(
        examples,
        ["text"],
        lambda text: [_vectorize(vocabulary, as_strings(text))],
        "features array<int>",
    )
    generate_swaps = partial(_generate_counterfactuals, vocabulary, identity_terms)
    swaps = map_batches(examples, generate_swaps, "lost array<int>, gained array<int>")
    texts = (
        vectorized.groupBy("features", "toxic")
        .count()
        .orderBy("features", "toxic")
        .limit(max_examples)
    )
    swaps = (
        swaps.groupBy("lost", "gained")
        .count()
        .orderBy(desc("count"), "lost", "gained")
        .limit(max_examples)
    )
    parameters = _fit(texts.toArrow(), swaps.toArrow(), scales, fairness, l2_penalty)
    return ToxicityModel(vocabulary, parameters[:-1], float(parameters[-1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted``, 1 if ``score`` >= 0.5.

    Null and empty texts score the same as a text with no known features. Rows are scored independently,
    including duplicates, with no shuffle. Output columns overwrite input columns of the same name.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        scores = model.scores(as_strings(texts))
        return scores, (scores >= 0.5).astype(np.int32)

    return add_columns(docs, ["text"], predict_batch, "score double, predicted int")
