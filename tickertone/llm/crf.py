"""Linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO sequence tagging."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickertone.llm.arrays import group_start_offsets
from tickertone.llm.optimize import dot, minimize

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURE_BITS = 20


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with per-tag weights for hashed features and a tag transition matrix.

    Each token is a row of feature indices. Sequences are implicitly padded with an OUTSIDE token at both ends.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict the most likely tags for concatenated sequences of the given ``lengths``.

        If a token's OUTSIDE score leads by more than its two transitions can offset, it is OUTSIDE on the best
        path regardless of its neighbours. This prunes most tokens, and Viterbi decodes the remaining spans.
        """
        scores = sum(self.weights.take(column, axis=0) for column in features.T)
        max_gains = (self.transitions - self.transitions[:, [OUTSIDE]]).max(axis=0)
        max_gains += (self.transitions - self.transitions[OUTSIDE]).max(axis=1)
        is_candidate = (scores + max_gains)[:, BEGIN:].max(axis=1) >= scores[:, OUTSIDE]
        is_span_start = is_candidate & ~np.roll(is_candidate, 1)
        is_span_start[group_start_offsets(lengths)[lengths > 0]] = True
        span_lengths = np.diff(
            np.flatnonzero(is_span_start[is_candidate]), append=is_candidate.sum()
        )
        tags = np.full(len(scores), OUTSIDE)
        tags[is_candidate] = self.viterbi(scores[is_candidate], span_lengths)
        return tags

    def viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run batched Viterbi decoding on the emission scores of non-empty sequences. Ties go to the lowest tag id."""
        best = np.empty(scores.shape)
        backpointers = np.empty(scores.shape, np.int8)
        step_rows = _row_indices_by_timestep(lengths)
        last_rows = lengths.cumsum() - 1
        for step, rows in enumerate(step_rows):
            path_scores = (
                best[rows - 1, :, None] + self.transitions
                if step
                else self.transitions[None, [OUTSIDE]]
            )
            backpointers[rows], best[rows] = (
                path_scores.argmax(axis=1),
                path_scores.max(axis=1) + scores[rows],
            )
        tags = np.empty(len(scores), np.int8)
        tags[last_rows] = (best[last_rows] + self.transitions[:, OUTSIDE]).argmax(
            axis=1
        )
        for rows in reversed(step_rows[1:]):
            tags[rows - 1] = backpointers[rows, tags[rows]]
        return tags


def _row_indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Group the row indices of concatenated sequences by timestep."""
    starts = group_start_offsets(lengths)
    step_rows = []
    while len(starts):
        step_rows.append(starts + len(step_rows))
        starts = starts[lengths > len(step_rows)]
        lengths = lengths[lengths > len(step_rows)]
    return step_rows


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run batched forward-backward. Return the log partition function, tag marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    step_rows = _row_indices_by_timestep(lengths)
    last_rows = lengths.cumsum() - 1
    alpha = np.empty_like(exp_emissions)
    beta = np.empty_like(exp_emissions)
    scales = np.empty((len(exp_emissions), 1))
    for step, rows in enumerate(step_rows):
        unscaled_alpha = (
            alpha[rows - 1] @ exp_transitions if step else exp_transitions[OUTSIDE]
        ) * exp_emissions[rows]
        scales[rows] = unscaled_alpha.sum(axis=1, keepdims=True)
        alpha[rows] = unscaled_alpha / scales[rows]
    final_scales = alpha[last_rows] @ exp_transitions[:, OUTSIDE]
    beta[last_rows] = exp_transitions[:, OUTSIDE] / final_scales[:, None]
    expected_counts = np.zeros((3, 3))
    for rows in reversed(step_rows[1:]):
        weighted_beta = exp_emissions[rows] * beta[rows] / scales[rows]
        beta[rows - 1] = weighted_beta @ exp_transitions.T
        expected_counts += exp_transitions * (alpha[rows - 1].T @ weighted_beta)
    marginals = alpha * beta
    expected_counts[OUTSIDE] += marginals[step_rows[0]].sum(axis=0)
    expected_counts[:, OUTSIDE] += marginals[last_rows].sum(axis=0)
    return (
        max_scores.sum() + np.log(scales).sum() + np.log(final_scales).sum(),
        marginals,
        expected_counts,
    )


def fit_tagger(
    features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, l2_penalty: float = 0.5
) -> Tagger:
    """Fit a CRF by maximising the log-likelihood of ``tags`` minus ``l2_penalty * ||parameters||^2 / 2``."""
    lengths = lengths[lengths > 0]
    active_features, columns = np.unique(features.T, return_inverse=True)
    one_hot = np.eye(3)[tags]
    padded_tags = np.insert(tags, np.append(0, lengths.cumsum()), OUTSIDE)
    observed_counts = np.bincount(
        3 * padded_tags[:-1] + padded_tags[1:], minlength=9
    ).reshape(3, 3)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the transitions and BEGIN/INSIDE weights. OUTSIDE is fixed at 0, as only score differences matter."""
        return parameters[:9].reshape(3, 3), parameters[9:].reshape(2, -1)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = unpack(parameters)
        scores = np.column_stack(
            [np.zeros(len(tags)), *(row[columns].sum(axis=0) for row in weights)]
        )
        log_partition, marginals, expected_counts = _forward_backward(
            scores, transitions, lengths
        )
        loss = (
            log_partition
            - (scores * one_hot).sum()
            - (transitions * observed_counts).sum()
        )
        weight_grads = [
            np.bincount(columns.ravel(), np.tile(error, len(columns)))
            for error in (marginals - one_hot).T[BEGIN:]
        ]
        gradient = np.concatenate(
            [(expected_counts - observed_counts).ravel(), *weight_grads]
        )
        return (
            loss + l2_penalty * dot(parameters, parameters) / 2,
            gradient + l2_penalty * parameters,
        )

    transitions, fitted_weights = unpack(
        minimize(objective, 9 + 2 * len(active_features), tolerance=1e-3)
    )
    weights = np.zeros((1 << FEATURE_BITS, 3), np.float32)
    weights[active_features, BEGIN:] = fitted_weights.T
    return Tagger(weights, transitions)
