"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized over batches of sequences.

Sequences are concatenated. `features` has one row per feature template and one column per token, and
holds the index of the active feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from firmweave.llm.batches import counts_to_offsets, parent_indices, concat_ranges


@dataclass(frozen=True)
class Crf:
    """CRF with weights `emissions[feature, tag]` and `transitions[tag, next_tag]`. Tag 0 is the start state."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence using Viterbi decoding."""
        order, steps = _time_major_order(lengths)
        # Use a (tag, token) layout so each operation runs over long contiguous rows.
        best_scores = np.ascontiguousarray(self.scores(features)[order].T)
        best_scores[:, steps[0]] += self.transitions[0][:, None]
        for prev_step, step in pairwise(steps):
            candidates = (
                best_scores[
                    :, None, prev_step.start : prev_step.start + _slice_length(step)
                ]
                + self.transitions[:, :, None]
            )
            best_scores[:, step] += candidates.max(axis=0)

        tags = np.empty(len(order), np.int64)
        next_tags = np.empty(0, np.int64)
        for step in reversed(steps):
            best_scores[
                :, step.start : step.start + len(next_tags)
            ] += self.transitions[:, next_tags]
            tags[order[step]] = next_tags = best_scores[:, step].argmax(axis=0)
        return tags

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and tag, excluding transitions."""
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.emissions.dtype
        )
        for feature_ids in features:
            scores += self.emissions.take(feature_ids, axis=0)
        return scores


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    allowed: np.ndarray,
    epochs: int = 12,
    batch_size: int = 256,
) -> Crf:
    """Maximize the likelihood of `tags` with AdaGrad. `allowed[tag, next_tag]` is the mask of valid transitions."""
    crf = Crf(
        np.zeros((feature_count, len(allowed)), np.float32),
        np.where(allowed, 0, -np.inf).astype(np.float32),
    )
    offsets = counts_to_offsets(lengths)
    prev_tags = np.roll(tags, 1)
    prev_tags[offsets[:-1]] = 0
    minibatches = []
    for batch_start in range(0, len(lengths), batch_size):
        order, steps = _time_major_order(
            lengths[batch_start : batch_start + batch_size]
        )
        minibatches.append((offsets[batch_start] + order, steps))

    parameters = (crf.emissions, crf.transitions)
    grad_sq_sums = [np.ones_like(parameter) for parameter in parameters]
    for token_indices, steps in minibatches * epochs:
        batch_features = features[:, token_indices]
        score_grad, transition_grad = _forward_backward(crf, batch_features, steps)
        score_grad[np.arange(len(token_indices)), tags[token_indices]] -= 1
        np.subtract.at(
            transition_grad, (prev_tags[token_indices], tags[token_indices]), 1
        )
        emission_grad = [
            np.bincount(
                batch_features.ravel(),
                np.tile(tag_grad, len(batch_features)),
                feature_count,
            )
            for tag_grad in score_grad.T
        ]
        for parameter, gradient, grad_sq_sum in zip(
            parameters, (np.transpose(emission_grad), transition_grad), grad_sq_sums
        ):
            grad_sq_sum += gradient**2
            parameter -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    return crf


def _forward_backward(
    crf: Crf, features: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the scaled forward-backward algorithm."""
    scores = crf.scores(features).astype(np.float64)
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(crf.transitions, dtype=np.float64)
    forward = np.empty_like(exp_emissions)
    scale = np.empty((len(exp_emissions), 1))
    for prev_step, step in pairwise([None, *steps]):
        unscaled = exp_emissions[step] * (
            forward[prev_step][: _slice_length(step)] @ exp_transitions
            if prev_step
            else exp_transitions[0]
        )
        scale[step] = unscaled.sum(axis=1, keepdims=True)
        forward[step] = unscaled / scale[step]

    backward = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    for step, prev_step in pairwise(reversed(steps)):
        message = exp_emissions[step] * backward[step] / scale[step]
        backward[prev_step][: _slice_length(step)] = message @ exp_transitions.T
        expected_counts += exp_transitions * (
            forward[prev_step][: _slice_length(step)].T @ message
        )
    marginals = forward * backward
    expected_counts[0] += marginals[steps[0]].sum(axis=0)
    return marginals, expected_counts


def _time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices in time-major order, and the slice for each time step.

    Longer sequences come first within a step, so those that continue form a prefix of the previous step.
    """
    starts = counts_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = starts[
        concat_ranges(np.zeros_like(step_sizes), step_sizes)
    ] + parent_indices(step_sizes)
    return order, [
        slice(*bounds) for bounds in pairwise(counts_to_offsets(step_sizes).tolist())
    ]


def _slice_length(step: slice) -> int:
    return step.stop - step.start
