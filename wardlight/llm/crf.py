"""A linear-chain conditional random field (CRF), vectorized over batches of token sequences.

Tags follow the BIO scheme: tag 0 is outside any span, and tags 2k + 1 and 2k + 2 begin and continue a
span of type k. Sequences are concatenated, and `features[f, i]` is the id of token i's f-th feature.
"""

from dataclasses import dataclass

import numpy as np

from wardlight.llm.batches import sizes_to_offsets, ranges, find_run_starts

OUTSIDE_TAG = 0

_FORBIDDEN_TRANSITION_SCORE = -1e4
# Long sequences are split into chunks of about this many tokens, which are decoded as a batch.
_WINDOW_SIZE = 64
_BATCH_SIZE = 32
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.003


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterized by `weights[feature, tag]` and `transitions[previous_tag, tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict each token's tag, splitting long sequences where the outside tag has the largest margin."""
        emissions = self.emissions(features)
        n_windows = np.maximum(np.diff(offsets) // _WINDOW_SIZE - 1, 0)
        window_starts = (
            np.repeat(offsets[:-1], n_windows)
            + ranges(np.ones_like(n_windows), n_windows) * _WINDOW_SIZE
        )
        scores_by_tag = np.ascontiguousarray(emissions.T)
        outside_margin = scores_by_tag[OUTSIDE_TAG] - scores_by_tag[
            OUTSIDE_TAG + 1 :
        ].max(axis=0)
        split_points = window_starts + outside_margin[
            window_starts[:, None] + np.arange(_WINDOW_SIZE)
        ].argmax(axis=1)
        return viterbi_decode(
            emissions, self.transitions, np.union1d(offsets, split_points)
        )


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for each sequence, using `OUTSIDE_TAG` as the start state."""
    steps = _token_indices_by_step(offsets)
    scores = []
    for tokens in steps:
        incoming_scores = transitions[OUTSIDE_TAG][:, None]
        if scores:
            incoming_scores = (
                scores[-1][:, None, : len(tokens)] + transitions[:, :, None]
            ).max(axis=0)
        scores.append(np.add(incoming_scores, emissions[tokens].T, order="C"))
    tags = np.zeros(len(emissions), np.int64)
    next_tags = np.zeros(0, np.int64)
    for tokens, score in zip(reversed(steps), reversed(scores)):
        score[:, : len(next_tags)] += transitions[:, next_tags]
        tags[tokens] = next_tags = score.argmax(axis=0)
    return tags


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts using forward-backward."""
    steps = _token_indices_by_step(offsets)
    exp_transitions = np.exp(transitions.astype(float))
    exp_emissions = np.exp(
        (emissions - emissions.max(axis=1, keepdims=True)).astype(float)
    )
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    scale = np.empty((len(exp_emissions), 1))
    for step, tokens in enumerate(steps):
        unnormalized = exp_emissions[tokens] * (
            forward[tokens - 1] @ exp_transitions
            if step
            else exp_transitions[OUTSIDE_TAG]
        )
        scale[tokens] = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens] = unnormalized / scale[tokens]
    expected_counts = np.zeros_like(exp_transitions)
    for tokens in reversed(steps[1:]):
        weighted_backward = exp_emissions[tokens] * backward[tokens] / scale[tokens]
        backward[tokens - 1] = weighted_backward @ exp_transitions.T
        expected_counts += forward[tokens - 1].T @ weighted_backward * exp_transitions
    probabilities = forward * backward
    expected_counts[OUTSIDE_TAG] += probabilities[steps[0]].sum(axis=0)
    return probabilities, expected_counts


def train_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_span_types: int,
    epochs: int = 3,
) -> LinearChainCRF:
    """Train a CRF by maximizing the L2-regularized conditional log-likelihood with AdaGrad."""
    n_tags = 2 * n_span_types + 1
    from_tag, to_tag = np.indices((n_tags, n_tags))
    allowed = (
        (to_tag % 2 == 1)
        | (to_tag == OUTSIDE_TAG)
        | (from_tag == to_tag)
        | (from_tag == to_tag - 1)
    )
    model = LinearChainCRF(
        np.zeros((n_features, n_tags), np.float32),
        np.where(allowed, 0, _FORBIDDEN_TRANSITION_SCORE).astype(np.float32),
    )
    weight_sq_grads = np.full_like(model.weights, 0.1)
    transition_sq_grads = np.full_like(model.transitions, 0.1)
    sizes = np.diff(offsets)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(sizes))
        for batch_start in range(0, len(order), _BATCH_SIZE):
            batch = order[batch_start : batch_start + _BATCH_SIZE]
            tokens = ranges(offsets[batch], sizes[batch])
            batch_offsets = sizes_to_offsets(sizes[batch])
            batch_features = features[:, tokens]
            true_tags = tags[tokens]
            emission_grads, transition_grads = compute_marginals(
                model.emissions(batch_features), model.transitions, batch_offsets
            )
            emission_grads[np.arange(len(true_tags)), true_tags] -= 1
            previous_tags = np.roll(true_tags, 1)
            previous_tags[batch_offsets[:-1]] = OUTSIDE_TAG
            np.subtract.at(transition_grads, (previous_tags, true_tags), 1)
            feature_order = np.argsort(batch_features, axis=None)
            starts = find_run_starts(batch_features.ravel()[feature_order])
            weight_grads = np.add.reduceat(
                emission_grads[feature_order % len(true_tags)], starts
            )
            _apply_adagrad_update(
                model.weights,
                weight_sq_grads,
                batch_features.ravel()[feature_order[starts]],
                weight_grads,
            )
            _apply_adagrad_update(
                model.transitions,
                transition_sq_grads,
                allowed,
                transition_grads[allowed],
            )
    return model


def _apply_adagrad_update(
    params: np.ndarray, sq_grads: np.ndarray, index: np.ndarray, grads: np.ndarray
) -> None:
    grads = grads + _WEIGHT_DECAY * params[index]
    sq_grads[index] += grads**2
    params[index] -= _LEARNING_RATE * grads / np.sqrt(sq_grads[index])


def _token_indices_by_step(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step, ordered by descending sequence length."""
    sizes = np.diff(offsets)
    starts = offsets[np.argsort(-sizes, kind="stable")]
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))
    return [starts[:count] + step for step, count in enumerate(active_counts) if count]
