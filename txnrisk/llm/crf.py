"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) tagging."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnrisk.llm.texts import find_runs

OUTSIDE, BEGIN, INSIDE = range(3)

STEPS = 80
LEARNING_RATE = 0.5
PENALTY = 0.3
# Training tokens are split into sequences of this length and processed as one vectorised batch.
CHAIN_TOKENS = 64

_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores tag sequences using feature `weights` [tag, feature] and `transitions` [tag, next tag]."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute scores [tag, token] from features [template, token]. Scores are relative, so `OUTSIDE` is 0."""
        scores = np.zeros((3, features.shape[1]))
        for template in features:
            for tag in (BEGIN, INSIDE):
                scores[tag] += self.weights[tag].take(template)
        return scores

    def _viterbi(self, emissions: np.ndarray) -> list[int]:
        """Return the best tag sequence for a run of tokens between two `OUTSIDE` tokens."""
        scores = self.transitions[OUTSIDE] + emissions[:, 0]
        backpointers = []
        for emission in emissions.T[1:]:
            path_scores = scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + emission
        tags = [(scores + self.transitions[:, OUTSIDE]).argmax()]
        for backpointer in reversed(backpointers):
            tags.append(backpointer[tags[-1]])
        return tags[::-1]

    def _contested(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that could belong to a span in the best tag sequence.

        Such a span scores at least as much as tagging its tokens `OUTSIDE`. Cumulative sums and maxima give a
        vectorised upper bound on that gain for the best span through each token.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        start_gain = (
            emissions[BEGIN:] + relative_transitions[OUTSIDE, BEGIN:, None]
        ).max(axis=0)
        cum_gain = np.cumsum(
            (
                emissions[BEGIN:]
                + relative_transitions[BEGIN:, BEGIN:].max(axis=0)[:, None]
            ).max(axis=0)
        )
        max_gain = (
            np.maximum.accumulate(start_gain - cum_gain)
            + np.maximum.accumulate(cum_gain[::-1])[::-1]
        )
        return max_gain + relative_transitions[BEGIN:, OUTSIDE].max() > -1e-3

    def decode(self, features: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        """Return the best tags with `excluded` tokens forced to `OUTSIDE`. Exact, although Viterbi skips pruned tokens."""
        emissions = self.emissions(features)
        emissions[BEGIN:, excluded] = _FORBIDDEN_SCORE
        tags = np.full(len(excluded), OUTSIDE)
        for start, end in zip(*find_runs(self._contested(emissions) & ~excluded)):
            tags[start:end] = self._viterbi(emissions[:, start:end])
        return tags

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        scores = self.emissions(features).T.reshape(-1, CHAIN_TOKENS, 3).swapaxes(0, 1)
        exp_emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = np.empty(exp_emissions.shape)
        backward = np.ones(exp_emissions.shape)
        scales = np.empty((*exp_emissions.shape[:2], 1))
        for t in range(CHAIN_TOKENS):
            unscaled = exp_emissions[t] * (
                forward[t - 1] @ exp_transitions if t else 1.0
            )
            scales[t] = unscaled.sum(axis=1, keepdims=True)
            forward[t] = unscaled / scales[t]
        transitions = np.zeros((3, 3))
        for t in range(CHAIN_TOKENS - 1, 0, -1):
            weighted_backward = exp_emissions[t] * backward[t] / scales[t]
            backward[t - 1] = weighted_backward @ exp_transitions.T
            transitions += forward[t - 1].T @ weighted_backward
        return (forward * backward).swapaxes(0, 1).reshape(
            -1, 3
        ).T, transitions * exp_transitions

    @classmethod
    def fit(
        cls, features: np.ndarray, tags: np.ndarray, n_features: int
    ) -> LinearChainCRF:
        """Maximise the L2-regularised conditional likelihood with AdaGrad. `INSIDE` can never follow `OUTSIDE`."""
        padded_idx = np.arange(-(-len(tags) // CHAIN_TOKENS) * CHAIN_TOKENS) % len(tags)
        features, tags = features.take(padded_idx, axis=1), tags[padded_idx]
        sequences = tags.reshape(-1, CHAIN_TOKENS)
        observed = np.bincount(
            (sequences[:, :-1] * 3 + sequences[:, 1:]).ravel(), minlength=9
        ).reshape(3, 3)
        model = cls(np.zeros((3, n_features)), np.zeros((3, 3)))
        model.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
        sq_grad_sums = [np.ones_like(model.weights), np.ones_like(model.transitions)]
        for _ in range(STEPS):
            marginals, expected = model.expectations(features)
            grads = [
                PENALTY * model.weights,
                expected - observed + PENALTY * model.transitions,
            ]
            grads[1][OUTSIDE, INSIDE] = 0.0
            for tag in (BEGIN, INSIDE):
                errors = marginals[tag] - (tags == tag)
                grads[0][tag] += sum(
                    np.bincount(template, errors, n_features) for template in features
                )
            for parameters, grad, sq_grad_sum in zip(
                (model.weights, model.transitions), grads, sq_grad_sums
            ):
                sq_grad_sum += grad**2
                parameters -= LEARNING_RATE * grad / np.sqrt(sq_grad_sum)
        return model
