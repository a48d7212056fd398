"""A linear-chain conditional random field with binary (0/1) labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from oddsmith.llm.words import lengths_to_offsets

UNLABELLED = -1


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF that scores a label sequence by its emissions and transitions.

    Each item labelled 1 has the emission score ``features @ weights``. Sequences are passed as
    concatenated feature rows, together with the length of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's best labels using Viterbi decoding. Ties resolve to label 0."""
        emissions = (features * self.weights).sum(axis=1).tolist()
        offsets = lengths_to_offsets(lengths).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in zip(offsets, offsets[1:]):
            if start == end:
                continue
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                paths_to_0 = score_0 + trans_00, score_1 + trans_10
                paths_to_1 = score_0 + trans_01, score_1 + trans_11
                backpointers.append(
                    (paths_to_0[1] > paths_to_0[0], paths_to_1[1] > paths_to_1[0])
                )
                score_0 = max(paths_to_0)
                score_1 = max(paths_to_1) + emission
            labels[end - 1] = score_1 > score_0
            for t in range(end - 2, start - 1, -1):
                labels[t] = backpointers[t - start][labels[t + 1]]
        return np.array(labels, bool)

    def fitted(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        steps: int = 100,
        l2_penalty: float = 1.0,
    ) -> ChainCrf:
        """Return a model fitted to short, partially labelled sequences using AdaGrad.

        The likelihood marginalises over ``UNLABELLED`` items. A Gaussian prior with precision
        ``l2_penalty`` regularises every parameter towards its current value, so parameters with no
        training signal are unchanged.
        """
        if not len(labels):
            return self
        mask = np.arange(lengths.max()) < lengths[:, None]
        allowed = np.stack([labels != 1, labels != 0], axis=1)
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        parameters = prior.copy()
        grad_sq_sum = np.ones(len(prior))
        model = self
        for _ in range(steps):
            potentials = np.exp(
                np.outer(np.clip(features @ model.weights, -30, 30), [0, 1])
            )
            observed = model._expected_counts(features, potentials * allowed, mask)
            expected = model._expected_counts(features, potentials, mask)
            gradient = observed - expected - l2_penalty * (parameters - prior)
            grad_sq_sum += gradient**2
            parameters = parameters + gradient / np.sqrt(grad_sq_sum)
            model = ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
        return model

    def _expected_counts(
        self, features: np.ndarray, potentials: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Run forward-backward on all sequences for expected feature sums and transition counts."""
        padded = np.ones((*mask.shape, 2))
        trans = np.exp(self.transitions)
        padded[mask] = potentials
        forward = _normalise_pairs(padded)
        backward = np.ones_like(padded)
        trans_counts = np.zeros((2, 2))
        for t in range(1, mask.shape[1]):
            forward[:, t] = _normalise_pairs(forward[:, t - 1] @ trans * padded[:, t])
        for t in range(mask.shape[1] - 1, 0, -1):
            active = mask[:, t]
            prefix = forward[active, t - 1]
            suffix = padded[active, t] * backward[active, t]
            message = suffix @ trans.T
            trans_counts += trans * (
                (prefix / (prefix * message).sum(axis=1, keepdims=True)).T @ suffix
            )
            backward[active, t - 1] = _normalise_pairs(message)
        positive_marginals = _normalise_pairs(forward[mask] * backward[mask])[:, 1]
        return np.concatenate([positive_marginals @ features, trans_counts.ravel()])


def _normalise_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
