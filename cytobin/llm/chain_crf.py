"""A binary linear-chain conditional random field (CRF), evaluated on a batch of concatenated chains."""

from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 30.0


def _forward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each item's label probabilities given its chain up to and including that item.

    The cumulative product of the items' 2 x 2 matrices is a parallel prefix scan, so a chain of n items takes
    log n vectorized steps. Transitions are uniform where `is_start` is set, which keeps the chains independent.
    """
    products = np.where(is_start, 1.0, transitions[:, :, None]) * emissions
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(initial=0)
    stride = 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0] / products[0].sum(axis=0)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF whose `weights` map features to the log odds of label 1 and whose `transitions` score adjacent labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each item's probability of label 1 and the expected transition counts."""
        odds = np.exp(
            np.clip(
                features @ self.weights.astype(features.dtype),
                -_MAX_LOG_ODDS,
                _MAX_LOG_ODDS,
            )
        )
        emissions = np.stack([np.ones(len(odds)), odds])
        transitions = np.exp(self.transitions)
        forward = _forward(emissions, transitions, is_start)
        backward = _forward(
            emissions[:, ::-1], transitions.T, np.roll(is_start, -1)[::-1]
        )[:, ::-1]
        unary = forward * backward / emissions
        non_start_idx = np.flatnonzero(~is_start)
        pairwise = (
            forward[:, None, non_start_idx - 1]
            * transitions[:, :, None]
            * backward[None, :, non_start_idx]
        )
        return unary[1] / unary.sum(axis=0), (pairwise / pairwise.sum(axis=(0, 1))).sum(
            axis=2
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
        l2: float,
        n_steps: int,
    ) -> "ChainCrf":
        """Maximize the L2-regularized conditional log-likelihood with resilient propagation (Rprop)."""

        def build_model(params: np.ndarray) -> "ChainCrf":
            return cls(params[:-4], params[-4:].reshape(2, 2))

        non_start_idx = np.flatnonzero(~is_start)
        observed = np.bincount(
            2 * labels[non_start_idx - 1] + labels[non_start_idx], minlength=4
        )
        params, direction = np.zeros((2, features.shape[1] + 4))
        step_size = np.full(len(params), 0.05)
        for _ in range(n_steps):
            probs, expected = build_model(params).marginals(features, is_start)
            gradient = np.append(
                (labels - probs).astype(features.dtype) @ features,
                observed - expected.ravel(),
            )
            gradient_sign = np.sign(gradient - l2 * params)
            agreement = gradient_sign * direction
            step_size = np.minimum(
                step_size * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0),
                1.0,
            )
            direction = np.where(agreement < 0, 0.0, gradient_sign)
            params = params + step_size * direction
        return build_model(params)
