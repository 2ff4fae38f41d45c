"""A second-order factorization machine (Rendle, 2010) for binary labels and sparse binary features."""

from dataclasses import dataclass

import numpy as np

_RATE = 0.1
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.99
_EPSILON = 1e-3
_STEPS_PER_ROUND = 50
_POWER_STEPS = 12
_SEED_FEATURES = 8
_SEED_LENGTH = 1.0


@dataclass(frozen=True)
class Examples:
    """`count` examples in sparse COO format: example `rows[i]` has feature `features[i]`. Pairs are unique."""

    count: int
    rows: np.ndarray
    features: np.ndarray

    def sum_by_row(self, feature_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, feature_values[self.features], self.count)

    def sum_by_feature(self, row_values: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(self.features, row_values[self.rows], n_features)

    def restricted(self, feature_mask: np.ndarray) -> "Examples":
        """Return the examples with only the features selected by `feature_mask`, reindexed from 0."""
        entry_mask = feature_mask[self.features]
        return Examples(
            self.count,
            self.rows[entry_mask],
            (np.cumsum(feature_mask) - 1)[self.features[entry_mask]],
        )

    def thinned(self, dropout: float, rng: np.random.Generator) -> "Examples":
        """Apply feature dropout, with each example's rate drawn uniformly between 0 and `dropout`."""
        entry_mask = (
            rng.random(len(self.rows)) >= rng.uniform(0, dropout, self.count)[self.rows]
        )
        return Examples(self.count, self.rows[entry_mask], self.features[entry_mask])


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of the `bias`, the feature `weights` and the pairwise dot products of `factors`."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: Examples) -> np.ndarray:
        return self._forward(examples)[0]

    def in_use(self) -> np.ndarray:
        """Return a mask of the features with a nonzero weight or factor."""
        return (self.weights != 0) | self.factors.any(axis=0)

    def restricted(self, feature_mask: np.ndarray) -> "FactorizationMachine":
        """Return the model with only the features selected by `feature_mask`, reindexed from 0."""
        return FactorizationMachine(
            self.bias, self.weights[feature_mask], self.factors[:, feature_mask]
        )

    def gradient(
        self, examples: Examples, labels: np.ndarray
    ) -> "FactorizationMachine":
        """Compute the gradient of the total logistic loss with respect to each parameter."""
        predictions, factor_sums = self._forward(examples)
        errors = predictions - labels
        n_features = len(self.weights)
        weight_grad = examples.sum_by_feature(errors, n_features)
        sum_grad = np.reshape(
            [
                examples.sum_by_feature(errors * total, n_features)
                for total in factor_sums
            ],
            self.factors.shape,
        )
        return FactorizationMachine(
            errors.sum(), weight_grad, sum_grad - self.factors * weight_grad
        )

    @classmethod
    def fit(
        cls,
        examples: Examples,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
        penalty: float,
        dropout: float,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimise the logistic loss with full-batch Adam.

        Feature selection relies solely on L1 regularisation of the weights and factors, with strength `penalty`. An
        inactive feature stays at 0 unless one of its gradients exceeds the penalty, so each round screens all features
        once and then optimises only the active set. Factor entries cannot move away from 0 individually, so all-zero
        factors are initialised on the features whose interactions best explain the residuals, regardless of their
        individual effects.

        Highly correlated features would split one weight between them, leaving each too weak on its own. To prevent
        this, every step resamples feature dropout with `thinned` (Wager, Wang and Liang, 2013).
        """
        prior_log_odds = np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        )
        rng = np.random.default_rng(seed)
        model = cls(
            float(prior_log_odds), np.zeros(n_features), np.zeros((rank, n_features))
        )
        for step in range(
            0, steps if n_features and len(set(labels)) > 1 else 0, _STEPS_PER_ROUND
        ):
            if step in (_STEPS_PER_ROUND, 3 * _STEPS_PER_ROUND):
                residuals = labels - model.probabilities(examples)
                for factor_idx in np.flatnonzero(~model.factors.any(axis=1))[
                    : (rank + 1) // 2
                ]:
                    model.factors[factor_idx] = _find_best_factor(
                        examples, residuals, n_features, rng
                    )
            grads = model.gradient(examples.thinned(dropout, rng), labels)
            is_active = model.in_use() | (
                np.abs([grads.weights, *grads.factors]).max(axis=0) > penalty
            )
            updated = model.restricted(is_active)._descend(
                examples.restricted(is_active), labels, penalty, dropout, rng
            )
            model.weights[is_active], model.factors[:, is_active] = (
                updated.weights,
                updated.factors,
            )
            model = cls(updated.bias, model.weights, model.factors)
        return model

    def _descend(
        self,
        examples: Examples,
        labels: np.ndarray,
        penalty: float,
        dropout: float,
        rng: np.random.Generator,
    ) -> "FactorizationMachine":
        """Run one round of Adam steps, each followed by L1 soft-thresholding."""
        params = self._flat()
        weights, factors = np.split(params[1:], [len(self.weights)])
        factors = factors.reshape(self.factors.shape)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, _STEPS_PER_ROUND + 1):
            model = FactorizationMachine(params[0], weights, factors)
            gradient = model.gradient(examples.thinned(dropout, rng), labels)._flat()
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
            step_sizes = _RATE / (
                np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + _EPSILON
            )
            params -= step_sizes * first_moment
            params[1:] -= np.clip(
                params[1:], -penalty * step_sizes[1:], penalty * step_sizes[1:]
            )
        return FactorizationMachine(float(params[0]), weights, factors)

    def _flat(self) -> np.ndarray:
        return np.concatenate([[self.bias], self.weights, self.factors.ravel()])

    def _forward(self, examples: Examples) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and each factor's per-example sum.

        The pairwise interaction term is computed as (square of sum - sum of squares) / 2.
        """
        factor_sums = [examples.sum_by_row(factor) for factor in self.factors]
        linear_terms = examples.sum_by_row(
            self.weights - (self.factors**2).sum(axis=0) / 2
        )
        log_odds = self.bias + linear_terms + sum(total**2 for total in factor_sums) / 2
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums


def _find_best_factor(
    examples: Examples, residuals: np.ndarray, n_features: int, rng: np.random.Generator
) -> np.ndarray:
    """Find a sparse factor whose interactions correlate most strongly with `residuals`.

    Uses truncated power iteration (Yuan and Zhang, 2013), considering all features at every step. The interaction
    matrix is only used in matrix-vector products and is never materialized.
    """
    factor = rng.normal(size=n_features)
    diagonal = examples.sum_by_feature(residuals, n_features)
    for top_k in (
        np.geomspace(n_features, min(_SEED_FEATURES, n_features), _POWER_STEPS)
        .round()
        .astype(int)
    ):
        product = (
            examples.sum_by_feature(residuals * examples.sum_by_row(factor), n_features)
            - diagonal * factor
        )
        # Adding the current factor favours directions that decrease the loss over those that increase it.
        factor = _normalize(product) + _normalize(factor)
        factor[np.argpartition(np.abs(factor), -top_k)[:-top_k]] = 0
    return _SEED_LENGTH * _normalize(factor)


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)
