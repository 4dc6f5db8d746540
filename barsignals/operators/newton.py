"""Newton solver for L2-regularized logistic regression, run inside the fitting tasks.

A fit depends on its rows only through sums. :meth:`FitState.measure` computes one shard's partial
sums and :meth:`FitState.advance` consumes their total, so shards can be local or distributed.
The models of a training set differ only in their labels and are updated as a batch.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from barsignals.settings import CONSTANT_TOLERANCE, FEATURES, SIGNAL_THRESHOLD

ONE_CLASS = "one class"
# Decision threshold in log odds; higher values produce a signal.
LOG_ODDS_THRESHOLD = np.log(SIGNAL_THRESHOLD / (1 - SIGNAL_THRESHOLD))

# Fits take about ten iterations. One that has not converged by this limit is reported as a failure.
_MAX_STEPS = 200
# Log odds are clipped here to avoid overflow in exp(). Above this value the loss grows linearly.
_MAX_LOG_ODDS = 700.0

# A model's parameters are its weights followed by its intercept. Hessians are symmetric, so only
# the packed upper triangle is transferred.
NUM_PARAMS = len(FEATURES) + 1
_PENALTY_MASK = np.append(np.ones(len(FEATURES)), 0.0)
_TRIU_INDICES = np.triu_indices(NUM_PARAMS)
PAIR_INDEX = np.zeros((NUM_PARAMS, NUM_PARAMS), dtype=int)
PAIR_INDEX[_TRIU_INDICES] = PAIR_INDEX.T[_TRIU_INDICES] = range(len(_TRIU_INDICES[0]))
_RIDGE = np.diag(_PENALTY_MASK + 1e-10)


class Shard(NamedTuple):
    """Rows in ascending order of their position, ``place``. Missing future prices are NaN."""

    place: np.ndarray
    features: np.ndarray
    close: np.ndarray
    future_prices: np.ndarray


class TrainTestData:
    """One shard's portion of a training set, split into training and test rows."""

    def __init__(self, shard: Shard, spec: dict):
        self.features, self.labels = _slice_features_and_labels(
            shard, spec, spec["train_places"]
        )
        self.test_features, self.test_labels = _slice_features_and_labels(
            shard, spec, spec["test_places"]
        )
        self.loss: _LogisticLoss | None = None


def _slice_features_and_labels(
    shard: Shard, spec: dict, bounds: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return features (n_rows, 16) and labels (n_margins, n_rows) within inclusive ``place`` bounds."""
    start = shard.place.searchsorted(bounds[0])
    stop = shard.place.searchsorted(bounds[1], "right")
    future_prices = shard.future_prices[:, spec["future_no"]]
    indices = start + np.flatnonzero(~np.isnan(future_prices[start:stop]))
    margin_factors = 1 + np.array(spec["margins"])[:, None]
    return (
        shard.features[indices],
        future_prices[indices] > shard.close[indices] * margin_factors,
    )


class _LogisticLoss:
    """The weighted logistic loss over a set of rows, with its gradient and Hessian."""

    def __init__(
        self, design: np.ndarray, labels: np.ndarray, class_weights: np.ndarray
    ):
        self.design = design
        self.signs = np.where(labels, -1.0, 1.0)
        self.weights = np.where(labels, class_weights[:, 1:], class_weights[:, :1])

    @cached_property
    def _pair_products(self) -> np.ndarray:
        return compute_pair_products(self.design)

    def _hessians(self, curvatures: np.ndarray) -> np.ndarray:
        """Compute packed Hessians. Batched models share pairwise products, so one matmul suffices."""
        if len(curvatures) > 1:
            return curvatures @ self._pair_products.T
        return ((self.design * curvatures) @ self.design.T)[_TRIU_INDICES][None]

    def at(self, theta: np.ndarray, models: np.ndarray) -> np.ndarray:
        """Evaluate the loss, gradient and upper triangle of the Hessian for each selected model."""
        selection = slice(None) if len(models) == len(theta) else models
        signs = self.signs[selection]
        weights = self.weights[selection]
        # This is the hot loop of a grid search, so arrays are reused in place.
        odds = theta[selection] @ self.design
        odds *= signs
        clip_correction = 0.0
        if odds.max(initial=0) > _MAX_LOG_ODDS:
            clip_correction = (weights * np.maximum(odds - _MAX_LOG_ODDS, 0)).sum(
                axis=1
            )
            np.minimum(odds, _MAX_LOG_ODDS, out=odds)
        np.exp(odds, out=odds)
        p_correct = np.reciprocal(1 + odds)
        residuals = np.multiply(odds, p_correct, out=odds)
        residuals *= weights
        hessian = self._hessians(residuals * p_correct)
        gradient = np.multiply(residuals, signs, out=residuals) @ self.design.T
        loss = clip_correction - np.einsum(
            "ij,ij->i", weights, np.log(p_correct, out=p_correct)
        )
        return np.concatenate([loss[:, None], gradient, hessian], axis=1)


@dataclass
class FitState:
    """Solver state for one training set. Arrays have one row per margin, unless they are per feature.

    The phases are ``count`` (class counts and feature means), ``spread`` (standard deviations),
    ``descend`` (Newton steps until no model is ``active``), ``score`` (test rows) and ``done``.
    ``spec`` is the training set's row; see :func:`fitting.fit_models`. Counts are per label, 0 and 1.
    """

    spec: dict
    phase: str = "count"
    train_classes: np.ndarray | None = None
    test_classes: np.ndarray | None = None
    test_signals: np.ndarray | None = None
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    theta: np.ndarray | None = None
    step: np.ndarray | None = None
    objective: np.ndarray | None = None
    active: np.ndarray | None = None
    converged: np.ndarray | None = None
    steps: int = 0

    @property
    def done(self) -> bool:
        return self.phase == "done"

    def failure(self, model: int) -> str | None:
        """Return the model's failure reason in a finished fit, or None if it converged."""
        if self.converged[model]:
            return None
        if not self.train_classes[model].all():
            return ONE_CLASS
        return (
            f"no convergence in {self.steps} steps"
            if model in self.active
            else "overflow"
        )

    def measure(self, data: TrainTestData) -> np.ndarray:
        """Compute the partial sums over ``data`` for the current phase."""
        if self.phase == "count":
            class_counts = [
                _count_classes(data.labels),
                _count_classes(data.test_labels),
            ]
            return np.concatenate([np.ravel(class_counts), data.features.sum(axis=0)])
        if self.phase == "spread":
            centered = data.features - self.mean
            return np.array(
                [centered.sum(axis=0), np.einsum("ij,ij->j", centered, centered)]
            )
        if self.phase == "descend":
            if data.loss is None:
                data.loss = _LogisticLoss(
                    self._design(data.features), data.labels, self._weights()
                )
            return data.loss.at(self.theta, self.active)
        signals = self.theta @ self._design(data.test_features) > LOG_ODDS_THRESHOLD
        return _count_classes(data.test_labels, signals)

    def advance(self, totals: np.ndarray) -> None:
        """Update the state from the sums over all shards and select the next phase."""
        match self.phase:
            case "count":
                self._start(totals)
            case "spread":
                self._set_scale(totals)
            case "descend":
                self._descend(totals)
            case "score":
                self.test_signals = totals
        self.phase = self._next_phase()

    def _next_phase(self) -> str:
        if len(self.active) and self.steps < _MAX_STEPS:
            return (
                "spread"
                if self.phase == "count" and self.spec["rescale"]
                else "descend"
            )
        needs_scoring = (
            self.phase != "score" and self.converged.any() and self.test_classes.any()
        )
        return "score" if needs_scoring else "done"

    def _start(self, totals: np.ndarray) -> None:
        n_models = len(self.spec["margins"])
        class_counts = totals[: 4 * n_models]
        feature_sums = totals[4 * n_models :]
        self.train_classes, self.test_classes = class_counts.reshape(2, n_models, 2)
        self.test_signals = np.zeros((n_models, 2))
        self.mean, self.scale = np.zeros_like(feature_sums), np.ones_like(feature_sums)
        if self.spec["rescale"]:
            self.mean = feature_sums / max(self.train_classes[0].sum(), 1)
        weighted_counts = np.maximum(self.train_classes, 1) * self._weights()
        self.theta = np.zeros((n_models, len(feature_sums) + 1))
        self.theta[:, -1] = np.log(weighted_counts[:, 1] / weighted_counts[:, 0])
        self.step = np.zeros_like(self.theta)
        self.objective = np.full(n_models, np.inf)
        self.active = np.flatnonzero(self.train_classes.all(axis=1))
        self.converged = np.zeros(n_models, dtype=bool)

    def _set_scale(self, totals: np.ndarray) -> None:
        # Correct the mean's rounding error so that constant features are still detected over many rows.
        mean_error, mean_square = totals / self.train_classes[0].sum()
        self.mean, stddev = self.mean + mean_error, np.sqrt(
            np.maximum(mean_square - mean_error**2, 0)
        )
        self.scale = np.where(
            stddev <= CONSTANT_TOLERANCE * np.abs(self.mean), 1.0, stddev
        )

    def _descend(self, totals: np.ndarray) -> None:
        """Halve the last step if it increased the objective; otherwise take the next Newton step."""
        self.steps += 1
        is_finite = np.isfinite(totals).all(axis=1)
        models = self.active[is_finite]
        totals = totals[is_finite]
        objective = totals[:, 0] + np.square(self.theta[models, :-1]).sum(axis=1) / 2
        improved = objective <= self.objective[models] * (1 + 1e-12)

        rejected = models[~improved]
        self.step[rejected] /= 2
        self.theta[rejected] -= self.step[rejected]

        accepted = models[improved]
        objective = objective[improved]
        self.step[accepted], predicted_decrease = _compute_newton_step(
            self.theta[accepted], totals[improved, 1:]
        )
        self.theta[accepted] += self.step[accepted]
        # Convergence is quadratic this close to the minimum, so the final step needs no check.
        converged = predicted_decrease < 1e-7 + 1e-13 * objective
        self.objective[accepted] = objective - predicted_decrease * converged
        self.converged[accepted] = converged
        self.active = models[~self.converged[models]]

    def _design(self, features: np.ndarray) -> np.ndarray:
        """Build the (n_params, n_rows) design matrix: z-scores plus a row of ones for the intercept."""
        design = np.ones((features.shape[1] + 1, len(features)))
        design[:-1] = ((features - self.mean) / self.scale).T
        return design

    def _weights(self) -> np.ndarray:
        counts = np.maximum(self.train_classes, 1)
        if self.spec["balanced"]:
            return counts.sum(axis=1, keepdims=True) / (2 * counts)
        return np.ones_like(counts)


def fit_locally(fits: list[FitState], shard: Shard) -> None:
    """Run single-shard fits to completion, warm-starting each from the previous one if compatible."""
    previous_fit = None
    for fit in sorted(
        fits, key=lambda fit: (fit.spec["future_no"], fit.spec["train_places"])
    ):
        data = TrainTestData(shard, fit.spec)
        fit.advance(fit.measure(data))
        if previous_fit and all(
            previous_fit.spec[key] == fit.spec[key] for key in ("margins", "balanced")
        ):
            fit.theta[previous_fit.converged] = previous_fit.theta[
                previous_fit.converged
            ]
        while not fit.done:
            fit.advance(fit.measure(data))
        previous_fit = fit


def compute_pair_products(design: np.ndarray) -> np.ndarray:
    """Compute the pairwise products of the design matrix rows, in :data:`PAIR_INDEX` order."""
    return np.concatenate([design[i:] * design[i] for i in range(NUM_PARAMS)])


def _count_classes(labels: np.ndarray, chosen: np.ndarray | bool = True) -> np.ndarray:
    """Count labels 0 and 1 per margin, among the rows selected by the ``chosen`` mask."""
    return np.column_stack(
        [(~labels & chosen).sum(axis=1), (labels & chosen).sum(axis=1)]
    )


def _compute_newton_step(
    theta: np.ndarray, derivatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's Newton step and the predicted decrease in its regularized loss."""
    gradient = derivatives[:, :NUM_PARAMS] + theta * _PENALTY_MASK
    hessian = derivatives[:, NUM_PARAMS:].take(PAIR_INDEX, axis=1) + _RIDGE
    step = -np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
    return step, -np.einsum("ij,ij->i", gradient, step) / 2
