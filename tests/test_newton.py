import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals.operators import newton
from barsignals.operators.newton import FitState, TrainTestData, Shard


def fit_model(
    features, labels, balanced: bool, n_shards: int = 1, start: float = 0.0
) -> FitState:
    spec = {"future_no": 0, "margins": [0.0], "balanced": balanced, "rescale": True}
    fit = FitState(spec | {"train_places": [0, len(labels)], "test_places": [1, 0]})
    columns = (
        np.arange(len(labels)),
        features,
        np.ones(len(labels)),
        2.0 * labels[:, None],
    )
    shards = [
        Shard(*(column[i::n_shards] for column in columns)) for i in range(n_shards)
    ]
    while not fit.done:
        if fit.phase == "spread":
            fit.theta += start
        fit.advance(
            sum(fit.measure(TrainTestData(shard, fit.spec)) for shard in shards)
        )
    return fit


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10_000), st.integers(2, 3000), st.floats(0, 1), st.booleans())
def test_converges_to_zero_gradient_on_imbalanced_separable_data(
    seed, n_rows, negative_fraction, balanced
):
    rng = np.random.default_rng(seed)
    features = rng.standard_t(1.5, (n_rows, 16))
    features[:, 1], features[:, 2] = features[:, 0], 5.0
    labels = features[:, 0].argsort().argsort() >= 1 + int(
        negative_fraction * (n_rows - 2)
    )
    fit = fit_model(features, labels, balanced, n_shards=1 + seed % 4)

    design_matrix = np.column_stack(
        [(features - fit.mean) / fit.scale, np.ones(n_rows)]
    )
    weights = (
        n_rows / (2 * np.where(labels, labels.sum(), (~labels).sum()))
        if balanced
        else 1
    )
    residuals = weights * ((1 + np.tanh(design_matrix @ fit.theta[0] / 2)) / 2 - labels)
    assert fit.converged[0]
    assert (
        np.abs(residuals @ design_matrix + np.append(fit.theta[0, :-1], 0)).max() < 1e-3
    )
    assert fit.scale[2] == 1 and abs(fit.theta[0, 2]) < 1e-9


def test_reports_failure_for_single_class_labels():
    fit = fit_model(np.eye(16), np.ones(16, dtype=bool), balanced=True)
    assert not fit.converged.any()
    assert fit.train_classes.tolist() == [[0, 16]]
    assert fit.failure(0) == newton.ONE_CLASS


def test_reports_feature_overflow_without_raising():
    with np.errstate(all="ignore"):
        fit = fit_model(np.full((16, 16), 1e308), np.arange(16) > 7, balanced=False)
    assert fit.failure(0) == "overflow"


def test_reports_non_convergence_after_max_steps(monkeypatch):
    monkeypatch.setattr(newton, "_MAX_STEPS", 2)
    fit = fit_model(np.eye(16), np.arange(16) > 7, balanced=False)
    assert fit.failure(0) == "no convergence in 2 steps"


def test_converges_from_poor_initialization():
    rng = np.random.default_rng(0)
    features = rng.standard_cauchy((400, 16))
    labels = rng.random(400) < 0.3
    baseline_fit = fit_model(features, labels, False)
    offset_fit = fit_model(features, labels, False, start=60.0)
    assert offset_fit.converged[0]
    np.testing.assert_allclose(offset_fit.theta, baseline_fit.theta, atol=1e-6)
