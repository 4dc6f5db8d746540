"""SQL expressions for labels, model probabilities and classification metrics."""

from barsignals.functions.sql import array, double
from barsignals.settings import FEATURES, SIGNAL_THRESHOLD

FEATURE_VECTOR = array(FEATURES)
FEATURE_NAMES = array(f"'{name}'" for name in FEATURES)
MODEL_MARGIN = "margin_milli / 1000D"


def profit_threshold(close: str, margin: str) -> str:
    """Return the price that a future close must exceed to count as a profit."""
    return f"{close} * (1 + {margin})"


def profit_label(future_close: str, close: str, margin: str) -> str:
    """Return 1 if the future close is strictly above the threshold, 0 if not, null if unknown."""
    return f"int({future_close} > {profit_threshold(close, margin)})"


def z_scores() -> list[str]:
    """Standardize each feature column using the row's ``mean`` and ``scale`` arrays."""
    return [
        f"({name} - get(mean, {i})) / get(scale, {i})"
        for i, name in enumerate(FEATURES)
    ]


def sigmoid(value: str) -> str:
    return f"1 / (1 + exp(-({value})))"


def probability() -> str:
    """Score the row with the logistic model in ``mean``, ``scale``, ``coef`` and ``intercept``.

    If the sum overflows to NaN, it is recomputed with each term clamped to a finite range. The
    fallback also makes Spark compile the sum separately, in methods small enough for the JIT.
    """
    weighted_sum = " + ".join(f"get(coef, {i}) * {z}" for i, z in enumerate(z_scores()))
    clamped_term = (
        "least(greatest(coef[i] * (value - mean[i]) / scale[i], -1e300D), 1e300D)"
    )
    clamped_sum = f"aggregate(transform({FEATURE_VECTOR}, (value, i) -> {clamped_term}), 0D, (a, b) -> a + b)"
    return sigmoid(f"intercept + nanvl({weighted_sum}, {clamped_sum})")


def is_signal(probability: str) -> str:
    """Check that the probability is strictly above the threshold, so 0.5 is not a signal."""
    return f"({probability} > {double(SIGNAL_THRESHOLD)})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Compute a ratio metric, treating 0/0 as 1 because there is nothing to misclassify."""
    return f"coalesce(try_divide({numerator}, {denominator}), 1D)"


# Metrics computed from the confusion matrix columns tp, fp, fn and tn.
F1 = safe_ratio("2 * tp", "2 * tp + fp + fn")
ACCURACY = "try_divide(tp + tn, tp + fp + fn + tn)"
