"""Test thresholds, ties and zero denominators on small inline datasets."""

from barsignals.functions import scoring
from barsignals.functions.sql import with_columns
from barsignals.operators import labels, metrics, models, splits
from barsignals.settings import FEATURES
from tests.rows import create_bars_df, collect_tuples, values


def test_probabilities_stay_between_zero_and_one(spark):
    input_df = values(
        spark, "n, w, s", "1, 0D, 1D", "2, 1e9D, 1D", "3, -1e9D, 1D", "4, 0D, 1e-320D"
    )
    model = {"mean": "0D", "scale": "s", "coef": "w"}
    predictions = models.add_predictions(
        with_columns(
            input_df,
            intercept="0D",
            **{name: f"array_repeat({value}, 16)" for name, value in model.items()},
            **dict.fromkeys(FEATURES, "1e6D"),
        )
    )
    assert collect_tuples(predictions, "n", "probability", "predicted") == [
        (0.5, 0),
        (1, 1),
        (0, 0),
        (0.5, 0),
    ]


def test_metrics_are_perfect_with_only_true_negatives(spark):
    predictions = values(
        spark, "symbol, label, predicted", "'A', 0, 0", "'A', NULL, 1", "'B', NULL, 0"
    )
    scores = metrics.confusion_scores(predictions)
    assert collect_tuples(scores, "symbol", "symbol", "n_rows", "f1", "accuracy") == [
        ("A", 1, 1, 1)
    ]
    assert collect_tuples(
        metrics.classification_report(scores), "line", "line", "recall", "f1"
    ) == [
        ("0", 1, 1),
        ("accuracy", None, 1),
        ("macro avg", 1, 1),
        ("weighted avg", 1, 1),
    ]


def test_holdout_size_is_rounded_up(spark):
    bars = create_bars_df(spark, range(671))
    assert collect_tuples(splits.get_latest_holdout_rows(bars), "ts", "close") == [
        (n,) for n in range(536, 671)
    ]
    holdout_a, holdout_b = (
        splits.holdout_split(bars, seed).filter("is_test") for seed in (42, 43)
    )
    assert holdout_a.count() == holdout_b.count() == 135
    assert holdout_a.join(holdout_b, "ts").count() < 50


def test_sigmoid_is_symmetric(spark):
    sum_expr = f"{scoring.sigmoid('x')} + {scoring.sigmoid('-x')}"
    assert (
        collect_tuples(values(spark, "x", "0D", "1D", "800D"), "x", sum_expr)
        == [(1.0,)] * 3
    )
