"""Classification metrics for evaluating predictions against labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions.scoring import ACCURACY, F1, safe_ratio
from barsignals.functions.sql import aggregate, array, with_columns

_METRIC_NAMES = ("precision", "recall", "f1")


def confusion_scores(
    predictions: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute confusion counts, F1 and accuracy per key, ignoring null labels and predictions."""
    counts = aggregate(
        predictions,
        keys,
        n_rows="count(label + predicted)",
        tp="count_if(label = 1 AND predicted = 1)",
        fp="count_if(label = 0 AND predicted = 1)",
        fn="count_if(label = 1 AND predicted = 0)",
        tn="count_if(label = 0 AND predicted = 0)",
    )
    return with_columns(counts.filter("n_rows > 0"), f1=F1, accuracy=ACCURACY)


def classification_report(
    confusion_counts: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Report metrics for each observed class, plus accuracy and the macro and weighted averages."""
    total = "(tp + fp + fn + tn)"

    def build_row(name: str, scores: Sequence[str], support: str = total) -> str:
        metric_fields = ", ".join(
            f"{score} AS {metric}" for metric, score in zip(_METRIC_NAMES, scores)
        )
        return f"struct('{name}' AS line, {metric_fields}, {support} AS support)"

    def build_class_row(name: str, correct: str, predicted: str, support: str) -> str:
        f1 = safe_ratio(f"2 * {correct}", f"{predicted} + {support}")
        scores = [safe_ratio(correct, predicted), safe_ratio(correct, support), f1]
        return (
            f"IF({predicted} + {support} > 0, {build_row(name, scores, support)}, NULL)"
        )

    def average_metrics(weight: str, total_weight: str) -> list[str]:
        return [
            f"aggregate(classes, 0D, (sum, c) -> sum + c.{metric} * {weight}) / {total_weight}"
            for metric in _METRIC_NAMES
        ]

    class_rows = [
        build_class_row("0", "tn", "tn + fn", "tn + fp"),
        build_class_row("1", "tp", "tp + fp", "tp + fn"),
    ]
    summary_rows = [
        build_row("accuracy", ["double(NULL)", "double(NULL)", ACCURACY]),
        build_row("macro avg", average_metrics("1", "size(classes)")),
        build_row("weighted avg", average_metrics("c.support", total)),
    ]
    class_metrics = with_columns(
        confusion_counts, classes=f"array_compact({array(class_rows)})"
    )
    return class_metrics.selectExpr(
        *keys, f"inline(concat(classes, {array(summary_rows)}))"
    )
