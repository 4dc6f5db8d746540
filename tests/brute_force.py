"""Brute-force reference implementation that trains one model at a time on pandas DataFrames."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from barsignals.plans.indicators_sql import indicators_sql
from barsignals.settings import FEATURES, LabelGrid
from tests.compare import run_duckdb_sql


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    coef: np.ndarray
    intercept: float
    objective: float

    def probability(self, df: pd.DataFrame) -> np.ndarray:
        z = (features(df) - self.mean) / self.scale
        return 1 / (1 + np.exp(-(z @ self.coef + self.intercept)))


def features(df: pd.DataFrame) -> np.ndarray:
    return df[list(FEATURES)].to_numpy(dtype=float)


def fit_scaler(df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    mean = features(df).mean(axis=0)
    std = features(df).std(axis=0)
    return mean, np.where(std <= 1e-12 * np.abs(mean), 1, std)


def fit(df: pd.DataFrame, balanced: bool, scaler: tuple | None = None) -> Model | None:
    """Fit L2-regularized logistic regression to convergence with damped Newton steps.

    Return None if a class is missing.
    """
    y = df.label.to_numpy(dtype=float)
    if len(set(y)) < 2:
        return None
    mean, scale = scaler or fit_scaler(df)
    x = np.column_stack([(features(df) - mean) / scale, np.ones(len(y))])
    weights = (
        len(y) / (2 * np.where(y, y.sum(), (1 - y).sum()))
        if balanced
        else np.ones(len(y))
    )
    penalty = np.diag([1.0] * 16 + [0.0])
    theta = np.zeros(17)
    for _ in range(500):
        p = 1 / (1 + np.exp(-x @ theta))
        gradient = x.T @ (weights * (p - y)) + penalty @ theta
        if np.abs(gradient).max() < 1e-9:
            loss = weights @ np.logaddexp(0, (1 - 2 * y) * (x @ theta))
            return Model(
                mean, scale, theta[:-1], theta[-1], loss + theta @ penalty @ theta / 2
            )
        theta -= (
            np.linalg.solve(x.T * (weights * p * (1 - p)) @ x + penalty, gradient) / 2
        )
    raise AssertionError("the brute-force fit did not converge")


def load_series_by_symbol(
    spark: SparkSession, bars_sql: str, data_dir: str
) -> dict[str, pd.DataFrame]:
    """Return each symbol's time-ordered bars with indicators and the random split hash ``draw``."""
    table = run_duckdb_sql(indicators_sql(bars_sql), data_dir)
    hashed_df = spark.createDataFrame(table).selectExpr(
        "*", "xxhash64(42, symbol, ts) AS draw"
    )
    bars = hashed_df.toArrow().to_pandas().sort_values("ts")
    return {
        symbol: group.reset_index(drop=True) for symbol, group in bars.groupby("symbol")
    }


def drop_incomplete_rows(bars: pd.DataFrame) -> pd.DataFrame:
    return bars.dropna(subset=list(FEATURES))


def build_labelled_rows(
    bars: pd.DataFrame, margin: float, horizon: int
) -> pd.DataFrame:
    future_close = bars.close.shift(-horizon)
    df = bars.assign(
        label=future_close > bars.close * (1 + margin),
        decided_at=bars.ts.shift(-horizon),
    )
    return drop_incomplete_rows(df[future_close.notna()])


def run_grid_search(
    bars: pd.DataFrame, grid: LabelGrid, mode: str
) -> dict[tuple[int, int], dict]:
    """Evaluate every grid cell for one symbol in ``research``, ``live`` or ``time_ordered`` mode."""
    cells = {}
    for margin_milli in sorted(grid.margins_milli):
        for horizon in sorted(grid.horizons):
            df = build_labelled_rows(bars, margin_milli / 1000, horizon)
            n_test = math.ceil(len(df) / 5)
            if mode == "time_ordered":
                test = df[::-1][:n_test]
                train = df[::-1][n_test + horizon :]
                eligible = train.label.nunique() == 2 and test.label.any()
            else:
                test = df.sort_values("draw")[:n_test]
                train = df.sort_values("draw")[n_test:]
                eligible = df.label.nunique() == 2 and (mode == "live" or len(df) >= 10)
            model = fit(train, balanced=mode != "live") if eligible else None
            cell = {
                "n_train": len(train),
                "n_test": n_test,
                "test_positives": test.label.sum(),
            }
            cells[margin_milli, horizon] = (
                cell | {"eligible": eligible} | _evaluate_model(model, test)
            )
    return cells


def _evaluate_model(model: Model | None, test: pd.DataFrame) -> dict:
    if model is None:
        return dict.fromkeys(["tp", "fp", "fn", "tn", "f1", "model"])
    y_pred = model.probability(test) > 0.5
    y_true = test.label.to_numpy()
    tp = (y_pred & y_true).sum()
    fp = (y_pred & ~y_true).sum()
    fn = (~y_pred & y_true).sum()
    f1 = 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 1.0
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": len(test) - tp - fp - fn,
        "f1": f1,
        "model": model,
    }


def select_best_cell(cells: dict[tuple[int, int], dict]) -> tuple[int, int] | None:
    candidates = [key for key, cell in cells.items() if cell["f1"]]
    return max(candidates, key=lambda key: cells[key]["f1"], default=None)
