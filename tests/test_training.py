"""Compare fitted models with brute-force fits. The `cramped` fixture exercises sharded training."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from barsignals.jobs import training as jobs
from barsignals.operators import labels, scaling
from barsignals.operators.training import fit_per_symbol, walk_forward
from barsignals.plans import inputs, training
from barsignals.plans.bars_sql import CLEAN_BARS, TRAILING_SPAN
from barsignals.settings import FEATURES, LabelGrid
from barsignals.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_table
from tests.rows import create_bars_df

GRID = LabelGrid(margins_milli=(20, 39, 120), horizons=(3, 17, 68))


@pytest.fixture(scope="module")
def history(spark, awkward_tables):
    return brute_force.load_series_by_symbol(spark, CLEAN_BARS, awkward_tables)


@pytest.fixture(scope="module")
def month(spark, awkward_tables):
    return brute_force.load_series_by_symbol(spark, TRAILING_SPAN, awkward_tables)


def assert_same_model(row, model: brute_force.Model) -> None:
    np.testing.assert_allclose(row.coef, model.coef, atol=1e-5)
    np.testing.assert_allclose(row.intercept, model.intercept, atol=1e-5)
    if "mean" in row:
        np.testing.assert_allclose(
            [row.mean, row.scale], [model.mean, model.scale], 1e-9, 1e-9
        )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_per_symbol_fit_matches_reference_optimum(
    request, session, awkward_tables, history
):
    fitted = training.logreg_fit(
        request.getfixturevalue(session), awkward_tables
    ).collect()
    rows = {
        symbol: brute_force.build_labelled_rows(bars, 0.005, 12)
        for symbol, bars in history.items()
    }
    trainable = [symbol for symbol in rows if rows[symbol].label.nunique() == 2]
    assert sorted((row.symbol, row.balanced) for row in fitted) == [
        (symbol, balanced) for symbol in sorted(trainable) for balanced in (False, True)
    ]
    for row in fitted:
        model = brute_force.fit(rows[row.symbol], row.balanced)
        assert (row.n_rows, row.n_positive) == (
            len(rows[row.symbol]),
            rows[row.symbol].label.sum(),
        )
        assert row.objective == pytest.approx(model.objective, rel=1e-9)
        assert_same_model(row, model)


def test_failed_fit_is_reported_instead_of_dropped(spark):
    closes = 100 + np.random.default_rng(0).normal(size=200).cumsum()
    fitted = fit_per_symbol(
        create_bars_df(spark, closes, [1.7e308] + [0] * 199)
    ).collect()
    assert [(row.coef, row.failure) for row in fitted] == [(None, "overflow")] * 2


@pytest.mark.parametrize("later_volume", [0, 1e-4], ids=["constant", "within rounding"])
def test_large_constant_feature_has_zero_z_scores(spark, later_volume):
    closes = 100 + np.random.default_rng(0).normal(size=1500).cumsum()
    bars = create_bars_df(spark, closes, [98765432109.87] + [later_volume] * 1499)
    train_df = labels.build_training_rows(bars).checkpoint()
    standardized = scaling.standardize(train_df).selectExpr(
        f"z[{FEATURES.index('obv')}] AS z"
    )
    overlay = scaling.indicator_overlay(train_df).where("feature = 'obv'").select("z")
    assert [row.z for row in standardized.union(overlay).collect()] == [0.0] * 2 * 1439


def test_pooled_model_matches_mllib(spark, awkward_tables):
    (row,) = training.logreg_fit_pooled(spark, awkward_tables).collect()
    train_df = training.standardize(spark, awkward_tables).coalesce(1).checkpoint()
    n_rows = train_df.count()
    n_positive = train_df.where("label = 1").count()
    weight = (
        f"{n_rows} / (2 * IF(label = 1, {n_positive}, {n_rows - n_positive})) AS weight"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / n_rows,
        standardization=False,
        tol=1e-14,
        maxIter=500,
    ).fit(train_df.selectExpr("*", weight).withColumn("features", array_to_vector("z")))

    assert (row.n_rows, row.n_positive) == (n_rows, n_positive)
    assert row.n_symbols == train_df.select("symbol").distinct().count()
    assert row.objective == pytest.approx(
        model.summary.objectiveHistory[-1] * n_rows, rel=1e-9
    )
    np.testing.assert_allclose(row.coef, model.coefficients, atol=1e-4)


def test_best_model_is_refitted_on_all_rows(spark, awkward_tables, month, tmp_path):
    raw_bars = read_table(spark, awkward_tables, "raw_bars")
    rows = jobs.run_refit_job(raw_bars, str(tmp_path), GRID).collect()
    assert sorted(row.symbol for row in rows) == sorted(month)
    for row in rows:
        bars = month[row.symbol]
        cells, latest_features = (
            brute_force.run_grid_search(bars, GRID, "live"),
            brute_force.drop_incomplete_rows(bars)[-1:],
        )
        assert (row.n_bars, row.current_price) == (len(bars), bars.close.iloc[-1])
        assert row.n_cells == sum(cell["eligible"] for cell in cells.values())
        assert (row.feature_ts is None) == latest_features.empty
        best = brute_force.select_best_cell(cells)
        if best is None:
            assert set(row[row.__fields__.index("margin_milli") :]) == {None}
            continue
        model = brute_force.fit(
            brute_force.build_labelled_rows(bars, best[0] / 1000, best[1]), False
        )
        assert (row.margin_milli, row.horizon, row.f1) == (*best, cells[best]["f1"])
        assert row.probability == pytest.approx(
            model.probability(latest_features)[0], abs=1e-6
        )
        assert_same_model(row, model)


def test_research_job_keeps_evaluated_model_and_writes_reports(
    spark, awkward_tables, month, tmp_path
):
    raw_bars = read_table(spark, awkward_tables, "raw_bars")
    rows = jobs.run_research_job(raw_bars, str(tmp_path), GRID).collect()
    reports = {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}
    assert len(rows) == len(month) == len(reports["cell_scores"]) / 9
    assert list(reports["score_matrix"].columns[-3:]) == ["h3", "h17", "h68"]
    for row in rows:
        cells = brute_force.run_grid_search(month[row.symbol], GRID, "research")
        best = brute_force.select_best_cell(cells)
        assert (row.margin_milli, row.horizon) == (best or (None, None))
        symbol_reports = {
            name: table[table.symbol == row.symbol] for name, table in reports.items()
        }
        if best is None:
            assert (
                symbol_reports["buy_signals"].empty and symbol_reports["weights"].empty
            )
            continue
        model = cells[best]["model"]
        assert_same_model(row, model)
        features = brute_force.drop_incomplete_rows(month[row.symbol])
        expected = model.probability(features[-math.ceil(len(features) / 5) :])
        signals = symbol_reports["buy_signals"].sort_values("ts")
        np.testing.assert_allclose(signals.probability, expected, atol=1e-6)
        assert (
            symbol_reports["classification_report"].set_index("line").f1["accuracy"]
            == row.accuracy
        )
        assert (
            tuple(symbol_reports["weights"].sort_values("feature_no").feature)
            == FEATURES
        )
        assert len(symbol_reports["response_surface"]) == 10_000
        n_rows = cells[best]["n_train"] + cells[best]["n_test"]
        assert len(symbol_reports["indicator_overlay"]) == 16 * n_rows


def test_score_matrix_and_report_match_full_research_grid(spark, small_tables):
    cells = training.grid_search_research(spark, small_tables).toPandas()
    matrix = training.score_matrix(spark, small_tables).toPandas()
    assert set(cells.groupby("symbol").size()) == {740}
    assert (cells.n_test == np.ceil(cells.n_rows / 5)).all()
    keys = ["symbol", "margin_milli"]
    matrix = matrix.set_index(keys).sort_index()
    np.testing.assert_array_equal(
        matrix.pop("n_eligible"), cells.groupby(keys).eligible.sum()
    )
    np.testing.assert_array_equal(
        matrix, cells.pivot(index=keys, columns="horizon", values="f1")
    )

    report = (
        training.winner_report(spark, small_tables)
        .where("line = 'accuracy'")
        .toPandas()
    )
    ranked = cells[cells.f1 > 0].sort_values(
        ["f1", *keys, "horizon"], ascending=[0, 1, 1, 1]
    )
    best = ranked.groupby("symbol").first()
    assert dict(zip(report.symbol, report.f1)) == dict(
        (best.tp + best.tn) / best.n_test
    )


def test_holdout_job_scales_before_train_test_split(
    spark, awkward_tables, month, tmp_path
):
    raw_bars = read_table(spark, awkward_tables, "raw_bars")
    predictions = jobs.run_holdout_job(raw_bars, str(tmp_path)).toArrow().to_pandas()
    scores = pd.read_parquet(tmp_path / "test_scores").set_index("symbol")
    stored_scores = spark.read.parquet(str(tmp_path / "test_scores"))
    assert_same_table(training.holdout_scores(spark, awkward_tables), stored_scores)
    assert set(pd.read_parquet(tmp_path / "models").symbol) == set(scores.index)
    assert pd.read_parquet(tmp_path / "label_distribution").n_rows.sum() == len(
        predictions
    )
    for symbol, bars in month.items():
        rows = brute_force.build_labelled_rows(bars, 0.005, 12)
        actual = predictions[predictions.symbol == symbol].sort_values("ts")
        assert list(actual.label) == list(rows.label)
        assert actual.is_test.sum() == math.ceil(len(rows) / 5)
        train = rows[~actual.is_test.to_numpy()]
        if train.label.nunique() < 2:
            assert actual.probability.isna().all() and actual.predicted.isna().all()
            continue
        model = brute_force.fit(train, True, brute_force.fit_scaler(rows))
        np.testing.assert_allclose(
            actual.probability, model.probability(rows), atol=1e-6
        )
        assert (
            scores.accuracy[symbol]
            == (actual.label == actual.predicted)[actual.is_test].mean()
        )


def test_random_split_is_uniform_and_independent_of_partitioning(
    spark, cramped, awkward_tables
):
    split = training.holdout_split(spark, awkward_tables).toArrow()
    assert_same_table(training.holdout_split(cramped, awkward_tables), split)
    test_mask = (
        split.to_pandas().query("symbol == 'BUSY'").sort_values("ts").is_test.to_numpy()
    )
    assert all(0.1 < part.mean() < 0.3 for part in np.array_split(test_mask, 4))
    assert all(0.1 < test_mask[offset::5].mean() < 0.3 for offset in range(5))


def test_walk_forward_has_no_lookahead_bias(spark, awkward_tables, history):
    scored = walk_forward(inputs.load_clean_bars(spark, awkward_tables), span_days=4)
    scored = scored.toArrow().to_pandas().sort_values("ts")
    assert len(scored) == sum(
        len(brute_force.drop_incomplete_rows(bars)) for bars in history.values()
    )
    assert scored.probability.notna().any()
    for (symbol, day), actual in scored.groupby(["symbol", scored.ts.dt.floor("D")]):
        bars = history[symbol]
        rows = brute_force.build_labelled_rows(bars, 0.005, 12)
        train = rows[(rows.ts > day - pd.Timedelta(days=4)) & (rows.decided_at < day)]
        assert set(zip(actual.n_train, actual.n_positive)) == {
            (len(train), train.label.sum())
        }
        model = brute_force.fit(train, balanced=False)
        expected = model.probability(bars[bars.ts.isin(actual.ts)]) if model else np.nan
        np.testing.assert_allclose(actual.probability, expected, atol=1e-5)
