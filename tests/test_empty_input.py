"""Check that empty tables produce empty results without errors, even in write and streaming jobs."""

from concurrent.futures import ThreadPoolExecutor

from barsignals.plans import bars, indicators, logs, scoring, trading, training

QUERIES = [
    bars.bars_csv_export,
    bars.bars_rejects,
    indicators.feature_table_refresh,
    training.logreg_fit_pooled,
    training.walk_forward_predict,
    training.holdout_train_job,
    training.research_search_job,
    scoring.classification_report,
    trading.live_decision_job,
    trading.decision_log_write,
    trading.strategy_backtest,
    logs.log_analysis_job,
    logs.log_union,
    logs.log_buy_outcomes,
]


def test_empty_tables_produce_no_rows(spark, empty_tables):
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda query: query(spark, empty_tables).collect(), QUERIES)
        assert list(results) == [[]] * len(QUERIES)
