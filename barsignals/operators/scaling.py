"""Feature scaling and feature statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barsignals.functions.scoring import FEATURE_NAMES, FEATURE_VECTOR, z_scores
from barsignals.functions.sql import aggregate, array, double, with_columns
from barsignals.functions.times import WEEK, period_start, utc_date
from barsignals.operators.bars import BAR_KEY
from barsignals.operators.joins import Lookup
from barsignals.session import checkpoint
from barsignals.settings import CONSTANT_TOLERANCE, FEATURES

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def fit_scaler(df: DataFrame) -> DataFrame:
    """Compute per-symbol arrays of the features' ``mean`` and population standard deviation (``scale``).

    A feature is ``constant`` if its standard deviation is within the rounding error of its mean.
    It then gets a scale of 1 and z-scores of exactly 0.
    """
    moments = aggregate(
        df,
        ["symbol"],
        n_rows="count(*)",
        mean=array(
            f"least(greatest(avg({name}), min({name})), max({name}))"
            for name in FEATURES
        ),
        scale=array(f"stddev_pop({name})" for name in FEATURES),
    )
    is_constant = (
        f"zip_with(mean, scale, (m, s) -> s <= {double(CONSTANT_TOLERANCE)} * abs(m))"
    )
    flagged_df = with_columns(moments, constant=is_constant)
    return with_columns(
        flagged_df, scale="zip_with(constant, scale, (c, s) -> IF(c, 1D, s))"
    )


def explode_scaler(scaler: DataFrame) -> DataFrame:
    """Explode a fitted scaler into one row per symbol and feature."""
    return scaler.selectExpr(
        "*", f"posexplode({FEATURE_NAMES}) AS (i, feature)"
    ).selectExpr(
        "symbol",
        "feature",
        "i + 1 AS feature_no",
        "n_rows",
        "mean[i] AS mean",
        "scale[i] AS scale",
    )


def _join_scaler(df: DataFrame, scaler: DataFrame | None) -> DataFrame:
    is_prefitted = scaler is not None
    if not is_prefitted:
        df = checkpoint(df)
        scaler = fit_scaler(df)
    if "constant" in scaler.columns:
        # Dividing by infinity zeroes any rounding error left after centering a constant feature.
        divisors = "zip_with(constant, scale, (c, s) -> IF(c, double('Infinity'), s))"
        scaler = with_columns(scaler, scale=divisors)
    lookup = Lookup.of(scaler.select("symbol", "mean", "scale"), ["symbol"])
    return lookup.join(df, costly=is_prefitted)


def standardize(df: DataFrame, scaler: DataFrame | None = None) -> DataFrame:
    """Add the z-scores as the array ``z``, fitting a scaler on ``df`` if none is given."""
    return with_columns(_join_scaler(df, scaler), z=array(z_scores())).drop(
        "mean", "scale"
    )


def _explode_z_scores(df: DataFrame, scaler: DataFrame | None = None) -> DataFrame:
    """Explode each row into one row per feature, with its 0-based index ``i`` and z-score ``z``."""
    exploded_df = _join_scaler(df, scaler).selectExpr(
        "*", f"posexplode({FEATURE_VECTOR}) AS (i, z)"
    )
    return with_columns(exploded_df, z="(z - mean[i]) / scale[i]")


def indicator_overlay(labelled_df: DataFrame) -> DataFrame:
    """Return the close, label and feature z-scores over time, with one row per bar and feature."""
    exploded_df = _explode_z_scores(labelled_df)
    return exploded_df.selectExpr(
        *BAR_KEY, f"{FEATURE_NAMES}[i] AS feature", "z", "close", "label"
    )


def compute_feature_drift(
    features: DataFrame, scalers: DataFrame, outlier_z: float = 3.0
) -> DataFrame:
    """Measure z-score drift relative to a stored scaler, per symbol, week and feature."""
    dated_df = with_columns(features, week_start=utc_date(period_start("ts", WEEK)))
    weekly_stats = aggregate(
        _explode_z_scores(dated_df, scalers),
        ["symbol", "week_start", "i AS feature"],
        n_rows="count(*)",
        mean_z="avg(z)",
        sd_z="stddev_pop(z)",
        n_outside=f"count_if(abs(z) > {double(outlier_z)})",
    )
    return with_columns(weekly_stats, feature=f"{FEATURE_NAMES}[feature]")


def compute_feature_quantiles(
    features: DataFrame,
    quantiles: Mapping[str, float] = _QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate quantiles per symbol and feature, with a rank error of ``1/accuracy``."""
    probabilities = array(map(double, quantiles.values()))
    estimates_df = aggregate(
        features,
        ["symbol"],
        n_rows="count(*)",
        estimates=array(
            f"percentile_approx({name}, {probabilities}, {accuracy})"
            for name in FEATURES
        ),
    )
    return estimates_df.selectExpr(
        "*", "posexplode(estimates) AS (i, estimate)"
    ).selectExpr(
        "symbol",
        f"{FEATURE_NAMES}[i] AS feature",
        "n_rows",
        *(f"estimate[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )
