"""Fit many logistic regressions in one Spark job, each on anything from a few rows to billions.

Each model minimises the sum of its weighted logistic losses plus an L2 penalty of half its squared
weights; the intercept is not penalised. MLlib fits one model per job, which does not scale to 740
label definitions for each of thousands of symbols. Here a group's row count selects the strategy:

* A small group is fitted within one task. If that is expensive, its training sets are
  distributed across several tasks.
* A large group is serialised once into shards across the cluster. Each Newton step is then one
  scan of the shards, and only partial sums of gradients and Hessians are shuffled.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignals.functions.sql import (
    aggregate,
    array,
    double,
    struct,
    estimate_table_bytes,
    with_columns,
)
from barsignals.operators.joins import Lookup
from barsignals.operators.newton import FitState, TrainTestData, Shard, fit_locally
from barsignals.session import (
    MAX_BROADCAST_BYTES,
    MAX_FIT_ROWS,
    get_target_parallelism,
    checkpoint,
    checkpoint_with_metrics,
    repartition_for_compute,
)
from barsignals.settings import FEATURES

MAX_POSITION = f"{2**63 - 1}L"

_ROW_COLUMNS = ["place", "features", "close", "future_prices"]
_SET_DEFAULTS = {
    "set_no": "0",
    "future_no": "0",
    "train_places": f"array(0L, {MAX_POSITION})",
    "test_places": "array(1L, 0L)",
    "balanced": "false",
    "rescale": "true",
}
_RESULT_FIELDS = """
    n_train BIGINT, n_test BIGINT, mean ARRAY<DOUBLE>, scale ARRAY<DOUBLE>,
    models ARRAY<STRUCT<
        margin_no: INT, train_positives: BIGINT, test_positives: BIGINT, tp: BIGINT, fp: BIGINT,
        objective: DOUBLE, coef: ARRAY<DOUBLE>, intercept: DOUBLE, failure: STRING>>"""
_FIT_STATE_SCHEMA = "_group STRING, fits BINARY, done BOOLEAN"
_SUMS_SCHEMA = "_group STRING, sums BINARY"
_SHARD_KEY = ["_group", "_shard"]

_SHARD_ROWS = 8192
_SUMS_PER_TASK = 128
# Minimum work (rows times models) that justifies a separate group partition or task.
_WORK_PER_PART = 3_000_000
_WORK_PER_TASK = 30_000


@dataclass(frozen=True)
class Workload:
    """Upper bounds on ``sets`` per group, ``margins`` (models) per set and ``futures`` per row."""

    sets: int = 1
    margins: int = 1
    futures: int = 1

    @property
    def models(self) -> int:
        return self.sets * self.margins


@dataclass(frozen=True)
class GroupSizes:
    """Row counts per group, computed once and reusable across fits."""

    counts: Lookup
    total: int
    largest: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str] = ("symbol",)) -> "GroupSizes":
        counts = aggregate(
            rows, keys, _rows="count(*)", _group=f"to_json({struct(keys)})"
        )
        counts, metrics = checkpoint_with_metrics(
            counts,
            total="sum(_rows)",
            largest="max(_rows)",
            bytes=estimate_table_bytes(counts),
        )
        lookup = Lookup(counts, keys, metrics["bytes"], load="_rows")
        return cls(lookup, metrics["total"] or 0, metrics["largest"] or 0)


def margins_to_sql(*margins: float) -> str:
    """Format a training set's ``margins`` as a SQL array."""
    return array(map(double, margins))


def fit_models(
    rows: DataFrame,
    sets: DataFrame,
    workload: Workload = Workload(),
    keys: Sequence[str] = ("symbol",),
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Fit and evaluate one model per training set and margin.

    ``rows`` has the ``keys``, ``place``, ``features``, ``close`` and ``future_prices``. It is read
    more than once, so it should be persisted or checkpointed.

    ``sets`` has the ``keys`` and ``margins``, any columns to pass through, and optionally:

    * ``set_no``: the set's index within its group, used to distribute sets across tasks.
    * ``future_no``: index of the future price used for the label. Rows without it are excluded.
    * ``train_places``, ``test_places``: inclusive ``place`` ranges; trains on all rows by default.
    * ``balanced``: weight both classes equally; off by default.
    * ``rescale``: standardise with the training rows' statistics; on by default.

    The result adds ``margin_no``, ``n_train``, ``n_test``, ``train_positives``,
    ``test_positives``, ``mean``, ``scale``, ``coef``, ``intercept``, ``objective``, ``tp`` and
    ``fp``. The last five are null if a model cannot be fitted, with the reason in ``failure``.
    """
    rows = rows.select(*keys, *_ROW_COLUMNS)
    sizes = sizes or GroupSizes.of(rows, keys)
    total_rows = sizes.total
    largest_group_rows = sizes.largest
    max_fit_rows = MAX_FIT_ROWS.of(rows.sparkSession)
    # Splitting a group replicates its rows, so only split groups that would cause a straggler.
    target_task_rows = total_rows // (2 * get_target_parallelism(rows.sparkSession))
    rows_per_part = max(_WORK_PER_PART // workload.models, target_task_rows, 1)
    skew_threshold = min(max_fit_rows, rows_per_part)
    skewed_groups = replace(
        sizes.counts, table=sizes.counts.table.where(f"_rows > {skew_threshold}")
    )

    def add_group_size(df: DataFrame) -> DataFrame:
        if largest_group_rows <= skew_threshold:
            return with_columns(df, _rows="0L")
        return skewed_groups.join(df, "left").fillna({"_rows": 0})

    rows = add_group_size(rows)
    sets = add_group_size(_with_defaults(sets))
    is_small = f"_rows <= {max_fit_rows}"
    is_large = f"_rows > {max_fit_rows}"
    n_parts_expr = f"least(_rows DIV {rows_per_part} + 1, {workload.sets})"
    fitted_df = _fit_cogrouped(
        with_columns(
            rows.where(is_small), _part=f"explode(sequence(0L, {n_parts_expr} - 1))"
        ),
        with_columns(sets.where(is_small), _part=f"pmod(set_no, {n_parts_expr})"),
        [*keys, "_part"],
        workload,
        useful_tasks=total_rows * workload.models / _WORK_PER_TASK,
    )
    if largest_group_rows > max_fit_rows:
        distributed_fits = _fit_distributed(
            rows.where(is_large), sets.where(is_large), workload, total_rows
        )
        fitted_df = fitted_df.unionByName(distributed_fits, allowMissingColumns=True)
    return _explode_models(fitted_df)


def fit_one_group(rows: DataFrame, sets: DataFrame, n_rows: int) -> DataFrame:
    """Like :func:`fit_models`, for one unkeyed group of about ``n_rows``. Reads ``rows`` once."""
    rows = with_columns(
        rows.select(*_ROW_COLUMNS), _group="''", _rows=f"{max(n_rows, 1)}L"
    )
    sets = with_columns(_with_defaults(sets), _group="''")
    return _explode_models(_fit_distributed(rows, sets, Workload(), n_rows))


def _explode_models(fitted_df: DataFrame) -> DataFrame:
    return fitted_df.selectExpr("*", "inline(models)").drop(
        "models", "_rows", "_group", "_part"
    )


def _with_defaults(sets: DataFrame) -> DataFrame:
    return with_columns(
        sets, **{k: v for k, v in _SET_DEFAULTS.items() if k not in sets.columns}
    )


def _result_schema(sets: DataFrame) -> StructType:
    return StructType([*sets.schema, *StructType.fromDDL(_RESULT_FIELDS)]).toNullable()


def _fit_cogrouped(
    rows: DataFrame,
    sets: DataFrame,
    keys: Sequence[str],
    workload: Workload,
    useful_tasks: float,
) -> DataFrame:
    schema = _result_schema(sets)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group_rows: pa.Table, group_sets: pa.Table) -> pa.Table:
        fits = [FitState(spec) for spec in group_sets.to_pylist()]
        fit_locally(fits, _to_shard(group_rows, workload.futures))
        return _build_result_table(fits, arrow_schema)

    left, right = (
        repartition_for_compute(df, keys, useful_tasks).groupBy(*keys)
        for df in (rows, sets)
    )
    return left.cogroup(right).applyInArrow(fit_group, schema)


def _fit_distributed(
    rows: DataFrame, sets: DataFrame, workload: Workload, n_rows: int
) -> DataFrame:
    schema = _result_schema(sets)
    arrow_schema = to_arrow_schema(schema)

    def build_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from _build_result_table(
                _deserialize_fits(row["fits"]), arrow_schema
            ).to_batches()

    shards = _pack_shards(rows, workload, n_rows)
    state_df = sets.groupBy("_group").applyInArrow(_init_fit_state, _FIT_STATE_SCHEMA)
    # With many partitions, aggregate each group's partial sums in two stages.
    n_buckets = math.ceil(shards.rdd.getNumPartitions() / _SUMS_PER_TASK)
    finished_dfs = []
    while True:
        state_df, metrics = checkpoint_with_metrics(
            state_df, done="count_if(done)", open_bytes="sum(IF(done, 0, length(fits)))"
        )
        if not metrics["open_bytes"]:
            return reduce(DataFrame.union, finished_dfs, state_df).mapInArrow(
                build_results, schema
            )
        if metrics["done"]:
            finished_dfs.append(state_df.where("done"))
        active_df = state_df.where("NOT done")
        sums = _join_fit_state(shards, active_df, metrics["open_bytes"]).mapInArrow(
            _compute_partial_sums, _SUMS_SCHEMA
        )
        if n_buckets > 1:
            bucketed_sums = with_columns(
                sums, _lane=f"spark_partition_id() % {n_buckets}"
            )
            sums = bucketed_sums.groupBy("_group", "_lane").applyInArrow(
                _combine_partial_sums, _SUMS_SCHEMA
            )
        sums_and_state = sums.unionByName(active_df, allowMissingColumns=True)
        state_df = sums_and_state.groupBy("_group").applyInArrow(
            _update_fit_state, _FIT_STATE_SCHEMA
        )


def _pack_shards(rows: DataFrame, workload: Workload, n_rows: int) -> DataFrame:
    """Serialise each shard's arrays into one row to avoid per-row overhead in each iteration."""

    def serialize_shard(table: pa.Table) -> pa.Table:
        payload = pickle.dumps(tuple(_to_shard(table, workload.futures)))
        return table.select(_SHARD_KEY)[:1].append_column("shard", [[payload]])

    shard_size = min(_SHARD_ROWS, MAX_FIT_ROWS.of(rows.sparkSession))
    sharded_df = with_columns(
        rows, _shard=f"pmod(xxhash64(place, close), ceil(_rows / {shard_size}))"
    )
    useful_tasks = min(
        2 * n_rows / shard_size, n_rows * workload.models / _WORK_PER_TASK
    )
    grouped = repartition_for_compute(sharded_df, _SHARD_KEY, useful_tasks).groupBy(
        *_SHARD_KEY
    )
    return checkpoint(
        grouped.applyInArrow(
            serialize_shard, "_group STRING, _shard BIGINT, shard BINARY"
        )
    )


def _join_fit_state(
    shards: DataFrame, state_df: DataFrame, state_bytes: int
) -> DataFrame:
    """Join each shard to its group's fit state, keeping large groups distributed across tasks."""
    if state_bytes <= MAX_BROADCAST_BYTES.of(shards.sparkSession):
        return shards.join(F.broadcast(state_df), "_group")
    return shards.join(state_df.join(shards.select(*_SHARD_KEY), "_group"), _SHARD_KEY)


def _init_fit_state(sets: pa.Table) -> pa.Table:
    return _serialize_fit_state(
        sets["_group"][0].as_py(), [FitState(spec) for spec in sets.to_pylist()]
    )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row of partial sums per group in the partition (the map side of an iteration)."""
    sums_by_group = {}
    for row in _iter_rows(batches):
        shard = Shard(*pickle.loads(row["shard"]))
        sums = [
            fit.measure(TrainTestData(shard, fit.spec))
            for fit in _deserialize_fits(row["fits"])
            if not fit.done
        ]
        sums_by_group[row["_group"]] = _accumulate_sums(
            sums_by_group.get(row["_group"]), sums
        )
    for group, sums in sums_by_group.items():
        yield pa.record_batch({"_group": [group], "sums": [pickle.dumps(sums)]})


def _combine_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = None
    for row in _iter_rows(batches):
        totals = _accumulate_sums(totals, pickle.loads(row["sums"]))
    yield pa.record_batch({"_group": [row["_group"]], "sums": [pickle.dumps(totals)]})


def _update_fit_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate a group's partial sums incrementally, then update its fits (the reduce side)."""
    totals = None
    for row in _iter_rows(batches):
        if row["sums"] is None:
            fits = _deserialize_fits(row["fits"])
        else:
            totals = _accumulate_sums(totals, pickle.loads(row["sums"]))
    if totals is not None:
        for fit, total in zip([fit for fit in fits if not fit.done], totals):
            fit.advance(total)
        yield from _serialize_fit_state(row["_group"], fits).to_batches()


def _accumulate_sums(
    totals: list[np.ndarray] | None, sums: list[np.ndarray]
) -> list[np.ndarray]:
    return sums if totals is None else [a + b for a, b in zip(totals, sums)]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _serialize_fit_state(group: str, fits: list[FitState]) -> pa.Table:
    payload = pickle.dumps([vars(fit) for fit in fits])
    return pa.table(
        {"_group": [group], "fits": [payload], "done": [all(f.done for f in fits)]}
    )


def _deserialize_fits(payload: bytes) -> list[FitState]:
    return [FitState(**fields) for fields in pickle.loads(payload)]


def _to_shard(table: pa.Table, n_futures: int) -> Shard:
    table = table.sort_by("place")
    price_lists = table["future_prices"].combine_chunks()
    future_prices = np.full((len(table), n_futures), np.nan)
    has_price = np.arange(n_futures) < price_lists.value_lengths().to_numpy()[:, None]
    future_prices[has_price] = price_lists.flatten().to_numpy(zero_copy_only=False)
    features = table["features"].combine_chunks().flatten().to_numpy()
    return Shard(
        table["place"].to_numpy(),
        features.reshape(-1, len(FEATURES)),
        table["close"].to_numpy(),
        future_prices,
    )


def _build_result_table(fits: Sequence[FitState], schema: pa.Schema) -> pa.Table:
    """Return one row per training set, with a list of its models."""
    if not fits:
        return schema.empty_table()
    sets = [
        fit.spec
        | {
            "n_train": int(fit.train_classes[0].sum()),
            "n_test": int(fit.test_classes[0].sum()),
            "mean": fit.mean,
            "scale": fit.scale,
        }
        for fit in fits
    ]
    models_index = schema.get_field_index("models")
    offsets = np.cumsum([0, *(len(fit.theta) for fit in fits)], dtype=np.int32)
    models = pa.ListArray.from_arrays(offsets, _build_model_array(fits)).cast(
        schema[models_index].type
    )
    return pa.Table.from_pylist(sets, schema).set_column(
        models_index, schema[models_index], models
    )


def _build_model_array(fits: Sequence[FitState]) -> pa.StructArray:
    """Flatten the models of all fits into one struct array.

    Weights stay in array form because a search produces hundreds of models.
    """

    def concat_attr(name: str) -> np.ndarray:
        return np.concatenate([getattr(fit, name) for fit in fits])

    fit_margin_pairs = [
        (fit, margin_no) for fit in fits for margin_no in range(len(fit.theta))
    ]
    theta = concat_attr("theta")
    failed = ~concat_attr("converged")
    fp, tp = concat_attr("test_signals").astype(np.int64).T
    offsets = np.arange(len(theta) + 1, dtype=np.int32) * len(FEATURES)
    columns = {
        "margin_no": pa.array(
            [margin_no for _, margin_no in fit_margin_pairs], pa.int32()
        ),
        "train_positives": concat_attr("train_classes")[:, 1].astype(np.int64),
        "test_positives": concat_attr("test_classes")[:, 1].astype(np.int64),
        "tp": pa.array(tp, mask=failed),
        "fp": pa.array(fp, mask=failed),
        "objective": pa.array(concat_attr("objective"), mask=failed),
        "coef": pa.ListArray.from_arrays(
            offsets, theta[:, :-1].ravel(), mask=pa.array(failed)
        ),
        "intercept": pa.array(theta[:, -1], mask=failed),
        "failure": pa.array(
            [fit.failure(margin_no) for fit, margin_no in fit_margin_pairs], pa.string()
        ),
    }
    return pa.record_batch(columns).to_struct_array()
