"""Group-by and join for the hashed n-grams of a chunked corpus.

Keys are range-partitioned into shards. Each chunk deduplicates its keys before the shuffle, so even
a hot key that makes up a third of the corpus costs its shard only one entry per chunk. The number
of shards grows with the corpus, so each shard is about the size of a chunk.

With very many shards, a chunk would have only a few keys for each. The shuffle then runs in several
hops: each relay merges many senders' keys for a range of shards and repartitions them into narrower
ranges. Every shuffled row therefore holds thousands of keys at any scale. Lookup responses follow
the same route in reverse.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from barsignals.functions.sql import aggregate, with_columns
from barsignals.llm.arrays import search_sorted, is_run_start, sort_keys
from barsignals.llm.corpus import CHUNK_BYTES, Chunk, Corpus
from barsignals.llm.packed import (
    CELL_WRITE_OPTIONS,
    pack,
    pack_sorted,
    store_bucketed,
    unpack,
    unpack_sorted,
)
from barsignals.session import SizeThreshold

Columns = Sequence[np.ndarray]

# Maximum number of cells that a chunk or relay partitions its keys into.
MAX_FAN_OUT = SizeThreshold("spark.barsignals.llm.maxFanOut", 256)

_CELL_SCHEMA = "sender BIGINT, shard BIGINT, cell BINARY"
_BYTES_PER_TOKEN = 8
# Lookups process the shards in this many rounds to reduce peak shuffle storage.
_LOOKUP_ROUNDS = 2


@dataclass(frozen=True)
class Answers:
    """Lookup results for the keys requested by one chunk, in request order.

    ``value`` is 0 for a missing key. For a matched key, ``is_first`` is true in exactly one of the
    chunks that requested it. A matched key can optionally get an ``entry``, which is a surrogate
    key; entries are densely numbered, so they compress well.
    """

    value: np.ndarray
    is_first: np.ndarray | None = None
    entry: np.ndarray | None = None

    @classmethod
    def of(cls, chunk: Chunk, column_name: str) -> "Answers":
        """Read a column produced by :meth:`KeyTable.look_up`."""
        return cls.unpacked(chunk.row[column_name].flatten())

    @classmethod
    def unpacked(cls, cells: Iterable[pa.BinaryScalar]) -> "Answers":
        parts = [unpack(cell.as_py()) for cell in cells]
        for deltas in (deltas for part in parts for deltas in part[2:]):
            np.cumsum(deltas, out=deltas)
        return (
            cls(*map(np.concatenate, zip(*parts)))
            if parts
            else cls(np.zeros(0, np.int64))
        )


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle plan. A cell spans ``widths[hop]`` shards, down to one on the last hop."""

    n_shards: int
    widths: Sequence[int]
    buckets: int

    @classmethod
    def of(cls, corpus: Corpus) -> "Route":
        spark = corpus.chunks.sparkSession
        required_shards = math.ceil(
            corpus.n_tokens * _BYTES_PER_TOKEN / CHUNK_BYTES.of(spark)
        )
        n_shards = max(required_shards, _LOOKUP_ROUNDS)
        max_fan_out = max(MAX_FAN_OUT.of(spark), 2)
        hops = next(hops for hops in count(1) if max_fan_out**hops >= n_shards)
        fan_out = math.ceil(n_shards ** (1 / hops))
        widths = [fan_out**hop for hop in reversed(range(hops))]
        return cls(n_shards, widths, min(n_shards, corpus.buckets))

    def first_key(self, shard: int | np.ndarray) -> np.ndarray:
        return np.uint64(shard) * np.uint64((2**64 - 1) // self.n_shards)

    def send(
        self,
        corpus: Corpus,
        map_fn: Callable[[Chunk], Columns],
        ranges: slice = slice(None),
    ) -> tuple[GroupedData, list[GroupedData]]:
        """Shuffle the first hop's ``ranges``, returning cells grouped by shard and at each relay."""
        first_hop_shards = range(0, self.n_shards, self.widths[0])
        cells = corpus.map(
            lambda chunk: self._deal(
                chunk.number, map_fn(chunk), first_hop_shards, ranges
            ).to_batches(),
            _CELL_SCHEMA,
        )
        relays = []
        for width, next_width in pairwise(self.widths):
            routed_cells = with_columns(
                cells, relay=f"shard + pmod(xxhash64(sender), {width})"
            )
            relays.append(
                routed_cells.repartition(self.buckets, "relay").groupBy("relay")
            )
            cells = relays[-1].applyInArrow(
                self._forwarder(width, next_width), _CELL_SCHEMA
            )
        return cells.repartition(self.buckets, "shard").groupBy("shard"), relays

    def _forwarder(self, width: int, next_width: int) -> Callable[[pa.Table], pa.Table]:
        def forward(cells: pa.Table) -> pa.Table:
            first_shard = cells["shard"][0].as_py()
            shards = range(
                first_shard, min(first_shard + width, self.n_shards), next_width
            )
            return self._deal(cells["relay"][0].as_py(), _sum_by_key(cells), shards)

        return forward

    def _deal(
        self, sender: int, columns: Columns, shards: range, ranges: slice = slice(None)
    ) -> pa.Table:
        """Range-partition sorted columns into cells that start at ``shards``."""
        offsets = [
            *np.searchsorted(columns[0], self.first_key(np.array(shards))),
            len(columns[0]),
        ]
        cells = [
            (sender, shard, pack_sorted(*(column[start:stop] for column in columns)))
            for shard, (start, stop) in list(zip(shards, pairwise(offsets)))[ranges]
            if start < stop
        ]
        fields = {"sender": pa.int64(), "shard": pa.int64(), "cell": pa.binary()}
        return pa.Table.from_struct_array(pa.array(cells, pa.struct(fields)))


@dataclass(frozen=True)
class KeyTable:
    """Maps 64-bit keys to numbers. ``cells`` has one row per ``shard`` and is bucketed by it."""

    cells: DataFrame
    route: Route

    @classmethod
    def gather(
        cls,
        corpus: Corpus,
        map_fn: Callable[[Chunk], Columns],
        finish: Callable[..., Columns] = lambda keys, value: (keys, value),
    ) -> "KeyTable":
        """Build a table by applying ``map_fn`` to each chunk and summing the results by key.

        ``map_fn`` returns distinct sorted keys followed by value columns. ``finish`` converts the
        keys and their sums into the keys and the single value column to store.
        """

        def merge_shard(cells: pa.Table) -> pa.Table:
            cell = pack_sorted(*finish(*_sum_by_key(cells)))
            return pa.table({"shard": cells["shard"][:1], "cell": [cell]})

        route = Route.of(corpus)
        merged = route.send(corpus, map_fn)[0].applyInArrow(
            merge_shard, "shard BIGINT, cell BINARY"
        )
        return cls(store_bucketed([merged], "shard", route.buckets), route)

    def save(self, path: str) -> None:
        """Write the table to a new folder, storing its route in the ``shard`` column's metadata."""
        annotated_cells = self.cells.withMetadata("shard", asdict(self.route))
        annotated_cells.write.options(**CELL_WRITE_OPTIONS).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyTable":
        """Load a saved table. Bucketing information is lost, so lookups shuffle its cells."""
        cells = spark.read.parquet(path)
        return cls(cells, Route(**cells.schema["shard"].metadata))

    def look_up(
        self,
        corpus: Corpus,
        get_keys: Callable[[Chunk], np.ndarray],
        column_name: str,
        *,
        is_bulky: bool = True,
        with_entries: bool = False,
    ) -> DataFrame:
        """Look up each chunk's distinct sorted keys and return the results in ``column_name``.

        The result is materialized for use with :meth:`Corpus.beside` and :meth:`Answers.of`.
        """
        route = self.route
        n_rounds = _LOOKUP_ROUNDS if is_bulky else 1

        def respond_from_shard(requests: pa.Table, shard_cells: pa.Table) -> pa.Table:
            if not len(requests):
                return requests
            keys = np.zeros(0, np.uint64)
            values = np.zeros(0, np.int64)
            if len(shard_cells):
                keys, values = unpack_sorted(shard_cells["cell"][0].as_py())
            first_key = route.first_key(requests["shard"][0].as_py())
            entries = (
                first_key + np.arange(len(keys) + 1, dtype=np.uint64)
                if with_entries
                else None
            )
            return _build_lookup_responses(
                requests, keys, Answers(values, np.ones(len(keys), bool), entries)
            )

        def respond_from_relay(requests: pa.Table, responses: pa.Table) -> pa.Table:
            results = Answers.unpacked(responses.sort_by("shard")["cell"])
            return _build_lookup_responses(requests, *_sum_by_key(requests), results)

        def run_round(round_idx: int) -> DataFrame:
            requests, relays = route.send(
                corpus,
                lambda chunk: [get_keys(chunk)],
                slice(round_idx, None, n_rounds),
            )
            shard_cells = self.cells.filter(
                f"shard DIV {route.widths[0]} % {n_rounds} = {round_idx}"
            )
            responses = requests.cogroup(shard_cells.groupBy("shard")).applyInArrow(
                respond_from_shard, _CELL_SCHEMA
            )
            for relay in reversed(relays):
                responses = relay.cogroup(responses.groupBy("sender")).applyInArrow(
                    respond_from_relay, _CELL_SCHEMA
                )
            return responses.withColumnRenamed("sender", "chunk").repartition(
                corpus.buckets, "chunk"
            )

        responses = store_bucketed(
            map(run_round, range(n_rounds)), "chunk", corpus.buckets
        )
        sorted_cells_expr = "sort_array(collect_list(struct(shard, cell))).cell"
        return aggregate(responses, ["chunk"], **{column_name: sorted_cells_expr})

    def histogram(self, max_bin: int) -> np.ndarray:
        """Count the keys with each value from 0 to ``max_bin``. Larger values go in the last bin."""

        def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cell in (cell for batch in batches for cell in batch["cell"]):
                key_counts = np.bincount(np.minimum(unpack(cell.as_py())[1], max_bin))
                yield pa.record_batch(
                    {"value": np.arange(len(key_counts)), "keys": key_counts}
                )

        partial_counts = self.cells.mapInArrow(
            count_values, "value BIGINT, keys BIGINT"
        )
        totals = dict(aggregate(partial_counts, ["value"], keys="sum(keys)").collect())
        return np.array([totals.get(value, 0) for value in range(max_bin + 1)])


def _sum_by_key(cells: pa.Table) -> list[np.ndarray]:
    """Return the sorted distinct keys and any value columns, summed in a deterministic order."""
    unpacked = map(unpack_sorted, cells.sort_by("sender")["cell"].to_pylist())
    keys, *values = map(np.concatenate, zip(*unpacked))
    keys, sort_idx = sort_keys(keys)
    starts = np.flatnonzero(is_run_start(keys))
    return [
        keys[starts],
        *(np.add.reduceat(column.take(sort_idx), starts) for column in values),
    ]


def _build_lookup_responses(
    requests: pa.Table, keys: np.ndarray, results: Answers
) -> pa.Table:
    """Build one response cell per request cell from the ``results`` for the sorted ``keys``."""
    values = np.pad(results.value, (0, 1))
    is_first = np.append(results.is_first, False)
    requests, cells = requests.sort_by("sender"), []
    for cell in requests["cell"].to_pylist():
        positions, found = search_sorted(keys, *unpack_sorted(cell))
        value_idx = np.where(found, positions, len(keys))
        columns = [values[value_idx], is_first[value_idx]]
        is_first[value_idx] = False
        if results.entry is not None:
            columns.append(np.diff(results.entry[positions], prepend=np.uint64(0)))
        cells.append(pack(*columns))
    return requests.select(["sender", "shard"]).append_column("cell", pa.array(cells))
