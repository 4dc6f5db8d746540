"""Pack numeric columns into binary cells and store the cells in bucketed tables.

A corpus has hundreds of n-grams per document. With one row each, every shuffle would be several
times the corpus size, so they are shuffled as sorted, compressed arrays with thousands per row.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from barsignals.session import new_work_path, shuffles_released

# Cells are already compressed, and so large that Parquet must check its buffers after every row.
CELL_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns of equal length into a binary cell.

    Integers are split into byte planes because their high bytes are similar. High planes that are
    all zero are omitted.
    """
    planes, layout = [], []
    for column in map(np.ascontiguousarray, columns):
        column_planes = [column.view(np.uint8)]
        if column.dtype.kind != "f":
            n_planes = (
                int(column.view(f"u{column.itemsize}").max(initial=0)).bit_length() + 7
            ) // 8
            column_planes = [
                column_planes[0][i :: column.itemsize].copy() for i in range(n_planes)
            ]
        planes += column_planes
        layout.append(f"{column.dtype.char}{len(column_planes)}")
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    blocks = [
        stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    header = " ".join([str(len(columns[0])), *layout])
    return b"".join([header.encode(), b":", *blocks, stream.flush()])


def unpack(cell: bytes) -> list[np.ndarray]:
    header, _, compressed = cell.partition(b":")
    length, *layout = header.decode().split()
    data = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    columns = []
    for type_code, n_planes in layout:
        column = np.zeros(int(length), type_code)
        stride = 1 if column.dtype.kind == "f" else column.itemsize
        for i in range(int(n_planes)):
            plane = column.view(np.uint8)[i::stride]
            plane[:], data = data[: len(plane)], data[len(plane) :]
        columns.append(column)
    return columns


def pack_sorted(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode ascending ``keys`` and :func:`pack` them together with ``values``."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)), *values)


def unpack_sorted(cell: bytes) -> list[np.ndarray]:
    deltas, *values = unpack(cell)
    return [np.cumsum(deltas), *values]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about one chunk, as the JVM and Python each hold a batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "2m")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def store_bucketed(parts: Iterable[DataFrame], key: str, n_buckets: int) -> DataFrame:
    """Append the parts sequentially to one bucketed table in the shared folder, and return it.

    Later joins and aggregations on ``key`` read it without a shuffle. Each part should already be
    partitioned by ``key`` into ``n_buckets`` partitions, so that it adds one file per bucket.
    """
    parts = list(parts)
    spark = parts[0].sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    path = new_work_path(spark, "buckets")
    try:
        with shuffles_released(spark), small_batches(spark):
            for part in parts:
                writer = part.write.bucketBy(n_buckets, key).options(
                    path=path, **CELL_WRITE_OPTIONS
                )
                writer.saveAsTable(table_name, "parquet", "append")
        return spark.table(table_name)
    finally:
        # Drops only the catalog entry: the table is external, and the DataFrame keeps its bucket spec.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
