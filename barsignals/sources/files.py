"""Read and write explicitly named files, resolving the file system from the path."""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

_BUFFER_SIZE = 1 << 16


class MetadataFolder:
    """A directory of small metadata files, accessed through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)

    @property
    def uri(self) -> str:
        return self._root.toString()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"another writer has published {self.uri}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete temporary output that the caller has just written."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")


def write_text_files(
    chunks: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> None:
    """Write each file's ``text`` chunks, sorted by ``order_by``, to its ``path`` under ``folder``.

    Without ``order_by``, each row is a complete file and no shuffle is needed.

    Spark's writers generate their own file names, so executors stream these files through Arrow
    instead. Each file has a single writer, which holds at most one batch in memory. Files are
    renamed into place once complete, so task retries are idempotent.
    """
    _for_each_file(chunks, folder, ["path"], order_by, _replace_file)


def append_text_files(chunks: DataFrame, folder: str, order_by: Sequence[str]) -> None:
    """Like :func:`write_text_files`, but append each file's chunks at byte offset ``start``.

    Bytes appended by a previous attempt are skipped, so a retry completes the file without
    duplicating data. On file systems without append support, the file is rewritten instead.
    """
    _for_each_file(chunks, folder, ["path", "start"], order_by, _append_to_file)


def _for_each_file(
    chunks: DataFrame,
    folder: str,
    file_columns: Sequence[str],
    order_by: Sequence[str],
    write_file: Callable,
) -> None:
    output_dir = MetadataFolder(chunks.sparkSession, folder)
    output_dir.create()
    uri = output_dir.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_arrow_file_system(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (path, *write_args), file_rows in groupby(rows, key=itemgetter(slice(-1))):
            write_file(
                fs,
                f"{root}/{path}",
                (row[-1].encode() for row in file_rows),
                *write_args,
            )
        return iter(())

    if order_by:
        chunks = chunks.repartition("path").sortWithinPartitions("path", *order_by)
    write_df = chunks.select(*file_columns, "text").mapInArrow(
        write_partition, "path STRING"
    )
    write_df.write.format("noop").mode("append").save()


def _replace_file(system: pafs.FileSystem, path: str, content: Iterable[bytes]) -> None:
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    system.create_dir(parent)
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_SIZE
    ) as file:
        for chunk in content:
            file.write(chunk)
    system.move(temp_path, path)


def _append_to_file(
    system: pafs.FileSystem, path: str, content: Iterable[bytes], start: int
) -> None:
    size = system.get_file_info(path).size
    if (size or 0) < start:
        raise OSError(
            f"{path} has lost some of the {start} bytes that were written to it"
        )
    if size is None:
        return _replace_file(system, path, content)
    try:
        file = system.open_append_stream(
            path, compression=None, buffer_size=_BUFFER_SIZE
        )
    except NotImplementedError:
        with system.open_input_file(path) as existing_file:
            existing_chunks = iter(
                partial(existing_file.get_stream(0, start).read, _BUFFER_SIZE), b""
            )
            return _replace_file(system, path, chain(existing_chunks, content))
    with file:
        for chunk in content:
            file.write(chunk[max(size - start, 0) :])
            start += len(chunk)


def _resolve_arrow_file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
