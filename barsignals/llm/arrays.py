"""NumPy and Arrow helpers for work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for besides its text, so that a batch of empty texts is bounded too.
ROW_BYTES = 64

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end as soon as their ``text`` reaches ``text_bytes``."""
    held, room = [], text_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        before, start = lengths_to_offsets(sizes), 0
        while start < len(batch):
            stop = min(int(np.searchsorted(before, before[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= before[stop] - before[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], text_bytes
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive parts starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on, starting anew in each of the consecutive parts."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True for the first of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 64-bit keys in order, and the place that each came from.

    A plain sort is several times faster than an indirect one. So each key's place is sorted along
    in its low bits, and whatever the lost bits would have decided is put right afterwards.
    """
    bits = len(keys).bit_length()
    tagged = (keys - keys.min(initial=keys.max(initial=0))).view(np.uint64)
    tagged >>= max(int(tagged.max(initial=0)).bit_length() + bits - 64, 0)
    tagged <<= bits
    tagged |= np.arange(len(keys), dtype=np.uint32)
    tagged.sort()
    tagged &= (1 << bits) - 1
    order = tagged.view(np.int64)
    ordered = keys.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        repair = np.argsort(ordered, kind="stable")
        return ordered.take(repair), order.take(repair)
    return ordered, order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and each key's place among them."""
    ordered, order = sort_keys(keys)
    is_new = is_run_start(ordered)
    places = np.empty(len(keys), np.int32)
    places[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ordered[is_new], places


def search_sorted(
    ordered: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is or would be in the sorted array, and whether it is there."""
    places = np.searchsorted(ordered, keys)
    if not len(ordered):
        return places, np.zeros(len(keys), bool)
    return places, ordered.take(places, mode="clip") == keys


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit hashes. ``scramble(a) + b`` hashes the ordered pair of two hashes."""
    mixed = hashes * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(encoded, categorize=False)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All the strings' bytes in a row, not copied, and the strings' offsets in them."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes from each start up to the next one, not copied."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
