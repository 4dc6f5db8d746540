"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from barsignals.llm.arrays import lengths_to_offsets, positions_in_segments


def decode_spans(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span on the best paths, in item order.

    ``scores`` has a row per label and a column per item. The items come from concatenated
    sequences with the given positive ``lengths``. A path's score is the sum of its label scores
    minus ``penalty`` per label change. Ties keep the current label, then prefer the lowest.
    """
    offsets = lengths_to_offsets(lengths)
    path_scores = _path_scores(scores, lengths, penalty)
    best_label = path_scores.argmax(axis=0)
    is_span_start = np.roll(path_scores - path_scores.max(axis=0) < -penalty, 1, axis=1)
    is_span_start[:, offsets[:-1]] = True
    positions = np.arange(offsets[-1], dtype=np.int32)
    span_start = np.maximum.accumulate(is_span_start * positions, axis=1)

    # A transition always comes from the previous item's best label, so backtrack span by span.
    starts, labels = [], []
    first, last = offsets[:-1], offsets[1:] - 1
    while len(last):
        labels.append(best_label[last])
        starts.append(span_start[labels[-1], last])
        is_active = starts[-1] > first
        first = first[is_active]
        last = starts[-1][is_active] - 1
    starts = np.concatenate(starts)
    labels = np.concatenate(labels)
    order = np.argsort(starts)
    return starts[order], labels[order]


def _path_scores(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Compute the best path score ending in each label at each item, up to a per-item constant.

    Items are packed in time-major order with the longest sequence first, so one operation on two
    slices advances all active sequences.
    """
    step = positions_in_segments(lengths)
    n_active = np.bincount(step)
    step_starts = lengths_to_offsets(n_active)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = step_starts[step] + np.repeat(length_rank, lengths)
    trellis = np.empty_like(scores)
    trellis[:, packed_idx] = scores
    bounds = step_starts.tolist()
    for prev_start, start, stop in zip(bounds, bounds[1:], bounds[2:]):
        previous = trellis[:, prev_start : prev_start + stop - start]
        trellis[:, start:stop] += np.maximum(
            previous - np.maximum.reduce(previous), -penalty
        )
    return trellis.take(packed_idx, axis=1)
