"""Weighted MinHash using improved consistent weighted sampling (Ioffe 2010), with LSH banding.

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np

from barsignals.llm.arrays import mix_hashes

_UNIFORMS = 5
# Elements per batch, small enough for the intermediate arrays to fit in the CPU cache.
_STEP = 128


class WeightedMinHashSampler:
    """Draws ``bands * rows`` samples. Deterministic across processes for a given seed."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._shape = (rows, bands)
        self._salts = rng.integers(2**64, size=(_UNIFORMS, 1), dtype=np.uint64)
        self._factors = rng.integers(
            2**32, size=(_UNIFORMS, 1, bands * rows), dtype=np.uint32
        )
        self._factors |= 1

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, given hashed ``elements`` with positive ``weights``."""
        columns = np.arange(self._factors.shape[-1])
        min_log_a = np.full(len(columns), np.inf, np.float32)
        signature = np.zeros(len(columns), np.uint64)
        seeds = (
            mix_hashes(mix_hashes(elements + self._salts)) >> np.uint64(32)
        ).astype(np.uint32)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        for start in range(0, len(elements), _STEP):
            batch = slice(start, start + _STEP)
            u = self._uniforms(seeds[:, batch])
            # r and c follow Gamma(2, 1). The sample is the element with the lowest a, and its t.
            r = -np.log(u[0] * u[1])
            c = -np.log(u[2] * u[3])
            beta = u[4]
            t = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=0)
            sample = mix_hashes(elements[batch][min_idx]) + t[min_idx, columns].astype(
                int
            ).view(np.uint64)
            signature = np.where(log_a[min_idx, columns] < min_log_a, sample, signature)
            min_log_a = np.minimum(min_log_a, log_a[min_idx, columns])
        return signature

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band, hashed from the band's index and samples."""
        keys = np.arange(self._shape[1], dtype=np.uint64)
        for row in self.samples(elements, weights).reshape(self._shape):
            keys = mix_hashes(mix_hashes(keys) + row)
        return keys.view(np.int64)

    def _uniforms(self, seeds: np.ndarray) -> np.ndarray:
        """Generate uniform values in (0, 1) that depend only on the element and sample index."""
        bits = seeds[:, :, None] * self._factors
        bits >>= 9
        # Set the exponent and the lowest mantissa bit to get a float strictly between 1 and 2.
        bits |= 0x3F800001
        return bits.view(np.float32) - np.float32(1)
