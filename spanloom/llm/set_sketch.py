"""SetSketch (Ertl, 2021): one byte per register, mergeable like HyperLogLog and locality-sensitive like MinHash.

Each set element generates an exponentially distributed value for every register. A register stores the minimum,
quantized on a geometric scale and clipped to one byte, with larger bytes representing smaller values.
"""

import math

import numpy as np

from spanloom.llm.arrays import GOLDEN_GAMMA, Tokens, offsets_to_run_ids, mix64

NUM_REGISTERS = 256

# With these parameters, one byte covers cardinalities from 1 to about 100 million.
_BASE = 1.1
_RATE = 20.0

_POINT_BATCH_SIZE = 2**16
_SIMILARITY_GRID = np.linspace(0.0, 1.0, 65)


def compute_sketches(sets: Tokens) -> np.ndarray:
    """Return one row of registers per set. An empty set produces all zeros.

    Each element generates values in ascending order, as a Poisson process with points assigned to random registers,
    and stops once it can no longer lower any register. Large sets therefore need little more than one point per element.
    """
    minima = np.full((len(sets.bounds) - 1, NUM_REGISTERS), np.inf)
    elements = sets.hashes
    set_ids = offsets_to_run_ids(sets.bounds)
    last_points = np.zeros(len(elements))
    num_generated = 0
    while len(elements):
        num_steps = max(min(_POINT_BATCH_SIZE // len(elements), num_generated // 2), 1)
        random_bits = mix64(
            np.arange(num_generated, num_generated + num_steps, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
            + elements
        )
        points = -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52)
        points[0] += last_points
        for step in range(1, num_steps):
            points[step] += points[step - 1]
        register_indices = set_ids * NUM_REGISTERS + (
            random_bits.view(np.int64) & NUM_REGISTERS - 1
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_generated = num_generated + num_steps
    return (
        np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / math.log(_BASE))
        .clip(0, 255)
        .astype(np.uint8)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the most registers per LSH band that keep the false negative rate at `similarity` within `miss_rate`.

    The probability that two registers match is at least the Jaccard similarity of their sets.
    """
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (NUM_REGISTERS // width) <= miss_rate
        ),
        default=1,
    )


def min_matching_registers(similarity: float, miss_rate: float) -> float:
    """Return the Hoeffding lower bound on matching registers at `similarity`, with failure probability `miss_rate`."""
    return NUM_REGISTERS * similarity - math.sqrt(
        -NUM_REGISTERS * math.log(miss_rate) / 2
    )


class JointEstimate:
    """Maximum likelihood estimator of the Jaccard similarity between one set and several others, given their sizes.

    Uses both the number of matching registers and, where they differ, which side is greater.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(registers > other_registers, axis=1)[:, None]
        self._smaller = np.count_nonzero(registers < other_registers, axis=1)[:, None]
        self._share = (size / (size + other_sizes))[:, None]
        self._ceiling = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
            :, None
        ]

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def exceedance_probability(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-9
            )
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(
                _BASE
            )

        p_greater = exceedance_probability(self._share)
        p_smaller = exceedance_probability(1 - self._share)
        num_equal = NUM_REGISTERS - self._greater - self._smaller
        return (
            self._greater * np.log(p_greater)
            + self._smaller * np.log(p_smaller)
            + num_equal * np.log1p(-p_greater - p_smaller)
        )

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood similarity, searching in steps of 1/64 of the upper bound given by the sizes."""
        return (
            self._ceiling[:, 0]
            * _SIMILARITY_GRID[
                self._log_likelihood(self._ceiling * _SIMILARITY_GRID).argmax(axis=1)
            ]
        )

    def may_reach(self, similarity: float, miss_rate: float) -> np.ndarray:
        """Return False where the sizes rule out `similarity`, or its likelihood ratio to a lower estimate is below `miss_rate`."""
        estimate = self.most_likely()[:, None]
        log_ratio = self._log_likelihood(
            np.maximum(estimate, similarity)
        ) - self._log_likelihood(estimate)
        return (
            (self._ceiling >= similarity - 1e-12) & (log_ratio >= math.log(miss_rate))
        )[:, 0]
