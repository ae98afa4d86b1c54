"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: a word in plane ``p`` holds bit ``p`` of a block of 64
fingerprints, one per lane. The 64 distance counters use the same layout, with one word per counter
bit, and are updated two planes at a time by carry-save adders.
"""

import numpy as np

from stayscout.llm.batches import concat_ranges

_LANES = 64
_PLANES_BETWEEN_CHECKS = 8
_LOWER_LANE_MASKS = np.array(
    [(1 << count) - 1 for count in range(_LANES + 1)], np.uint64
)


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < stops[i]`` with a Hamming distance of at most ``radius``.

    A block is pruned as soon as all its lanes exceed the radius.
    """
    planes = _to_bit_planes(fingerprints)
    queries, blocks, active_lanes = _plan_comparisons(stops)
    query_bits = fingerprints[queries]

    # Bias the counters so they overflow at radius + 1, which permanently deactivates the lane.
    counter_width = max(1, radius.bit_length())
    bias = (1 << counter_width) - 1 - radius
    counter_bits = [
        np.full_like(active_lanes, _LOWER_LANE_MASKS[_LANES * (bias >> n & 1)])
        for n in range(counter_width)
    ]

    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[p][blocks] ^ -(query_bits >> p & 1) for p in (plane, plane + 1)
            )
            partial_sum = counter_bits[0] ^ diff_a
            counter_bits[0], carry = (
                partial_sum ^ diff_b,
                counter_bits[0] & diff_a | partial_sum & diff_b,
            )
            for n in range(1, counter_width):
                counter_bits[n], carry = (
                    counter_bits[n] ^ carry,
                    counter_bits[n] & carry,
                )
            active_lanes &= ~carry
        candidates = np.flatnonzero(active_lanes)
        queries, blocks, query_bits, active_lanes, *counter_bits = (
            values[candidates]
            for values in (queries, blocks, query_bits, active_lanes, *counter_bits)
        )

    matches, lanes = np.nonzero(unpack_bits(active_lanes))
    return queries[matches], blocks[matches] * _LANES + lanes


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    as_bytes = words.astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.ascontiguousarray(
        np.packbits(unpack_bits(padded).T, 1, bitorder="little")
    ).view("<u8")


def _plan_comparisons(stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each fingerprint with every block containing its candidates, plus their lane mask."""
    queries = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_blocks = (queries + 1) // _LANES
    n_blocks = (stops[queries] - 1) // _LANES - first_blocks + 1
    queries = np.repeat(queries, n_blocks)
    blocks = concat_ranges(first_blocks, n_blocks)
    low = np.clip(queries + 1 - blocks * _LANES, 0, _LANES)
    high = np.clip(stops[queries] - blocks * _LANES, 0, _LANES)
    return queries, blocks, _LOWER_LANE_MASKS[high] & ~_LOWER_LANE_MASKS[low]
