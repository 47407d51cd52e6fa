"""Build a shard's suffix array and longest common prefix (LCP) array, and merge sorted runs."""

from __future__ import annotations

from itertools import batched

import numpy as np

from takebook.llm.arrays import singleton_mask, sizes_to_offsets, run_start_mask
from takebook.llm.texts import sliding_uint64

# Two ranks and a position are packed into one 63-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix positions of `data`, sorted by at least the first `depth` bytes of each suffix.

    Uses the prefix doubling of Larsson and Sadakane (2007). A suffix's rank is the start position of its
    group. Each pass sorts only the groups that are still tied, by the rank of the suffix `prefix_len` bytes
    ahead, which doubles the length of the sorted prefix.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes.")
    suffix_array = np.empty(len(data), np.int64)
    rank = np.zeros(len(data) + depth, np.int32)
    unsorted = np.arange(len(data))
    prefix_len = 2 * _POSITION_BITS // 8
    keys = (
        sliding_uint64(data)[:-1].byteswap() >> (64 - 8 * prefix_len) << _POSITION_BITS
    ).view(np.int64) | unsorted
    while True:
        keys.sort()
        suffixes = keys & MAX_BYTES
        suffix_array[unsorted] = suffixes
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        tied = np.flatnonzero(~singleton_mask(is_group_start))
        if prefix_len >= depth or not len(tied):
            return suffix_array
        group_ranks = np.maximum.accumulate(unsorted * is_group_start) + 1
        rank[suffixes] = group_ranks
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = (
            group_ranks[tied] << _POSITION_BITS | rank[prefix_len:][suffixes]
        ) << _POSITION_BITS | suffixes
        prefix_len *= 2


def build_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in `suffix_array`, capped at `depth`.

    As in Kasai et al. (2001), suffixes are processed in text order so that lengths can be reused: if a suffix and
    its predecessor start with the same byte and remain adjacent without it, their LCP is one more than that of
    the next pair. Only the last pair of each such chain is compared. The data is treated as zero-padded.
    """
    text = np.frombuffer(data, np.uint8)
    predecessors = np.empty(len(data), np.int32)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    is_reducible = text == text[predecessors]
    is_reducible[:-1] &= predecessors[1:] == predecessors[:-1] + 1
    is_reducible[-1:] = False
    chain_ends = np.flatnonzero(~is_reducible)
    match_ends = chain_ends + _match_lengths(
        data, chain_ends, predecessors[chain_ends], depth
    )
    permuted_lcp = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(
        len(data)
    )
    lcp = np.minimum(permuted_lcp, depth).astype(np.int32)[suffix_array]
    lcp[:1] = 0
    return lcp


def _match_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time until `depth` is reached."""
    uint64s = sliding_uint64(data, depth).copy()
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, depth, 8):
        diff_bits = uint64s[offset:][left] ^ uint64s[offset:][right]
        lengths[active_pairs] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        matching = np.flatnonzero(diff_bits == 0)
        active_pairs = active_pairs[matching]
        left = left[matching]
        right = right[matching]
    return lengths


def argsort_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Return the indices that sort the concatenation of sorted runs.

    Runs are merged pairwise, using binary search to find the insertion point of each key.
    """
    offsets = sizes_to_offsets([len(run) for run in runs])
    merged = [(run, offset + np.arange(len(run))) for run, offset in zip(runs, offsets)]
    while len(merged) > 1:
        merged = [
            _merge_two_runs(*pair) if len(pair) == 2 else pair[0]
            for pair in batched(merged, 2)
        ]
    return merged[0][1]


def _merge_two_runs(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    insertion_points = np.searchsorted(left[0], right[0], side="right")
    return tuple(
        np.insert(left_array, insertion_points, right_array)
        for left_array, right_array in zip(left, right)
    )
