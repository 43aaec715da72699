"""Find all occurrences of many short patterns in a text using a suffix array."""

import numpy as np

from tillbook.llm import arrays


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` symbols.

    Uses prefix doubling (Manber and Myers, 1993): each pass ranks prefixes twice as long by sorting
    pairs of ranks from the previous pass.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        suffix_array = np.argsort(keys)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=-1) != 0)


def occurrences(
    symbols: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pattern matches as parallel arrays of start offsets and pattern indices.

    Row `i` of `patterns` holds `lengths[i]` positive symbols, padded with zeros. Suffixes that start
    with a pattern form a contiguous range of the suffix array, located by binary search.
    """
    width = patterns.shape[1]
    suffix_array = build_suffix_array(symbols, width)
    # View prefixes as fixed-width strings so that each is compared in a single operation.
    string_dtype = np.dtype(f"U{width}")
    padded = np.concatenate(
        [symbols, np.zeros(width)], dtype=np.uint32, casting="unsafe"
    )
    prefixes = np.ndarray(len(symbols), string_dtype, padded, strides=padded.strides)
    successors = patterns.copy()
    successors[np.arange(len(patterns)), lengths - 1] += 1
    search_keys = (
        np.concatenate([patterns, successors], dtype=np.uint32)
        .view(string_dtype)
        .ravel()
    )
    bounds = np.zeros(len(search_keys), np.int64)
    for level in reversed(range(len(suffix_array).bit_length())):
        next_bounds = np.minimum(bounds + (1 << level), len(suffix_array))
        bounds = np.where(
            prefixes[suffix_array[next_bounds - 1]] < search_keys, next_bounds, bounds
        )
    lo, hi = bounds.reshape(2, -1)
    return suffix_array[arrays.concat_ranges(lo, hi - lo)], np.repeat(
        np.arange(len(lo)), hi - lo
    )
