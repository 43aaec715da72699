"""Word shingle sets and their min-max hash signatures (Ji et al., 2013)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm import arrays

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, plus per-text offsets.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    `shingle_size` words yields one shingle. Null text and text without words yield none.
    """
    word_hashes, word_counts = _hash_words(texts)
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    starts = arrays.lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        window_hashes = (
            window_hashes * _GOLDEN_RATIO + padded[shift : shift - shingle_size]
        )
    shingle_counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    hashes = arrays.mix64(
        window_hashes[arrays.concat_ranges(starts[:-1], shingle_counts)]
    )
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for row_hashes in np.split(hashes, offsets[1:-1]):
        row_hashes.sort()
    distinct_indices = arrays.run_offsets(
        arrays.offsets_to_row_indices(offsets), hashes
    )[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_min_max_signatures(
    hashes: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return each set's signature: its minima under the permutations, followed by its maxima.

    Sets must be non-empty. Two signatures match at each position with probability equal to the
    sets' Jaccard similarity, so each permutation contributes two values. These are negatively
    correlated, which lowers the variance, and are stored far apart so that adjacent values in an
    LSH band are independent.
    """
    seeds = arrays.mix64(np.arange(1, permutations + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> 32).astype(np.uint32)
    elements = hashes.astype(np.uint32)
    starts = offsets[:-1]
    signatures = np.empty((2, permutations, len(starts)), np.uint32)
    permuted = np.empty_like(elements)
    for i, (multiplier, increment) in enumerate(zip(multipliers, increments)):
        np.multiply(elements, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(2 * permutations, -1).T


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().dictionary_encode()
    vocab = words.dictionary.cast(pa.large_binary())
    digests = map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False))
    word_ids = words.indices.to_numpy()
    non_empty_indices = np.flatnonzero(arrays.byte_lengths(vocab)[word_ids])
    word_counts = np.diff(
        np.searchsorted(non_empty_indices, word_lists.offsets.to_numpy())
    )
    return (
        np.fromiter(digests, np.uint64, len(vocab))[word_ids[non_empty_indices]],
        word_counts,
    )
