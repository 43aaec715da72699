"""A read-only map from 128-bit hashes to counts that does not store its keys.

A minimal perfect hash based on Limasset et al. (2017) assigns each key a unique slot in a
fingerprint array and a count array. It uses a cascade of bit arrays: each key is assigned to the
first level where its bit has no collision, and its slot is the number of preceding set bits.
"""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY_AND_LEVEL = 2


@dataclass(frozen=True)
class CountTable:
    """Compact count lookup table.

    Each key uses about 3.3 bits, a 32-bit fingerprint and a count in the smallest dtype that fits.
    """

    level_words: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    SCHEMA = "level_words array<long>, bits binary, fingerprints binary, counts binary"

    @classmethod
    def build(
        cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray
    ) -> "CountTable":
        """Build a table from one or more distinct keys, each given as two unsigned halves."""
        levels, pending = [], np.arange(len(high))
        while len(pending):
            n_words = _BITS_PER_KEY_AND_LEVEL * len(pending) // 64 + 1
            positions = _bit_positions(
                high[pending], low[pending], len(levels), n_words
            )
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            pending = pending[~is_unique[positions]]
        table = cls._ranked(
            [len(level) for level in levels],
            np.concatenate(levels),
            np.empty(len(high), "<u4"),
            np.empty(len(high), np.min_scalar_type(counts.max())),
        )
        slots = table.slots(high, low)
        table.fingerprints[slots], table.counts[slots] = low.astype("<u4"), counts
        return table

    @classmethod
    def from_row(cls, row) -> "CountTable":
        """Deserialize a table from a row produced by `to_row`."""
        fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        counts = np.frombuffer(
            row["counts"], f"<u{len(row['counts']) // len(fingerprints)}"
        )
        bits = np.frombuffer(row["bits"], "<u8")
        return cls._ranked(row["level_words"], bits, fingerprints, counts)

    @classmethod
    def _ranked(cls, level_words, bits, fingerprints, counts) -> "CountTable":
        ranks = lengths_to_offsets(np.bitwise_count(bits))
        return cls(np.asarray(level_words), bits, ranks, fingerprints, counts)

    def to_row(self) -> dict:
        """Serialize the table to a row matching `SCHEMA`."""
        serialized = {
            name: getattr(self, name).tobytes()
            for name in ("bits", "fingerprints", "counts")
        }
        return {"level_words": self.level_words.tolist(), **serialized}

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the unique slot of each indexed key. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(high[pending], low[pending], level, n_words)
            word_index = word_offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            rank = self.ranks[word_index] + np.bitwise_count(
                self.bits[word_index] & (mask - np.uint64(1))
            )
            is_set = self.bits[word_index] & mask != 0
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots

    def probe(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if unknown. Fingerprints falsely match 1 in 2^32 times."""
        slots = self.slots(high, low)
        found = (slots >= 0) & (self.fingerprints[slots] == low.astype("<u4"))
        return np.where(found, self.counts[slots], 0).astype(np.int64)


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    return (
        mix64(high + mix64(low + np.uint64(level))) % np.uint64(64 * n_words)
    ).astype(np.int64)
