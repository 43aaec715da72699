"""Word-level caching for tokenizers whose tokens never cross known boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import to_binary_array, flatten_bytes

_CACHE_BYTES = 24 << 20


class CachedWordEncoder:
    """Encodes texts word by word, keeping the token IDs of recent words in a size-bounded cache.

    `boundary_table[a, b]` is true if no token spans the boundary between bytes `a` and `b`.
    `encode_words` maps an Arrow string array to a `list<int32>` array.
    """

    def __init__(
        self,
        boundary_table: np.ndarray,
        encode_words: Callable[[pa.Array], pa.ListArray],
    ):
        self._cuts = boundary_table.ravel()
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Null texts are treated as empty."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids = self._ids_of(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices].astype(
            np.int64
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs, encoding and storing any cache misses.

        The lookup hashes `unique_words` rather than the whole cache to keep the hash table small.
        """
        positions = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        if len(new_words := unique_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
