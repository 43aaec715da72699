"""Segment a batch of words into SentencePiece pieces using a lattice of all vocabulary matches.

The words are concatenated and indexed by a suffix array, which is searched for every piece. Each
occurrence is a lattice edge. Edges are sorted by their end position within the word and relaxed in
that order for all words at once, recording the last piece of the prefix ending at each position.

A unigram model selects the edge with the highest total score. BPE has no such scores, but a
sequence is a valid BPE encoding if and only if re-encoding each adjacent pair in isolation yields
that same pair (Berglund and van der Merwe, 2023). A BPE model therefore selects the unique edge
that forms such a pair with the preceding piece.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm import arrays
from tillbook.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from tillbook.llm.suffix_array import occurrences

_SEPARATOR, _OTHER_CHARACTER, _FIRST_LETTER = range(3)
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 500_000

# Start offsets, end offsets and piece IDs of edges that end at the same position within a word.
_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceLattice:
    """Encoder for normalized text, with byte fallback for out-of-vocabulary characters."""

    def __init__(self, model: PieceModel):
        self._ids = np.flatnonzero(np.equal(model.types, NORMAL))
        self._unknown = model.types.index(UNKNOWN)
        self._texts = {
            piece_id: model.pieces[piece_id] for piece_id in self._ids.tolist()
        }
        self._merits = {
            text: model.scores[piece_id] for piece_id, text in self._texts.items()
        }
        self._lengths = np.array([len(piece) for piece in model.pieces])
        self._scores = np.array(model.scores)
        self._lengths[self._unknown] = 1
        self._scores[self._unknown] = self._scores[self._ids].min() - _UNKNOWN_PENALTY
        self._byte_ids = np.array(
            [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        alphabet = np.unique(_code_points("".join(self._merits)))
        self._symbols = np.full(sys.maxunicode + 1, _OTHER_CHARACTER, np.uint32)
        self._symbols[alphabet] = _FIRST_LETTER + np.arange(len(alphabet))
        self._is_piece = np.array(
            [True, False, *(chr(code_point) in self._merits for code_point in alphabet)]
        )
        pattern_mask = (
            np.arange(self._lengths[self._ids].max()) < self._lengths[self._ids, None]
        )
        self._patterns = np.zeros(pattern_mask.shape, np.uint32)
        self._patterns[pattern_mask] = self._symbols[
            _code_points("".join(self._texts.values()))
        ]
        self._relax = self._relax_by_merges if model.is_bpe else self._relax_by_scores
        self._apart: dict[int, bool] = {}

    def cuts(self) -> np.ndarray:
        """Return a mask of byte pairs that are safe split points because no piece contains them."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(text.encode() for text in self._merits), np.uint8
        )
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return can_split

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. `words` must not contain nulls."""
        utf8_bytes, _ = arrays.flatten_bytes(words)
        lengths = pc.utf8_length(words).to_numpy()
        char_symbols = self._symbols[_code_points(utf8_bytes.tobytes().decode())]
        symbols = np.insert(char_symbols, np.cumsum(lengths), _SEPARATOR)
        word_offsets = arrays.lengths_to_offsets(lengths + 1)
        pos_in_word = arrays.concat_ranges(np.zeros_like(lengths), lengths + 1).astype(
            np.min_scalar_type(lengths.max())
        )
        last_piece = np.full(len(symbols), self._unknown)
        self._relax(self._edges_by_position(symbols, pos_in_word), last_piece)
        is_end = np.zeros(len(symbols), bool)
        cursors = word_offsets[1:] - 1
        while len(cursors := cursors[pos_in_word[cursors] > 0]):
            is_end[cursors] = True
            cursors = cursors - self._lengths[last_piece[cursors]]
        ends = np.flatnonzero(is_end)
        offsets = np.searchsorted(ends, word_offsets)
        return self._with_bytes(
            last_piece[ends],
            offsets,
            ends - 1 - arrays.offsets_to_row_indices(offsets),
            utf8_bytes,
        )

    def _edges_by_position(
        self, symbols: np.ndarray, pos_in_word: np.ndarray
    ) -> Iterator[_Edges]:
        starts, pattern_indices = occurrences(
            symbols, self._patterns, self._lengths[self._ids]
        )
        oov_positions = np.flatnonzero(~self._is_piece[symbols])
        starts = np.concatenate([starts, oov_positions])
        pieces = np.concatenate(
            [self._ids[pattern_indices], np.full(len(oov_positions), self._unknown)]
        )
        ends = starts + self._lengths[pieces]
        order = np.argsort(positions := pos_in_word[ends], kind="stable")
        offsets = arrays.run_offsets(positions[order]).tolist()
        for indices in (order[start:stop] for start, stop in zip(offsets, offsets[1:])):
            yield starts[indices], ends[indices], pieces[indices]

    def _relax_by_scores(
        self, edge_groups: Iterator[_Edges], last_piece: np.ndarray
    ) -> None:
        best_scores = np.zeros(len(last_piece))
        for starts, ends, pieces in edge_groups:
            path_scores = best_scores[starts] + self._scores[pieces]
            order = np.lexsort((starts, -path_scores, ends))
            best_edges = order[arrays.run_offsets(ends[order])[:-1]]
            best_scores[ends[best_edges]], last_piece[ends[best_edges]] = (
                path_scores[best_edges],
                pieces[best_edges],
            )

    def _relax_by_merges(
        self, edge_groups: Iterator[_Edges], last_piece: np.ndarray
    ) -> None:
        for starts, ends, pieces in edge_groups:
            if len(self._apart) > _PAIR_CACHE_SIZE:
                self._apart.clear()
            pairs = pa.array(last_piece[starts] << 32 | pieces).dictionary_encode()
            is_valid_pair = np.array(
                [
                    self._stay_apart(pair)
                    for pair in pairs.dictionary.to_numpy().tolist()
                ]
            )
            is_valid_edge = is_valid_pair[pairs.indices.to_numpy()]
            last_piece[ends[is_valid_edge]] = pieces[is_valid_edge]

    def _stay_apart(self, pair: int) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same pieces."""
        if (cached := self._apart.get(pair)) is not None:
            return cached
        texts = [
            self._texts[piece_id]
            for piece_id in divmod(pair, 1 << 32)
            if piece_id != self._unknown
        ]
        parts = list("".join(texts))
        while scores := [
            self._merits.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self._apart.setdefault(pair, parts == texts)

    def _with_bytes(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        last_char_positions: np.ndarray,
        utf8_bytes: np.ndarray,
    ) -> pa.ListArray:
        char_offsets = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        oov_positions = last_char_positions[ids == self._unknown]
        counts = np.ones(len(ids), np.int64)
        counts[ids == self._unknown] = byte_lengths = np.diff(char_offsets)[
            oov_positions
        ]
        ids = np.repeat(ids.astype(np.int32), counts)
        fallback_bytes = utf8_bytes[
            arrays.concat_ranges(char_offsets[oov_positions], byte_lengths)
        ]
        ids[ids == self._unknown] = self._byte_ids[fallback_bytes]
        return arrays.to_list_array(ids, arrays.lengths_to_offsets(counts)[offsets])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
