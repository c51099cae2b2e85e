"""Exact byte-pair encoding (BPE): always merge a word's lowest-ranked pair, taking the leftmost on ties."""

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tillroll.llm.texts import sizes_to_offsets, split_into_lists

# The vectorized loop takes one iteration per merge, so longer words are merged individually using a heap.
_POSITION_BITS = 8
_LONG_WORD_THRESHOLD = 1 << _POSITION_BITS


class MergeTable:
    """A BPE merge table: row ``rank`` holds the left, right and merged token ids."""

    def __init__(self, table: np.ndarray):
        self._pairs = pd.Index(table[:, 0].astype(np.int64) << 32 | table[:, 1])
        self._results = table[:, 2]
        self._never = len(table)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word, given the words' concatenated ``symbols`` and their ``sizes``."""
        offsets = sizes_to_offsets(sizes)
        ids = np.full(len(symbols), -1, np.int32)
        counts = np.zeros_like(sizes)
        for word_indices, merged in self._merge_together(symbols, sizes):
            (
                ids[offsets[word_indices] + np.arange(len(merged))[:, None]],
                counts[word_indices],
            ) = merged, len(merged)
        for word_index in np.flatnonzero(sizes > _LONG_WORD_THRESHOLD):
            merged = self._merge_alone(
                symbols[offsets[word_index] : offsets[word_index + 1]].tolist()
            )
            (
                ids[offsets[word_index] : offsets[word_index] + len(merged)],
                counts[word_index],
            ) = merged, len(merged)
        return split_into_lists(ids[ids >= 0], counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return np.minimum(ranks.astype(np.uint32), self._never).reshape(left.shape)

    def _merge_together(
        self, all_symbols: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of fully merged words and their token ids, as a matrix with one column per word.

        Each iteration applies one merge to the longest words, then batches them with the words one symbol shorter.
        """
        offsets = sizes_to_offsets(sizes)
        max_size = sizes[sizes <= _LONG_WORD_THRESHOLD].max(initial=1)
        word_indices, symbols, ranks = (
            offsets[:0],
            np.empty((max_size, 0), np.int32),
            np.empty((max_size - 1, 0), np.uint32),
        )
        for size in range(max_size, 0, -1):
            symbols, ranks, positions = (
                symbols[:size],
                ranks[: size - 1],
                np.arange(size, dtype=np.uint32)[:, None],
            )
            if len(new_indices := np.flatnonzero(sizes == size)):
                new_symbols = all_symbols.take(offsets[new_indices] + positions)
                word_indices, symbols = np.append(word_indices, new_indices), np.hstack(
                    (symbols, new_symbols)
                )
                ranks = np.hstack(
                    (ranks, self._ranks(new_symbols[:-1], new_symbols[1:]))
                )
            best_merges = (ranks << _POSITION_BITS | positions[:-1]).min(
                axis=0, initial=self._never << _POSITION_BITS
            )
            if (is_done := best_merges >> _POSITION_BITS == self._never).any():
                yield word_indices[is_done], symbols[:, is_done]
                word_indices, symbols, ranks, best_merges = (
                    array.compress(~is_done, -1)
                    for array in (word_indices, symbols, ranks, best_merges)
                )
            if len(word_indices):
                symbols, ranks = self._merge_at(
                    symbols,
                    ranks,
                    best_merges % _LONG_WORD_THRESHOLD,
                    self._results[best_merges >> _POSITION_BITS],
                )

    def _merge_at(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        positions: np.ndarray,
        merged_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace one pair in each column with its merged token and update the ranks of the two adjacent pairs."""
        is_before = np.arange(len(ranks), dtype=np.uint32)[:, None] < positions
        symbols = np.where(is_before, symbols[:-1], symbols[1:])
        ranks = np.where(is_before[:-1], ranks[:-1], ranks[1:])
        flat_indices = positions.astype(np.int64) * len(positions) + np.arange(
            len(positions)
        )
        symbols.put(flat_indices, merged_ids)
        left_indices = np.append(
            flat_indices[positions > 0] - len(positions),
            flat_indices[positions < len(ranks)],
        )
        ranks.put(
            left_indices,
            self._ranks(
                symbols.take(left_indices), symbols.take(left_indices + len(positions))
            ),
        )
        return symbols, ranks

    def _merge_alone(self, symbols: list[int | None]) -> list[int]:
        end, heap = len(symbols), []
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def get_pair_key(left: int) -> int:
            return (
                symbols[left] << 32 | symbols[next_index[left]]
                if symbols[left] is not None and next_index[left] < end
                else -1
            )

        def push_candidate(left: int) -> None:
            if left >= 0 and (pair := get_pair_key(left)) in self._rank_of:
                heapq.heappush(heap, (self._rank_of[pair], left, pair))

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if get_pair_key(left) == pair:
                right = next_index[left]
                symbols[left], symbols[right] = int(self._results[rank]), None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]
