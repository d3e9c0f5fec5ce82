"""A bidirectional FM-index over a delimited word list, with search vectorised across thousands of words.

A pattern is represented by synchronised suffix array intervals in the text and in the reversed text (Lam et al.,
2009), so it can be extended in either direction. A search matches one part of a word exactly, up to the delimiter,
then reverses direction and matches the rest, allowing one edit (Kucherov, Salikhov and Tsur, 2014).

Intervals are stored as the columns of a matrix with three rows: the start rank in the index that the next extension
uses, the start rank in the opposite index, and the number of occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from velotide.llm.batches import lengths_to_offsets

LEFT, RIGHT = -1, 1

_DELIMITER = 0
_START, _MIRROR, _SIZE = range(3)
_SEARCH_BATCH_SIZE = 8192


class WordIndex:
    """A bidirectional FM-index of `words`, which must be distinct, non-empty, and sorted by code point."""

    def __init__(self, words: Sequence[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self._text = np.insert(symbols, lengths_to_offsets(lengths), _DELIMITER)
        self._lengths = lengths
        self._starts = lengths_to_offsets(lengths + 1)[:-1] + 1
        # Treat the text as cyclic, so the first delimiter also terminates the last word.
        cyclic_text = self._text[:-1]
        max_pattern_length = int(lengths.max()) + 2
        self._towards = {
            LEFT: _BurrowsWheelerTransform(cyclic_text, max_pattern_length),
            RIGHT: _BurrowsWheelerTransform(cyclic_text[::-1], max_pattern_length),
        }

    def search(
        self, word_ids: np.ndarray, edit_starts: np.ndarray, edit_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each of `word_ids` with the words obtained by substituting or deleting one code point.

        The edit position must lie in the word's range [`edit_starts`, `edit_ends`). Substitutions only use higher code
        points, and deletions only apply to the first of a run of equal ones, so disjoint ranges find each pair once.
        """
        in_right_half = edit_starts >= self._lengths[word_ids] // 2
        for direction, mask, first_offsets in (
            (RIGHT, in_right_half, edit_starts),
            (LEFT, ~in_right_half, edit_ends - 1),
        ):
            queries = np.stack(
                [
                    word_ids,
                    self._starts[word_ids] + first_offsets,
                    edit_ends - edit_starts,
                ]
            )[:, mask & (edit_starts < edit_ends)]
            for start in range(0, queries.shape[1], _SEARCH_BATCH_SIZE):
                yield self._search_towards(
                    direction, *queries[:, start : start + _SEARCH_BATCH_SIZE]
                )

    def _search_towards(
        self,
        direction: int,
        word_ids: np.ndarray,
        positions: np.ndarray,
        remaining: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match exactly behind `positions`, then extend in `direction` with one edit in the next `remaining` symbols."""
        full_intervals = np.tile([[0], [0], [len(self._text) - 1]], len(word_ids))
        intervals = self._match_to_delimiter(
            -direction, full_intervals, positions - direction
        )[[_MIRROR, _START, _SIZE]]
        candidates = []
        while len(word_ids):
            can_delete = self._text[positions] != self._text[positions - 1]
            candidates.append(
                (word_ids[can_delete], positions[can_delete], intervals[:, can_delete])
            )

            parents, symbols, intervals = self._towards[direction].branch(intervals)
            word_ids = word_ids[parents]
            positions = positions[parents]
            remaining = remaining[parents]
            is_match = symbols == self._text[positions]
            is_substitution = symbols > self._text[positions]
            candidates.append(
                (
                    word_ids[is_substitution],
                    positions[is_substitution],
                    intervals[:, is_substitution],
                )
            )

            # Prune patterns that occur once, as they only match the query word itself.
            active = is_match & (remaining > 1) & (intervals[_SIZE] > 1)
            word_ids = word_ids[active]
            positions = positions[active] + direction
            remaining = remaining[active] - 1
            intervals = intervals[:, active]

        word_ids, positions, intervals = map(np.hstack, zip(*candidates))
        intervals = self._match_to_delimiter(
            direction, intervals, positions + direction
        )
        found = intervals[_SIZE] > 0
        # Suffixes that start with a delimiter sort first, in word order, so their ranks are word ids.
        return (
            word_ids[found],
            intervals[_START if direction == LEFT else _MIRROR, found],
        )

    def _match_to_delimiter(
        self, direction: int, intervals: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Extend each interval by the text from its position to the next delimiter, or until it is empty."""
        result = np.zeros_like(intervals)
        active_indices = np.arange(len(positions))
        while len(active_indices):
            symbols = self._text[positions]
            intervals = self._towards[direction].extend(intervals, symbols)
            done = symbols == _DELIMITER
            result[:, active_indices[done]] = intervals[:, done]
            active = ~done & (intervals[_SIZE] > 0)
            active_indices = active_indices[active]
            positions = positions[active] + direction
            intervals = intervals[:, active]
        return result


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, stored as a wavelet matrix for backward search."""

    def __init__(self, cyclic_text: np.ndarray, max_pattern_length: int):
        symbols = cyclic_text[_build_suffix_array(cyclic_text, max_pattern_length) - 1]
        self._zeros_before = {}
        for bit in reversed(range(int(cyclic_text.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            self._zeros_before[bit] = lengths_to_offsets(~is_set).astype(np.int32)
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._to_rank = lengths_to_offsets(np.bincount(cyclic_text))[:-1]
        self._to_rank[symbols[run_starts]] -= run_starts

    def extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the intervals after prepending the corresponding symbol to each pattern."""
        start = intervals[_START]
        mirror = intervals[_MIRROR]
        end = intervals[_START] + intervals[_SIZE]
        for bit, zeros in self._zeros_before.items():
            is_set = (symbols >> bit & 1).astype(bool)
            low = zeros[start]
            high = zeros[end]
            mirror = mirror + is_set * (high - low)
            start = np.where(is_set, zeros[-1] + start - low, low)
            end = np.where(is_set, zeros[-1] + end - high, high)
        return np.stack([start + self._to_rank[symbols], mirror, end - start])

    def branch(
        self, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent column, symbol and interval of every one-symbol extension that occurs in the text."""
        start, mirror, size = intervals
        paths = np.stack(
            [np.arange(len(size)), np.zeros_like(size), start, start + size, mirror]
        )
        for bit, zeros in self._zeros_before.items():
            parent, symbol, start, end, mirror = paths
            low, high = zeros[start], zeros[end]
            one_branch = [
                parent,
                symbol | 1 << bit,
                zeros[-1] + start - low,
                zeros[-1] + end - high,
                mirror + high - low,
            ]
            paths = np.hstack([[parent, symbol, low, high, mirror], one_branch])
            paths = paths[:, paths[2] < paths[3]]
        parent, symbol, start, end, mirror = paths
        return (
            parent,
            symbol,
            np.stack([start + self._to_rank[symbol], mirror, end - start]),
        )


def _build_suffix_array(cyclic_text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the text's positions by their next `depth` symbols. Each pass packs several ranks into one sort key."""
    ranks = cyclic_text.astype(np.int64)
    prefix_length = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = np.zeros_like(ranks)
        for step in range(63 // bits):
            keys = keys << bits | np.roll(ranks, -step * prefix_length)
        order = np.argsort(keys)
        prefix_length = prefix_length * (63 // bits)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
