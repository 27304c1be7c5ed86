"""A compressed FM-index over one shard of passages, with vectorized search for batches of patterns."""

from __future__ import annotations

import numpy as np

from statloom.llm.ragged import lengths_to_offsets, run_offsets


class _WaveletLevel:
    """A bit vector for one bit position, with ranks precomputed per 64-bit word. Zeros come first on the next level."""

    def __init__(self, bits: np.ndarray, bit_index: int) -> None:
        packed = np.packbits(bits, bitorder="little")
        words = np.concatenate([packed, np.zeros(8 - len(packed) % 8, np.uint8)]).view(
            "<u8"
        )
        word_ranks = lengths_to_offsets(np.bitwise_count(words))
        self._words = words.view(np.int64)
        self._ones = word_ranks.astype(np.int32)
        self._n_zeros = len(bits) - word_ranks[-1]
        self.digit, self.nbytes = bit_index, self._words.nbytes + self._ones.nbytes

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to the next level, returning them for the left (0) and right (1) child."""
        word_idx = positions >> 6
        ranks = self._ones.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & ((1 << (positions & 63)) - 1)
        )
        return positions - ranks, ranks + self._n_zeros

    def follow(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the child selected by each value's bit at this level."""
        left, right = self.children(positions)
        return left + ((right - left) & -((values >> self.digit) & 1))


def _partition_by_bit(
    values: np.ndarray, bit_index: int
) -> tuple[_WaveletLevel, np.ndarray]:
    bits = (values & (1 << bit_index)) != 0
    return _WaveletLevel(bits, bit_index), np.concatenate(
        [values.compress(~bits), values.compress(bits)]
    )


class WaveletTree:
    """An integer sequence stored as one bit vector per bit position, with the nodes of each level concatenated.

    Queries take ``bounds``, a two-row array holding the starts and ends of a batch of ranges.
    """

    def __init__(self, values: np.ndarray, max_query_value: int = 0) -> None:
        values, self.levels = values.astype(np.int32), []
        for bit_index in reversed(
            range(int(values.max(initial=max_query_value)).bit_length())
        ):
            level, values = _partition_by_bit(values, bit_index)
            self.levels.append(level)

    def descend(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Map the bounds to each value's leaf, returning the leaf's start offset plus the value's rank."""
        for level in self.levels:
            bounds = level.follow(values, bounds)
        return bounds

    def smallest(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range."""
        minimums = np.zeros(bounds.shape[1], np.int64)
        for level in self.levels:
            left, right = level.children(bounds)
            right_mask = -(left[0] == left[1]).astype(np.int64)
            bounds = left + ((right - left) & right_mask)
            minimums |= right_mask & (1 << level.digit)
        return minimums


class EntropyWaveletTree:
    """A wavelet tree with the n-th most frequent symbol at a depth of about log n, so its size is near the entropy.

    The top is a balanced tree over the depths (alphabet partitioning, Barbay et al. 2010). Below it, symbols of depth
    ``d`` are stored only in the last ``d`` levels, so every path ends on the last level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._codes = np.argsort(np.argsort(-np.bincount(symbols), kind="stable")) + 1
        self._depths = (np.frexp(self._codes)[1] - 1).astype(np.int8)
        depths = self._depths[symbols]
        max_depth = int(self._depths.max())
        self._top = WaveletTree(depths, max_depth)
        sizes = np.bincount(depths, minlength=max_depth + 1)
        codes_by_depth = np.split(
            self._codes[symbols[np.argsort(depths, kind="stable")]].astype(np.int32),
            sizes.cumsum(),
        )
        self._lower, active_codes = [], codes_by_depth[-1]
        for bit_index in reversed(range(len(sizes) - 1)):
            level, active_codes = _partition_by_bit(
                np.concatenate([active_codes, codes_by_depth[bit_index + 1]]), bit_index
            )
            self._lower.append(level)
        self._entries = (
            len(symbols)
            - sizes.cumsum()
            - self._top.descend(np.arange(len(sizes)), 0 * sizes)
        )
        self.levels = self._top.levels + self._lower

    def descend(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """See :meth:`WaveletTree.descend`."""
        order = np.argsort(-self._depths[symbols], kind="stable")
        codes = self._codes[symbols[order]]
        depths = self._depths[symbols[order]].astype(np.int64)
        positions = (
            self._top.descend(depths, bounds.take(order, axis=1))
            + self._entries[depths]
        )
        n_deeper = (
            len(order) - np.bincount(depths, minlength=len(self._entries)).cumsum()
        )
        for level in self._lower:
            if n := n_deeper[level.digit]:
                positions[:, :n] = level.follow(codes[:n], positions[:, :n])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end with a 0, and each 0 sorts before later ones."""
    n = len(text)
    order = np.arange(n)
    tied = np.arange(n)
    ranks = np.empty(n, np.int64)
    keys = np.where(text == 0, order - n, text)
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        runs = run_offsets(keys[key_order])
        run_lengths = np.diff(runs)
        ranks[order[tied]] = np.repeat(tied[runs[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[order[tied]] * n + ranks[order[tied] + prefix_length]
        prefix_length = 2 * prefix_length
    return order


class FMIndex:
    """An FM-index over passages of positive symbols, each terminated by a 0.

    An entropy-compressed wavelet tree stores the Burrows-Wheeler transform, which replaces the text and supports
    backward search. A balanced wavelet tree stores the suffix array and finds the earliest occurrence of a match.
    """

    def __init__(self, text: np.ndarray) -> None:
        suffixes = suffix_array(text)
        counts = np.bincount(text)
        self._size = len(text)
        self._transform = EntropyWaveletTree(text[suffixes - 1])
        self._positions = WaveletTree(suffixes)
        (leaf_starts,) = self._transform.descend(
            np.arange(len(counts)), 0 * counts[None]
        )
        self._first_rows = lengths_to_offsets(counts)
        self._leaf_to_row = self._first_rows[:-1] - leaf_starts

    def matching_statistics(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        end_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``query[start:end]`` with a match ending before its limit.

        Patterns must be non-empty, and no symbol may exceed the largest symbol in the text.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        step = 0
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        while len(active):
            step += 1
            symbols = query[ends[active] - step]
            prev_counts = bounds[1] - bounds[0]
            if step == 1:
                bounds = self._first_rows[[symbols, symbols + 1]]
            else:
                bounds = (
                    self._transform.descend(symbols, bounds)
                    + self._leaf_to_row[symbols]
                )
            has_match = bounds[1] > bounds[0]
            # The earliest occurrence can only change when the range narrows.
            narrowed = np.flatnonzero(has_match & (bounds[1] - bounds[0] < prev_counts))
            if len(narrowed):
                has_match[narrowed] = (
                    self._positions.smallest(bounds.take(narrowed, axis=1)) + step
                    < end_limits[active[narrowed]]
                )
            lengths[active[has_match]] = step
            can_extend = has_match & (ends[active] - step > starts[active])
            active = active[can_extend]
            bounds = bounds.compress(can_extend, axis=1)
        return lengths
