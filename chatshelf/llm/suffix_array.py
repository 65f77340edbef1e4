"""A suffix array over word ids, with vectorised multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from chatshelf.llm.arrays import find_runs

# Reserved word id that terminates every text and is never part of a match.
SENTINEL = 0


class SuffixArray:
    """Suffix array of ``words``, which must end with ``SENTINEL``. ``order`` holds the sorted suffixes' start offsets."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self.order = np.flatnonzero(words != SENTINEL)

        # Prefix doubling. Each sentinel has a unique rank below all words, so reaching one breaks any tie.
        rank = np.cumsum(words == SENTINEL) - 1
        n_sentinels = len(words) - len(self.order)
        tied = np.arange(len(self.order))
        keys = words[self.order]
        depth = 1
        while len(tied):
            key_order = np.argsort(keys)
            starts = self.order[tied] = self.order[tied[key_order]]
            run_starts, run_lengths = find_runs(keys[key_order])
            rank[starts] = n_sentinels + np.repeat(tied[run_starts], run_lengths)
            is_tied = np.repeat(run_lengths > 1, run_lengths)
            tied, starts = tied[is_tied], starts[is_tied]
            keys = rank[starts] * len(words) + rank[starts + depth]
            depth *= 2

    def search(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of ``patterns``, which must end with ``SENTINEL``, extending one word at a time.

        Yields the match length, the suffixes whose prefix of that length matches, and each one's range in ``order``.
        A suffix is last yielded with its longest match.
        """
        suffixes = np.flatnonzero(patterns != SENTINEL)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            targets = patterns[suffixes + depth]
            low = self._first_not_below(targets, depth, low, high)
            high = self._first_not_below(targets + 1, depth, low, high)
            has_match = (low < high) & (targets != SENTINEL)
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            yield depth, suffixes, low, high

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._words[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low
