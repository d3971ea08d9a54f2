"""A compressed full-text index over sequences of numbers, and matching statistics by it.

The index keeps the Burrows-Wheeler transform of the text in a wavelet matrix, one packed bit a
level and symbol.  One step of a backward search puts a symbol in front of a match; many matches
take their steps together, so the work is done on arrays.
"""

from __future__ import annotations

import numpy as np

_WORD = np.uint64(63)


class WaveletMatrix:
    """Counts, for any symbol, how often it stands before a position."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for shift in reversed(range(max(1, int(kinds - 1).bit_length()))):
            one = (symbols >> shift) & 1
            packed = np.packbits(one.astype(np.uint8), bitorder="little")
            packed = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)])
            self.levels.append((shift, packed, ones, len(symbols) - int(one.sum())))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def move(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Where the symbols before a position end up once all are sorted by level."""
        for shift, packed, ones, zeros in self.levels:
            word = position >> 6
            below = (np.uint64(1) << (position.astype(np.uint64) & _WORD)) - np.uint64(1)
            before = ones[word] + np.bitwise_count(packed[word] & below)
            position = np.where((symbol >> shift) & 1, zeros + before, position - before)
        return position


def _suffixes(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted start positions, and the ranks by the first 1, 2, 4, ... symbols."""
    ranks, step = [text.astype(np.int64)], 1
    while True:
        key = ranks[-1] * len(text) + np.roll(ranks[-1], -step)
        order = np.argsort(key)
        new = np.ones(len(text), bool)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order, ranks
        ranks.append(rank)
        step *= 2


class FmIndex:
    """Index over several sequences, each owned by a number; smaller owners come first.

    ``words`` are the sequences one after the other as codes from 0, ``sizes`` their lengths.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, owners: np.ndarray):
        count = len(sizes)
        self.end = np.cumsum(sizes + 1) - 1  # where each sequence is closed by a mark of its own
        self.begin = self.end - sizes
        place = np.ones(len(words) + count, bool)
        place[self.end] = False
        text = np.empty(len(place), np.int64)
        text[self.end], text[place] = np.arange(count), words + count
        self.symbols = np.where(place, text - count + 1, 0)
        order, ranks = _suffixes(text)
        self.size = len(text)
        kinds = int(words.max()) + 2
        self.matrix = WaveletMatrix(self.symbols[order - 1], kinds)
        every = np.arange(kinds)
        smaller = np.cumsum(np.bincount(self.symbols, minlength=kinds)) - np.bincount(self.symbols, minlength=kinds)
        self.first = smaller - self.matrix.move(every, np.zeros(kinds, np.int64))
        self._measure_neighbours(order, ranks)
        owner = np.repeat(owners, sizes + 1)[order]
        self.least = [owner]
        while 2 << (len(self.least) - 1) <= self.size:
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _measure_neighbours(self, order: np.ndarray, ranks: list[np.ndarray]) -> None:
        """Common prefix of sorted neighbours, and the next rows to both sides with a shorter one."""
        common = np.zeros(self.size - 1, np.int64)
        for level in reversed(range(len(ranks))):
            a, b = (order[:-1] + common) % self.size, (order[1:] + common) % self.size
            common += (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        self.common = np.concatenate([[-1], common, [-1]])
        inner = np.arange(1, self.size)
        self.wider = []
        for step in (-1, 1):
            border = np.clip(np.arange(self.size + 1) + step, 0, self.size)
            late = inner
            while len(late):
                late = late[self.common[border[late]] >= self.common[late]]
                border[late] = border[border[late]]
            self.wider.append(border)

    def _least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), self.least[0].dtype)
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - (1 << int(k))])
        return out

    def matching_statistics(self, owners: np.ndarray) -> np.ndarray:
        """For each position, the length of the longest match that a smaller owner has.

        Each sequence is read from its end.  A match grows by the symbol in front while some smaller
        owner has the result; otherwise it is cut to the next length at which more rows of
        the index agree, and tried again."""
        found = np.zeros(self.size, np.int64)
        at, stop, owner = self.end - 1, self.begin, owners
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.size)
        length = np.zeros(len(at), np.int64)
        while len(at):
            symbol = self.symbols[at]
            low_to, high_to = self.matrix.move(np.tile(symbol, 2), np.concatenate([low, high])).reshape(2, -1) + self.first[symbol]
            grown = low_to < high_to
            grown[grown] = self._least_owner(low_to[grown], high_to[grown]) < owner[grown]
            found[at[grown]] = length[grown] + 1
            border = np.where(self.common[low] >= self.common[high], low, high)
            shorter = ~grown & (length > 0)
            length = np.where(grown, length + 1, np.where(shorter, self.common[border], 0))
            low = np.where(grown, low_to, np.where(shorter, self.wider[0][border], 0))
            high = np.where(grown, high_to, np.where(shorter, self.wider[1][border], self.size))
            at = at - ~shorter
            live = at >= stop
            if not live.all():
                at, stop, owner, low, high, length = (x[live] for x in (at, stop, owner, low, high, length))
        return found
