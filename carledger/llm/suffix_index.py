"""An FM-index over a vocabulary, searched for words with one differing character.

The words are written one after another with delimiters between them. All
suffixes of the reversed text are ranked once. The words that begin with some
characters then form one interval of ranks, and each further character narrows
it by two binary searches. An index of the reversed words reads from the other
end, so the two together extend a match in either direction.
"""

from __future__ import annotations

import numpy as np


class SuffixIndex:
    """Rank intervals of a list of distinct, non-empty words, read from left to right."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.alphabet, letters = np.unique(points, return_inverse=True)
        self.ends = np.cumsum(self.lengths)
        self.letters = letters.astype(np.int64) + 1
        # Words stand reversed, each behind its delimiter 0, and one more 0 closes the text.
        size = len(letters) + len(words) + 1
        text = np.zeros(size, np.int64)
        word = np.repeat(np.arange(len(words)), self.lengths)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        text[self.starts[word] + self.ends[word] - np.arange(len(letters))] = self.letters
        order = _suffix_order(text)
        # Symbol before each suffix, together with the suffix's rank: sorted, these pairs count symbols up to any rank.
        self.before = text[order - 1]
        self.order, self.size = order, size
        # Nothing stands before the whole text, which therefore counts below all symbols.
        self.pairs = np.sort(np.where(order > 0, self.before, -1) * (size + 1) + np.arange(size))

    def extend(self, low, high, symbol):
        """Intervals after reading one more symbol; 0 reads the end of the word."""
        return (np.searchsorted(self.pairs, symbol * (self.size + 1) + low),
                np.searchsorted(self.pairs, symbol * (self.size + 1) + high))

    def one_error(self, query: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``query``, word) of words one character apart.

        ``query`` holds word numbers. The first ``first`` characters must match
        exactly, as must all from ``last`` on; one is inserted, deleted or
        replaced between them.
        """
        number, at = np.arange(len(query)), np.zeros(len(query), np.int64)
        low, high = at.copy(), np.full(len(query), int((self.before == 0).sum()))  # delimiters rank first
        length, begin = self.lengths[query], self.ends[query] - self.lengths[query]
        exact, changed, found = (number, at, low, high), [np.zeros(0, np.int64)] * 4, []
        while len(exact[0]) or len(changed[0]):
            number, at, low, high = exact
            inside = (at >= first[number]) & (at <= last[number])
            edits = [changed, *self._edits(*(x[inside] for x in exact), last, begin)]
            changed = [np.concatenate(x) for x in zip(*edits)]
            going = at < last[number]
            exact = self._read([x[going] for x in exact], begin, length)
            done = changed[1] == length[changed[0]]
            number, _, low, high = (x[done] for x in changed)
            low, high = self.extend(low, high, 0)
            whole = high > low
            found.append((number[whole], self.order[low[whole]]))
            changed = self._read([x[~done] for x in changed], begin, length)
        number, place = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return number, np.searchsorted(self.starts, place)

    def _read(self, states, begin, length):
        """Read the query's own next character in every state; keep what still matches."""
        number, at, low, high = states
        if not len(number):
            return states
        low, high = self.extend(low, high, self.letters[begin[number] + at])
        kept = high > low
        return [number[kept], at[kept] + 1, low[kept], high[kept]]

    def _edits(self, number, at, low, high, last, begin):
        """States after one deletion, replacement or insertion at the present place."""
        deletes = at < last[number]
        yield number[deletes], at[deletes] + 1, low[deletes], high[deletes]
        state, symbol = self._next_symbols(low, high)
        number, at = number[state], at[state]
        low, high = self.extend(low[state], high[state], symbol)
        yield number, at, low, high
        own = np.minimum(begin[number] + at, len(self.letters) - 1)
        other = (at < last[number]) & (symbol != self.letters[own])
        yield number[other], at[other] + 1, low[other], high[other]

    def _next_symbols(self, low, high):
        """Each state with every character that follows somewhere in its interval."""
        wide = high - low > len(self.alphabet)
        sizes = np.where(wide, 0, high - low)
        state = np.repeat(np.arange(len(low)), sizes)
        rank = np.arange(len(state)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        span = len(self.alphabet) + 1
        seen = np.unique(state * span + self.before[rank])
        every = (np.flatnonzero(wide)[:, None] * span + np.arange(1, span)).ravel()
        a, b = self.extend(low[every // span], high[every // span], every % span)
        state, symbol = np.divmod(np.concatenate([seen, every[b > a]]), span)
        return state[symbol > 0], symbol[symbol > 0]


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by doubling the length compared."""
    bits = int(text.max(initial=1)).bit_length()
    width, key = 1, text.astype(np.int64)
    while (2 * width) * bits < 63:
        key = (key << (width * bits)) | np.append(key[width:], np.zeros(min(width, len(key)), np.int64))[:len(key)]
        width *= 2
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.zeros(len(key), np.int64)
        rank[order[1:]] = np.cumsum(np.diff(key[order]) > 0)
        if rank[order[-1]] == len(key) - 1:
            return order
        after = np.append(rank[width:] + 1, np.zeros(min(width, len(key)), np.int64))[:len(key)]
        key = rank * (len(key) + 1) + after
        width *= 2
