"""Edit distances from texts to many street names at once, within a task.

Two texts differ by at least as many edits as the longer one has characters that the other lacks, in whatever order. That
bound is cheap for all streets together. Streets are compared exactly in its order, and those whose bound is over the
smallest distance found so far are not compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Characters of a text or name whose column of the distance table fits in one machine word, and in the shorter ones.
_WORD = 64
_WORDS = (np.uint16, np.uint32, np.uint64)
# A text that has so many names to compare is compared on its own, with so many names at a time.
_MANY = 1000
_AT_A_TIME = 16384
# Work tables hold about so many cells.
_CELLS = 1_000_000
# Texts are looked up together, up to so many at a time and with about so many bounds.
_TEXTS = 128
_BOUNDS = 16_000_000
# Characters that a text has more often than this are looked up in a slower way, which takes less memory.
_OFTEN = 8


def _places(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero``, faster where few flags are set: eight are looked at together."""
    whole = len(flags) // 8 * 8
    if whole < _AT_A_TIME or np.count_nonzero(flags) * 16 > whole:
        return np.flatnonzero(flags)
    some = np.flatnonzero(flags[:whole].view(np.uint64) != 0)
    near = (some[:, None] * 8 + np.arange(8)).ravel()
    return np.concatenate([near[flags[near]], whole + np.flatnonzero(flags[whole:])])


class StreetNames:
    """Street names prepared for comparison with texts made of ``characters``."""

    def __init__(self, names: list[str], characters: Iterable[str]):
        lengths = np.array([len(name) for name in names], dtype=np.int32)
        # Shortest first, so that the names longer than j are the last ones for every j.
        self.order = np.argsort(lengths, kind="stable")
        self.lengths = lengths[self.order]
        self.codes = {c: i for i, c in enumerate(sorted(set(characters)), 1)}
        longest = int(self.lengths[-1])
        text = np.frombuffer("".join(names[i] for i in self.order).encode("utf-32-le"), dtype=np.uint32)
        known = np.array([0, *map(ord, self.codes)], dtype=np.uint32)
        places = np.searchsorted(known[1:], text) + 1
        places[places == len(known)] = 0
        text = np.where(known[places] == text, places, 0).astype(np.min_scalar_type(len(known)))
        starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.skipped = np.searchsorted(self.lengths, np.arange(longest), "right")
        self.letters = [text[starts[skip:] + j] for j, skip in enumerate(self.skipped)]
        self.counts = np.zeros((len(known), len(names)), dtype=np.min_scalar_type(longest))
        for skip, column in zip(self.skipped, self.letters):
            self.counts[column, np.arange(skip, len(names))] += 1
        self.bands = list(self._bands())
        # For each character and n, which names have it at least n times, as 0 or 1.
        self.having = {
            c: [(self.counts[i] >= n).view(np.uint8) for n in range(1, min(int(self.counts[i].max()), _OFTEN) + 1)]
            for c, i in self.codes.items()
        }

    def _bands(self):
        """For each kind of word: the first name that fits in it but not in a shorter one, the first that no longer fits, and for
        each character where these names have it, as the bits of a word."""
        start = 0
        for word in _WORDS:
            stop = int(np.searchsorted(self.lengths, np.iinfo(word).bits, "right"))
            if stop > start:
                where = np.zeros((len(self.codes) + 1, stop - start), dtype=word)
                for j, (skip, column) in enumerate(zip(self.skipped, self.letters)):
                    if (first := max(start, skip)) < stop:
                        where[column[first - skip:stop - skip], np.arange(first - start, stop - start)] |= word(1 << j)
                yield start, stop, where
            start = stop

    def at_least(self, text: str) -> np.ndarray:
        """A lower bound of the distance to each name."""
        longest = max(len(text), len(self.letters))
        bound = self.lengths.astype(np.min_scalar_type(longest))
        bound[:self.skipped[len(text) - 1] if 0 < len(text) <= len(self.skipped) else len(self.lengths) * bool(text)] = len(text)
        for character, n in Counter(text).items():
            if n > _OFTEN:
                bound -= np.minimum(self.counts[self.codes[character]], min(n, len(self.letters)))
            else:
                for having in self.having[character][:n]:
                    bound -= having
        return bound

    def distances(self, texts: Sequence[str], chosen: list[np.ndarray]) -> list[np.ndarray]:
        """The exact distance from each text to its ``chosen`` names, given by ascending position."""
        found = [None] * len(texts)
        together = []
        for i, (text, some) in enumerate(zip(texts, chosen)):
            if len(text) > _WORD or len(some) >= _MANY:
                found[i] = self._by_names(text, some)
            else:
                together.append(i)
        if together:
            sizes = [len(chosen[i]) for i in together]
            names, owners = np.concatenate([chosen[i] for i in together]), np.repeat(np.arange(len(together)), sizes)
            order = np.argsort(names, kind="stable")
            distances = np.empty(len(names), dtype=np.int64)
            distances[order] = self._by_words([texts[i] for i in together], owners[order], names[order])
            for i, some in zip(together, np.split(distances, np.cumsum(sizes)[:-1])):
                found[i] = some
        return found

    def _columns(self, chosen: np.ndarray):
        """For each position in the names: the first chosen name that long, and the characters there from it on."""
        lengths = self.lengths[chosen]
        for j, start in enumerate(np.searchsorted(lengths, np.arange(lengths.max(initial=0)), "right")):
            yield start, self.letters[j][chosen[start:] - self.skipped[j]]

    def _by_words(self, texts: Sequence[str], owners: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Myers' algorithm: the steps up and down a column of the distance table are the bits of two words."""
        where = np.zeros((len(texts), len(self.codes) + 1), dtype=np.uint64)
        for row, text in enumerate(texts):
            for i, character in enumerate(text):
                where[row, self.codes[character]] |= np.uint64(1 << i)
        one = np.uint64(1)
        ups = np.full(len(chosen), (1 << _WORD) - 1, dtype=np.uint64)
        downs = np.zeros(len(chosen), dtype=np.uint64)
        for start, characters in self._columns(chosen):
            equal, up, down = where[owners[start:], characters], ups[start:], downs[start:]
            across = (((equal & up) + up) ^ up) | equal
            right_up = ((down | ~(across | up)) << one) | one
            right_down = (up & across) << one
            either = equal | down
            ups[start:] = right_down | ~(either | right_up)
            downs[start:] = right_up & either
        used = np.array([(1 << len(text)) - 1 for text in texts], dtype=np.uint64)[owners]
        return self.lengths[chosen] + np.bitwise_count(ups & used) - np.bitwise_count(downs & used).astype(np.int64)

    def _by_names(self, text: str, chosen: np.ndarray) -> np.ndarray:
        """The same with the names as words, so that one step takes a character of the text for many names."""
        codes = [self.codes[c] for c in text]
        found = []
        for start, stop, where in self.bands:
            first, last = np.searchsorted(chosen, (start, stop))
            for i in range(first, last, _AT_A_TIME):
                names = chosen[i:min(i + _AT_A_TIME, last)]
                found.append(len(text) + self._steps(codes, where, names - start, self.lengths[names]))
        longer = chosen[np.searchsorted(chosen, self.bands[-1][1] if self.bands else 0):]
        if len(longer):
            found.append(self._by_rows(text, longer))
        return np.concatenate(found) if found else np.empty(0, dtype=np.int64)

    @staticmethod
    def _steps(codes: list[int], where: np.ndarray, names: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Steps up less steps down in the last column of each name's distance table."""
        word = where.dtype.type
        one, full = word(1), word(np.iinfo(word).max)
        equals = {code: where[code].take(names) for code in set(codes)}
        up, down = np.full(len(names), full), np.zeros(len(names), dtype=word)
        across, right = np.empty_like(up), np.empty_like(up)
        for code in codes:
            equal = equals[code]
            np.bitwise_and(equal, up, out=across)
            across += up
            across ^= up
            across |= equal
            np.bitwise_or(across, up, out=right)
            np.invert(right, out=right)
            right |= down
            right <<= one
            right |= one
            across &= up
            across <<= one
            down |= equal
            np.bitwise_or(down, right, out=up)
            np.invert(up, out=up)
            up |= across
            down &= right
        used = full >> (np.iinfo(word).bits - lengths).astype(word)
        used[lengths == 0] = 0
        return np.bitwise_count(up & used).astype(np.int64) - np.bitwise_count(down & used)

    def _by_rows(self, text: str, chosen: np.ndarray) -> np.ndarray:
        """The distance table column by column, for texts of any length."""
        codes = np.array([self.codes[c] for c in text], dtype=np.int64)
        steps = np.arange(len(text) + 1)
        found = []
        for part in np.array_split(chosen, 1 + len(chosen) * len(text) // _CELLS):
            table = np.tile(steps, (len(part), 1))
            for start, characters in self._columns(part):
                before = table[start:]
                after = before + 1
                after[:, 1:] = np.minimum(after[:, 1:], before[:, :-1] + (codes != characters[:, None]))
                table[start:] = np.minimum.accumulate(after - steps, axis=1) + steps
            found.append(table[:, -1])
        return np.concatenate(found)

    def near(self, texts: Sequence[str], limits: Sequence[int] | None = None) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """For each text, positions in the given list and distances of names. Among them are all names at the smallest
        distance, or up to the text's limit if there are ``limits``."""
        size = max(1, min(_TEXTS, _BOUNDS // len(self.lengths)))
        for i in range(0, len(texts), size):
            some = texts[i:i + size]
            least = [self.at_least(text) for text in some]
            if limits is None:
                chosen, found = self._by_bound(some, least)
            else:
                chosen = [_places(bound <= limit) for bound, limit in zip(least, limits[i:i + size])]
                found = self.distances(some, chosen)
            yield from zip(some, [self.order[names] for names in chosen], found)

    def _by_bound(self, texts: Sequence[str], least: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The names whose bound is at most the smallest distance, and their distances, for each text."""
        levels = [int(bound.min()) for bound in least]
        nearest = [max(len(text), len(self.letters)) for text in texts]
        chosen, found = [[] for _ in texts], [[] for _ in texts]
        while open_texts := [i for i, level in enumerate(levels) if level <= nearest[i]]:
            names = [_places(least[i] == levels[i]) for i in open_texts]
            for i, some, distances in zip(open_texts, names, self.distances([texts[i] for i in open_texts], names)):
                chosen[i].append(some)
                found[i].append(distances)
                nearest[i] = min(nearest[i], int(distances.min(initial=nearest[i])))
                levels[i] += 1
        return [np.concatenate(some) for some in chosen], [np.concatenate(some) for some in found]
