"""What a worker knows of each distinct word, kept between slices and tasks.

Texts repeat their words, so work that depends on a single word is done once for
each distinct one and looked up by fingerprint from then on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Words known at once.  When there are more, those met only once are forgotten.
STORE_WORDS = 500_000
#: The same happens when what is known of them takes more bytes than this.
STORE_BYTES = 100_000_000


class Ragged:
    """Rows of different lengths: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values = values
        self.bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def take(self, rows: np.ndarray) -> Ragged:
        begin, sizes = self.bounds[rows], np.diff(self.bounds)[rows]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return Ragged(self.values[np.arange(total) + np.repeat(begin - ends + sizes, sizes)], sizes)

    def join(self, other: Ragged) -> Ragged:
        sizes = np.concatenate([np.diff(self.bounds), np.diff(other.bounds)])
        return Ragged(np.concatenate([self.values, other.values]), sizes)

    def regroup(self, counts: np.ndarray) -> np.ndarray:
        """Bounds of the values when each ``counts[i]`` rows in order become one."""
        return self.bounds[np.concatenate([[0], np.cumsum(counts)])]


def without_last(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop the last value of each part that has one; returns the rest and its bounds."""
    full = np.diff(bounds) > 0
    return np.delete(values, bounds[1:][full] - 1), bounds - np.concatenate([[0], np.cumsum(full)])


class WordStore:
    """Facts about words, each fact a ``Ragged`` with one row per known word.

    ``learn`` takes a list of words (bytes) and returns their facts.
    """

    def __init__(self, learn: Callable[[list[bytes]], list[Ragged]]):
        self.learn = learn
        self.facts = learn([])
        self.codes, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)

    def forget(self) -> None:
        """Keep the words met in more than one slice, unless these alone fill half the store."""
        keep = self.again
        size = sum(np.diff(f.bounds)[self.entry[keep]].sum() * f.values.itemsize for f in self.facts)
        if keep.sum() > STORE_WORDS // 2 or size > STORE_BYTES // 2:
            keep = np.zeros(len(keep), bool)
        self.facts = [f.take(self.entry[keep]) for f in self.facts]
        self.codes, self.entry = self.codes[keep], np.arange(int(keep.sum()))
        self.again = np.zeros(len(self.codes), bool)

    def entries(self, codes: np.ndarray, spell: Callable[[int], bytes]) -> np.ndarray:
        """The row of each word in the facts; ``spell(i)`` gives the bytes of word i."""
        unique, first, inverse = np.unique(codes, return_index=True, return_inverse=True)
        if len(self.codes) + len(unique) > STORE_WORDS or sum(f.values.nbytes for f in self.facts) > STORE_BYTES:
            self.forget()
        at = np.searchsorted(self.codes, unique)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == unique[known]
        self.again[at[known]] = True
        if not known.all():
            learned = self.learn([spell(i) for i in first[~known]])
            rows = np.arange(int((~known).sum())) + len(self.facts[0].bounds) - 1
            self.facts = [old.join(new) for old, new in zip(self.facts, learned)]
            self.codes = np.insert(self.codes, at[~known], unique[~known])
            self.entry = np.insert(self.entry, at[~known], rows)
            self.again = np.insert(self.again, at[~known], False)
            at = np.searchsorted(self.codes, unique)
        return self.entry[at][inverse]
