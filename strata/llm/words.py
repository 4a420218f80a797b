"""Encoding texts word by word, each distinct word once.

Tokenizers whose tokens never cross white space give a text the ids of its
words in a row, and most words of a text have been seen before.  A worker
remembers the ids of words it has met, up to a fixed number of words and ids.
"""

from __future__ import annotations

import collections
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

MOST_WORDS = 400_000  # remembered; a worker starts afresh beyond them
MOST_IDS = 3_000_000
AT_ONCE = 200_000  # words looked up at once
FOUND_AT_ONCE = 50_000  # new words
WINDOW = 1 << 19  # characters of a long text split at once
_BEFORE_SPACE = re.compile("(?<=[^ ▁])[ ▁]")


def windows(text: str) -> Iterator[str]:
    """``text`` in runs of about ``WINDOW`` characters, each cut before a run of
    spaces or space marks; a longer word stays whole."""
    start = 0
    while len(text) - start > WINDOW:
        cut = _BEFORE_SPACE.search(text, start + WINDOW)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class WordIds:
    """Ids of words; ``find`` gives those of a list of words, end to end, and the number of ids of each."""

    def __init__(self, find: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.find = find
        self._forget()

    def _forget(self) -> None:
        """Start with no words.  A word's value is its place in the arrays;
        looking a new word up adds it."""
        self.places: dict[str, int] = collections.defaultdict()
        self.places.default_factory = self.places.__len__
        self.ids = self.lengths = np.zeros(0, np.int32)

    def _of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.places) > MOST_WORDS or len(self.ids) > MOST_IDS:
            self._forget()
        before = len(self.places)
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        new = itertools.islice(self.places, before, None)
        while some := list(itertools.islice(new, FOUND_AT_ONCE)):
            ids, lengths = self.find(some)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
        each = self.lengths[places]
        starts, ends = (np.cumsum(self.lengths, dtype=np.int64) - self.lengths)[places], np.cumsum(each, dtype=np.int64)
        return self.ids[np.arange(each.sum()) + np.repeat(starts - ends + each, each)], each

    def encode(self, texts: Iterable[Iterable[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each.  A text
        comes as lists of words, one list per window."""
        ids, lengths, counts, waiting = [], [], [], []

        def look_up():
            for at in range(0, len(waiting), AT_ONCE):
                for out, found in zip((ids, lengths), self._of(waiting[at:at + AT_ONCE])):
                    out.append(found)
            waiting.clear()

        for text in texts:
            counts.append(0)
            for words in text:
                waiting += words
                counts[-1] += len(words)
                if len(waiting) >= AT_ONCE:
                    look_up()
        look_up()
        if not ids:
            return np.zeros(0, np.int32), np.zeros(len(counts), np.int64)
        ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths), dtype=np.int64)])
        return np.concatenate(ids), np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])
