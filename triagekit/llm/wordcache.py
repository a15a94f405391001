"""What a worker remembers about the words it has seen."""

from __future__ import annotations

from collections.abc import Iterable


class WordCache(dict):
    """Values of known words; looking up an unknown word notes it in ``missed`` and gives ``None`` or ``blank``.

    A corpus repeats most of its words, so tokenizing each distinct word once
    is several times faster than tokenizing every text. ``make_room`` forgets
    everything when the words would have more than ``most`` characters, which
    bounds a worker's memory even where texts without spaces are words.
    """

    def __init__(self, most: int, blank=None):
        super().__init__()
        self.most, self.blank, self.missed, self.characters = most, blank, [], 0

    def __missing__(self, word):
        self.missed.append(word)
        return self.blank

    def make_room(self, words: Iterable[str]) -> None:
        """Call before adding ``words``."""
        new = sum(map(len, words))
        if self.characters + new > self.most:
            self.clear()
            self.characters = 0
        self.characters += new
