"""Encode texts piece by piece, so that each distinct piece is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


class PieceEncoder:
    """Turns texts into encoded bytes through ``split`` (text to pieces) and ``encode`` (new pieces to bytes).

    Pieces are remembered between calls; beyond ``remembered`` of them the
    memory starts anew, so it stays bounded however many there are.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]],
                 remembered: int = 400_000):
        self.split, self.encode, self.remembered = split, encode, remembered
        self.numbers, self.codes = _Numbers(), []

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        if len(self.codes) > self.remembered:
            self.numbers, self.codes = _Numbers(), []
        known, number = len(self.codes), self.numbers.__getitem__
        rows = [np.fromiter(map(number, self.split(t)), np.int32) for t in texts]
        self.codes.extend(self.encode(list(islice(self.numbers, known, None))))
        return [b"".join(map(self.codes.__getitem__, row.tolist())) for row in rows]


def text_slices(texts: list[str], characters: int = 16_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of at most so many characters each, or of one text."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > characters:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
