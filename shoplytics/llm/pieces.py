"""Encoding texts through a bounded cache of their space-separated pieces.

Byte-level tokenizers never merge across a space that a non-space follows, so
a text may be cut before each such space and its pieces encoded once.  Runs of
several white-space characters stay whole within a piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

_SPACE_BEFORE_SPACE = re.compile(r" (?!\S)")
_CUT = re.compile(r" (?=\S)")


def cut(text: str) -> list[str]:
    """Pieces that all but the first follow a space."""
    return _CUT.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")


class PieceCache:
    """Ids of texts.  ``encode`` gets the new pieces of some texts together, each
    with its leading space, and returns the ids of each as the bytes of 32-bit
    numbers, which the garbage collector need not visit.  About ``most`` pieces
    are remembered at a time."""

    def __init__(self, encode: Callable[[Sequence[str]], list[bytes]], most: int = 1_000_000):
        self.encode, self.most, self.known = encode, most, {}

    def ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        pieces = [cut(t) for t in texts]
        heads = self.encode([p.pop(0) for p in pieces])
        if len(self.known) > self.most:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self.encode([" " + p for p in new]), strict=True))
        return [np.frombuffer(head + b"".join(map(self.known.__getitem__, p)), np.int32) for head, p in zip(heads, pieces, strict=True)]
