"""Token ids of whole texts under a fixed public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256

_encodings: dict[int, object] = {}


class Segment(NamedTuple):
    """Tokens ``start`` to ``start + size`` of the batch's document number ``row``."""

    row: int
    start: int
    size: int


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def encode(texts: pa.Array, ranks: dict[bytes, int]) -> list[np.ndarray]:
    """The ids of every text, closed by END_OF_TEXT; none for a null or empty text."""
    import tiktoken
    key = hash(tuple(ranks.items()))
    encoding = _encodings.get(key)
    if encoding is None:
        encoding = _encodings[key] = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return [np.array(encoding.encode_ordinary(text) + [END_OF_TEXT] if text else [], dtype=np.uint16)
            for text in texts.to_pylist()]


def cut(sizes: list[int], longest: int) -> list[Segment]:
    """Segments of at most ``longest`` tokens that cover every document; the longest come first."""
    parts = [Segment(row, start, min(longest, size - start))
             for row, size in enumerate(sizes) for start in range(0, size, longest)]
    return sorted(parts, key=lambda s: (-s.size, s.row, s.start))


class CapacityTree:
    """Open bins by the room they have left; a segment tree finds the tightest that fits."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def add(self, room: int, number: int) -> None:
        self.bins.setdefault(room, []).append(number)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the bin with the least room of ``size`` or more."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.bins[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += by
            node >>= 1
