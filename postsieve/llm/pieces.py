"""Texts cut into pieces that a tokenizer encodes independently of each other.

Pre-tokenizers that split at white space never join characters across a
single space that stands between two other characters. Cutting there bounds
the work on a long text and lets each distinct piece be encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

PART_BYTES = 1_000_000
BATCH_BYTES = 4_000_000
MAX_REMEMBERED_CHARS = 4_000_000

_NEXT_TO_WHITE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s ))")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_before_spaces(text: str) -> list[str]:
    """Pieces that start at a lone space; joined, they give the text again."""
    if _NEXT_TO_WHITE_SPACE.search(text):
        first, *rest = _SAFE_SPACE.split(text)
        return [first, *(" " + piece for piece in rest)]
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else _keep_nulls(text)


def _keep_nulls(text: str) -> list[str]:
    first, *rest = text.split(" ")
    return [first, *(" " + piece for piece in rest)]


def parts(batches: Iterator[pa.Array], max_bytes: int = PART_BYTES) -> Iterator[pa.Array]:
    """The batches in slices of about ``max_bytes``, which bounds the memory for what is computed of their rows."""
    for rows in batches:
        size = max(1, len(rows) * max_bytes // max(rows.nbytes, 1))
        for start in range(0, len(rows), size):
            yield rows.slice(start, size)


def segments(texts: Sequence[str | None], max_bytes: int = BATCH_BYTES) -> Iterator[list[tuple[int, str]]]:
    """Batches of (row number, segment) holding about ``max_bytes`` each.

    A long text is cut at lone spaces into several segments, which may fall
    into different batches; a null text has no segment.
    """
    batch: list[tuple[int, str]] = []
    size = 0
    for row, text in enumerate(texts):
        start = 0
        while text is not None and start < len(text):
            end = start + max_bytes - size
            if end < len(text):
                cut = _SAFE_SPACE.search(text, max(end, start + 1))
                end = cut.start() if cut else len(text)
            segment = text[start:end] if start or end < len(text) else text
            batch.append((row, segment))
            size += len(segment)
            start = end
            if size >= max_bytes:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def pack(ids: list[list[int]], id_type: str) -> list[bytes]:
    """Each list of ids as the bytes of an integer array."""
    ends = np.cumsum([0, *map(len, ids)]) * np.dtype(id_type).itemsize
    packed = np.fromiter(chain.from_iterable(ids), dtype=id_type).tobytes()
    return [packed[start:end] for start, end in pairwise(ends.tolist())]


class PieceEncoder:
    """Encodes batches of texts by their distinct pieces.

    ``encode`` maps a list of pieces to one value each. Values are remembered
    up to a fixed number of characters, then forgotten together, so memory stays
    bounded whatever the texts.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list]):
        self._split = split
        self._encode = encode
        self._known: dict = {}
        self._chars = 0

    def values(self, batch: list[tuple[int, str]]) -> Iterator[tuple[int, Iterator]]:
        """(row number, values of the segment's pieces in order) per segment."""
        split = [(row, self._split(segment)) for row, segment in batch]
        if self._chars > MAX_REMEMBERED_CHARS:
            self._known, self._chars = {}, 0
        new = list(set().union(*(pieces for _, pieces in split)) - self._known.keys())
        self._known.update(zip(new, self._encode(new)))
        self._chars += sum(map(len, new))
        look_up = self._known.__getitem__
        for row, pieces in split:
            yield row, map(look_up, pieces)
