"""Words of many texts at once, as numpy arrays over one shared byte buffer.

A word is a run of bytes outside ``\\x20`` and ``\\x09-\\x0D``. Those bytes never occur inside a
multi-byte UTF-8 character, so working on bytes finds the same words as working on characters.
Words are known by a 64-bit hash; at ten billion distinct words about three pairs share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # text bytes worked on at once; a longer text is taken alone

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words in reading order. ``doc`` is each word's text; ``bounds[i]:bounds[i + 1]`` are the
    words of text ``i``; ``begin`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batch: pa.RecordBatch, text: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``size`` bytes each, at least one row each."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64)
    total = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; nulls and empty texts have none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = (np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and len(texts)
            else np.zeros(0, np.uint8))
    if lower:
        data = _LOWER[data]
    starts = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = starts[:-1][starts[:-1] < len(data)]
    first[cut] = inside[cut]  # a word never runs on into the next text
    last = np.zeros(len(data), bool)
    last[:-1] = inside[:-1] & (first[1:] | ~inside[1:])
    if len(data):
        last[-1] = inside[-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(begin, starts)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(data, begin, end, doc, bounds)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    return hash_beginnings(words, [None])[0]


def hash_beginnings(words: Words, lengths: list[int | None]) -> list[np.ndarray]:
    """Hashes of each word's first bytes, one array per length; ``None`` takes the whole word."""
    n = len(words.data)
    if n >= len(_powers["up"]):
        size = 1 << int(n).bit_length()
        with np.errstate(over="ignore"):
            for name, base in (("up", _STEP), ("down", _BACK)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                _powers[name] = np.cumprod(table, dtype=np.uint64)
    with np.errstate(over="ignore"):
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * _powers["up"][:n], out=sums[1:])
        before, scale = sums[words.begin], _powers["down"][words.begin]
        ends = [words.end if k is None else np.minimum(words.end, words.begin + k) for k in lengths]
        return [mix((sums[e] - before) * scale + (e - words.begin).astype(np.uint64)) for e in ends]
