"""Splitting a batch of texts into units (a word with the white space before it) without Python strings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Units(NamedTuple):
    """``words``: the distinct units; ``codes``: the unit at every position; ``firsts``: where each text begins."""

    words: pa.StringArray
    codes: np.ndarray
    firsts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins. A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position is white space outside ASCII."""
    a, b, c = (data[np.maximum(at - k, 0)] for k in (3, 2, 1))
    return (
        (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
        | (a == 0xE1) & (b == 0x9A) & (c == 0x80)
        | (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
        | (a == 0xE2) & (b == 0x81) & (c == 0x9F)
        | (a == 0xE3) & (b == 0x80) & (c == 0x80)
    )


def split_units(texts: pa.Array) -> Units:
    """Cut every text before each run of white space; the units of a text join to the whole text."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Units(pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    space = _SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    wide = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
    cut[wide[_after_wide_space(data, wide)]] = False
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    return Units(units.dictionary, units.indices.to_numpy(), np.searchsorted(starts, offsets))


def by_parts(function, texts: pa.Array, part_bytes: int = 1 << 24) -> pa.Array:
    """``function`` of a batch of texts, applied to a few megabytes at a time to bound its memory."""
    sizes = pc.fill_null(pc.binary_length(texts.cast(pa.string())), 0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(sizes, dtype=np.int64) // part_bytes
    starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)] if len(texts) else [0, 0]
    done = []
    for a, b in zip(starts, starts[1:]):
        done.append(function(texts.slice(a, b - a)))
        pa.default_memory_pool().release_unused()
    return pa.concat_arrays(done)


def gather(values: np.ndarray, firsts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[firsts[c]:firsts[c + 1]]`` of all codes; also where each run begins in the result."""
    sizes = firsts[codes + 1] - firsts[codes]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(begins[-1]) + np.repeat(firsts[codes] - begins[:-1], sizes)
    return values[at], begins
