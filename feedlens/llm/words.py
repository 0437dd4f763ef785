"""Words of many texts at once, as numpy arrays over an Arrow text column.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return. Words and runs of words are compared by
64-bit hashes that depend on content alone, so every task computes the same.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

#: Texts are worked on in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


class Words(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of text i, which span ``starts`` to ``ends`` in ``data``."""
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes; a longer text is a run of its own."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes.astype(np.int64)) // most
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and where each text begins; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    _, where, held = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-mixed 64-bit values of ``x``: the finalizer of splitmix64."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[s:e]`` for each span, from running sums of a polynomial modulo 2^64."""
    n = len(values) + 1
    power = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE, np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, pow(_BASE, -1, 2**64), np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(values * power[:-1])]
    return mixed((total[ends] - total[starts]) * inverse[starts], 1) + (ends - starts).astype(np.uint64)


def _table(*codes: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; ``lower`` compares A-Z as a-z."""
    data, offsets = utf8(texts)
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        byte[65:91] += np.uint64(32)
    blank = _table(32, 9, 10, 11, 12, 13)[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    before = np.r_[True, blank] | begins      # position i follows a blank or opens a text
    after = np.r_[blank, True] | begins       # position i is a blank or opens a text
    starts = np.flatnonzero(~blank & before[:-1])
    ends = np.flatnonzero(~blank & after[1:]) + 1
    hashes = span_hashes(mixed(byte, 2)[data], starts, ends)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def runs_of(words: Words, width: int, first: np.ndarray | None = None,
            short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of one text, and the index of each run's first word.

    With ``short``, a text of fewer words, but at least one, is a run as a
    whole. ``first`` gives other groups of words than texts.
    """
    first = words.first if first is None else first
    begin = np.arange(first[-1])
    opens, last = (np.repeat(x, np.diff(first)) for x in (first[:-1], first[1:]))
    begin = begin[(begin + width <= last) | ((begin == opens) & short)]
    return span_hashes(mixed(words.hashes, 3), begin, np.minimum(begin + width, last[begin])), begin


def kept_in_worker(key, build):
    """``build()``, called once in each Python worker and kept for its later tasks."""
    kept = sys.__dict__.setdefault("_feedlens_kept", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
