"""Runs of words as byte spans: texts rewritten with one space between words, and spans cut from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quarry.llm.texts import LOWER, Texts, Words


def _bytes_of(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions ``start[i], start[i] + 1, ...`` of all spans, one span after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def one_space_apart(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in ASCII lower case, each followed by one space: ``data, start, end`` of the words.

    Words ``i`` to ``j``, joined by one space, are ``data[start[i]:end[j]]``.
    """
    length = words.end - words.start
    end = np.cumsum(length + 1) - 1
    data = np.full(int(end[-1]) + 1 if len(end) else 0, 0x20, np.uint8)
    inside = np.ones(len(data), bool)
    inside[end] = False
    data[inside] = LOWER[texts.data[_bytes_of(words.start, length)]]
    return data, end - length, end


def span_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans ``data[start[i]:end[i]]`` as an Arrow string array."""
    length = end - start
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(length, out=offsets[1:])
    found = np.ascontiguousarray(data[_bytes_of(start, length)])
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(found)]).cast(pa.string())
