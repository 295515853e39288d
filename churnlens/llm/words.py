"""Hashing of words and word shingles, vectorised over many texts at once.

Words are runs of characters other than space and the control characters 9 to
13; A-Z count as a-z.  Separators are single bytes in UTF-8, so texts are cut
and hashed as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from churnlens.llm.worker import slices

SEPARATORS = [9, 10, 11, 12, 13, 32]
# Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 19

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_WORD = ~np.isin(np.arange(256), SEPARATORS)
# Bytes of letters and digits: 0-9, A-Z, a-z and all of characters beyond ASCII.
IS_LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes; each seed gives another order of the same values."""
    x = x ^ _U(seed * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


def word_places(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all words of texts laid end to end; ``is_word`` says which bytes belong to words.

    ``data`` holds the texts' bytes; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
    """
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    starts, ends = bounds[filled], bounds[filled + 1] - 1
    first[starts] = inside[starts]
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray, powers=None, is_word: np.ndarray = _IS_WORD):
    """Hashes of all words of texts laid end to end, and each text's offset among them."""
    begin, end = word_places(data, bounds, is_word)
    up, down = powers or (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, bounds)


def text_chunks(texts: pa.Array, least: int = 0):
    """Yield (bytes, bounds, powers) for runs of texts; null texts are empty.

    A text counts as at least ``least`` bytes, which bounds the texts of a run.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    powers = _powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)
    for a, b in slices(np.maximum(np.diff(offsets), least).tolist(), CHUNK_BYTES):
        part = data[offsets[a]:offsets[b]]
        yield part, offsets[a:b + 1] - offsets[a], powers if len(part) <= CHUNK_BYTES else None


def shingle_sets(texts: pa.Array, width: int = 5):
    """Yield each text's sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words yields one hash of its whole word sequence; one
    without words, or null, yields an empty array.
    """
    factor = _U(0xD6E8FEB86659FD93)
    for data, bounds, powers in text_chunks(texts):
        words, cuts = word_hashes(data, bounds, powers)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = runs * factor + words[k:k + len(runs)]
        runs = mix(runs, width)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a >= width:
                found = np.sort(runs[a:b - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                h = _U(0)
                with np.errstate(over="ignore"):
                    for w in words[a:b]:
                        h = h * factor + w
                yield mix(np.array([h]), b - a)
            else:
                yield np.empty(0, np.uint64)
