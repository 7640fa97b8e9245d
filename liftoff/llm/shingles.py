"""Word shingles of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U = np.uint64
_BASE = U(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ALNUM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_STEP = 1 << 12


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(29))


def _powers(first: U, n: int) -> np.ndarray:
    out = np.full(n, first, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


#: A value for each byte, the same for a letter A-Z and its lower case.
_VALUES = _mixed(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) * _BASE + U(1))
_LOW = _powers(_BASE, _STEP)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets at which each begins; no text may be NULL."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _word_bounds(texts: pa.Array, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, the first byte and the end of each word, and the offset of each text's first word.

    Words are runs of bytes that ``space`` doesn't mark: by default, of anything but ASCII white space.
    """
    data, offsets = _text_bytes(texts)
    inside = ~space[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends where its text does
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, *, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z in lower case, and the offset of each text's first word.

    ``bare`` words have no ASCII punctuation, which parts them like white space.
    """
    space = ~_ALNUM if bare else _SPACE
    data, starts, ends, at = _word_bounds(texts, space)
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + (1 << 16))))
        part = data[starts[i] : ends[j - 1]]
        lengths = ends[i:j] - starts[i:j]
        begins = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        if (longest := int(lengths.max())) <= _STEP:
            power = _LOW[place]
        else:
            power = _LOW[place % _STEP] * _powers(_LOW[-1] * _BASE, longest // _STEP + 1)[place // _STEP]
        out[i:j] = np.add.reduceat(_VALUES[part[~space[part]]] * power, begins)
        i = j
    return _mixed(out), at


def word_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word of ``word_hashes``, its first four and its last three bytes as numbers, and whether the last belongs to a letter or digit.

    The fourth array has the offset of each text's first word.
    """
    data, starts, ends, at = _word_bounds(texts)
    head, tail = np.zeros((2, len(starts)), dtype=np.uint64)
    for k in range(4):
        head = head * U(256) + np.where(starts + k < ends, data[np.minimum(starts + k, len(data) - 1)] | 32, 0).astype(np.uint64)
    for k in range(1, 4):
        tail = tail * U(256) + np.where(ends - k >= starts, data[np.maximum(ends - k, 0)], 0).astype(np.uint64)
    return head, tail, _ALNUM[data[ends - 1]], at


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of each text, sorted, and the offset of each text's first one.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    words, at = word_hashes(texts)
    joined = words.copy()
    for k in range(1, width):
        joined[: len(words) - k] = _mixed(joined[: len(words) - k]) + words[k:]
    joined = _mixed(joined)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(joined[a : b - width + 1]))
        elif b > a:
            whole = words[a : a + 1]
            for k in range(a + 1, b):
                whole = _mixed(whole) + words[k]
            sets.append(_mixed(whole + U(b - a)))
        else:
            sets.append(words[:0])
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else words[:0], offsets


def _multipliers(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, count, dtype=np.uint32)


def signatures(shingles: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """MinHash values, 16 bits each: a row for each text, all 0 where it has no shingles."""
    scale, shift = _multipliers(count)
    out = np.zeros((len(offsets) - 1, count), dtype=np.uint16)
    full = np.flatnonzero(np.diff(offsets))
    hashes = (shingles >> U(32)).astype(np.uint32)
    i = 0
    while i < len(full):
        begin = offsets[full[i]]
        j = max(i + 1, int(np.searchsorted(offsets[full], begin + (1 << 16))))
        part, starts = hashes[begin : offsets[full[j - 1] + 1]], offsets[full[i:j]] - begin
        for k in range(count):
            out[full[i:j], k] = np.minimum.reduceat(part * scale[k] + shift[k], starts) & np.uint32(0xFFFF)
        i = j
    return out
