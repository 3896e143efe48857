"""Words of whole texts as 64-bit hashes, computed on the texts' bytes for many documents at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(17).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of several documents in a row: their hashes, byte ranges and where each document begins."""

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def of(self, doc: int) -> slice:
        return slice(self.first[doc], self.first[doc + 1])


def split_words(texts, lower: bool = False) -> Words:
    """Words (runs of anything but ASCII white space) of an Arrow string column; null has none."""
    import pyarrow as pa

    array = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    opens, closes = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    opens[1:], closes[:-1] = space, space
    opens[offsets[:-1]] = True
    closes[offsets[1:]] = True
    start = np.flatnonzero(~space & opens[:-1])
    end = np.flatnonzero(~space & closes[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_STEP, len(data)), out=total[1:])
    hashes = mix((total[end] - total[start]) * _powers(_BACK, len(data) + 1)[start] + (end - start).astype(np.uint64))
    return Words(data, hashes, start, end, np.searchsorted(start, offsets))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` hashes from every place on; shorter by n - 1 than the input."""
    size = max(len(hashes) - n + 1, 0)
    out = np.zeros(size, np.uint64)
    for k, factor in enumerate(_BYTE[:n]):
        out += hashes[k:k + size] * factor
    return mix(out)
