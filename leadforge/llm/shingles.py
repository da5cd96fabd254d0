"""Hashes of words and word runs of a text, as numpy arrays that are equal on every machine."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply and shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xCF1BBCDCBFA53E0B)
    return x ^ (x >> np.uint64(32))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_STEP = pow(0x5851F42D4C957F2D, 1, 1 << 64)
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_AT_ONCE = 1 << 16
_FORTH, _UNDO = _powers(_STEP, _AT_ONCE), _powers(_BACK, _AT_ONCE)


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text; ASCII white space separates words."""
    data = np.frombuffer(raw, np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    if len(data) > _AT_ONCE:
        return _long_word_hashes(raw, starts, ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _FORTH[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _UNDO[starts] + (ends - starts).astype(np.uint64))


def _long_word_hashes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same hashes for a text beyond the table of powers: part by part, longer words alone."""
    out, at = [], 0
    while at < len(starts):
        to = int(np.searchsorted(ends, starts[at] + _AT_ONCE, side="right"))
        if to > at:
            out.append(word_hashes(raw[starts[at] : ends[to - 1]]))
        else:
            to = at + 1
            data = np.frombuffer(raw, np.uint8)[starts[at] : ends[at]]
            total = (_BYTES[data] * _powers(_STEP, len(data))).sum(dtype=np.uint64)
            out.append(mix(np.array([total], np.uint64) + np.uint64(len(data))))
        at = to
    return np.concatenate(out)


def distinct_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; one of all words when there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k : k + len(total)]
    return mix(total + np.uint64(size))
