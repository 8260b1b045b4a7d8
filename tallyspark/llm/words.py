"""Word hashes of whole texts, computed on byte arrays."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_CHUNK = 1 << 20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def spans(data: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of bytes for which the table ``apart`` (one flag per byte value) is false."""
    blank = np.concatenate(([True], apart[data], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of bytes; equal bytes have equal hashes.

    Spans are taken about a megabyte at a time, so memory doesn't grow with a long text.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + _CHUNK, "right")))
        part = data[first : ends[to - 1]].astype(np.uint64) + np.uint64(1)
        up, down = _power_tables(len(part) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[:-1])))
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = to
    return out


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """One 64-bit hash per word, in text order, letters in lower case if ``fold_case``.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return.  A null text has no words.
    """
    text = (text or "").lower() if fold_case else text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return span_hashes(data, *spans(data, BLANK))


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; a shorter text is one single run."""
    if not len(words):
        return words
    n = max(1, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(k, len(words))):
        out = out * np.uint64(0x100000001B3) + words[i : i + n]
    return mix(out)


def occurrence_labelled(h: np.ndarray) -> np.ndarray:
    """Make equal hashes distinct by mixing in which occurrence each one is."""
    order = np.argsort(h, kind="stable")
    s = h[order]
    first = np.concatenate(([True], s[1:] != s[:-1]))
    if first.all():
        return h
    at = np.arange(len(s))
    nth = at - np.maximum.accumulate(np.where(first, at, 0))
    out = np.empty_like(h)
    out[order] = np.where(nth == 0, s, mix(s + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return out
