"""Fingerprints of every fixed-length window of a text, condensed to one row per run of windows.

Texts are held as one array of symbol ids (bytes or hashed words) with document bounds.  The bucket
of a string of 2n symbols is made from the buckets of its two halves, so a handful of passes over the
array name all strings of any length.  Each window is filed under the smallest bucket of the short
strings inside it.  Equal windows have equal files wherever they stand, and neighbouring windows mostly
share one, so a run of neighbours in one file travels as a single row.
"""

from __future__ import annotations

import numpy as np

LEFT, RIGHT, FOLD = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 29))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bucket ids of strings from the bucket ids of their left and right parts."""
    out = left * LEFT
    out ^= out >> FOLD
    out += right
    out *= RIGHT
    out ^= out >> FOLD
    return out


def refine(buckets: np.ndarray, have: int, want: int) -> np.ndarray:
    """Buckets of all strings of `want` symbols, from those of `have` symbols, doubling each time."""
    while have < want:
        step = min(have, want - have)
        if len(buckets) <= step:
            return buckets[:0]
        buckets = pair(buckets[:-step], buckets[step:])
        have += step
    return buckets


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """pick (minimum or maximum) over each stretch of `width` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        if len(values) <= step:
            return values[:0]
        values = pick(values[:-step], values[step:])
        have += step
    return values


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of several stretches, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.arange(total) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def window_runs(symbols: np.ndarray, have: int, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that share a file.

    symbols: buckets of `have` symbols from each position; bounds: where documents start, and the end.
    Returns doc (index), start (in the document), windows (their number), file, digest (names the
    run's whole text) and periodic (the run may hold one window twice).
    """
    inside = window - gram + 1
    grams = refine(symbols, have, gram)
    ids = refine(grams, gram, window)
    files = sliding(np.minimum, grams, inside)
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    docs = np.flatnonzero(counts)
    if not len(docs):
        none = np.zeros(0, np.int64)
        return {k: none for k in ("doc", "start", "windows", "file", "digest", "periodic")}
    begin, n = bounds[:-1][docs], counts[docs]
    edge = np.zeros(len(files) + 1, np.int8)
    edge[begin] += 1
    edge[begin + n] -= 1
    np.cumsum(edge, out=edge)
    valid = edge[:-1].astype(bool)
    new = np.empty(len(files), bool)
    new[0] = True
    np.not_equal(files[1:], files[:-1], out=new[1:])
    new[begin] = True
    new &= valid
    first = np.flatnonzero(new)
    owner = np.searchsorted(begin, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(files)), (begin + n)[owner])
    # A run's first and last window must cover its text, so longer runs are cut.
    pieces = -(-(last - first) // window)
    start = first.repeat(pieces) + window * spread(np.zeros(len(first), np.int64), pieces)
    stop = np.minimum(start + window, last.repeat(pieces))
    owner, size = owner.repeat(pieces), stop - start
    digest = pair(pair(ids[start], ids[stop - 1]), size.astype(np.uint64))
    # A string that is smallest in its window at two near places makes the text there look periodic.
    around = np.zeros(inside - 1, np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.concatenate([around, files, around]), inside) == grams)
    value = grams[at]
    twice = value[1:][(value[1:] == value[:-1]) & (np.diff(at) <= window)]
    periodic = np.isin(files[start], twice) | (pieces.repeat(pieces) > 1) | (size > inside)
    return {
        "doc": docs[owner], "start": start - begin[owner], "windows": size,
        "file": files[start].view(np.int64), "digest": digest.view(np.int64), "periodic": periodic,
    }
