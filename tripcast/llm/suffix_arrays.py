"""Suffix arrays of byte strings by induced sorting, and their permuted common prefixes, on numpy arrays.

Every step works on whole arrays: a bucket of suffixes with the same first byte is induced from in
a few waves. The order is exact for the first ``depth`` bytes, which is all that searching for repeats
of that length needs. A text must end with a byte that is smaller than all others.
"""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one, and at the text's last byte."""
    n = len(text)
    changes = np.flatnonzero(text[:-1] != text[1:])
    smaller = np.zeros(n, dtype=bool)
    if len(changes):
        rising = text[changes] < text[changes + 1]
        smaller[:changes[-1] + 1] = np.repeat(rising, np.diff(changes, prepend=-1))
    smaller[-1] = True
    return smaller


def packed_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    words = np.concatenate([text, np.zeros(7, dtype=np.uint8)]).astype(np.uint64)
    for n in (1, 2, 4):
        words = (words[:-n] << np.uint64(8 * n)) | words[n:]
    return words


def refine(names: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> None:
    """Tell equal ``names`` apart by ``keys``, up to ``len(names)``; ``rows`` are all that have one of these names.

    A name is the number of smaller ones, so the others keep theirs.
    """
    size = len(names) + 1
    both = names[rows] * size + keys
    order = np.argsort(both)
    both, at = both[order], np.arange(len(rows))
    before = both // size
    first = np.maximum.accumulate(np.where(np.diff(both, prepend=-1) != 0, at, 0))
    first -= np.maximum.accumulate(np.where(np.diff(before, prepend=-1) != 0, at, 0))
    names[rows[order]] = before + first


def leftmost_smaller_order(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` of the leftmost-smaller substrings, ordered by the suffixes that begin there.

    The substrings are named by rank; then names of neighbouring substrings are joined and ranked
    again, twice as many each time, until all differ or ``depth`` bytes are covered. Only those
    that share their name with another are looked at again.
    """
    if len(starts) < 2:
        return starts
    eight = packed_bytes(text)
    lengths = np.diff(starts, append=len(text) - 1) + 1
    names, rows = np.zeros(len(starts), dtype=np.int64), np.arange(len(starts))
    filling = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
    for at in range(0, min(int(lengths.max()), depth), 8):
        if at:
            longer = np.zeros(len(names), dtype=bool)
            longer[names[lengths > at]] = True
            rows = np.flatnonzero(longer[names])
        # A substring that begins another one is the larger: its last byte starts a rise, the other's does not.
        over = np.clip(at + 8 - lengths[rows], 0, 8)
        key = eight[np.minimum(starts[rows] + at, len(text) - 1)] | filling[over]
        _, ranks, counts = np.unique(key, return_inverse=True, return_counts=True)
        if at:
            refine(names, rows, ranks)
        else:
            names = (np.cumsum(counts) - counts)[ranks]
    joined = 1
    while joined * 2 < depth + 2 and joined < len(names):
        rows = np.flatnonzero(np.bincount(names, minlength=len(names))[names] > 1)
        if not len(rows):
            break
        after = rows + joined
        refine(names, rows, np.where(after < len(names), names[np.minimum(after, len(names) - 1)] + 1, 0))
        joined *= 2
    return starts[np.argsort(names, kind="stable")]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (uint8), ordered by their first ``depth`` bytes."""
    n = len(text)
    smaller = suffix_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ordered = leftmost_smaller_order(text, leftmost, depth)

    def induce(found: np.ndarray, waves: list[list[np.ndarray]], wanted: bool) -> None:
        """Append the predecessors of ``found`` that have the wanted type to their letters' buckets."""
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        if not len(before):
            return
        letters = text[before]
        by_letter = np.argsort(letters, kind="stable")
        before, letters = before[by_letter], letters[by_letter]
        cuts = np.flatnonzero(np.diff(letters)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(letters)], strict=True):
            waves[letters[start]].append(before[start:end])

    # Larger suffixes, from the smallest letter up.
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    cuts = np.searchsorted(text[ordered], np.arange(257))
    for letter in range(256):
        for wave in larger[letter]:  # grows while it is read
            induce(wave, larger, False)
        induce(ordered[cuts[letter]:cuts[letter + 1]], larger, False)
    # Smaller suffixes, from the largest letter down, each bucket from its end.
    less: list[list[np.ndarray]] = [[] for _ in range(256)]
    less[text[-1]].append(np.array([n - 1]))
    for letter in range(255, -1, -1):
        for wave in less[letter]:
            induce(wave, less, True)
        if larger[letter]:
            induce(np.concatenate(larger[letter])[::-1], less, True)
    parts = []
    for letter in range(256):
        parts += larger[letter]
        if less[letter]:
            parts.append(np.concatenate(less[letter])[::-1])
    return np.concatenate(parts)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """By text position: how many bytes a suffix shares with the one before it in ``order``, up to about ``limit``.

    While neighbours keep their distance from one position to the next, the shared length falls by
    one a step; bytes are compared only where the distance changes.
    """
    n = len(text)
    previous = np.full(n, -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    distance = np.where(previous >= 0, at - previous, n + 1)
    ending = np.r_[distance[:-1] != distance[1:], True]
    last = np.flatnonzero(ending)
    shared = np.zeros(len(last), dtype=np.int64)
    eight, active = packed_bytes(text), np.flatnonzero(previous[last] >= 0)
    while len(active):
        a, b = last[active] + shared[active], previous[last[active]] + shared[active]
        inside = (np.maximum(a, b) < n) & (shared[active] < limit)
        active, a, b = active[inside], a[inside], b[inside]
        differ = eight[a] ^ eight[b]
        room = n - np.maximum(a, b)
        same = np.full(len(active), 8)
        for i in range(7, -1, -1):
            same[(differ >> np.uint64(8 * (7 - i))) & np.uint64(255) != 0] = i
        shared[active] += np.minimum(same, room)
        active = active[(same == 8) & (room > 8)]
    # Where the neighbours' bytes differ the length is zero; otherwise count on to the next such place or the run's end.
    equal = (previous >= 0) & (text == text[np.maximum(previous, 0)])
    run = np.cumsum(ending) - ending
    stop = np.where(equal, n, at)
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    return np.where(stop <= last[run], stop - at, last[run] - at + shared[run])
