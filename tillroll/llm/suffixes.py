"""Suffix arrays by two-stage sorting, for telling which strings of a text occur again.

Only the suffixes that are smaller than their successor are sorted directly. Each of the
others is larger than the suffix one place further on, so its rank follows from that one:
a scan over the buckets of the first byte, from the smallest, puts them all in order.
"""

from __future__ import annotations

import numpy as np

# Closes every string of a text; UTF-8 never uses this byte.
END = 0xFF


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one has nothing after it."""
    size = len(data)
    step = np.sign(np.diff(data.astype(np.int16), append=-1)).astype(np.int8)
    # Within a run of one byte, the first different byte after it decides.
    change = np.where(step != 0, np.arange(size), size - 1)
    following = np.minimum.accumulate(change[::-1])[::-1]
    return step[following] > 0


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number that sorts like them."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, 0, (1,)).astype(np.uint64)


def _directly_sorted(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in order of the ``depth`` bytes that follow; whole strings are compared
    only where the first eight bytes are equal."""
    first = _words(data)[starts]
    order = np.argsort(first)
    starts, first = starts[order], first[order]
    equal = first[1:] == first[:-1]
    tied = np.flatnonzero(np.append(equal, False) | np.append(False, equal))
    padded = np.concatenate((data, np.zeros(depth, np.uint8)))
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[starts[tied]]
    starts[tied] = starts[tied][np.argsort(strings.view(f"S{depth}").ravel())]
    return starts


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``data`` (bytes), in order of their first
    ``depth`` bytes at least."""
    size = len(data)
    smaller = _smaller_than_next(data)
    direct = _directly_sorted(data, np.flatnonzero(smaller), depth)
    borders = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(scanned: np.ndarray) -> None:
        """Put the larger suffixes just before the scanned ones into their buckets."""
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        before, first = before[order := np.argsort(first, kind="stable")], first[order]
        for part in np.split(before, np.flatnonzero(np.diff(first)) + 1):
            if len(part):
                induced[data[part[0]]].append(part)

    place(np.array([size]))
    ordered = []
    for byte in range(256):
        at = 0
        while at < len(induced[byte]):  # a run of this byte adds to the bucket being scanned
            wave = np.concatenate(induced[byte][at:])
            at = len(induced[byte])
            place(wave)
        ordered += induced[byte]
        own = direct[borders[byte]:borders[byte + 1]]
        if len(own):
            place(own)
            ordered.append(own)
    return np.concatenate(ordered) if ordered else np.empty(0, np.int64)


def neighbours_share(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Places in ``order`` whose suffix has ``length`` bytes (eight at least) in common with
    the suffix before it."""
    words = _words(np.concatenate((data, np.zeros(length, np.uint8))))
    alive = np.arange(1, len(order))
    for at in (*range(0, length - 8, 8), length - 8):
        alive = alive[words[order[alive] + at] == words[order[alive - 1] + at]]
    return alive


def found_again(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position also start elsewhere in ``data``.

    ``data`` holds strings that each end in ``END``; no string reaches over such a byte.
    """
    again = np.zeros(len(data), bool)
    ends = np.flatnonzero(data == END)
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(data))
    order = suffix_order(data, length)
    order = order[room[order] >= length]
    same = neighbours_share(data, order, length)
    again[order[same]] = again[order[same - 1]] = True
    return again
