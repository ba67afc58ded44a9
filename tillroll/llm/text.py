"""Vectorised word, shingle and hash helpers for Arrow batches of text.

Words are runs of anything but ASCII white space (space, tab to carriage
return), so they are found in the UTF-8 bytes without decoding. Every word gets
a 64-bit hash; sets and sequences of words are compared through these hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.session import shared_dir

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_MARK = np.zeros(256, bool)
_MARK[np.r_[33:48, 58:65, 91:97, 123:127]] = True
WORD_END = 3
_CODES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED_CODES = _CODES[_FOLD]
# Powers of an odd number weigh a byte by its place in the word (modulo 65536).
_POWERS = np.multiply.accumulate(np.full(65536, 0x9E3779B97F4A7C15, np.uint64))


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a table to the cluster's shared folder and return it as read back.

    This cuts lineage: whatever executor is lost later, the table is still there.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def piece_hashes(data: np.ndarray, starts: np.ndarray, inside: np.ndarray,
                 fold: bool) -> np.ndarray:
    """Hash of each piece of ``data`` from its start to the next; bytes not inside are skipped."""
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(starts[0], len(data))
    place -= np.repeat(starts, np.diff(starts, append=len(data)))
    values = (_FOLDED_CODES if fold else _CODES)[data[starts[0]:]] * _POWERS[place & 0xFFFF]
    values[~inside[starts[0]:]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0]))


def word_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions where words start, whether each byte belongs to a word)."""
    inside = ~_SPACE[data]
    return np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1]))), inside


def word_hashes(text: bytes, fold: bool = True, marks: bool = True) -> np.ndarray:
    """One hash per word, in order.

    With ``fold`` A-Z count as a-z; without ``marks`` ASCII punctuation inside or around
    a word makes no difference.
    """
    data = np.frombuffer(text, np.uint8)
    starts, inside = word_starts(data)
    return piece_hashes(data, starts, inside if marks else inside & ~_MARK[data], fold)


def distinct_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct word of a batch once, so that work per word is done once.

    Returns the words' bytes (A-Z as a-z, each word closed by ``WORD_END``), the place of
    each byte in its word, the word number of every word of the texts, and the number of
    words of each text.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, inside = word_starts(data)
    borders = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    _, some, number = np.unique(piece_hashes(data, starts, inside, True), return_index=True,
                                return_inverse=True)
    ends = np.flatnonzero(~inside & np.concatenate(([False], inside[:-1])))
    lengths = ends[some] - starts[some] + 1
    flat = _FOLD[data[ragged(starts[some], lengths)]].astype(np.uint8)
    flat[np.cumsum(lengths) - 1] = WORD_END
    return flat, ragged(np.zeros_like(lengths), lengths), number, np.diff(borders)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; empty if there are fewer words."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
    return mixed(total)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; a shorter text is one shingle."""
    words = word_hashes(text)
    if 0 < len(words) < size:
        return windows(words, len(words)) ^ np.uint64(len(words))
    return np.unique(windows(words, size))


def portions(sizes: list[int], most: int) -> Iterator[slice]:
    """Split a batch into runs of neighbours of about ``most`` in all, to bound memory."""
    start = total = 0
    for at, size in enumerate(sizes, 1):
        total += size
        if total >= most or at == len(sizes):
            yield slice(start, at)
            start, total = at, 0


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each (start, length), one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
