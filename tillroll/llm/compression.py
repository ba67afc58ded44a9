"""Quality rules: word counts, repetition, and bands of zstandard compression ratios.

Ordinary prose compresses by a fairly constant share that depends on its length.
Text far below it repeats itself; text far above it is encoded or random. The ratio is
taken over the whole document and over fixed chunks, so that one odd part of a long
text is seen as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import text_bytes, windows, word_hashes
from tillroll.sources.tables import read_table

# From so many bytes on, compressed / raw size must lie in this band. Shorter texts
# have no band: the compressor's fixed costs hide their content. Base64 in lines stays above
# the upper limits from 800 bytes on (0.81 at 800, 0.79 at 1200, 0.76 from 4096), prose below
# them; the densest, Chinese in UTF-8, has 0.77 at 800 and 0.72 at 1100.
BANDS = ((200, 0.30, 1.00), (800, 0.25, 0.79), (1200, 0.25, 0.73), (3200, 0.20, 0.68),
         (12800, 0.15, 0.65))
CHUNK = 4096
LEVEL = 3
# A document fails if more than this share of its chunks lies outside their band.
ODD_CHUNKS = 0.2
MIN_WORDS, MAX_REPEATED = 50, 50
SYMBOLS = b"#*$%&|<>"
_SPACES = bytes([9, 10, 11, 12, 13, 32])
_NOT_COUNTED = _SPACES + bytes(range(0x80, 0xC0))  # white space, and all but a character's first byte

_SCHEMA = ("doc bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
           "n_repeat_words bigint, ratio double, odd_chunks double, in_band boolean")


def in_band(size: int, ratio: float) -> bool:
    """Whether a text of ``size`` bytes may compress to ``ratio`` of its size."""
    low, high = next(((a, b) for least, a, b in reversed(BANDS) if size >= least),
                     (0.0, float("inf")))
    return low <= ratio <= high


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words inside runs of ``size`` words that occur twice or more in the text."""
    runs = windows(words, size)
    if not len(runs):
        return 0
    _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
    often = np.concatenate((count[place] > 1, np.zeros(size - 1, bool)))
    inside = often.copy()
    for k in range(1, size):
        inside[k:] |= often[:-k]
    return int(inside.sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    ratio = lambda data: len(compressor.compress(data)) / len(data)
    fields = [part.split() for part in _SCHEMA.split(", ")]
    kinds = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            words = word_hashes(text, fold=False)
            lines = [line for line in text.split(b"\n") if line.strip()]
            chunks = [text[i:i + CHUNK] for i in range(0, len(text), CHUNK)]
            odd = [not in_band(len(c), ratio(c)) for c in chunks] if len(chunks) > 1 else [False]
            whole = ratio(text) if text else 1.0
            share = sum(odd) / len(odd)
            rows.append((doc, len(words), len(text.translate(None, _NOT_COUNTED)),
                         len(text) - len(text.translate(None, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated_words(words), whole, share,
                         in_band(len(text), whole) and share <= ODD_CHUNKS))
        columns = list(zip(*rows)) or [()] * len(fields)
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in
                                          zip(columns, fields)], [name for name, _ in fields])


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict of the rules for each document.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words``, ``base_failed`` (too few words,
    or more than half of them in repeated three-word runs), ``kept`` (neither that nor
    outside the compression bands), then ``ratio`` and ``odd_chunks``. A null text
    counts as empty, which fails for want of words.
    """
    rows = docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(_measure, _SCHEMA)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words")
                                               > MAX_REPEATED * F.col("n_words"))
    return rows.select(F.col("doc").alias(id_col), "n_words", "word_chars", "n_symbols",
                       "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                       (~failed & F.col("in_band")).alias("kept"), "ratio", "odd_chunks")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules over the whole documents table."""
    return quality_rules(read_table(spark, tables_dir, "documents"))
