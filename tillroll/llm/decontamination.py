"""Find benchmark passages in training text, even with some words replaced.

Spaced seeds: a mask lies over a window of words and leaves out fixed positions, so two
windows that differ only there have the same hash. The masked hashes of the benchmark and
of the documents are joined, and around each hit both texts are laid side by side to see
how long a stretch agrees, allowing for replaced words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import mixed, stored, text_bytes, word_hashes
from tillroll.sources.tables import read_table

# 1: the word must agree; 0: it is left out. Two replaced words per window escape at most
# one of the masks in most positions.
MASKS = ("11101100101", "11010011011", "11111111000")
SPAN = 11
# An overlap has so many words (or the whole item, if that is shorter), this share agreeing.
MIN_WORDS, MIN_AGREE = 13, 0.75
# A replaced word costs as much as so many agreeing ones gain.
PENALTY = 3
# Documents are looked up in a bit table of this fixed size before any row is joined.
FILTER_BITS = 1 << 24


def _masked(words: np.ndarray, mask: str, salt: int) -> np.ndarray:
    """Hash of the masked window at each position."""
    count = len(words) - len(mask) + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.full(count, np.uint64(salt + 1))
    for k, used in enumerate(mask):
        if used == "1":
            total = mixed(total + words[k:k + count])
    return total


def _shapes(short: list[int]) -> list[str]:
    """The masks, and a full window for each length of items that are shorter than them."""
    return [*MASKS, *("1" * n for n in short)]


def _bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a key in the bit table."""
    low = np.uint64(FILTER_BITS - 1)
    return (keys & low).astype(np.int64), ((keys >> np.uint64(32)) & low).astype(np.int64)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(text, marks=False) for text in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(w) for w in words], pa.int32()),
             pa.array([w.tobytes() for w in words], pa.binary())], ["item", "n", "words"])


def _keys(shapes: list[str]):
    """(key, item, at) for every masked window of every item."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, n, raw in zip(*(c.to_pylist() for c in batch.columns)):
                words = np.frombuffer(raw, np.uint64)
                for salt, shape in enumerate(shapes):
                    if n >= SPAN and salt < len(MASKS) or n < SPAN and len(shape) == n:
                        found = _masked(words, shape, salt)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found.view(np.int64)), pa.array([item] * len(found), pa.string()),
                             pa.array(np.arange(len(found), dtype=np.int32))], ["key", "item", "at"])

    return keys


def _hits(shapes: list[str], table: bytes):
    """Documents with a window in the bit table: their words and those windows."""
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.unpackbits(np.frombuffer(table, np.uint8)).view(bool)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                words, keys, places = word_hashes(text, marks=False), [], []
                for salt, shape in enumerate(shapes):
                    found = _masked(words, shape, salt)
                    first, second = _bits(found)
                    at = np.flatnonzero(present[first] & present[second])
                    keys.append(found[at].view(np.int64))
                    places.append(at)
                if any(map(len, places)):
                    rows.append((doc, words.tobytes(), np.concatenate(keys), np.concatenate(places)))
            if rows:
                doc, words, keys, places = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(words, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))],
                    ["doc", "words", "keys", "places"])

    return hits


def longest_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best stretch of ``item`` that agrees with ``doc`` when laid ``shift`` words into it.

    Returns (start in the document, words, agreeing words).
    """
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    same = doc[low + shift:high + shift] == item[low:high]
    score = np.concatenate(([0], np.cumsum(np.where(same, 1, -PENALTY))))
    best = np.minimum.accumulate(score)
    end = int((score - best).argmax())
    start = int(np.flatnonzero(score[:end + 1] == best[end])[-1])
    return low + shift + start, end - start, int(same[start:end].sum())


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, item, shifts, text, other in zip(*(c.to_pylist() for c in batch.columns)):
            text, other = np.frombuffer(text, np.uint64), np.frombuffer(other, np.uint64)
            start, words, agree = max((longest_overlap(text, other, s) for s in sorted(shifts)),
                                      key=lambda found: found[2])
            if words >= min(MIN_WORDS, len(other)) and agree >= MIN_AGREE * words:
                rows.append((doc, item, start, words, agree))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc", "item", "start_word", "n_words", "n_agree"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per document and item found in it: ``id_col``, ``item_id`` (as text),
    and the longest agreeing stretch as ``start_word``, ``n_words`` and ``n_agree``. Case
    and ASCII punctuation make no difference. Null or empty texts and items have no
    passages; clean documents do not appear.
    """
    spark = docs.sparkSession
    items = stored(benchmark.filter(F.col(item_col).isNotNull())
                   .select(F.col(item_col).cast("string").alias("item"), item_text_col)
                   .mapInArrow(_item_words, "item string, n int, words binary").filter("n > 0"),
                   "items")
    short = sorted(r["n"] for r in items.filter(F.col("n") < SPAN).select("n").distinct().collect())
    shapes = _shapes(short)
    keys = stored(items.mapInArrow(_keys(shapes), "key bigint, item string, at int"), "item-keys")
    low = F.lit(FILTER_BITS - 1)
    both = F.array(F.col("key").bitwiseAND(low),
                   F.shiftrightunsigned("key", 32).bitwiseAND(low))
    places = keys.select(F.explode(both).alias("bit")).distinct().toPandas()["bit"]
    table = np.zeros(FILTER_BITS, np.uint8)
    table[places.to_numpy(np.int64)] = 1
    found = stored(docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        _hits(shapes, np.packbits(table).tobytes()),
        "doc bigint, words binary, keys array<bigint>, places array<int>"), "hits")
    pairs = (found.filter("doc IS NOT NULL")
             .select("doc", F.explode(F.arrays_zip("keys", "places")).alias("hit"))
             .select("doc", F.col("hit.keys").alias("key"), F.col("hit.places").alias("place"))
             .join(keys, "key").groupBy("doc", "item")
             .agg(F.collect_set(F.col("place") - F.col("at")).alias("shifts")))
    return (pairs.join(found.select("doc", "words"), "doc")
            .join(items.select("item", F.col("words").alias("other")), "item")
            .select("doc", "item", "shifts", "words", "other")
            .mapInArrow(_overlaps, "doc bigint, item string, start_word bigint, n_words bigint, "
                                   "n_agree bigint")
            .select(F.col("doc").alias(id_col), F.col("item").alias("item_id"), "start_word",
                    "n_words", "n_agree"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return find_leaks(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
