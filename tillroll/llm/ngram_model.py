"""Interpolated modified Kneser-Ney models over the letters of words.

A word is a sequence of UTF-8 bytes with an end mark. n-grams stay within a word, so a
model scores every distinct word once, whatever the number of its copies. Counts are
summed, discounted and interpolated by joins on the n-grams, spread over the cluster.
Several classes can share one model table: their low orders then use common counts, so
that what is rare in one class is judged alike in all.

Texts are scored by tasks that hold the finished model. A model that is too large for this
stays in tables and is joined with the words of the texts, to the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import distinct_words, ragged, stored, text_bytes

ORDER = 5
# Tasks hold a model of up to this many n-grams of the highest order (16 bytes each).
MOST_GRAMS = 1 << 24
# What is known of a text: its words, their bytes with end marks, the sum of their values.
SUMS = "struct<n:bigint,size:bigint,total:double>"


@dataclass(frozen=True)
class NgramModel:
    """Per class: sorted n-gram keys with log-probabilities, context keys with log back-off.

    A model too large for a task has no ``tables``, but the same two as rows of (cls, key,
    value) for every order from 1 on.
    """

    classes: tuple[int, ...]
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] | None
    orders: tuple[tuple[DataFrame, DataFrame], ...] = ()

    def word_scores(self, cls: int, flat: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log-probability of each word of ``distinct_words``."""
        grams, chances, contexts, backoffs = self.tables[cls]
        code = gram_codes(flat, place, ORDER)
        total, left = np.zeros(len(code)), np.arange(len(code))
        for k in range(ORDER, 0, -1):
            now = code[left] & np.int64((1 << 8 * k) - 1)
            value, found = _look_up(grams, chances, now | np.int64(k << 48))
            total[left[found]] += value[found]
            left, now = left[~found], now[~found]
            value, found = _look_up(contexts, backoffs, now >> 8 | np.int64(k << 48))
            total[left[found]] += value[found]
        total[left] += np.log(1 / 256)
        starts = np.flatnonzero(place == 0)
        return np.add.reduceat(total, starts) if len(starts) else np.zeros(0)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray):
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at], keys[at] == wanted


def gram_codes(flat: np.ndarray, place: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes up to each position as one integer; 0 before a word's start."""
    code = flat.astype(np.int64)
    for k in range(1, order):
        code[k:] |= np.where(place[k:] >= k, flat[:-k].astype(np.int64) << 8 * k, 0)
    return code


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed n-gram counts of each class in a partition."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        classes = batch.column(0).to_numpy()
        texts = text_bytes(batch.column(1))
        for cls in np.unique(classes).tolist():
            flat, place, number, _ = distinct_words([t for t, c in zip(texts, classes) if c == cls])
            often = np.bincount(number, minlength=int((place == 0).sum()))
            weight = np.repeat(often, np.diff(np.flatnonzero(place == 0), append=len(flat)))
            known, total = sums.get(cls, (np.empty(0, np.int64), np.empty(0)))
            codes, where = np.unique(np.concatenate((known, gram_codes(flat, place, ORDER))),
                                     return_inverse=True)
            sums[cls] = codes, np.bincount(where, np.concatenate((total, weight)), len(codes))
    for cls, (codes, total) in sums.items():
        for at in range(0, len(codes), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(codes[part]), cls, np.int32)), pa.array(codes[part]),
                 pa.array(total[part].astype(np.int64))], ["cls", "code", "n"])


def _discounts(grams: DataFrame):
    """The three discounts of each class, from how many n-grams occur one to four times."""
    seen = grams.filter("n <= 4").groupBy("cls", "n").count().collect()
    often = {(r["cls"], r["n"]): r["count"] for r in seen}
    pairs = []
    for cls in {r["cls"] for r in seen}:
        n1, n2, n3, n4 = (often.get((cls, k), 0) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        cuts = [k - (k + 1) * y * b / a if a and b else 0.5 * k ** 0.5
                for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        pairs += [F.lit(cls), F.array(*(F.lit(float(min(max(c, 0.1), k - 0.05)))
                                        for k, c in enumerate(cuts, 1)))]
    default = F.array(F.lit(0.5), F.lit(0.7), F.lit(0.9))
    return F.coalesce(F.create_map(*pairs)[F.col("cls")], default) if pairs else default


def fit_ngrams(texts: DataFrame, classes: tuple[int, ...] = (0,), shared: int = 0,
               most: int = MOST_GRAMS) -> NgramModel:
    """Fit one model per class on (cls, text) rows.

    Orders up to ``shared`` use the counts of all classes together.
    """
    top = stored(texts.select(F.col("cls").cast("int"), "text").mapInArrow(
        _count, "cls int, code bigint, n bigint").groupBy("cls", "code").agg(F.sum("n").alias("n")),
        "grams")
    large = top.count() > most
    counts = {ORDER: top}
    for k in range(ORDER - 1, 0, -1):
        # A lower order counts the different letters before an n-gram, not its copies.
        short = counts[k + 1].select("cls", "code")
        last = F.col("code").bitwiseAND((1 << 8 * k) - 1).alias("code")
        if k <= shared:
            short = short.select("code").distinct().groupBy(last).agg(F.count("*").alias("n"))
            short = short.select(F.explode(F.array(*map(F.lit, classes))).alias("cls"), "code", "n")
        else:
            short = short.groupBy("cls", last).agg(F.count("*").alias("n"))
        counts[k] = stored(short, "grams")
    grams, contexts, lower = [], [], None
    for k in range(1, ORDER + 1):
        cut = _discounts(counts[k])[F.least("n", F.lit(3)).cast("int") - 1]
        rows = counts[k].select("cls", "code", "n", F.shiftright("code", 8).alias("context"),
                                cut.alias("cut"))
        context = rows.groupBy("cls", "context").agg(F.sum("n").alias("total"),
                                                     (F.sum("cut") / F.sum("n")).alias("backoff"))
        rows = rows.join(context, ["cls", "context"])
        if lower is None:
            below = F.lit(1 / 256)
        else:
            rows = rows.withColumn("last", F.col("code").bitwiseAND((1 << 8 * (k - 1)) - 1)).join(
                lower.select("cls", F.col("code").alias("last"), F.col("chance").alias("below")),
                ["cls", "last"])
            below = F.col("below")
        lower = stored(rows.select("cls", "code", ((F.col("n") - F.col("cut")) / F.col("total")
                                                   + F.col("backoff") * below).alias("chance")),
                       "chances")
        tag = lambda name: F.col(name).bitwiseOR(F.lit(k << 48)).alias("key")
        grams.append(lower.select("cls", tag("code"), F.ln("chance").cast("float").alias("value")))
        contexts.append(context.select("cls", tag("context"), F.ln("backoff").cast("float").alias("value")))
    if large:
        return NgramModel(classes, None, tuple((gram, stored(context, "contexts"))
                                               for gram, context in zip(grams, contexts)))
    tables = [_sorted(parts, classes) for parts in (grams, contexts)]
    return NgramModel(classes, {c: (*tables[0][c], *tables[1][c]) for c in classes})


def _sorted(parts: list[DataFrame], classes: tuple[int, ...]):
    """Keys and values per class; their number was checked before."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    rows = every.toPandas().sort_values("key")
    return {c: (rows["key"][rows["cls"] == c].to_numpy(np.int64),
                rows["value"][rows["cls"] == c].to_numpy(np.float32)) for c in classes}


def with_word_sums(docs: DataFrame, text_col: str, name: str, model: NgramModel,
                   value: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> DataFrame:
    """Add ``name`` (``SUMS``): the words of each whole text and the sum of their values.

    ``value`` gets the words' log-probabilities, class by class, and whether they have digits.
    """
    if model.tables is None:
        return _joined_word_sums(docs, text_col, name, model, value)

    @F.arrow_udf(SUMS)
    def measure(column: pa.Array) -> pa.Array:
        parts = [np.empty((3, 0))]
        for at in range(0, len(column), 2000):
            flat, place, number, sizes = distinct_words(text_bytes(column.slice(at, 2000)))
            starts = np.flatnonzero(place == 0)
            digits = np.add.reduceat((flat >= 48) & (flat < 58), starts,
                                     dtype=int) if len(flat) else np.zeros(0)
            each = value([model.word_scores(c, flat, place) for c in model.classes], digits > 0)
            of = np.repeat(np.arange(len(sizes)), sizes)
            length = np.diff(starts, append=len(flat))
            parts.append(np.stack((sizes, np.bincount(of, length[number], len(sizes)),
                                   np.bincount(of, each[number], len(sizes)))))
        n, size, total = np.concatenate(parts, axis=1)
        return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(size.astype(np.int64)),
                                           pa.array(total)], ["n", "size", "total"])

    return docs.withColumn(name, measure(text_col))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text with the number of their copies in it."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            flat, place, number, sizes = distinct_words(text_bytes(part.column(1)))
            if not len(flat):
                continue
            borders = np.append(np.flatnonzero(place == 0), len(flat)).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(borders) - 1,
                                          [None, pa.py_buffer(borders), pa.py_buffer(flat)])
            of = np.repeat(np.arange(len(sizes)), sizes)
            both, n = np.unique(of * len(words) + number, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(both // len(words))),
                 words.take(pa.array(both % len(words))), pa.array(n)], ["id", "word", "n"])


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram up to each byte of each word."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        lengths = np.array([len(w) for w in words], np.int64)
        codes = gram_codes(np.frombuffer(b"".join(words), np.uint8),
                           ragged(np.zeros_like(lengths), lengths), ORDER)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat(np.arange(len(words)), lengths))),
             pa.array(codes)], ["word", "code"])


def _joined_word_sums(docs: DataFrame, text_col: str, name: str, model: NgramModel,
                      value: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> DataFrame:
    """``with_word_sums`` by joins: n-grams give words their values, words give them to texts."""
    texts = docs.select(F.md5(text_col).alias("id"), F.col(text_col).alias("text"))
    counts = stored(texts.dropDuplicates(["id"]).mapInArrow(
        _word_counts, "id string, word binary, n bigint"), "words")
    codes = stored(counts.select("word").distinct().mapInArrow(
        _word_codes, "word binary, code bigint"), "codes")
    chances = codes.select("code").distinct().select(
        "code", F.explode(F.array(*map(F.lit, model.classes))).alias("cls"),
        F.lit(float(np.log(1 / 256))).alias("chance"))
    for k, (grams, contexts) in enumerate(model.orders, 1):
        short, tag = F.col("code").bitwiseAND((1 << 8 * k) - 1), F.lit(k << 48)
        chances = (chances.withColumn("gram", short.bitwiseOR(tag))
                   .withColumn("context", F.shiftright(short, 8).bitwiseOR(tag))
                   .join(grams.toDF("cls", "gram", "own"), ["cls", "gram"], "left")
                   .join(contexts.toDF("cls", "context", "backoff"), ["cls", "context"], "left")
                   .select("code", "cls", F.coalesce(
                       F.col("own").cast("double"), F.coalesce("backoff", F.lit(0.0)) + F.col("chance"))
                       .alias("chance")))

    @F.arrow_udf("double")
    def worth(digits: pa.Array, *scores: pa.Array) -> pa.Array:
        return pa.array(value([s.to_numpy() for s in scores], digits.to_numpy(zero_copy_only=False)))

    scores = [f"of_{c}" for c in model.classes]
    words = codes.join(chances, "code").groupBy("word").agg(
        *(F.sum(F.when(F.col("cls") == c, F.col("chance"))).alias(s)
          for c, s in zip(model.classes, scores)))
    words = words.select("word", worth(F.col("word").cast("string").rlike("[0-9]"), *scores).alias("value"))
    sums = counts.join(words, "word").groupBy(F.col("id").alias("_text")).agg(F.struct(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.length("word")).alias("size"),
        F.sum(F.col("n") * F.col("value")).alias("total")).alias(name))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("size"), F.lit(0.0).alias("total")).cast(SUMS)
    return (docs.withColumn("_text", F.md5(text_col)).join(sums, "_text", "left").drop("_text")
            .withColumn(name, F.coalesce(name, none)))
