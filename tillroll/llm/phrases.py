"""Phrases whose words occur together more often than apart, mined by SON partitioning.

Documents are dealt into ``SHARDS``. A phrase that is frequent in all documents is frequent
in at least one shard by a support lowered in proportion, so each shard is mined completely
on its own, from words to longer phrases: a longer phrase is only counted where its parts
are frequent. The union of what the shards find are the candidates, and one more pass counts
them exactly over all documents.

Mining works on hashes of words, which can only let through a phrase too many. The last
pass counts the words themselves. A shard is no unit of work: its counts are dealt out by
hash, so its size does not matter.

Text is split into pieces at ``.,;:!?`` and line breaks, pieces into words at spaces and
tabs; A-Z count as a-z. Null and empty texts have no words. Documents without language
belong to ``und``. Repeated rows count each time.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import mixed, piece_hashes, portions, stored, text_bytes
from tillroll.sources.tables import read_table

SUPPORT, LONGEST, SHARDS = 30, 4, 8
# A phrase is dropped if a longer one explains this percentage of its occurrences.
EXPLAINED = 80
BEST = 2000
UNKNOWN = "und"
# Bytes of text whose phrases are counted together, and whose words are hashed together.
SHARE, HASHED = 1 << 21, 1 << 19
# Phrases whose counts a task adds up before it passes them on.
HELD = 150_000
# Phrases of one shard that are counted together, on average.
BUCKET = 1 << 18
# Size limits of the table of frequent phrases that tasks look up, in bits. Beyond the upper
# one it lets more rare phrases through to the exact count; results stay the same.
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 30

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)


def word_runs(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """(all texts in lower case, (start, end) of each word, its hash, number of its piece)."""
    runs, text, pieces = [], [], 0
    at = 0
    for part in portions([len(t) + 1 for t in texts], HASHED):
        data = np.frombuffer(b"\n".join(texts[part]) + b"\n", np.uint8)
        inside = ~_GAP[data]
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        ends = np.flatnonzero(~inside & np.append(False, inside[:-1]))
        piece = np.cumsum(_BREAK[data], dtype=np.int32)
        runs.append((np.column_stack((starts, ends)) + at, piece_hashes(data, starts, inside, True),
                     piece[starts] + pieces))
        text.append(data.tobytes().lower())
        at, pieces = at + len(data), pieces + int(piece[-1])
    return b"".join(text), *map(np.concatenate, zip(*runs))


def phrase_hashes(words: np.ndarray, piece: np.ndarray, size: int,
                  language: str) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of so many words start, and their hashes, others in each language."""
    count = max(0, len(words) - size + 1)
    at = np.flatnonzero(piece[:count] == piece[len(piece) - count:])
    total = np.full(len(at), zlib.crc32(language.encode()) + (size << 32), np.uint64)
    for k in range(size):
        total = mixed(total * _STEP + words[at + k])
    return at, total


def _short(words: np.ndarray) -> np.ndarray:
    """The part of a word's hash that mining uses; never 0."""
    return words >> np.uint64(32) | np.uint64(1)


class Frequent:
    """Bit table in which tasks look up the phrases found so far."""

    def __init__(self, found: DataFrame):
        """Sixteen bits for each row of ``found``, within limits; tasks build the parts."""
        wanted = min(MOST_BITS, max(FEWEST_BITS, 16 * found.count()))
        self.last = (1 << (wanted - 1).bit_length()) - 1
        parts = (found.select((F.col("key").bitwiseAND(F.lit(self.last)) + 1).alias("place"))
                 .groupBy(F.expr("bitmap_bucket_number(place)").alias("part"))
                 .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")))
        table = np.zeros((self.last + 1) // 8, np.uint8)
        for part, bits in parts.toLocalIterator():
            table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
        self.table = table

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(self.last)
        return (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) > 0


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time; only a portion of the batch is unpacked at once."""
    languages = [UNKNOWN if x is None else x for x in batch.column(0).to_pylist()]
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
    for part in portions(sizes, SHARE):
        texts = text_bytes(batch.column(1).slice(part.start, part.stop - part.start))
        for language in sorted(set(languages[part])):
            yield language, [t for t, other in zip(texts, languages[part]) if other == language]
    pa.default_memory_pool().release_unused()


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short word hashes with a zero between pieces, for several mining passes."""
    shard = TaskContext.get().partitionId()
    for batch in batches:
        for language, texts in _by_language(batch):
            _, _, words, piece = word_runs(texts)
            tokens = np.insert(_short(words).astype(np.uint32), np.flatnonzero(np.diff(piece)) + 1, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard % SHARDS], pa.int32()), pa.array([language]),
                 pa.array([tokens.tobytes()], pa.binary())], ["shard", "lang", "words"])
            shard += 1


def _local_counts(size: int, shorter: Broadcast | None, buckets: int):
    """Phrases of ``size`` words whose parts are frequent, counted and dealt into buckets.

    Only 32 bits of a hash are kept within a bucket: phrases that look alike there are
    counted together, which can only make them candidates.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, language, stored_words in (row for batch in batches for row in zip(*batch.columns)):
            tokens = np.frombuffer(stored_words.as_buffer(), np.uint32)  # read in place
            words, piece = tokens[tokens > 0].astype(np.uint64), np.cumsum(tokens == 0)[tokens > 0]
            at, keys = phrase_hashes(words, piece, size, language.as_py())
            if shorter is not None:
                part, part_keys = phrase_hashes(words, piece, size - 1, language.as_py())
                frequent = np.zeros(len(words), bool)
                frequent[part] = shorter.value.has(part_keys)
                keys = keys[frequent[at] & frequent[at + 1]]
            bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
            keys, n = np.unique(bucket << np.uint64(32) | keys & np.uint64(0xFFFFFFFF), return_counts=True)
            borders = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
            pairs = [(k, slice(*borders[k:k + 2])) for k in range(buckets) if borders[k] < borders[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard.as_py()] * len(pairs), pa.int32()), pa.array([k for k, _ in pairs], pa.int64()),
                 pa.array([keys[p].astype(np.uint32).tobytes() for _, p in pairs], pa.binary()),
                 pa.array([n[p].astype(np.uint32).tobytes() for _, p in pairs], pa.binary())],
                ["shard", "bucket", "keys", "counts"])

    return counts


def _locally_frequent(least: int):
    def frequent(rows: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint32) for c in ("keys", "counts"))
        keys, number = np.unique(keys, return_inverse=True)
        total = np.bincount(number, n, len(keys)).astype(np.int64)
        whole = (rows["bucket"][0].as_py() << 32) | keys[total >= least].astype(np.int64)
        return pa.table({"key": whole, "n": total[total >= least]})

    return frequent


def _candidates(docs: DataFrame, support: int, longest: int) -> Broadcast:
    """Look-up table of all phrases that are frequent in at least one shard.

    In the other shards a phrase occurs less often than the lowered support. If even that many
    times more would not make it frequent, it is no candidate.
    """
    context = docs.sparkSession.sparkContext
    tokens = stored(docs.mapInArrow(_tokens, "shard int, lang string, words binary"), "tokens")
    total = tokens.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    buckets = 1 + total // (4 * SHARDS * BUCKET)
    shorter, found, least = None, [], -(-support // SHARDS)
    most = F.sum("n") + (least - 1) * (SHARDS - F.count(F.lit(1)))
    for size in range(1, longest + 1):
        counts = tokens.mapInArrow(_local_counts(size, shorter, buckets),
                                   "shard int, bucket bigint, keys binary, counts binary")
        local = counts.groupBy("shard", "bucket").applyInArrow(_locally_frequent(least), "key bigint, n bigint")
        found.append(stored(local.groupBy("key").agg(most.alias("most")).filter(F.col("most") >= support)
                            .select("key"), f"frequent-{size}"))
        shorter = context.broadcast(Frequent(found[-1]))
    return context.broadcast(Frequent(reduce(DataFrame.unionByName, found)))


def _exact_counts(candidates: Broadcast, longest: int):
    """(lang, size, phrase, n) of all candidates; size 0 counts all words.

    Counts are added up in the task until ``HELD`` phrases are at hand.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(dict)
        for language, texts in (part for batch in batches for part in _by_language(batch)):
            text, places, words, piece = word_runs(texts)
            held[language, 0][""] = held[language, 0].get("", 0) + len(words)
            for size in range(1, longest + 1):
                at, keys = phrase_hashes(_short(words), piece, size, language)
                at = at[candidates.value.has(keys)]
                whole = np.zeros(len(at), np.uint64)
                for k in range(size):
                    whole = mixed(whole * _STEP + words[at + k])
                _, first, n = np.unique(whole, return_index=True, return_counts=True)
                found = held[language, size]
                for begin, end, times in zip(places[at[first], 0].tolist(),
                                             places[at[first] + size - 1, 1].tolist(), n.tolist()):
                    phrase = b" ".join(text[begin:end].split())
                    found[phrase] = found.get(phrase, 0) + times
            if sum(map(len, held.values())) > HELD:
                yield from _counted(held)
                held.clear()
        yield from _counted(held)

    return counts


def _counted(held: dict[tuple[str, int], dict]) -> Iterator[pa.RecordBatch]:
    for (language, size), found in held.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(found), pa.string()), pa.array([size] * len(found), pa.int32()),
             pa.array(list(found), pa.binary() if size else pa.string()).cast(pa.string()),
             pa.array(list(found.values()), pa.int64())], ["lang", "size", "phrase", "n"])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``support`` times in a language:
    lang, size, phrase, f. The row with size 0 holds the number of all words."""
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = docs.mapInArrow(_exact_counts(_candidates(docs, support, longest), longest),
                             "lang string, size int, phrase string, n bigint")
    return stored(counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("f"))
                  .filter((F.col("f") >= support) | (F.col("size") == 0)), "phrases")


def collocations(counts: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two words or more in each language, from ``phrase_counts``.

    A phrase of count a is cut in two parts with counts l and r where its score, 2,000,000 a
    / (l + r) rounded down, is lowest. Phrases that a longer one mostly explains are left out.
    """
    phrases = counts.filter("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"),
                                               F.split("phrase", " ").alias("w"))
    cuts = phrases.select("lang", "phrase", "a", "w", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"),
                       F.expr("array_join(slice(w, k + 1, size - k), ' ')").alias("rest"))
    known = counts.filter("size > 0")
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) "
                   "div (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))")
    scored = (cuts.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = phrases.filter("size > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), "
        "i -> array_join(slice(w, i, s), ' '))))")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    words = counts.filter("size = 0").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .filter(F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(19,0)) * 100 < CAST(a AS DECIMAL(19,0)) * {EXPLAINED}"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).join(words, "lang")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the whole documents table."""
    return collocations(phrase_counts(read_table(spark, tables_dir, "documents")))
