"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact checks.

A document is its set of five-word shingles. Documents with the same set form a
class that is compared through one member. Classes whose signatures agree in a
whole band are candidates. A candidate pair's signatures are then compared batch
by batch, and the pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below ``MISS``. Survivors are confirmed on
their full shingle sets.

A bucket of many candidates is never expanded into all its pairs. Its members are
compared with one hub, the member with the fewest shingles of its own, which near copies
of one text are closest to. Whoever is connected to the hub then needs no further
comparison with others that are. The rest meet the other members only where the counts
of shingles shared with the hub, and of shingles that nobody else has, leave room for a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.text import mixed, shingle_set, stored, text_bytes
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# 30 bands of 4 hashes miss a pair at the threshold with probability 1.1e-5.
BANDS, BAND_ROWS = 30, 4
# Hashes per comparison step, and the miss probability that a pruned pair may have.
BATCH, MISS = 20, 1e-6
# Buckets of up to so many members are compared pair by pair, larger ones through a hub,
# whose members are spread over so many parts.
SMALL_BUCKET, HUB_PARTS = 16, 32

_SEEDS = np.random.default_rng(4).integers(1, 2**64, BANDS * BAND_ROWS, dtype=np.uint64) | 1


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a shingle set, as 32-bit integers."""
    out = np.full(len(_SEEDS), np.uint64(2**64 - 1))
    for part in range(0, len(shingles), 4096):
        values = shingles[part:part + 4096, None] * _SEEDS
        out = np.minimum(out, (values ^ (values >> np.uint64(29))).min(axis=0))
    return (mixed(out) >> np.uint64(32)).astype(np.uint32)


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of compared hashes, the matches below which a pair is dropped.

    With a uniform prior, the similarity after m matches in n hashes is Beta(m + 1, n - m + 1)
    distributed; the chance that it reaches the threshold is a binomial sum.
    """
    limits = []
    for n in range(BATCH, len(_SEEDS) + 1, BATCH):
        chance, m = 0.0, 0
        while m <= n:
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
            if chance >= miss:
                break
            m += 1
        limits.append(m)
    return limits


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit key of the whole set, and the signature of each document."""
    for batch in batches:
        rows = []
        for text in text_bytes(batch.column(1)):
            found = shingle_set(text, SHINGLE_WORDS)
            if len(found):
                rows.append((len(found), int(found.sum().view(np.int64)),
                             int(mixed(found ^ np.uint64(7)).sum().view(np.int64)),
                             signature(found).tobytes()))
            else:
                rows.append((0, None, None, None))
        size, low, high, marks = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(low, pa.int64()),
             pa.array(high, pa.int64()), pa.array(marks, pa.binary())],
            ["doc", "n_shingles", "low", "high", "marks"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and band: the band's key, the document and its set size."""
    for batch in batches:
        marks = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32)
        marks = marks.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), marks.shape[:2])
        for k in range(BAND_ROWS):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + marks[:, :, k])
        doc, size = (np.repeat(batch.column(i).to_numpy(), BANDS) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)),
                                          pa.array(doc), pa.array(size)],
                                         ["bucket", "doc", "size"])


def _compared(similarity: float, miss: float):
    """Compare the signatures of pairs; ``most`` bounds the similarity of a dropped pair."""
    limits = least_matches(similarity, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32)
                           .reshape(-1, len(_SEEDS)) for i in (2, 3))
            alive = np.ones(len(left), bool)
            matches = np.zeros(len(left), int)
            for step, least in enumerate(limits):
                at = slice(step * BATCH, (step + 1) * BATCH)
                matches[alive] += (left[alive, at] == right[alive, at]).sum(axis=1)
                alive[alive] = matches[alive] >= least
            share = (left == right).mean(axis=1)
            most = np.minimum(share + 5 * np.sqrt(0.25 / len(_SEEDS)), similarity)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alive),
                                              pa.array(most)], ["a", "b", "alive", "most"])

    return compare


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and shingle."""
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            found = shingle_set(text, SHINGLE_WORDS).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc, np.int64)),
                                              pa.array(found)], ["doc", "shingle"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(text, SHINGLE_WORDS).tobytes() for text in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                         ["doc", "shingles"])


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The true similarity of pairs, from their full shingle sets."""
    for batch in batches:
        shares = []
        for left, right in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(),
                                                                            np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            shares.append(both / (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                          pa.array(shares, pa.float64())], ["a", "b", "share"])


def _room(common: Column, size_a: str, size_b: str, similarity: float) -> Column:
    """Whether sets of these sizes with at most ``common`` shared shingles can be linked."""
    return (1 + similarity) * common + 1e-6 >= similarity * (F.col(size_a) + F.col(size_b))


def _with(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs with ``column`` of both documents; that of ``a``, which may be a hub, comes last."""
    side = lambda end: table.select(F.col("doc").alias(end), F.col(column).alias(f"of_{end}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "of_a", "of_b")


def _verified(pairs: DataFrame, marks: DataFrame, texts: DataFrame, similarity: float,
              miss: float) -> DataFrame:
    """(a, b, most, exact) of candidate pairs: their similarity, or a bound if not ``exact``."""
    seen = stored(_with(pairs, marks, "marks").mapInArrow(
        _compared(similarity, miss), "a bigint, b bigint, alive boolean, most double"), "compared")
    alive = seen.filter("alive").select("a", "b")
    needed = alive.select(F.col("a").alias("doc")).union(alive.select("b")).distinct()
    sets = texts.join(needed, "doc", "left_semi").mapInArrow(_sets, "doc bigint, shingles binary")
    exact = _with(alive, stored(sets, "shingles"), "shingles").mapInArrow(
        _exact, "a bigint, b bigint, share double")
    return stored(seen.filter("NOT alive").select("a", "b", "most", F.lit(False).alias("exact"))
                  .unionByName(exact.groupBy("a", "b").agg(F.max("share").alias("most"))
                               .withColumn("exact", F.lit(True))), "verified")


def _own_shingles(crowd: DataFrame, marks: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc, own): how many shingles of a document no other one of ``crowd`` has.

    Identifiers with several texts are left out.
    """
    single = marks.groupBy("doc").count().filter("count = 1").select("doc")
    return (texts.join(crowd, "doc", "left_semi").mapInArrow(_shingles, "doc bigint, shingle bigint")
            .groupBy("shingle").agg(F.min("doc").alias("doc"), F.max("doc").alias("last"))
            .filter("doc = last").groupBy("doc").agg(F.count("*").alias("own"))
            .join(single, "doc", "left_semi"))


def _links(members: DataFrame, marks: DataFrame, texts: DataFrame, similarity: float,
           miss: float) -> DataFrame:
    """Links that connect every pair of similar documents sharing a bucket."""
    one = marks.dropDuplicates(["doc"])
    check = lambda pairs: _verified(pairs.select("a", "b").distinct(), one, texts, similarity, miss)
    linked = lambda found: found.filter(F.col("exact") & (F.col("most") >= similarity))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    rows = stored(members.join(sizes.filter("n > 1"), "bucket"), "members")
    few, many = rows.filter(F.col("n") <= SMALL_BUCKET), rows.filter(F.col("n") > SMALL_BUCKET)
    side = lambda end: few.select("bucket", F.col("doc").alias(end),
                                  F.col("size").alias(f"size_{end}"))
    pairs = (side("a").join(side("b"), "bucket").filter("a < b")
             .filter(_room(F.least("size_a", "size_b"), "size_a", "size_b", similarity)))

    own = stored(_own_shingles(many.select("doc").distinct(), marks, texts), "own")
    many = many.join(own, "doc", "left").fillna(0, ["own"])
    hubs = (many.groupBy("bucket")
            .agg(F.min(F.struct(F.col("own") / F.col("size"), "doc", "size")).alias("hub"))
            .select("bucket", F.col("hub.doc").alias("hub"), F.col("hub.size").alias("hub_size")))
    near = stored(many.join(hubs, "bucket").filter("doc <> hub")
                  .select("hub", "hub_size", "doc", "size", "own").distinct(), "near")
    found = check(pairs.select("a", "b").unionByName(
        near.filter(_room(F.least(F.col("size") - F.col("own"), "hub_size"), "size", "hub_size",
                          similarity)).select(F.col("hub").alias("a"), F.col("doc").alias("b"))))
    links = linked(found).select("a", "b")

    groups = stored(connected_components(links), "groups")
    group = lambda name: groups.select(F.col("node").alias(name),
                                       F.col("component").alias(f"{name}_group"))
    # ``most`` and ``least`` bound the shingles shared with the hub.
    common = F.col("most") / (1 + F.col("most")) * (F.col("size") + F.col("hub_size"))
    shared = F.col("size") - F.col("own")
    around = stored(
        near.join(found.select(F.col("a").alias("hub"), F.col("b").alias("doc"), "most", "exact"),
                  ["hub", "doc"], "left")
        .join(group("doc"), "doc", "left").join(group("hub"), "hub", "left")
        .select("hub", "doc", "size", F.coalesce("doc_group", "doc").alias("group"),
                F.coalesce("hub_group", "hub").alias("hub_group"), shared.alias("shared"),
                F.least(F.coalesce(common, shared), shared).alias("most"),
                F.when(F.col("exact"), common).otherwise(0).alias("least")), "around")
    ends = lambda rows, end: rows.select("hub", "part", *(
        F.col(name).alias(f"{name}_{end}") for name in ("doc", "size", "group", "shared", "most",
                                                        "least", "apart")))
    around = around.withColumn("apart", F.col("group") != F.col("hub_group"))
    rest = ends(around.filter("apart").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(HUB_PARTS - 1)))), "b")
    others = ends(around.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(HUB_PARTS))
                                    .cast("int")), "a")
    # Shingles shared with the hub, and those outside it that both share with anyone.
    reach = lambda x, y: F.col(f"most_{x}") + F.least(F.col(f"shared_{x}") - F.col(f"most_{x}"),
                                                      F.col(f"shared_{y}") - F.col(f"least_{y}"))
    left = (rest.join(others, ["hub", "part"])
            .filter("group_a <> group_b AND (doc_a < doc_b OR NOT apart_a)")
            .filter(_room(F.least(reach("a", "b"), reach("b", "a")), "size_a", "size_b", similarity))
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    return links.unionByName(linked(check(left)).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, miss: float = MISS) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``similarity``.

    Returns one row per document: ``id_col``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest identifier reachable over links) and ``kept`` (whether
    it is that smallest one). A null or wordless text has no shingles and links to
    nothing; rows sharing an identifier share its group; a row without an identifier
    is kept and has no group.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(
        _features, "doc bigint, n_shingles bigint, low bigint, high bigint, marks binary"), "marks")
    known = found.filter("n_shingles > 0 AND doc IS NOT NULL")
    classes = known.groupBy("low", "high").agg(F.min("doc").alias("first"))
    owner = stored(known.join(classes, ["low", "high"]).groupBy("doc").agg(F.min("first")
                                                                           .alias("first")), "owner")
    marks = (known.join(owner.filter("doc = first").select("doc"), "doc", "left_semi")
             .dropDuplicates(["doc"]))
    members = marks.select("doc", "n_shingles", "marks").mapInArrow(
        _bands, "bucket bigint, doc bigint, size bigint")
    links = _links(members, known.select("doc", "marks"), texts, similarity, miss)
    rows = (found.select("doc", "n_shingles").join(owner, "doc", "left")
            .join(connected_components(links), F.col("first") == F.col("node"), "left"))
    group = F.coalesce("component", "first", "doc")
    return rows.select(F.col("doc").alias(id_col), "n_shingles", group.alias("component_id"),
                       F.coalesce(F.col("doc") == group, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
