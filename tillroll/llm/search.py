"""Ranked search over all documents: MaxScore with bounds for pairs of terms.

``build_index`` writes an inverted index of every document. It consists of independent
blocks of documents, each with its terms and their postings, so any number of tasks can
build and search it. ``search`` reads it twice: first only the terms, for the number of
documents that hold each query term, then the postings.

MaxScore splits the terms of a query in two. Documents that hold only terms of the first
part (the frequent ones, which weigh little) cannot reach the best results found so far, so
postings of the second part alone give the candidates. The more terms the first part can
take, the more documents are skipped. Adding up each term's largest impact exaggerates what
the first part can give, because one document seldom has all of these. So before queries
run, the documents that hold both terms of a pair are listed, with the largest impact of
both together; the sum over pairs is a closer bound.

A term is a run of ASCII letters and digits and of any characters beyond ASCII; A-Z count
as a-z. Null and empty texts have no terms and are never found. An item without terms finds
nothing. Repeated rows of the query table count once; rows with the same identifier and
other text are searched one by one. Repeated documents are ranked like any others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import piece_hashes, portions, stored, text_bytes
from tillroll.sources.tables import read_table

BEST = 20
# Bytes of text and most documents in one block of the index.
BLOCK, MOST_DOCS = 1 << 22, 1 << 16
# Queries are searched in sets of so many items, each set in one pass over the index.
ITEMS = 2000

_TERM = np.zeros(256, bool)
_TERM[np.r_[48:58, 65:91, 97:123, 128:256]] = True
_INDEX = ("docs array<bigint>, sizes binary, terms binary, ends binary, members binary, "
          "counts binary, n_docs bigint, n_terms bigint")


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of the texts in order, and the number of terms of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = _TERM[data]
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    borders = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    return piece_hashes(data, starts, inside, True), np.diff(borders)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: for each distinct term the documents that hold it, and how often."""
    for batch in batches:
        texts = text_bytes(batch.column(1))
        for part in portions([len(t) + BLOCK // MOST_DOCS for t in texts], BLOCK):
            words, sizes = term_hashes(texts[part])
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            order = np.argsort(words, kind="stable")  # documents stay in order within a term
            words, owner = words[order], owner[order]
            new_term = np.append(True, words[1:] != words[:-1])[:len(words)]
            new = np.flatnonzero(new_term | np.append(True, owner[1:] != owner[:-1])[:len(words)])
            counts = np.diff(new, append=len(words)).astype(np.uint32)
            ends = np.append(np.flatnonzero(new_term[new])[1:], len(new))[:int(new_term.sum())]
            binary = (sizes.astype(np.int64), words[new_term], ends.astype(np.uint32), owner[new], counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0)[part].to_pylist()], pa.list_(pa.int64())),
                 *(pa.array([column.tobytes()], pa.binary()) for column in binary),
                 pa.array([int((sizes > 0).sum())], pa.int64()), pa.array([len(words)], pa.int64())],
                [column.split()[0] for column in _INDEX.split(", ")])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all documents."""
    return stored(docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(_blocks, _INDEX),
                  "index", compression="zstd")


def _holders(wanted: np.ndarray):
    """(query term, documents that hold it) for the blocks of a task."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, ends in zip(*(text_bytes(column) for column in batch.columns)):
                at, found = _places(np.frombuffer(terms, np.uint64), wanted)
                lengths = np.diff(np.frombuffer(ends, np.uint32).astype(np.int64), prepend=0)
                total[found] += lengths[at]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    return holders


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where wanted terms stand in a block's sorted terms, and which of them are there."""
    at = np.searchsorted(terms, wanted)
    found = np.flatnonzero(at < len(terms))
    found = found[terms[at[found]] == wanted[found]]
    return at[found], found


class Query:
    """One item: its terms from the lightest to the heaviest and how often it repeats them."""

    def __init__(self, terms: Counter, weights: np.ndarray):
        held = sorted((t for t in terms if weights[t] > 0), key=lambda t: (weights[t], t))
        self.terms, self.repeats = held, [terms[t] for t in held]
        self.pairs = list(zip(held[::2], held[1::2]))


class Block:
    """Postings of the query terms in one block of the index, with their impacts."""

    def __init__(self, row: dict, wanted: np.ndarray, weights: np.ndarray, documents: int, words: int):
        self.docs = np.array([-1 if d is None else d for d in row["docs"]], np.int64)
        values, inverse = np.unique(np.frombuffer(row["sizes"], np.int64), return_inverse=True)
        # Products are taken as unbounded integers; there are few different lengths.
        length = np.array([75 + 25 * n * documents // words for n in values.tolist()], np.int64)[inverse]
        ends = np.frombuffer(row["ends"], np.uint32).astype(np.int64)
        members = np.frombuffer(row["members"], np.uint32)
        counts = np.frombuffer(row["counts"], np.uint32)
        self.postings = {}
        for at, term in zip(*(x.tolist() for x in _places(np.frombuffer(row["terms"], np.uint64), wanted))):
            mine = slice(ends[at - 1] if at else 0, ends[at])
            held, often = members[mine].astype(np.int64), counts[mine].astype(np.int64)
            impact = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * length[held]))
            self.postings[term] = held, impact, int(impact.max())

    def pair_bounds(self, pairs: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """The most that both terms of a pair give one document together."""
        bounds = {}
        scores = np.zeros(len(self.docs), np.int64)
        for first, second in pairs:
            if first in self.postings and second in self.postings:
                (a, impact, most), (b, other, most_other) = self.postings[first], self.postings[second]
                scores[a] = impact
                both = scores[b]  # the intersection list: impact of the first where both stand
                joint = int((both + other)[both > 0].max(initial=0))
                scores[a] = 0
                bounds[first, second] = max(joint, most, most_other)
        return bounds

    def best(self, query: Query, bounds: dict[tuple[int, int], int], least: int,
             count: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``count`` best, leaving out scores below ``least``."""
        single = [r * self.postings[t][2] if t in self.postings else 0
                  for t, r in zip(query.terms, query.repeats)]
        # limits[k]: the most that the k lightest terms give one document.
        limits = [0]
        for k, (term, most) in enumerate(zip(query.terms, single)):
            limit = limits[k] + most
            if k % 2:
                pair = bounds.get((query.terms[k - 1], term))
                if pair is not None:
                    limit = min(limit, limits[k - 1] + pair * max(query.repeats[k - 1:k + 1]))
            limits.append(limit)
        light = max(k for k, limit in enumerate(limits) if limit < max(least, 1))
        scores = np.zeros(len(self.docs), np.int64)
        for k in range(light, len(query.terms)):
            if query.terms[k] in self.postings:
                held, impact, _ = self.postings[query.terms[k]]
                scores[held] += query.repeats[k] * impact
        found = np.flatnonzero(scores)
        for k in range(light, -1, -1):
            found = found[scores[found] + limits[k] >= least]
            if k and len(found) and query.terms[k - 1] in self.postings:
                held, impact, _ = self.postings[query.terms[k - 1]]
                at = np.minimum(np.searchsorted(held, found), len(held) - 1)
                hit = held[at] == found
                scores[found[hit]] += query.repeats[k - 1] * impact[at[hit]]
        docs, scores = self.docs[found], scores[found]
        order = np.lexsort((docs, -scores))[:count]
        return docs[order], scores[order]


def _ranked(wanted: np.ndarray, weights: np.ndarray, queries: list[Query], documents: int,
            words: int, count: int):
    """The best documents of a task's blocks for each query."""
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {pair for query in queries for pair in query.pairs}
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, wanted, weights, documents, words)
            bounds = block.pair_bounds(pairs)
            for k, query in enumerate(queries):
                least = int(best[k][1][-1]) if len(best[k][1]) == count else 1
                found = block.best(query, bounds, least, count)
                docs, scores = (np.concatenate(x) for x in zip(best[k], found))
                order = np.lexsort((docs, -scores))[:count]
                best[k] = docs[order], scores[order]
        item = np.repeat(np.arange(len(queries), dtype=np.int32), [len(docs) for docs, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), *(pa.array(np.concatenate([b[i] for b in best] or [item.astype(np.int64)]))
                               for i in (0, 1))], ["item", "doc_id", "score"])

    return ranked


def search(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
           count: int = BEST) -> DataFrame:
    """The ``count`` best documents of each item: item_id, rank (from 1), doc_id, score.

    A document without identifier is given as null.
    """
    spark = index.sparkSession
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    kind = items.schema[id_col].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).distinct().toLocalIterator()
    while totals[1] and (block := list(islice(rows, ITEMS))):
        found = found.unionByName(_search_block(index, block, kind, *totals, count))
    return found


def _search_block(index: DataFrame, items: list, kind: str, documents: int, words: int,
                  count: int) -> DataFrame:
    spark = index.sparkSession
    hashes, sizes = term_hashes([(item["text"] or "").encode() for item in items])
    wanted, number = np.unique(hashes, return_inverse=True)
    holders = (index.select("terms", "ends").mapInArrow(_holders(wanted), "term bigint, n bigint")
               .groupBy("term").agg(F.sum("n").alias("n")).collect())  # one row per query term
    weights = np.zeros(len(wanted), np.int64)
    for term, n in holders:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    queries = [Query(Counter(part.tolist()), weights) for part in np.split(number, np.cumsum(sizes)[:-1])]
    ranked = index.select("docs", "sizes", "terms", "ends", "members", "counts").mapInArrow(
        _ranked(wanted, weights, queries, documents, words, count), "item int, doc_id bigint, score bigint")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(k, item["item_id"]) for k, item in enumerate(items)],
                                  f"item int, item_id {kind}")
    return (ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .join(F.broadcast(names), "item")
            .select("item_id", "rank", F.when(F.col("doc_id") >= 0, F.col("doc_id")).alias("doc_id"), "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = build_index(read_table(spark, tables_dir, "documents"))
    return search(index, read_table(spark, tables_dir, "benchmark"))
