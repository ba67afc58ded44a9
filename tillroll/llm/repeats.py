"""Remove every string of 200 bytes that also starts somewhere else in the corpus.

Every string of ``LENGTH`` bytes has an *anchor*: of the shorter pieces inside it, the one
with the smallest hash. Equal strings have equal anchors, so only stretches of text around
equal anchors can hold the same string. Neighbouring strings mostly share their anchor;
they form one stretch, and a text has about one stretch for every 65 bytes.

Stretches are compared in three steps, each leaving less for the next:

1. Within one task's share of the texts, equal stretches are found at once. Of each anchor
   only one stretch leaves the task, so even the most frequent one makes few rows.
2. Across tasks, anchors that occur once are done. So are stretches that are equal as a
   whole.
3. What is left - equal anchors in different surroundings - is sorted by suffixes, and
   common prefixes of neighbours tell which strings occur again (see ``suffixes``). An
   anchor with very many surroundings is dealt out by its single strings instead.

Null and empty texts have no bytes and stay as they are. Repeated rows are copies like any
others. A document without identifier is treated like the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.suffixes import found_again
from tillroll.llm.text import mixed, portions, ragged, stored, text_bytes
from tillroll.sources.tables import read_table

LENGTH = 200
# Bytes in an anchor. The smallest of LENGTH - PIECE + 1 = 129 hashes is the anchor.
PIECE = 72
# Bytes of text that are hashed at once, and bytes whose suffixes are sorted at once.
SHARE, SORTED = 1 << 19, 1 << 21
# An anchor in more different surroundings than this is dealt out by single strings.
MANY = 1500

_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 31) - 1)

_STRETCH = ("doc bigint, version bigint, low int, high int, anchor bigint, content bigint, "
            "known boolean, open boolean, sent boolean")
_MARKS = "array<struct<low:int,high:int,anchor:bigint,open:boolean>>"
_TEXTS = "array<struct<anchor:bigint,low:int,piece:binary>>"
_RESULT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def stretches(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Stretches of all texts: text number, first and last start of a string, and hashes of
    the anchor and of the whole stretch (last start + LENGTH bytes)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    room = np.maximum(sizes - LENGTH + 1, 0)
    offsets = np.cumsum(sizes) - sizes
    starts = ragged(offsets, room)
    if not len(starts):
        return {name: np.empty(0, np.int64) for name in ("text", "low", "high", "anchor", "content")}
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(_CODES[data] * _powers(_BASE, len(data)), dtype=np.uint64)))
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))

    def hashes(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[first]) * back[first])

    pieces = mixed((sums[PIECE:] - sums[:-PIECE]) * back[:len(data) - PIECE + 1])
    # The place in the low bits makes the first of equal pieces the smallest.
    least = pieces & ~_PLACE | np.arange(len(pieces), dtype=np.uint64)
    width = 1
    while 2 * width <= LENGTH - PIECE + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - PIECE + 1 - width
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    anchor = (least[starts] & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), room)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(text) != 0))))
    low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    number = text[new]
    return {"text": number, "low": low - offsets[number], "high": high - offsets[number],
            "anchor": pieces[anchor[new]].view(np.int64),
            "content": hashes(low, high + LENGTH).view(np.int64)}


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that may occur again, judged by the texts at hand.

    ``known``: an equal stretch is at hand. ``open``: the same anchor is at hand in other
    surroundings. ``sent``: asks (and tells) the other tasks; one stretch of each anchor.
    """
    for batch in batches:
        texts = text_bytes(batch.column(2))
        shares = [stretches(texts[part]) | {"before": part.start}
                  for part in portions([len(t) for t in texts], SHARE)]
        if not sum(len(share["low"]) for share in shares):
            continue
        for share in shares:
            share["text"] += share.pop("before")
        found = {name: np.concatenate([share[name] for share in shares]) for name in shares[0]}
        del shares
        order = np.lexsort((found["content"], found["anchor"]))
        found = {name: column[order] for name, column in found.items()}
        new_anchor = np.append(True, np.diff(found["anchor"]) != 0)
        new_content = new_anchor | np.append(True, np.diff(found["content"]) != 0)
        content = np.cumsum(new_content) - 1
        anchor = np.cumsum(new_anchor) - 1
        known = np.bincount(content)[content] > 1
        several = np.bincount(anchor, new_content)[anchor] > 1
        # Of equal stretches the first takes part in further steps, the others are settled.
        first = {name: column[new_content] for name, column in found.items()}
        flags = [known[new_content], several[new_content], new_anchor[new_content]]
        yield _rows(batch, first, flags)
        rest = _joined({name: column[~new_content] for name, column in found.items()})
        yield _rows(batch, rest, [np.full(len(rest["low"]), f) for f in (True, False, False)])


def _joined(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Stretches that follow one another in a text as one."""
    order = np.lexsort((found["low"], found["text"]))
    found = {name: column[order] for name, column in found.items()}
    follows = (np.diff(found["text"]) == 0) & (found["low"][1:] == found["high"][:-1] + 1)
    new = np.append(True, ~follows)[:len(order)]
    return {name: column[np.append(new[1:], True)[:len(order)] if name == "high" else new]
            for name, column in found.items()}


def _rows(batch: pa.RecordBatch, found: dict[str, np.ndarray], flags: list[np.ndarray]) -> pa.RecordBatch:
    number = pa.array(found["text"])
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(number), batch.column(1).take(number),
         *(pa.array(found[k].astype(np.int32)) for k in ("low", "high")),
         *(pa.array(found[k]) for k in ("anchor", "content")), *map(pa.array, flags)],
        [column.split()[0] for column in _STRETCH.split(", ")])


def _merged(spans: np.ndarray) -> np.ndarray:
    """Sorted (first, end) byte ranges without overlaps; ranges that touch become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > ends[:-1]))
    return np.column_stack((spans[new, 0], ends[np.append(new[1:], len(spans)) - 1]))


def _without(text: bytes, spans: np.ndarray) -> tuple[int, int, int, str]:
    digest, at, removed = hashlib.sha256(), 0, 0
    spans = _merged(spans) if len(spans) else spans
    for first, end in spans.tolist():
        digest.update(text[at:first])
        removed += end - first
        at = end
    digest.update(text[at:])
    return len(text), removed, len(spans), digest.hexdigest()


def _lists(column: pa.Array, names: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets of a list column, and the fields of its structs as flat arrays."""
    flat = column.flatten()
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.append(0, np.cumsum(sizes)), [flat.field(n).to_numpy(zero_copy_only=False)
                                            for n in names]


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the documents without open stretches; cut the open ones out of the others."""
    for batch in batches:
        texts = text_bytes(batch.column(2))
        at, (low, high, anchor, is_open) = _lists(batch.column(3), ["low", "high", "anchor", "open"])
        for part in portions([len(t) for t in texts], SHARE):
            rows = []
            for k in range(part.start, part.stop):
                mine = slice(at[k], at[k + 1])
                wanted = is_open[mine].astype(bool)
                spans = np.column_stack((low[mine], high[mine] + LENGTH))
                done = None if wanted.any() else _without(texts[k], spans)
                known = spans[~wanted].astype(np.int64)
                cut = [{"anchor": a, "low": f, "piece": texts[k][f:e]} for a, f, e in
                       zip(anchor[mine][wanted].tolist(), *spans[wanted].T.tolist())]
                rows.append((None if done else texts[k], known.tobytes(), cut, *(done or (None,) * 4)))
            columns = list(zip(*rows))
            kinds = [pa.binary(), pa.binary(),
                     pa.list_(pa.struct([("anchor", pa.int64()), ("low", pa.int32()),
                                         ("piece", pa.binary())])),
                     pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(part.start, part.stop - part.start) for c in (0, 1)),
                 *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc", "version", "text", "known", "cut", "n_bytes", "n_removed", "n_spans",
                 "kept_sha256"])


def _sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges that occur again, from stretches that come in order of their anchor."""
    def settle(rows: pa.Table) -> pa.RecordBatch:
        pieces = text_bytes(rows["piece"].combine_chunks())
        data = np.frombuffer(b"".join(p + b"\xff" for p in pieces), np.uint8)
        at = np.flatnonzero(found_again(data, LENGTH))
        begins = np.cumsum([0] + [len(p) + 1 for p in pieces])
        new = np.append(True, np.diff(at) != 1)[:len(at)]  # strings one byte apart make one range
        first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
        number = np.searchsorted(begins, first, "right") - 1
        shift = rows["low"].to_numpy()[number] - begins[number]
        return pa.RecordBatch.from_arrays(
            [rows[c].combine_chunks().take(pa.array(number)) for c in ("doc", "version")]
            + [pa.array((first + shift).astype(np.int32)),
               pa.array((last + shift + LENGTH).astype(np.int32))],
            ["doc", "version", "first", "end"])

    held = None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None])
        if not len(rows):
            continue
        borders = np.append(np.flatnonzero(np.diff(rows["anchor"].to_numpy(), prepend=0)), len(rows))
        borders[0] = 0
        if batch is not None:  # the last anchor may go on in the next batch
            held = rows.slice(borders[-2]).combine_chunks().to_batches()[0]
            borders = borders[:-1]
        sizes = np.append(0, np.cumsum(pc.binary_length(rows["piece"]).to_numpy()))
        for part in portions(np.diff(sizes[borders]).tolist(), SORTED):
            yield settle(rows.slice(borders[part.start], borders[part.stop] - borders[part.start]))


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc"].eqNullSafe(right["doc_"]) & (left["version"] == right["version_"])


def _per_document(rows: DataFrame, item: Column, name: str) -> DataFrame:
    return (rows.groupBy(F.col("doc").alias("doc_"), F.col("version").alias("version_"))
            .agg(F.collect_list(item).alias(name)))


def _single_strings(crowded: DataFrame) -> DataFrame:
    """Byte ranges that occur again among stretches of crowded anchors: every string is
    counted by itself, partly before the shuffle."""
    strings = crowded.select("doc", "version", F.posexplode(F.expr(
        f"transform(sequence(1, octet_length(piece) - {LENGTH - 1}), i -> substring(piece, i, {LENGTH}))"))
        .alias("at", "string"), "low").select(
        "doc", "version", (F.col("low") + F.col("at")).alias("first"),
        F.xxhash64("string").alias("a"), F.xxhash64(F.lit(1), "string").alias("b"))
    again = strings.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return strings.join(again, ["a", "b"]).select("doc", "version", "first",
                                                  (F.col("first") + LENGTH).alias("end"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   many: int = MANY) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (removed runs) and kept_sha256, the SHA-256
    of the bytes that are left."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"),
                        F.xxhash64(text_col).alias("version"),
                        F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(_stretch_rows, _STRETCH), "stretches")
    anchor = Window.partitionBy("anchor")
    asked = found.filter("sent").select(
        "*", F.count(F.lit(1)).over(anchor).alias("tasks"),
        (F.max("open").over(anchor) | (F.min("content").over(anchor) != F.max("content").over(anchor)))
        .alias("differ")).filter("tasks > 1 OR known OR open")
    answered = asked.select("doc", "version", "low", "high", "anchor",
                            (F.col("known") | (~F.col("differ"))).alias("known"),
                            F.col("differ").alias("open"))
    local = found.filter("NOT sent AND (known OR open)").select(*answered.columns)
    marks = answered.unionByName(local).select(
        "doc", "version", F.explode(F.expr(
            "filter(array(struct(low, high, anchor, false AS open, known AS yes), "
            "struct(low, high, anchor, true AS open, open AS yes)), m -> m.yes)")).alias("m"))
    marks = _per_document(marks, F.struct("m.low", "m.high", "m.anchor", "m.open"), "marks")
    opened = stored(
        texts.join(marks, _same_document(texts, marks), "left")
        .select("doc", "version", "text", "marks")
        .mapInArrow(_opened, f"doc bigint, version bigint, text binary, known binary, cut {_TEXTS}, {_RESULT}"),
        "opened")
    spans = _per_document(_compared(opened, many), F.struct("first", "end"), "spans")
    waiting = opened.filter("text IS NOT NULL").select("doc", "version", "text", "known")
    finished = waiting.join(spans, _same_document(waiting, spans), "left").select(
        "doc", "text", "known", "spans").mapInArrow(_finished, f"doc bigint, {_RESULT}")
    done = opened.filter("text IS NULL").select(*finished.columns)
    return done.unionByName(finished).withColumnRenamed("doc", id_col)


def _compared(opened: DataFrame, many: int) -> DataFrame:
    """Byte ranges that occur again among the open stretches."""
    cut = opened.select("doc", "version", F.explode("cut").alias("c")).select("doc", "version", "c.*")
    crowded = cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > many)
    crowded = stored(crowded.select("anchor"), "crowded")
    few = cut.join(crowded, "anchor", "left_anti").select("doc", "version", "anchor", "low", "piece")
    ordered = few.repartition("anchor").sortWithinPartitions("anchor")
    sorted_spans = ordered.mapInArrow(_sorted_spans, "doc bigint, version bigint, first int, end int")
    return sorted_spans.unionByName(_single_strings(cut.join(crowded, "anchor", "left_semi")))


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, (first, end) = _lists(batch.column(3), ["first", "end"])
        rows = []
        for k, (text, known) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2)))):
            spans = np.column_stack((first[at[k]:at[k + 1]], end[at[k]:at[k + 1]])).astype(np.int64)
            rows.append(_without(text, np.concatenate(
                (np.frombuffer(known, np.int64).reshape(-1, 2), spans))))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in
                                zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string())))]
            if rows else [batch.column(0), *(pa.array([], t) for t in
                                             (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table without strings that occur again."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
