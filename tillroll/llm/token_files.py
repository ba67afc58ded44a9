"""Token-id files: canonical length-limited Huffman codes in independent blocks.

Texts become token ids, ids are counted over the whole corpus, and the counts give
one canonical code whose lengths are capped so that a single table decodes it. Files
hold blocks of whole documents in ascending identifier order. A block is decoded on
its own: it lists a bit offset for every ``STRIDE`` ids, so all stretches of a block
are decoded side by side with array operations.

Layout of a folder: ``codes`` (id, length) and ``blocks``, Parquet rows of
(part, place, ids_before, docs, sizes, offsets, bits). ``part`` and ``place`` order
the blocks; ``ids_before`` counts the ids before the block within its part; ``sizes``
are the ids per document; ``offsets`` are 64-bit bit positions; ``bits`` is the code.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import _SPACE, piece_hashes, portions, ragged, stored, text_bytes
from tillroll.session import shared_dir
from tillroll.sources.tables import read_table

END_ID = 1
STRIDE = 256
BLOCK_IDS = 1 << 20
MAX_BITS = 16
# Bytes of text or ids that a task works on at a time.
PORTION = 4_000_000
# Distinct pieces whose ids a task remembers before it starts anew.
MEMORY = 2_000_000

_LETTER = np.zeros(256, bool)
_LETTER[np.r_[65:91, 97:123]] = True
_MARK = np.zeros(256, bool)
_MARK[np.r_[33:39, 40:48, 58:65, 91:97, 123:127]] = True


class PieceEncoder:
    """Encode texts with a tokenizer that drops white space and splits words from marks.

    Such a tokenizer treats the pieces between those borders one by one, so each
    distinct piece is encoded once per task and looked up by its hash afterwards.
    Texts that hold one of the tokenizer's special strings are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.encode() for t in
                        self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Remember the ids of new pieces; plain words are encoded many at a time."""
        words = [i for i, piece in enumerate(pieces) if piece.isalpha()]
        alone = [i for i, piece in enumerate(pieces) if not piece.isalpha()]
        order, parts, lengths = [], [], []
        for at in range(0, len(words), 64):
            some = words[at:at + 64]
            ids = self.whole(" ".join(pieces[i] for i in some))
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(some):
                order += some
                parts.append(ids)
                lengths.append(np.diff(cuts, prepend=0))
            else:  # a letter whose lower case is not a letter alone splits its word
                alone += some
        for i in alone:
            parts.append(self.whole(pieces[i]))
            lengths.append([len(parts[-1])])
        lengths = np.concatenate(lengths).astype(np.int64)
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        keys = np.concatenate((self.keys, keys[order + alone]))
        by_key = np.argsort(keys, kind="stable")
        self.keys = keys[by_key]
        self.starts = np.concatenate((self.starts, begins))[by_key]
        self.lengths = np.concatenate((self.lengths, lengths))[by_key]
        self.ids = np.concatenate((self.ids, *parts))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, number of ids of each text)."""
        odd = [i for i, text in enumerate(texts) if any(s in text for s in self.special)]
        plain = list(texts)
        for i in odd:
            plain[i] = b""
        data = np.frombuffer(b" ".join(plain) + b" ", np.uint8)
        inside, letter, mark = ~_SPACE[data], _LETTER[data], _MARK[data]
        first = inside.copy()
        first[1:] &= (~inside[:-1] | (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1]))
        starts = np.flatnonzero(first)
        keys, some, place = np.unique(piece_hashes(data, starts, inside, True), return_index=True,
                                      return_inverse=True)
        if len(self.keys) + len(keys) > MEMORY:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = some[~known]
        if len(new):
            after = np.append(starts, len(data))
            pieces = [data[after[i]:after[i + 1]].tobytes().rstrip().decode() for i in new]
            self._learn(keys[~known], pieces)
            at = np.searchsorted(self.keys, keys)
        at = at[place]
        ids = self.ids[ragged(self.starts[at], self.lengths[at])]
        before = np.append(0, np.cumsum(self.lengths[at]))
        borders = np.cumsum([0] + [len(t) + 1 for t in plain])
        cuts = before[np.searchsorted(starts, borders)]
        sizes = np.diff(cuts)
        if odd:
            parts = np.split(ids, cuts[1:-1])
            for i in odd:
                parts[i] = self.whole(texts[i].decode())
            ids, sizes = np.concatenate(parts), np.array([len(x) for x in parts])
        return ids, sizes


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str) -> DataFrame:
    """(doc, ids): each text's token ids and the end id, as little-endian integers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_file)
        for batch in batches:
            every = text_bytes(batch.column(1))
            for part in portions([len(t) for t in every], PORTION):
                ids, sizes = encoder(every[part])
                ids = np.insert(ids, np.cumsum(sizes), END_ID).astype("<u4")
                if len(encoder.ends) <= 1 << 16:
                    ids = ids.astype("<u2")
                ends = np.cumsum(sizes + 1) * ids.itemsize
                raw = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array([raw[a:b] for a, b in zip([0, *ends], ends)],
                                                     pa.binary()),
                     pa.array(np.full(len(ends), ids.itemsize), pa.int32())],
                    ["doc", "ids", "width"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        encode, "doc bigint, ids binary, width int")


def _ids(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Portions of a batch: (their rows, ids one after the other, ids per document)."""
    rows = batch.column(1).to_pylist()
    for part in portions([len(x) for x in rows], PORTION):
        width = batch.column(2)[part.start].as_py()
        yield (part, np.frombuffer(b"".join(rows[part]), f"<u{width}"),
               np.array([len(x) // width for x in rows[part]], np.int64))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for _, ids, _ in _ids(batch):
            more = np.bincount(ids, minlength=len(total))
            more[:len(total)] += total
            total = more
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts (package-merge)."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    row, rows = leaves, [np.arange(1, len(leaves) + 1)]
    for _ in range(limit - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate((leaves, pairs))
        by_weight = np.argsort(merged, kind="stable")
        row = merged[by_weight]
        rows.append(np.cumsum(by_weight < len(leaves)))
    # Of the cheapest items of each row, count the leaves; the packages among them
    # stand for twice as many items of the row before.
    lengths, taken = np.zeros(len(leaves), np.int64), 2 * len(leaves) - 2
    for leaves_among in reversed(rows):
        if not taken:
            break
        own = leaves_among[taken - 1]
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


class Code:
    """The canonical code of symbols with given lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.symbols, sizes = ids[order], lengths[order]
        self.bits = int(sizes.max()) if len(sizes) else 1
        spans = 1 << (self.bits - sizes)
        codes = (np.cumsum(spans) - spans) >> (self.bits - sizes)
        top = int(ids.max()) + 1 if len(ids) else 0
        self.code, self.length = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.code[self.symbols], self.length[self.symbols] = codes, sizes
        # Every value of the next ``bits`` bits leads to one symbol and its length.
        self.table = np.repeat(self.symbols, spans).astype(np.uint32)
        self.step = np.repeat(sizes, spans)
        unused = (1 << self.bits) - len(self.table)
        self.table, self.step = np.pad(self.table, (0, unused)), np.pad(self.step, (0, unused))

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Code and bit offsets (every ``STRIDE`` ids) of each document; codes fill whole bytes."""
        length, ends = self.length[ids], np.cumsum(sizes)
        before = np.append(0, np.cumsum(length))
        doc_bits = before[ends] - before[ends - sizes]
        doc_bytes = (doc_bits + 7) // 8
        begins = np.cumsum(doc_bytes) - doc_bytes
        at = before[:-1] + np.repeat(8 * begins - before[ends - sizes], sizes)
        value = self.code[ids] << (64 - length - (at & 31)).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(doc_bytes.sum()) // 4 + 3, np.uint64)
        if len(first):
            sums = np.add.reduceat(value, first)
            out[word[first]] += sums >> np.uint64(32)
            out[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        raw = out.astype(">u4").tobytes()
        marks = -(-sizes // STRIDE)
        places = ragged(np.zeros_like(marks), marks) * STRIDE + np.repeat(ends - sizes, marks)
        offsets = (at[places] - np.repeat(8 * begins, marks)).astype("<u8").tobytes()
        mark_ends = 8 * np.cumsum(marks)
        return ([raw[a:a + n] for a, n in zip(begins, doc_bytes)],
                [offsets[b - 8 * n:b] for b, n in zip(mark_ends, marks)])

    def decode(self, bits: bytes, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of a block; all stretches between offsets advance together, one id per step."""
        data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        marks = -(-sizes // STRIDE)
        places = ragged(np.zeros_like(marks), marks) * STRIDE
        left = np.minimum(np.repeat(sizes, marks) - places, STRIDE)
        to = places + np.repeat(np.cumsum(sizes) - sizes, marks)
        order = np.argsort(-left, kind="stable")
        at, to = offsets[order].astype(np.int64), to[order]
        active = np.searchsorted(-left[order], -np.arange(STRIDE), side="left")
        out = np.empty(int(sizes.sum()), np.uint32)
        for step, n in enumerate(active):
            if not n:
                break
            now = at[:n]
            seen = (window[now >> 3] >> (32 - self.bits - (now & 7))) & ((1 << self.bits) - 1)
            out[to[:n] + step] = self.table[seen]
            now += self.step[seen]
        return out


def _encoded(code: Code, bounds: list[float]):
    """Codes of documents, and the part of the identifier range that they belong to."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, sizes in _ids(batch):
                bits, offsets = code.encode(ids, sizes)
                docs = batch.column(0)[part]
                parts = np.searchsorted(bounds, docs.fill_null(-2**63).to_numpy(), side="left")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()), docs, pa.array(sizes),
                     pa.array(offsets, pa.binary()), pa.array(bits, pa.binary())],
                    ["part", "doc", "size", "offsets", "bits"])

    return encode


BLOCK_SCHEMA = ("part int, place int, ids_before bigint, docs array<bigint>, sizes array<bigint>, "
                "offsets binary, bits binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a partition's documents, in their order, into blocks of about ``BLOCK_IDS`` ids."""
    part, place, before = TaskContext.get().partitionId(), 0, 0
    docs, sizes, offsets, bits, shift, count = [], [], [], [], 0, 0

    def block() -> pa.RecordBatch:
        values = [part, place, before, docs, sizes, b"".join(offsets), b"".join(bits)]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                          [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

    for batch in batches:
        for doc, size, marks, code in zip(*(c.to_pylist() for c in batch.columns[1:])):
            docs.append(doc)
            sizes.append(size)
            offsets.append((np.frombuffer(marks, "<u8") + np.uint64(8 * shift)).tobytes())
            bits.append(code)
            shift += len(code)
            count += size
            if count >= BLOCK_IDS:
                yield block()
                place, before = place + 1, before + count
                docs, sizes, offsets, bits, shift, count = [], [], [], [], 0, 0
    if docs:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", max_bits: int = MAX_BITS) -> str:
    """Encode every text and write the files described above to the new folder ``path``.

    Each document ends with id ``END_ID``; a null text has only that. ``max_bits`` is
    raised where the number of distinct ids needs it.
    """
    tokens = stored(encode_texts(docs, tokenizer_file, id_col, text_col), "tokens",
                    compression="zstd")
    counts = (tokens.mapInArrow(_counts, "id bigint, n bigint").groupBy("id")
              .agg(F.sum("n").alias("n")).toPandas())  # at most one row per vocabulary entry
    ids = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64), max(max_bits, len(ids).bit_length()))
    spark = docs.sparkSession
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id bigint, length bigint") \
        .coalesce(1).write.parquet(f"{path}/codes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = tokens.approxQuantile("doc", [k / parts for k in range(1, parts)], 0.1 / parts)
    (tokens.mapInArrow(_encoded(Code(ids, lengths), sorted(set(bounds))),
                       "part int, doc bigint, size bigint, offsets binary, bits binary")
     .repartitionById(parts, "part").sortWithinPartitions("doc").mapInArrow(_blocks, BLOCK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    return path


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode a folder of token files.

    Returns one row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens``, ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned
    32-bit integers) and, if asked for, those bytes as ``ids``.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    code = Code(codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # One row per file part, so this is as small as the list of files.
    parts = (blocks.select("part", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
                           .alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
             .orderBy("part").collect())
    starts, total = {}, 0
    for row in parts:
        starts[row["part"]], total = total, total + row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                raw = code.decode(row["bits"], np.frombuffer(row["offsets"], "<u8"), sizes) \
                    .astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                first = ends - sizes
                each = [raw[4 * a:4 * b] for a, b in zip(first, ends)]
                columns = [pa.array(row["docs"], pa.int64()),
                           pa.array(first + row["ids_before"] + starts[row["part"]]),
                           pa.array(sizes), pa.array([zlib.crc32(x) for x in each], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(each, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, "
                                     "ids_crc32 bigint" + ", ids binary" * with_ids)


def new_folder(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole documents table as token files and read them back."""
    path = write_token_files(read_table(spark, tables_dir, "documents"), new_folder(spark),
                             default_tokenizer())
    return read_token_files(spark, path)
