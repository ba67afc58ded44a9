"""Language identification with a string kernel.

Two texts are alike as far as they contain the same character n-grams of one to four
characters (presence, not counts), scaled by the size of both sets. Nyström landmarks
span this kernel, and ridge regression separates each language from the rest in that
space. The kernel is linear in the n-gram presences, so the landmarks and coefficients
multiply out to one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

# n-grams of 1 to ORDER characters, hashed to so many columns.
ORDER, COLUMNS = 4, 1 << 14
# The model is fitted on about this many labelled texts, shared out among languages.
TRAINING_TEXTS, LANDMARKS, RIDGE = 1200, 300, 1e-3
UNKNOWN = "und"
# Texts turned into one presence matrix at a time.
_ROWS = 128


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and the weight of each n-gram column for each of them."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x20000)])


def ngram_columns(text: str, letters: np.ndarray) -> np.ndarray:
    """Columns of the n-grams in the lower-cased text; runs of non-letters are one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    alpha = letters[np.minimum(codes, len(letters) - 1)]
    keep = alpha.copy()
    keep[1:] |= alpha[:-1]
    keep[0] = True
    codes = np.where(alpha, codes, 32)[keep].astype(np.uint32)
    if not alpha.any():
        return np.empty(0, np.int64)
    out, mixed = [], np.zeros(len(codes), np.uint32)
    for size in range(1, ORDER + 1):
        mixed = mixed[:len(codes) - size + 1] * np.uint32(0x9E3779B1) + codes[size - 1:]
        out.append((mixed * np.uint32(0x85EBCA6B) + np.uint32(size)) >> np.uint32(18))
    return np.concatenate(out)


def _presence(texts: list[str | None], letters: np.ndarray) -> np.ndarray:
    """Rows of n-gram presences scaled to length one; a row without letters is zero."""
    rows = np.zeros((len(texts), COLUMNS), np.float32)
    for row, text in zip(rows, texts):
        row[ngram_columns(text or "", letters)] = 1
    size = np.sqrt(rows.sum(axis=1, keepdims=True))
    rows /= np.where(size, size, 1)
    return rows


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = _letters()
    for batch in batches:
        seen = [np.packbits(_presence([text], letters)[0] > 0).tobytes()
                for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(seen, pa.binary())],
                                         ["lang", "seen"])


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on about ``texts`` of the rows with a language, as many of each as there are.

    Rows are chosen by a hash of their identifier, and only their n-gram presences (2 KB
    each) reach the driver. Without any labelled text the model knows no language.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col), F.lit(1_000_000)).alias("turn"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((COLUMNS, 0), np.float32))
    quota = texts / len(counts)
    pick = F.lit(False)
    for lang, n in counts.items():
        pick |= (F.col("lang") == lang) & (F.col("turn") < int(1_000_000 * min(1, quota / n)))
    found = (rows.filter(pick).select("lang", "text")
             .mapInArrow(_packed, "lang string, seen binary").toPandas()
             .sort_values(["lang", "seen"], ignore_index=True))
    seen = np.unpackbits(np.frombuffer(b"".join(found["seen"]), np.uint8).reshape(len(found), -1),
                         axis=1).astype(np.float32)
    seen /= np.maximum(np.sqrt(seen.sum(axis=1, keepdims=True)), 1)
    languages = tuple(sorted(counts))
    wanted = (found["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(np.float32)
    marks = seen[np.unique(np.linspace(0, len(seen) - 1, LANDMARKS).astype(int))]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    use = values > 1e-4 * values.max()
    spread = vectors[:, use] / np.sqrt(values[use])
    space = seen @ (marks.T @ spread)
    # Every language weighs the same, whatever its share of the rows.
    weight = (1 / wanted.sum(axis=0).clip(1))[wanted.argmax(axis=1)][:, None]
    fitted = np.linalg.solve(space.T @ (space * weight) + RIDGE * np.eye(space.shape[1]),
                             space.T @ (wanted * weight))
    return LanguageModel(languages, (marks.T @ (spread @ fitted)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judging by its whole text.

    A text that is null or has no letters, or any text under a model that knows no
    language, is ``und`` with score 0. Columns of these names are replaced.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def judge(column: pa.Array) -> pa.Array:
        letters, names, scores = _letters(), [], []
        for at in range(0, len(column), _ROWS):
            rows = _presence(column.slice(at, _ROWS).to_pylist(), letters)
            found = rows @ model.weights
            for row, there in zip(found, rows.any(axis=1)):
                known = bool(there) and len(row) > 0
                names.append(model.languages[int(row.argmax())] if known else UNKNOWN)
                scores.append(float(np.clip(row.max(), 0, 1)) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(scores, pa.float64())], ["lang", "score"])

    return (docs.withColumn("_judged", judge(F.col(text_col)))
            .withColumns({"lang_pred": F.col("_judged.lang"), "score": F.col("_judged.score")})
            .drop("_judged"))


def held_out(id_col: str, folds: int, fold: int):
    """Whether a row belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the whole documents table, learned from three quarters of it."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.filter(~held_out("doc_id", 4, 2)))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
