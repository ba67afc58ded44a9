"""Toxicity from two Kneser-Ney models: one of toxic, one of ordinary text.

A word speaks for toxicity by its log-likelihood under the toxic model less that under
the ordinary one. Both models share the counts of short n-grams, so unusual but harmless
words are about as likely under either. Small ratios are chance and add up in long texts,
and numbers or codes can have huge ones; so a word counts from ``CHANCE`` on and up to
``CHANCE + MOST``, and not at all if it has digits. The sum per hundred words, which does
not depend on the text's length, is turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.language import held_out
from tillroll.llm.ngram_model import NgramModel, fit_ngrams, with_word_sums
from tillroll.sources.tables import read_table

SHARED_ORDERS = 2
CHANCE, MOST = 2.5, 3.0
# A hash of the identifier sets this share (one in so many) of labelled rows aside, to
# turn likelihood ratios into probabilities on texts that the models have not seen.
CALIBRATION = 5


@dataclass(frozen=True)
class ToxicityModel:
    ngrams: NgramModel | None
    slope: float
    shift: float


def with_evidence(docs: DataFrame, text_col: str, name: str, ngrams: NgramModel) -> DataFrame:
    """Add ``name``, the evidence for toxicity per hundred words; 0 without words."""
    def value(scores: list[np.ndarray], digits: np.ndarray) -> np.ndarray:
        return np.where(digits, 0, np.clip(scores[1] - scores[0] - CHANCE, 0, MOST))

    found = with_word_sums(docs, text_col, name, ngrams, value)
    return found.withColumn(name, 100 * F.col(name)["total"] / F.greatest(F.col(name)["n"], F.lit(1)))


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from every row labelled 0 or 1. Without both labels every score is the label's share."""
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("int").alias("cls"), F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(id_col), F.lit(CALIBRATION)) == 0).alias("aside"))
    shares = {r["cls"]: r["count"] for r in rows.groupBy("cls").count().collect()}
    if len(shares) < 2:
        return ToxicityModel(None, 0.0, 4.0 if 1 in shares else -4.0)
    ngrams = fit_ngrams(rows.filter("NOT aside"), (0, 1), SHARED_ORDERS)
    # Ratios are rounded, so the table that reaches the driver stays small.
    seen = (with_evidence(rows.filter("aside"), "text", "x", ngrams)
            .groupBy("cls", F.round("x", 3).alias("x")).count().toPandas())
    slope, shift = _logistic(seen["x"].to_numpy(float), seen["cls"].to_numpy(float),
                             seen["count"].to_numpy(float))
    return ToxicityModel(ngrams, slope, shift)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a lightly damped logistic regression (Newton's method)."""
    rows, w = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 1e-3 * w
        w = w + np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows
                                + 1e-3 * np.eye(2), slope).clip(-5, 5)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row.

    A null or empty text gets the score of a text without evidence for either side.
    """
    found = (with_evidence(docs, text_col, "score", model.ngrams) if model.ngrams
             else docs.withColumn("score", F.lit(0.0)))
    score = 1 / (1 + F.exp(-(F.col("score") * model.slope + model.shift)))
    return found.withColumn("score", score).withColumn("predicted",
                                                       (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole documents table, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    labelled = docs.select("doc_id", "text").join(
        labels.select("doc_id", "toxic").filter(~held_out("doc_id", 5, 0)), "doc_id")
    return score_toxicity(docs.select("doc_id", "text"), fit_toxicity(labelled)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")
