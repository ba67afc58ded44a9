"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

Text that a model of trusted text finds unlikely is odd in its spelling or its symbols.
What is usual differs by language, so each language has its own limit: a high quantile
of the perplexities of its trusted texts, plus a margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.ngram_model import fit_ngrams, with_word_sums
from tillroll.llm.text import stored
from tillroll.sources.tables import read_table

QUANTILE, MARGIN = 0.99, 1.1
# The mean over few words varies; the limit's logarithm rises by this over their square root.
FEW_WORDS = 0.7


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Keep documents whose perplexity is usual for trusted text of their language.

    ``trusted`` holds identifiers of ``docs``. Returns ``id_col``, ``perplexity``,
    ``most`` (the limit for its language and length) and ``kept``. A language without trusted text,
    or a null one, has the limit of all trusted text. A text without words has no
    perplexity and is not kept; without any trusted text nothing is judged and all is kept.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"),
                       F.col(lang_col).cast("string").alias("lang"))
    known = trusted.select(F.col(id_col).alias("doc")).distinct()
    model = fit_ngrams(rows.join(known, "doc", "left_semi").select(F.lit(0).alias("cls"), "text"))
    # Per byte; null without words.
    each = F.when(F.col("found.n") > 0, F.exp(-F.col("found.total") / F.col("found.size")))
    found = stored(with_word_sums(rows, "text", "found", model, lambda scores, digits: scores[0])
                   .select("doc", "lang", "found.n", each.alias("perplexity")), "perplexity")
    usual = found.join(known, "doc", "left_semi").filter("perplexity IS NOT NULL")
    high = (F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN).alias("most")
    overall = usual.agg(high).first()["most"]
    limits = usual.filter("lang IS NOT NULL").groupBy("lang").agg(high)
    most = (F.coalesce("most", F.lit(overall).cast("double"))
            * F.exp(FEW_WORDS / F.sqrt(F.greatest("n", F.lit(1)))))
    return found.join(limits, "lang", "left").select(
        F.col("doc").alias(id_col), "perplexity", most.alias("most"),
        (F.lit(overall is None) | F.coalesce(F.col("perplexity") <= most, F.lit(False)))
        .alias("kept"))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the whole documents table; texts labelled good are trusted."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return judge_quality(docs, labels.filter("quality = 1"))
