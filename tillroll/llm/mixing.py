"""Mix sources to target word totals by balanced sampling (the cube method).

Each source gets a target from its weight. A document is taken once or twice (or not
at all) so that every document of a source has the same expected share. Which ones
are taken more often is not left to chance alone: the fractional parts move, step by
step, along directions in which the number of documents and of words taken stay the
same, until they are 0 or 1. Blocks of a source do this side by side; each leaves at
most two documents undecided, which go on together until one block holds the rest.
"""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import stored
from tillroll.sources.tables import read_table

WEIGHTS = (3, 1, 2)
# Words to take, as a share of all words, and how often a document may be taken.
SHARE, REPEATS = Fraction(3, 2), 2
# Documents whose fractions move together in one task.
BLOCK = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def target_words(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: Fraction = SHARE,
                 repeats: int = REPEATS) -> list[float]:
    """Targets of sources in order: ``share`` of all words by weight, repeating the weights.

    A target stops at ``repeats`` times its source's size; the excess goes to the others
    by weight until none is above.
    """
    left, open_ = share * sum(sizes), dict(enumerate(itertools.islice(itertools.cycle(weights),
                                                                     len(sizes))))
    targets = [Fraction(0)] * len(sizes)
    while open_:
        unit = left / sum(open_.values())
        full = [i for i, w in open_.items() if unit * w > repeats * sizes[i]]
        if not full:
            for i, w in open_.items():
                targets[i] = unit * w
            break
        for i in full:
            targets[i] = Fraction(repeats * sizes[i])
            left -= targets[i]
            del open_[i]
    return [float(t) for t in targets]


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move fractions to 0 or 1, keeping their sum and their word total; two may remain.

    Three undecided documents always leave one direction that changes neither total:
    the cross product of the two constraint rows. One random step along it settles at
    least one of them, which the next document replaces.
    """
    out = chance.copy()
    values, sizes, draws = chance.tolist(), size.tolist(), rng.random(len(chance)).tolist()
    held: list[int] = []
    for i in range(len(values)):
        held.append(i)
        while len(held) == 3:
            a, b, c = held
            # Rows (1, 1, 1) and (words) are orthogonal to this step.
            step = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(step):
                step = (1, -1, 0)
            up = min((1 - values[k] if s > 0 else values[k]) / abs(s)
                     for k, s in zip(held, step) if s)
            down = min((values[k] if s > 0 else 1 - values[k]) / abs(s)
                       for k, s in zip(held, step) if s)
            by = up if draws[i] * (up + down) < down else -down
            for k, s in zip(held, step):
                values[k] += by * s
                if values[k] < 1e-9 or values[k] > 1 - 1e-9:
                    values[k] = float(round(values[k]))
            held = [k for k in held if 0 < values[k] < 1]
    out[:] = values
    return out


def landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last undecided documents so that the word total changes least."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    want = float((chance[left] * size[left]).sum())
    best = min(itertools.product((0.0, 1.0), repeat=len(left)),
               key=lambda pick: abs(float(np.dot(pick, size[left])) - want))
    out = chance.copy()
    out[left] = best
    return out


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's flight; the last block of a source also lands."""
    # Small documents come last, so those left undecided weigh little.
    rows = rows.sort_values(["size", "turn"], ascending=[False, True], kind="stable")
    size = rows["size"].to_numpy()
    seed = int(rows["turn"].iloc[0]) & (2**63 - 1)
    chance = flight(rows["chance"].to_numpy(), size, np.random.default_rng(seed))
    if rows["blocks"].iloc[0] == 1:
        chance = landing(chance, size)
    return rows.assign(chance=chance)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
                share: Fraction = SHARE) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per document: ``id_col``, ``size`` (its words; 0 for a null text),
    ``source_size``, ``target`` (both of its source) and ``taken`` (its size times 0, 1
    or 2). Sources rank by code point, a null source last, and only their totals reach
    the driver. Equal identifiers and sizes give the same mix in every run. An empty
    table gives an empty mix.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("bigint").alias("size")),
        "sizes")
    spark = docs.sparkSession
    totals = sorted(sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("docs"))
                    .collect(), key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = target_words([r["n"] for r in totals], weights, share)
    plan = spark.createDataFrame(
        [(r["source"], r["n"], t, t / r["n"] if r["n"] else 0.0) for r, t in zip(totals, targets)],
        "of string, source_size bigint, target double, rate double")
    rows = (sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("times", F.floor("rate")).withColumn("chance", F.expr("rate - times"))
            .withColumn("turn", F.xxhash64("doc", "size")))
    done, schema = [], None
    while True:
        counts = rows.filter("chance > 0 AND chance < 1").groupBy("source").count()
        blocks = {r["source"]: -(-r["count"] // BLOCK) for r in counts.collect()}
        done.append(rows.filter("chance <= 0 OR chance >= 1").select(
            "doc", "size", "source_size", "target", "times", "chance"))
        if not blocks:
            break
        number = spark.createDataFrame(list(blocks.items()), "of string, blocks bigint")
        going = (rows.filter("chance > 0 AND chance < 1").drop("blocks", "block")
                 .join(number, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                 .withColumn("block", F.pmod("turn", "blocks")))
        rows = stored(going.groupBy("source", "block").applyInPandas(_settle, going.schema), "mixed")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(F.col("doc").alias(id_col), "size", "source_size", "target",
                      (F.col("size") * (F.col("times") + F.col("chance").cast("bigint")))
                      .cast("bigint").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over the whole documents table."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
