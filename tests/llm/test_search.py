"""Ranked search against scoring every document on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from conftest import prose

from tillroll.llm import search as module
from tillroll.llm.search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def expected(rows, items, count):
    counts = [(doc, Counter(terms(text))) for doc, text, *_ in rows]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scored)[:count], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("count", [3, 20])
def test_equals_scoring_all(documents, odd_rows, spark, monkeypatch, count):
    monkeypatch.setattr(module, "BLOCK", 3000)
    rng = random.Random(4)
    common = prose(1, 30).split()
    rows = [(d, t) for d, t in odd_rows if d is not None and len(t or "") < 9000]
    for k in range(300):
        rows.append((100 + k, " ".join(rng.choices(common, k=rng.randint(1, 40))
                                       + prose(k % 90, 8).upper().split()) + "; É-x9 " * (k % 3)))
    rows += [(500, rows[50][1]), (501, rows[50][1])]
    items = [(k, prose(k, 8) + " " + " ".join(rng.choices(common, k=9))) for k in range(25)]
    items += [(30, None), (31, "?!"), (32, "nowhereatall"), (33, "x9 X9 x9 é É"), (34, common[0])]
    table = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    found = search(build_index(documents(rows).repartition(3)), table, count=count)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, items, count))


def test_nothing_to_search(documents, spark):
    items = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    assert search(build_index(documents([])), items).count() == 0
    assert search(build_index(documents([(1, None), (2, "")])), items).count() == 0
    assert search(build_index(documents([(1, "word")])), items.limit(0)).count() == 0


def test_pair_bounds_are_closer_than_single_ones(documents):
    """Terms that never meet in one document bound each other."""
    rows = [(k, "left" if k % 2 else "right") for k in range(10)]
    row = build_index(documents(rows).coalesce(1)).first().asDict()
    hashes, _ = module.term_hashes([b"left right"])
    wanted = sorted(hashes.tolist())
    block = module.Block(row, module.np.array(wanted, "u8"), module.np.array([5, 5]), 10, 10)
    bound = block.pair_bounds({(0, 1)})[0, 1]
    assert bound == block.postings[0][2] < block.postings[0][2] + block.postings[1][2]
