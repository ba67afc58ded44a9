"""Duplicates, passages and leaks against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
from conftest import prose
from tillroll.llm.components import connected_components
from tillroll.llm.decontamination import find_leaks
from tillroll.llm.near_duplicates import least_matches, near_duplicates


def edited(text: str, share: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(prose(rng.randint(10**6, 10**7), 1) if rng.random() < share else w
                    for w in text.split())


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
            else {tuple(words)} if words else set())


def expected_groups(rows):
    sets = {doc: shingles(text) for doc, text in rows if doc is not None}
    group = {doc: doc for doc in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_all_pairs(documents, odd_rows):
    base = [prose(s, 90) for s in range(100, 106)]
    rows = list(odd_rows)
    for k in range(120):  # similarities on both sides of the threshold, one large group
        text = base[0] if k < 60 else base[k % 6]
        rows.append((1000 + k, edited(text, (k % 5) * 0.012, k)))
    found = near_duplicates(documents(rows)).collect()
    groups = expected_groups(rows)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert row.component_id == groups[row.doc_id]
            assert row.kept == (row.doc_id == row.component_id)
    sizes = {row.doc_id: row.n_shingles for row in found}
    assert sizes[1] == sizes[2] == sizes[3] == 0 and sizes[4] == 1


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_pruning_limits_rise_with_compared_hashes():
    limits = least_matches(0.75, 1e-6)
    assert limits == sorted(limits) and 0 < limits[0] < 15


def partial_holders(passage: list[str], first: int, count: int) -> list[tuple[int, str]]:
    """Documents that hold only the first or last 44 words of a passage."""
    return [(first + k, f"{prose(3000 + first + k, 60)} {' '.join(passage[:44] if k % 2 else passage[-44:])} "
                        f"{prose(4000 + first + k, 60)}") for k in range(count)]


def test_leaks_with_replaced_words(spark, documents, odd_rows):
    items = [("a", prose(700, 40)), ("b", prose(701, 6)), ("c", None), (None, prose(702, 30)),
             ("d", prose(703, 30))]
    changed = prose(700, 40).split()
    changed[9] = changed[22] = "replaced"
    rows = [*odd_rows, (10, f"{prose(10, 50)} {' '.join(changed).upper()}! {prose(11, 5)}"),
            (11, f"{prose(12, 5)} {prose(701, 6)}."), (12, " ".join(prose(703, 30).split()[:8])),
            (13, prose(13, 300))]
    found = find_leaks(documents(rows), spark.createDataFrame(items, "item_id string, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10, "a"), (11, "b")}
    hit = found.filter("doc_id = 10").first()
    assert (hit.start_word, hit.n_words, hit.n_agree) == (50, 40, 38)
