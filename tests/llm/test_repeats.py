"""Strings that occur again, against plain counting on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from conftest import prose

from tillroll.llm.repeats import LENGTH, remove_repeats
from tillroll.llm.suffixes import END, found_again, suffix_order


def expected(rows):
    texts = [(text or "").encode() for _, text, *_ in rows]
    strings = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for (doc, *_), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - LENGTH + 1):
            if strings[text[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield doc, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def shared_texts(count: int) -> list[tuple[int, str]]:
    """Texts that share passages of 150 to 400 characters in other surroundings."""
    rng = random.Random(5)
    passages = [prose(900 + k, 80)[:length] for k, length in enumerate((150, 199, 200, 201, 260, 400))]
    rows = []
    for k in range(count):
        parts = [prose(2000 + 7 * k + i, rng.randint(0, 60)) for i in range(3)]
        rows.append((100 + k, parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages) + parts[2]))
    return rows


@pytest.mark.parametrize("many", [1500, 5])
def test_equals_counting_every_string(documents, odd_rows, many):
    rows = [(d, t if len(t or "") < 9000 else t[:9000]) for d, t in odd_rows] + shared_texts(90)
    rows += [(300, "ab" * 700), (301, "x" * 450), (302, "x" * 200), (303, prose(77, 300)),
             (304, prose(77, 300) + "!"), (305, "é" * 99 + "a"), (305, "another text"), (306, rows[20][1])]
    found = remove_repeats(documents(rows).repartition(5), many=many)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_no_documents(documents):
    assert remove_repeats(documents([])).count() == 0


def test_other_columns_do_not_matter(spark):
    rows = [(1, prose(1, 90), 5, "a"), (2, prose(1, 90), None, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, doc int, version string")
    assert [r.n_removed == r.n_bytes > 0 for r in remove_repeats(docs).collect()] == [True, True]


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for trial in range(200):
        data = bytes(rng.choices(b"ab" if trial % 2 else b"ab\x00\xffc", k=rng.randint(1, 70)))
        depth = rng.choice([8, 11, 30])
        order = suffix_order(np.frombuffer(data, np.uint8), depth).tolist()
        heads = [data[i:i + depth].ljust(depth, b"\0") for i in order]
        assert sorted(order) == list(range(len(data))) and heads == sorted(heads)


def test_strings_end_with_their_text():
    data = np.frombuffer(b"abcdefghij\xffabcdefghij\xffbcdefghijk\xff", np.uint8)
    assert END == 0xFF
    assert np.flatnonzero(found_again(data, 9)).tolist() == [0, 1, 11, 12, 22]
