"""Mined phrases against counting all of them in small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from conftest import prose

from tillroll.llm.phrases import collocations, phrase_counts


def counted(rows):
    found, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    return found, words


def expected(rows, support, best):
    found, words = counted(rows)
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= 80 * a
                       and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                       for q, b in candidates.items()):
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            yield lang, rank, phrase.decode(), -a, l, r, words[lang], -score


def texts(odd_rows):
    rng = random.Random(2)
    vocabulary = prose(8, 25).split() + ["É", "\U0001F600", "New", "york"]
    rows = [(d, t, None) for d, t in odd_rows if len(t or "") < 9000]
    for k in range(400):
        words = rng.choices(vocabulary, weights=range(1, 30), k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", "\t", "  ", ". ", "\n", ","]) for w in words)
        rows.append((k, text + rng.choice(["", "the same closing words", "over and over and over"]),
                     rng.choice(["en", "en", "de", None])))
    return rows


def test_equals_counting_all(documents, odd_rows):
    rows = texts(odd_rows)
    found = collocations(phrase_counts(documents(rows).repartition(6)), best=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 30, 40))


def test_low_support_finds_every_phrase(documents, odd_rows):
    rows = texts(odd_rows)[:60]
    found = {(r.lang, r.phrase): r.f for r in phrase_counts(documents(rows), support=2).collect() if r["size"]}
    counts, _ = counted(rows)
    assert found == {(lang, " ".join(p)): n for lang, f in counts.items() for p, n in f.items() if n > 1}


def test_large_counts_stay_exact(spark):
    """Counts made up so that products pass 64 bits."""
    big = 6 * 10**18
    counts = spark.createDataFrame(
        [("en", 0, "", big), ("en", 1, "a", big), ("en", 1, "b", big - 1), ("en", 2, "a b", big - 3)],
        "lang string, size int, phrase string, f bigint")
    assert [r.score for r in collocations(counts).collect()] == [2_000_000 * (big - 3) // (2 * big - 1)]


def test_no_documents(documents):
    assert collocations(phrase_counts(documents([]))).count() == 0
