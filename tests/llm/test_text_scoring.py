"""Secrets, mixing, quality, languages, toxicity, perplexity and token files on odd made-up rows."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest
from conftest import prose

from corpus_pipeline import keep_known_languages
from tillroll.llm import token_files
from tillroll.llm.compression import quality_rules
from tillroll.llm.language import fit_languages, identify_language
from tillroll.llm.mixing import mix_sources, target_words
from tillroll.llm.ngram_model import fit_ngrams, with_word_sums
from tillroll.llm.secrets import find_secrets
from tillroll.llm.toxicity import SHARED_ORDERS, with_evidence


def test_code_lengths_are_capped_and_complete():
    counts = np.array([2**k for k in range(20)])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() == 8 and sum(2.0**-lengths) == pytest.approx(1)


def test_token_files_give_back_every_id(spark, documents, odd_rows, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*(r for r in odd_rows if r[0] is not None), (8, "It's <|endoftext|>, a.b... 'x' İz 12,5")]
    folder = token_files.write_token_files(documents(texts), f"{tmp_path}/files", path)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, (doc, text) in zip(found, sorted(texts, key=lambda r: r[0]), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_targets_share_out_what_small_sources_cannot_take():
    assert target_words([100, 100, 10]) == pytest.approx([200, 95, 20])
    assert target_words([]) == [] and target_words([0]) == [0]


def test_mix_meets_targets(documents, odd_rows):
    rows = [(k, prose(k, 20 + k % 50), None, "abc"[k % 3] if k % 7 else None) for k in range(600)]
    found = mix_sources(documents(rows)).collect()
    for target in {r.target for r in found}:
        mine = [r for r in found if r.target == target]
        assert abs(sum(r.taken for r in mine) - target) <= 40
        assert all(0 <= r.taken <= 2 * r.size for r in mine)
    assert mix_sources(documents(odd_rows)).count() == len(odd_rows)
    assert mix_sources(documents([])).count() == 0


def test_random_keys_are_found_and_names_are_not(documents, odd_rows):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(random.Random(k).choices(letters, k=60)) for k in range(30)]  # made up
    rows = [(100 + k, f"see {key} there") for k, key in enumerate(keys)]
    rows += [(200, "the_name_of_a_long_function_number_2_in_some_module"), *odd_rows]
    found = {r.doc_id: r for r in find_secrets(documents(rows)).collect()}
    assert sum(found[100 + k].n_random for k in range(30)) >= 28
    assert found[200].n_random == 0 and found[1].spans == ""


@pytest.mark.parametrize("length", [20, 32, 40])
def test_keys_of_usual_length_among_ordinary_names(documents, length):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rng = random.Random(length)
    words = ("get order customer invoice total price update report stock Country user_name load "
             "Session handler index File Buffer value response MAX LIMIT config").split()

    def name() -> str:
        """A made-up identifier of the length of the keys."""
        joint, out = rng.choice("_-/") if rng.random() < 0.7 else "", str(rng.randint(1, 99))
        while len(out) < length:
            out = rng.choice(words) + joint + out
        return out[-length:]

    keys = ["".join(rng.choices(letters, k=length)) for _ in range(40)]  # made up
    rows = [(k, f"see {key} there") for k, key in enumerate(keys)]
    rows += [(1000 + k, f"see {name()} there") for k in range(1960)]
    found = [r.doc_id for r in find_secrets(documents(rows)).filter("n_random > 0").collect()]
    assert sum(k < 1000 for k in found) >= 34
    assert sum(k >= 1000 for k in found) <= 2


def test_odd_texts_have_defined_quality(documents, odd_rows):
    found = {r.doc_id: r for r in quality_rules(documents(odd_rows)).collect()}
    assert found[1].base_failed and found[1].n_words == 0 and not found[4].kept
    assert found[6].kept and found[6].n_words == 60_000


def test_encoded_text_is_rejected_alone_and_inside_prose(documents):
    encoded = lambda size: base64.encodebytes(random.Random(size).randbytes(size)).decode()
    rows = [(size, encoded(size)) for size in (3000, 9000, 30_000)]  # made up
    rows += [(1, f"{prose(5, 3500)}\n{encoded(15_000)}"), (2, prose(5, 3500)), (3, prose(6, 160))]
    found = {r.doc_id: r for r in quality_rules(documents(rows)).collect()}
    assert not any(r.base_failed for k, r in found.items() if k != 3000)
    assert {k for k, r in found.items() if r.kept} == {2, 3}


def test_languages_of_unseen_texts(documents, odd_rows):
    known = {"xx": "aeioulnrst", "yy": "oukzwyjpgb"}
    rows = [(k, prose(k, 40, letters), lang) for k in range(80) for lang, letters in known.items()]
    model = fit_languages(documents(rows))
    new = documents([(k, prose(5000 + k, 30, known[lang]), lang) for k in range(20) for lang in known])
    assert identify_language(new, model).filter("lang <> lang_pred").count() == 0
    odd = {r.doc_id: r for r in identify_language(documents(odd_rows), model).collect()}
    assert odd[1].lang_pred == odd[3].lang_pred == "und" and odd[1].score == 0


def test_unlabelled_texts_pass_the_language_stage(spark, documents, odd_rows):
    kept = keep_known_languages(spark, documents([*odd_rows, (8, "12 + 3 = 15")]), "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 5, 6, 7]


def test_model_too_large_for_a_task_scores_alike(spark, documents, odd_rows):
    rows = [(k % 2, prose(k, 60, "aeioulnrst" if k % 2 else "oukzwyjpgb")) for k in range(40)]
    known = spark.createDataFrame(rows, "cls int, text string")
    docs = documents([*odd_rows, (8, prose(3, 50)), (9, "oukz 12a Oukz zwyj")])
    value = lambda scores, digits: np.where(digits, 0, scores[1] - scores[0])
    held, joined = (
        {(r.doc_id, r.text): r.found for r in
         with_word_sums(docs, "text", "found", fit_ngrams(known, (0, 1), 2, most), value).collect()}
        for most in (10**6, 10))
    assert held.keys() == joined.keys() and held[9, "oukz 12a Oukz zwyj"].total < -1
    for key, found in held.items():
        assert tuple(joined[key]) == pytest.approx(tuple(found), rel=1e-9)


def test_toxicity_evidence_is_the_same_from_a_large_model(spark, documents, odd_rows):
    rows = [(k % 2, prose(k, 60, "aeioulnrst" if k % 2 else "oukzwyjpgb")) for k in range(40)]
    known = spark.createDataFrame(rows, "cls int, text string")
    docs = documents([*odd_rows, (8, prose(3, 50))])
    held, joined = (
        {(r.doc_id, r.text): r.x for r in
         with_evidence(docs, "text", "x", fit_ngrams(known, (0, 1), SHARED_ORDERS, most)).collect()}
        for most in (10**6, 10))
    assert held[1, None] == 0 and held[8, prose(3, 50)] > 50
    assert joined == pytest.approx(held, rel=1e-6)
