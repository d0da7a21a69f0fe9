"""Test cross-parsing against naive substring search, and accuracy on held-out documents."""

import math
import random
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from sortroom.llm import queries
from sortroom.llm.cross_parsing import (
    LANE_BYTES,
    count_phrases,
    normalise,
    suffix_automaton,
)
from sortroom.llm.language_id import fit_languages, identify_languages
from tests.llm.helpers import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    assign_fold,
    count_by_columns,
)

ENGLISH = (
    "the weather was fine and the children walked through the woods with their mother"
)
GERMAN = "das wetter war schön und die kinder gingen mit ihrer mutter durch den wald"


def brute_force_phrase_count(text, sample):
    n_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, n_phrases = text[length:], n_phrases + 1
    return n_phrases


@pytest.mark.parametrize("lane_bytes", [1, 7, LANE_BYTES])
def test_automata_find_longest_matches_across_lanes(lane_bytes):
    rng = random.Random(1)
    samples = [bytes(rng.choices(b"abc", k=500)), b"aaaaaab", b""]
    texts = [
        bytes(rng.choices(b"abcd", [9, 9, 9, 1], k=n))
        for n in (0, 1, 50, 4096, 9000, 7)
    ]
    texts += [b"a" * 13_000, samples[0] * 20]
    counts = count_phrases(pa.array(texts), map(suffix_automaton, samples), lane_bytes)
    assert counts.tolist() == [
        [brute_force_phrase_count(t, sample) for t in texts] for sample in samples
    ]


def test_empty_texts_have_no_phrases():
    assert count_phrases(pa.array([b"", b""]), [suffix_automaton(b"ab")]).tolist() == [
        [0, 0]
    ]


def test_normalise_keeps_letters_and_word_boundaries():
    texts = pa.array(["skipped", "ÉTÉ!! 12 Mai.", "", " ..a", "b"])[1:]
    assert normalise(texts).cast(pa.string()).to_pylist() == ["été mai ", "", "a", "b"]


def test_predicts_language_of_held_out_documents(spark, data_dir, corpus):
    true_langs = {row["doc_id"]: row["lang"] for row in corpus}
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(0 < row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    train_rows = [
        (1, ENGLISH, "a", "en"),
        (2, GERMAN, "a", "de"),
        (3, GERMAN, "a", "at"),
    ]
    models = fit_languages(make_documents(spark, train_rows))
    rows = [
        (1, f"{GERMAN} " * 100 + f"{ENGLISH} " * 300, "a", "de"),
        (2, GERMAN),
        (3, "12 – ¾ !"),
    ]
    result_df = identify_languages(make_documents(spark, rows), models)
    assert count_by_columns(result_df, "doc_id", "lang_pred") == Counter(
        [(1, "en"), (2, "at"), (3, "und")]
    )
    scores = [row.score for row in sorted(result_df.collect())]
    assert scores == pytest.approx([1, 0.5, 0], abs=0.05)


def test_learns_language_from_mostly_numeric_text(spark):
    digits = "0123456789 " * 3000
    train_rows = [(1, ENGLISH, "a", "en"), (2, f"{digits}{GERMAN} {digits}", "a", "de")]
    models = fit_languages(make_documents(spark, train_rows), sample_bytes=1000)
    result_df = identify_languages(
        make_documents(spark, [(1, "die mutter ging durch den wald")]), models
    )
    assert count_by_columns(result_df, "lang_pred") == {("de",): 1}


def test_report_matches_brute_force(spark, corpus, tmp_path):
    short_docs = (row for row in corpus if row["n_chars"] < 600)
    rows = [(row["doc_id"], row["text"], "a", row["lang"]) for row in short_docs]
    make_documents(spark, rows[:24]).write.parquet(f"{tmp_path}/documents.parquet")

    def normalise_text(text):
        return re.sub(rb"[\x00-\x60\x7b-\x7f]+", b" ", text.lower().encode()).lstrip(
            b" "
        )

    train_pairs = sorted(
        {(lang, text) for n, text, _, lang in rows[:24] if assign_fold(n, 5)}
    )
    samples = {
        lang: b"\0".join(normalise_text(text) for _, text in pairs)
        for lang, pairs in groupby(train_pairs, key=lambda pair: pair[0])
    }
    predictions = {
        row.doc_id: row
        for row in queries.predicted_languages(spark, str(tmp_path)).collect()
    }
    for doc_id, text, *_ in rows[:24]:
        text = normalise_text(text)
        bits_per_byte = {
            lang: brute_force_phrase_count(text, sample)
            * math.log2(len(sample) + 256)
            / len(text)
            for lang, sample in samples.items()
        }
        best_lang = min(bits_per_byte, key=bits_per_byte.get)
        score = 1 / sum(
            4 ** (bits_per_byte[best_lang] - cost) for cost in bits_per_byte.values()
        )
        assert predictions[doc_id][2:] == pytest.approx(
            (best_lang, score, bits_per_byte[best_lang])
        )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    models = fit_languages(docs_df)
    assert models.languages == ["de", "en", "fr"]
    result_df = identify_languages(docs_df, models).selectExpr(
        "doc_id", "lang_pred = 'und'"
    )
    assert count_by_columns(result_df, "*") == Counter(
        (row[0], not (row[1] or "").strip()) for row in make_edge_case_rows()
    )


def test_handles_empty_inputs(spark):
    empty_df = make_documents(spark, [])
    single_doc_df = make_documents(spark, [(1, ENGLISH)])
    assert identify_languages(empty_df, fit_languages(single_doc_df)).collect() == []
    untrained_df = identify_languages(single_doc_df, fit_languages(empty_df))
    assert count_by_columns(untrained_df, "doc_id", "lang_pred", "score") == {
        (1, "und", 0.0): 1
    }
