import itertools
import random
import zlib

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.language_id import (
    LanguageIdModel,
    codewords,
    fit_language_id_model,
    identify_languages,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, each with its own syllables.
SYLLABLES = {
    "aa": "ka ki ku ta",
    "bb": "lo le mo me",
    "cc": "да ни ро ву",
    "dd": "山 川 日 月",
    "ee": "sch ung ei ß",
    "ff": "ça é ou eau",
    "gg": "za zy wa cz",
}


def generate_text(lang: str, seed: int, length: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(length)
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (n, generate_text(lang, n), lang)
        for n, lang in zip(range(420), itertools.cycle(SYLLABLES))
    ]
    invalid = [(None, None, "zz"), (1, "123", "zz"), (2, generate_text("aa", 0), None)]
    return fit_language_id_model(
        make_corpus(spark, [*labelled, *[labelled[0]] * 300, *invalid], SCHEMA), 40
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (5, 8), (7, 7), (100, 9)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    assert (
        min((a != b).sum() for a, b in itertools.combinations(codewords(languages), 2))
        >= distance
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(4)
    uniform_model = LanguageIdModel(
        list("abcd"), codebook, np.zeros(0), np.full(codebook.shape, 1 / 7)
    )
    assert (
        uniform_model.shares(3.0 * codebook[2] * (1 - 2 * np.eye(7))).argmax(axis=1)
        == 2
    ).all()

    flipped_bits = np.flatnonzero(codebook[0] != codebook[1])[:3]
    margins = 3.0 * codebook[:1]
    reliability = np.ones(codebook.shape)
    margins[:, flipped_bits] *= -1
    reliability[0, flipped_bits] = 0
    weighted_model = LanguageIdModel(
        list("abcd"),
        codebook,
        np.zeros(0),
        reliability / reliability.sum(axis=1, keepdims=True),
    )
    assert (
        uniform_model.shares(margins).argmax(),
        weighted_model.shares(margins).argmax(),
    ) == (1, 0)


def test_classifies_unseen_texts_in_full_and_flags_unknown_language_as_ambiguous(
    spark, model
):
    texts = {lang: generate_text(lang, 1000) for lang in SYLLABLES}
    texts |= {
        "late": f"{generate_text('aa', 1, 500)} {generate_text('bb', 1, 30_000)}",
        "foreign": "xq",
    }
    docs = make_corpus(spark, texts.items(), "name string, text string")
    predictions = {row.name: row for row in identify_languages(docs, model).collect()}
    assert model.languages == sorted(SYLLABLES)
    assert all(
        predictions[lang].lang_pred == lang and not predictions[lang].ambiguous
        for lang in SYLLABLES
    )
    assert predictions["late"].lang_pred == "bb"
    assert predictions["foreign"].ambiguous


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        make_corpus(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), model
    ).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
        assert 0 <= row.score <= 1


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], "und"), ([(1, "kaki", "aa")], "aa")]
)
def test_model_trained_on_zero_or_one_language(spark, labelled, expected):
    model = fit_language_id_model(make_corpus(spark, labelled, SCHEMA))
    assert (
        identify_languages(make_corpus(spark, [(1, "lole")]), model).first().lang_pred
        == expected
    )
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    rows = (
        queries.document_languages(spark, data_dir)
        .join(queries.read_documents(spark, data_dir).drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert np.mean([row.ambiguous for row in rows]) < 0.01
