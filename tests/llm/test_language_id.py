"""Tests for the segmentation lattice and for language identification on synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusmill.llm.language_id import LanguageIdentifier
from corpusmill.llm.lattice import Lattice, PieceTrie
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose
from tests.support import tuples

SUBWORDS = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"cabb"]
WORDS = [b"a", b"abc", b"aaaaa", b"cabbcab", b"cab"]
ALPHABETS = {"one": "aeioukt", "two": "aeiousrn", "three": "äöüktsrn"}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(SUBWORDS)
        if word.startswith(piece)
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_matches_brute_force_enumeration():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(SUBWORDS)), 2).T
    lattice = Lattice(pa.array(WORDS), PieceTrie.of(SUBWORDS))
    likelihoods = np.array(
        [
            sum(
                probs[piece_ids].prod(axis=0)
                for piece_ids in enumerate_segmentations(w)
            )
            for w in WORDS
        ]
    )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))

    weights = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(SUBWORDS))
    for word, weight, likelihood in zip(WORDS, weights, likelihoods[:, 0]):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(
                expected, piece_ids, weight * probs[piece_ids, 0].prod() / likelihood
            )
    assert lattice.expected_counts(np.log(probs[:, 0]), weights) == pytest.approx(
        expected
    )


@pytest.mark.usefixtures("side_by_side")
def test_classifies_held_out_texts_and_handles_edge_cases(spark, folder):
    languages = list(ALPHABETS)
    rows = [(n, prose(n, 25, ALPHABETS[languages[n % 3]])) for n in range(240)]
    lang_col = F.when(
        F.col("doc_id") < 150, F.lit(languages)[(F.col("doc_id") % 3).cast("int")]
    )
    train_df = documents(
        spark, [*rows[:150], (3, None), rows[0], *EDGE_CASE_ROWS]
    ).withColumn("lang", lang_col)
    LanguageIdentifier.fit(train_df, docs_per_language=30).save(spark, folder)
    model = LanguageIdentifier.load(spark, folder)
    assert model.languages == sorted(languages)
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx(1, abs=1e-2)

    predictions = tuples(
        model.predict(
            documents(spark, [*rows[150:], *EDGE_CASE_ROWS, (9100, "12 ٣ €")])
        )
    )
    assert len(predictions) == 91 + len(EDGE_CASE_ROWS)
    for doc_id, language, score in predictions:
        if doc_id in (9001, 9002, 9003, 9004, 9100):
            assert (language, score) == ("und", 0)
        elif doc_id is not None:
            assert 1 / 3 <= score <= 1
            assert (
                language == languages[doc_id % 3]
                if doc_id < 9000
                else language in languages
            )


@pytest.mark.usefixtures("side_by_side")
def test_empty_tables(spark):
    model = LanguageIdentifier.fit(
        documents(spark, []).withColumn("lang", F.lit("one"))
    )
    assert tuples(model.predict(documents(spark, [(1, "words")]))) == [(1, "und", 0)]
    assert model.predict(documents(spark, [])).count() == 0


@pytest.mark.usefixtures("side_by_side")
def test_ties_resolve_to_first_language(spark):
    train_df = documents(spark, [(1, None), (2, "")])
    model = LanguageIdentifier.fit(
        train_df.withColumn("lang", F.col("doc_id").cast("string"))
    )
    assert tuples(model.predict(documents(spark, [(5, "words"), (6, "")]))) == [
        (5, "1", 0.5),
        (6, "und", 0),
    ]
