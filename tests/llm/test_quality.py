"""Test that the quality classifier follows the published FTRL update and filters out junk text."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpusmill.llm.documents import sample_training_docs
from corpusmill.llm.quality import FtrlOptimizer, NgramHasher, QualityClassifier
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    collect_kept_rows,
)
from tests.support import make_df, sort_rows, tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def made_up_text(number: int) -> str:
    """Generate prose if ``number`` is odd, or one of three kinds of junk text if it is even."""
    words = generate_words(number, 30)
    if number % 2:
        return " ".join(
            f"{a.title()} of the {b}." for a, b in zip(words[::2], words[1::2])
        )
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 30][
        number % 3
    ]


def test_single_row_batches_match_reference_ftrl_update():
    hasher = NgramHasher(bits=8)
    optimizer = FtrlOptimizer(l1=0.05, l2=0.1, epochs=2, batch_rows=1)
    texts = pa.array(map(made_up_text, range(12)))
    labels = np.arange(12) % 2
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (
            optimizer.beta + math.sqrt(n[i])
        ) / optimizer.alpha + optimizer.l2
        return (
            0
            if abs(z[i]) <= optimizer.l1
            else -(z[i] - math.copysign(optimizer.l1, z[i])) / denominator
        )

    for row in [*range(12)] * optimizer.epochs:
        features, x = hasher.of(texts[row : row + 1]), Counter()
        for column, value in zip(features.columns.tolist(), features.values):
            x[column] += value
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - labels[row]
        )
        for i in x:
            g = error * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / optimizer.alpha * compute_weight(i)
            n[i] += g * g
    expected = [compute_weight(i) for i in range(hasher.size)]
    assert 0 < np.count_nonzero(expected) < hasher.size
    assert optimizer.train(texts, labels, hasher) == pytest.approx(expected, abs=1e-4)


@pytest.mark.usefixtures("side_by_side")
def test_drops_held_out_junk_and_keeps_prose(spark, folder):
    rows = [(i, made_up_text(i)) for i in range(400)]
    labels = [(i, i % 2) for i in range(200)]
    labels += [
        labels[0],
        (None, 1),
        (201, None),
        (203, 7),
        (9001, 0),
        (9007, 1),
        (77_777, 1),
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS])
    fitted = QualityClassifier.fit(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), shard_bytes=300_000
    )
    fitted.save(spark, folder)
    model = QualityClassifier.load(spark, folder)
    assert np.array_equal(model.weights, fitted.weights)
    assert (
        sort_rows(collect_kept_rows(model.keep_good(documents(spark, rows[200:]))))
        == rows[201::2]
    )

    scores = tuples(model.score(documents(spark, EDGE_CASE_ROWS)))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002] == dict(scores)[9003]


@pytest.mark.usefixtures("side_by_side")
def test_scores_default_to_one_half_without_labels(spark):
    model = QualityClassifier.fit(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert tuples(model.score(documents(spark, [(1, "text"), (2, None)]))) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert collect_kept_rows(model.keep_good(documents(spark, []))) == []


@pytest.mark.usefixtures("side_by_side")
def test_training_sample_is_capped_per_label(spark):
    docs_df = documents(spark, [(i, "text") for i in range(600)])
    labels_df = make_df(spark, [(i, int(i >= 7)) for i in range(600)], LABELS_SCHEMA)
    sample = tuples(sample_training_docs(docs_df, labels_df, per_label=20, seed=1))
    assert Counter(label for _, label, _ in sample) == {0: 7, 1: 20}
    assert sample == tuples(
        sample_training_docs(docs_df.repartition(5), labels_df, per_label=20, seed=1)
    )
