"""Tests that models learn known patterns in synthetic text, reload correctly and resume training."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill.models import sequence_model, sequence_network
from corpusmill.models.classifier import TextClassifier
from corpusmill.models.context_tagger import ContextTagger, with_word_classes
from corpusmill.models.ending_tagger import EndingTagger
from corpusmill.models.scoring import accuracy
from corpusmill.operators.labels import LabelEncoder
from corpusmill.operators.word_counts import (
    estimate_distinct_words,
    estimate_frequent_words,
)
from corpusmill.plans.datasets import tokenize_splits
from corpusmill.settings import OutputPaths, TokenizerSettings
from corpusmill.sources.stored_table import StoredTable
from tests.support import get_file_mtimes, make_df, session_options, tuples

LABELLED_SCHEMA = "label string, clean_text string"


def fit_classifier(train_df):
    label_encoder = LabelEncoder.fit(train_df, "label")
    return TextClassifier.fit(label_encoder.encode(train_df, "label"), label_encoder)


@pytest.mark.usefixtures("side_by_side")
def test_saved_classifier_predicts_labels_from_text(spark, folder):
    train_rows = [
        ("pay", "the bill"),
        ("pay", "the card"),
        ("ship", "the box"),
        (None, "bill box"),
    ] * 5
    fit_classifier(make_df(spark, train_rows, LABELLED_SCHEMA)).save(folder)
    val_rows = [("pay", "card unseen"), ("pay", "box"), ("ship", "box"), (None, None)]
    predictions_df = TextClassifier.load(spark, folder).predict(
        make_df(spark, val_rows, LABELLED_SCHEMA)
    )
    assert predictions_df.filter(F.col("predicted_label").isNull()).isEmpty()
    assert tuples(accuracy(predictions_df, "label", "predicted_label", "label")) == [
        (None, True, 3, 2 / 3),
        ("pay", False, 2, 0.5),
        ("ship", False, 1, 1.0),
    ]


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize("label", [None, "only"])
def test_classifier_handles_fewer_than_two_classes(spark, label):
    df = make_df(spark, [(label, None), (None, "text")], LABELLED_SCHEMA)
    assert (
        tuples(fit_classifier(df).predict(df).select("predicted_label"))
        == [(label,)] * 2
    )


@pytest.mark.usefixtures("side_by_side")
def test_classifier_distinguishes_thousands_of_classes(spark):
    df = make_df(
        spark,
        [(f"label{n}", f"word{n} shared{n % 50}") for n in range(3000)],
        LABELLED_SCHEMA,
    )
    predictions = tuples(
        fit_classifier(df).predict(df).select("label", "predicted_label")
    )
    assert len(predictions) == 3000 and all(
        label == prediction for label, prediction in predictions
    )


@pytest.mark.usefixtures("side_by_side")
def test_sparse_scoring_matches_dense_reference(spark):
    rng = Random(5)
    vocabulary = [f"w{n}" for n in range(40)]
    texts = [(rng.randrange(25), rng.sample(vocabulary, 1 + n % 4)) for n in range(150)]
    features = np.array(
        [[word in tokens for word in vocabulary] for _, tokens in texts]
    )
    labels = np.array([label for label, _ in texts])
    complement_counts = np.array(
        [features[labels != label].sum(axis=0) + 1 for label in range(25)]
    )
    scores = (
        features
        @ -np.log(complement_counts / complement_counts.sum(axis=1, keepdims=True)).T
    )
    examples = [(n, label, " ".join(tokens)) for n, (label, tokens) in enumerate(texts)]
    examples = make_df(spark, examples, "id int, label int, clean_text string")
    for row_id, prediction in tuples(
        fit_classifier(examples).predict(examples).select("id", "predicted_label")
    ):
        assert scores[row_id, prediction] == pytest.approx(scores[row_id].max())


@pytest.mark.usefixtures("side_by_side")
def test_saved_suffix_tagger_backs_off_for_rare_and_unseen_suffixes(spark, folder):
    suffix_counts = [
        ("ment", "NOUN", 30),
        ("ient", "ADJ", 12),
        ("rent", "VERB", 2),
        ("ly", "ADV", 1),
    ]
    entries = [
        (f"{n}{suffix}", "en", tag)
        for suffix, tag, count in suffix_counts
        for n in range(count)
    ]
    EndingTagger.fit(
        make_df(spark, [*entries, ("aller", "fr", "VERB")], "lexicon")
    ).save(folder)
    expected = [
        ("patient", "en", "ADJ"),
        ("parent", "en", "NOUN"),
        ("newly", "en", "ADV"),
        ("zz", "fr", "VERB"),
        ("newly", "xx", "NOUN"),
    ]
    words_df = make_df(spark, expected, "word string, lang string, tag string").drop(
        "tag"
    )
    tagged_df = EndingTagger.load(spark, folder).predict(
        words_df, "word", "lang", "tag"
    )
    assert tuples(tagged_df) == sorted(expected)


@pytest.mark.usefixtures("either_lookup")
def test_context_tagger_resolves_ambiguous_and_unknown_words_in_held_out_sentences(
    spark,
):
    words_by_tag = {
        "DET": ["the", "a"],
        "PRON": ["we", "they"],
        "NOUN": ["dog", "tree", "walk", "fish", "blick"],
        "VERB": ["eat", "see", "walk", "fish", "blick"],
    }
    templates = [
        ["PRON", "VERB", "DET", "NOUN"],
        ["DET", "NOUN", "VERB"],
        ["PRON", "VERB"],
    ]
    rng = Random(3)
    sentences = [
        (n, "en", [rng.choice(words_by_tag[tag]) for tag in template], template)
        for n, template in enumerate(rng.choices(templates, k=500))
    ]
    lexicon = [
        (word, "en", tag)
        for tag in words_by_tag
        for word in words_by_tag[tag]
        if word != "blick"
    ]
    df = with_word_classes(
        make_df(
            spark,
            sentences,
            "id int, lang string, words array<string>, truth array<string>",
        ),
        "words",
        "lang",
        make_df(spark, lexicon, "lexicon"),
        make_df(spark, [], "suffix_rules"),
    )
    tagger = ContextTagger.fit(df.filter("id < 400").drop("truth"), "lang")
    held_out = tuples(
        tagger.tag(df.filter("id >= 400"), "lang", "tags")["truth", "tags"]
    )
    assert len(held_out) == 100
    assert (
        np.mean([true_tags == predicted_tags for true_tags, predicted_tags in held_out])
        >= 0.98
    )


def test_train_step_matches_numerical_gradient():
    inputs = np.array([[2, 4, 4, 5, 3, 0]])
    targets = np.array([[2, 5, 6, 5, 3, 0]])
    weights = np.random.default_rng(0).normal(
        0, 0.5, (8, sequence_network.weights_per_token(2))
    )
    numerical_grad = np.zeros_like(weights)
    for index in np.ndindex(weights.shape):
        perturbation = np.zeros_like(weights)
        perturbation[index] = 1e-6
        (loss_plus,) = sequence_network.compute_losses(
            weights + perturbation, inputs, targets
        )
        (loss_minus,) = sequence_network.compute_losses(
            weights - perturbation, inputs, targets
        )
        numerical_grad[index] = 4 * (loss_plus - loss_minus) / 2e-6
    updated_weights = weights.copy()
    sequence_network.train_step(
        updated_weights, np.zeros_like(weights), inputs, targets, np.arange(8), 1.0
    )
    assert weights - updated_weights == pytest.approx(
        numerical_grad / np.sqrt(1 + numerical_grad**2), abs=1e-6
    )


@pytest.mark.usefixtures("side_by_side")
def test_sequence_model_learns_replies_and_resumes_from_checkpoint(spark, folder):
    # The requests and replies are synthetic test data.
    replies = {
        "parcel": "it ships today",
        "invoice": "payment was received",
        "login": "reset sent",
    }
    rng = Random(4)
    pairs = [
        (n, f"{rng.choice(['my', 'the', 'that'])} {topic} please", replies[topic])
        for n, topic in enumerate(rng.choices(list(replies), k=700))
    ]
    df = make_df(spark, pairs, "id int, input_text string, target_text string")
    tokenizer_settings = TokenizerSettings(input_length=6, target_length=6)
    tokenizer, train, val = tokenize_splits(
        df.filter("id >= 40"),
        df.filter("id < 40"),
        OutputPaths(folder),
        ["id"],
        tokenizing=tokenizer_settings,
    )
    uninterrupted, resumed = (
        StoredTable(spark, folder, name) for name in ("straight", "resumed")
    )
    sequence_model.train(train, tokenizer, uninterrupted, epochs=3)
    predictions_df = sequence_model.predict(val, tokenizer, uninterrupted).select(
        "id", "predicted_text"
    )
    assert tuples(predictions_df) == [(n, reply) for n, _, reply in pairs[:40]]

    sequence_model.train(train, tokenizer, resumed, epochs=1)
    sequence_model.train(train, tokenizer, resumed, epochs=3)
    weights = [
        np.array([row for _, row in tuples(model.read())])
        for model in (uninterrupted, resumed)
    ]
    assert weights[0] == pytest.approx(weights[1], abs=1e-4)
    assert len(resumed.superseded()) == len(uninterrupted.superseded())
    mtimes_before = get_file_mtimes(resumed.folder)
    sequence_model.train(train, tokenizer, resumed, epochs=3)
    assert get_file_mtimes(resumed.folder) == mtimes_before


def test_trains_without_full_copy_of_weights(spark, folder, monkeypatch):
    pairs = [(n, f"in{n % 90}", f"out{n % 90}") for n in range(600)]
    pairs = make_df(spark, pairs, "id int, input_text string, target_text string")
    tokenizer, train, val = tokenize_splits(
        pairs, pairs.filter("id < 30"), OutputPaths(folder), ["id"]
    )
    model = StoredTable(spark, folder, "model")
    training_settings = sequence_model.TrainingSettings(rivals_per_shard=40)
    with monkeypatch.context() as patch:
        patch.setattr(sequence_model, "MAX_WEIGHTS", 0)
        sequence_model.train(train, tokenizer, model, 1, training_settings)
    monkeypatch.setattr(sequence_model, "WEIGHTS_PER_BLOCK", 9_000)
    sequence_model.train(train, tokenizer, model, 2, training_settings, val)
    assert model.notes()["val_loss"]["2"] < model.notes()["val_loss"]["1"]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, adaptive):
    n_rows, bucket = 1_000_000, F.col("id") % 10_000
    word = (
        F.when(bucket < 3000, "hot")
        .when(bucket < 3010, "just-frequent")
        .when(bucket < 3017, "too-rare")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(n_rows, numPartitions=8).select(
        F.lit("en").alias("lang"), word.alias("word")
    )
    with session_options(spark, {"spark.sql.adaptive.enabled": adaptive}):
        frequent_words = tuples(estimate_frequent_words(df, F.array("word")))
        distinct_counts = tuples(estimate_distinct_words(df, F.array("word"), "lang"))
    assert frequent_words == [
        ("hot", pytest.approx(300_000, abs=200), n_rows),
        ("just-frequent", pytest.approx(1000, abs=200), n_rows),
    ]
    for _, _, n_words, n_distinct in distinct_counts:
        assert (n_words, n_distinct) == (n_rows, pytest.approx(698_303, rel=0.05))
