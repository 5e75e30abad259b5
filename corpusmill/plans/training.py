"""Train baseline models on prepared data and run inference on raw texts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from corpusmill.models import sequence_model
from corpusmill.models.classifier import TextClassifier
from corpusmill.models.ending_tagger import EndingTagger
from corpusmill.models.scoring import accuracy
from corpusmill.operators.cleaner import Cleaner
from corpusmill.operators.labels import LabelEncoder
from corpusmill.operators.splitting import TEST, VAL, split_of
from corpusmill.operators.tagging import deduplicate_tags
from corpusmill.plans.datasets import load_datasets
from corpusmill.plans.prepare import get_or_prepare
from corpusmill.session import run_concurrently
from corpusmill.settings import OutputPaths, Settings
from corpusmill.sources import files
from corpusmill.sources.splits import SplitsFolder
from corpusmill.sources.stored_table import StoredTable

CLASSIFIER = "classifier"
SEQUENCE_MODEL = "sequence_model"
ENDING_TAGGER = "ending_tagger"

_log = logging.getLogger(__name__)


def train_classifier(
    spark: SparkSession, settings: Settings, force: bool = False
) -> DataFrame:
    """Train a classifier on the prepared train split and return its validation predictions.

    Prepares the splits first if needed. Saves the model and the ``val_accuracy`` report, which
    contains overall and per-label accuracy.
    """
    if not settings.cleaning.encode_labels:
        raise ValueError("A classifier needs the cleaning step encode_labels.")
    folders = settings.folders
    splits = get_or_prepare(spark, settings, force)

    _log.info("Training the classifier")
    label_encoder = LabelEncoder.load(spark, folders.label_encoder)
    classifier = TextClassifier.fit(
        splits.train, label_encoder, settings.tokenizer.vocab_size
    )
    cleaner_id = Cleaner.saved_fit_id(spark, folders)
    predictions, _ = run_concurrently(
        spark,
        lambda: _save_prediction_report(classifier.predict(splits.val), VAL, settings),
        lambda: classifier.save(files.join(folders.models, CLASSIFIER), cleaner_id),
    )
    return predictions


def classify(texts: DataFrame, folders: OutputPaths) -> DataFrame:
    """Apply the saved cleaner and classifier to raw texts, adding ``predicted_label``.

    Labels are not required. Raises if the cleaner was refitted after the classifier was trained.
    """
    spark = texts.sparkSession
    cleaner_id = Cleaner.saved_fit_id(spark, folders)
    classifier = TextClassifier.load(
        spark, files.join(folders.models, CLASSIFIER), cleaner_id
    )
    return classifier.predict(
        Cleaner.load(spark, folders).without_encoders().transform(texts)
    )


def evaluate_on_test(spark: SparkSession, settings: Settings) -> DataFrame:
    """Predict labels for the raw test split and save the ``test_accuracy`` report.

    The test split goes through the regular inference path, so the score also covers cleaning.
    """
    test = SplitsFolder(spark, settings.folders.clean_data).load().test
    return _save_prediction_report(classify(test, settings.folders), TEST, settings)


def train_sequence_model(
    spark: SparkSession, folders: OutputPaths, epochs: int = 2
) -> DataFrame:
    """Train on the saved train batches up to ``epochs`` and predict each validation pair.

    An interrupted or shorter previous run resumes from its last completed epoch. Predictions are
    saved as the ``val_predictions`` report, and the per-epoch ``val_loss`` is stored in the
    model's metadata.
    """
    tokenizer, train, val = load_datasets(spark, folders)
    model_table = StoredTable(spark, folders.models, SEQUENCE_MODEL)
    sequence_model.train(train, tokenizer, model_table, epochs, val=val)
    _log.info("The val loss by epoch is %s", model_table.notes()["val_loss"])
    report = StoredTable(spark, folders.reports, "val_predictions")
    report.replace(
        sequence_model.predict(val, tokenizer, model_table).drop(
            "input_ids", "target_ids"
        )
    )
    return report.read()


def train_suffix_tagger(
    lexicon: DataFrame, folders: OutputPaths
) -> tuple[EndingTagger, DataFrame]:
    """Train a part-of-speech tagger on 80% of a lexicon and evaluate it on the held-out 20%.

    Saves the model and the per-language ``tagger_accuracy`` report. Returns the model and the
    deduplicated lexicon entries with a ``held_out`` flag.
    """
    spark = lexicon.sparkSession
    entries = deduplicate_tags(lexicon).withColumn("held_out", split_of("word") == TEST)
    model = EndingTagger.fit(entries.filter("NOT held_out"))
    predictions = model.predict(
        entries.filter("held_out"), "word", "lang", "predicted_tag"
    )
    report = StoredTable(spark, folders.reports, "tagger_accuracy")
    run_concurrently(
        spark,
        lambda: model.save(files.join(folders.models, ENDING_TAGGER)),
        lambda: report.replace(
            accuracy(predictions, "tag", "predicted_tag", by="lang")
        ),
    )
    return model, entries


def _save_prediction_report(
    predicted_df: DataFrame, split: str, settings: Settings
) -> DataFrame:
    """Save a split's predictions and accuracy report, and return the saved predictions."""
    spark = predicted_df.sparkSession
    label = settings.columns.label
    prediction_table = StoredTable(spark, settings.folders.reports, f"{split}_labels")
    prediction_table.replace(
        predicted_df.select(settings.columns.key, label, "predicted_label")
    )
    predictions = prediction_table.read()
    report = StoredTable(spark, settings.folders.reports, f"{split}_accuracy")
    report.replace(accuracy(predictions, label, "predicted_label", by=label))
    _log.info("The accuracy on %s is in %s", split, report.folder)
    return predictions
