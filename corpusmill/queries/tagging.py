"""Part-of-speech (POS) tagging with curated lookup tables and models trained on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.markup import strip_html
from corpusmill.functions.text import join_words, plain_words, split_words
from corpusmill.models.context_tagger import ContextTagger, with_word_classes
from corpusmill.operators.lookup import Lookup
from corpusmill.operators.tagging import (
    UNKNOWN_TAG,
    Tagger,
    attach_tags,
    fit_suffix_rules,
    filter_by_tags,
)
from corpusmill.operators.word_counts import count_occurrences
from corpusmill.plans.training import train_suffix_tagger
from corpusmill.queries.inputs import save
from corpusmill.settings import OutputPaths
from corpusmill.sources.tables import read_deduplicated, read_repartitioned, read_table
from corpusmill.workspace import materialize, new_work_folder

CONTENT_TAGS = ("NOUN", "VERB", "ADJ")


def pos_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each text as ``word/TAG`` tokens, preserving the words as written."""
    texts = read_repartitioned(spark, data_dir, "raw_texts").withColumn(
        "words", split_words("raw_text")
    )
    tagged = Tagger(*_read_tag_tables(spark, data_dir)).tag(
        texts, "words", "lang", "tags"
    )
    return tagged.select(
        "text_id", join_words(attach_tags("words", "tags")).alias("tagged_text")
    )


def pos_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each text to its nouns, verbs and adjectives, and count its untagged words."""
    texts = read_repartitioned(spark, data_dir, "raw_texts").withColumn(
        "words", plain_words("raw_text")
    )
    tagged = Tagger(*_read_tag_tables(spark, data_dir)).tag(
        texts, "words", "lang", "tags", lowered=True
    )
    n_words = F.array_size("words")
    return tagged.select(
        "text_id",
        join_words(filter_by_tags("words", "tags", CONTENT_TAGS)).alias("clean_text"),
        n_words.alias("n_words"),
        (n_words - F.array_size(F.array_remove("tags", UNKNOWN_TAG))).alias(
            "n_untagged"
        ),
    )


def suffix_rules_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit suffix rules on the lexicon and save them for the tagger, with support and confidence."""
    return save(
        fit_suffix_rules(read_table(spark, data_dir, "lexicon")), "suffix-rules"
    )


def pos_tagger_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict POS tags for held-out lexicon entries and corpus words missing from the lexicon.

    Also saves the model and its per-language accuracy on the held-out 20% of the lexicon.
    """
    lexicon = read_table(spark, data_dir, "lexicon")
    model, entries = train_suffix_tagger(
        lexicon, OutputPaths(new_work_folder(spark, "tagger"))
    )
    train_languages = entries.filter("NOT held_out").select("lang").distinct()
    texts = read_repartitioned(spark, data_dir, "raw_texts").select("lang", "raw_text")
    texts = Lookup(train_languages, ["lang"], F.lit(True)).attach(
        texts, ["lang"], "is_learned"
    )
    corpus_words = count_occurrences(
        texts.filter("is_learned"), plain_words("raw_text"), ["lang"]
    )
    unknown_words = corpus_words.join(entries, ["lang", "word"], "left_anti")
    held_out = entries.filter("held_out").select("lang", "word", "held_out")
    words = held_out.union(unknown_words.select("lang", "word", F.lit(False)))
    return model.predict(words, "word", "lang", "predicted_tag")


def pos_tag_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML from each distinct text and tag its normalized words using their context."""
    words = plain_words(strip_html("raw_text"))
    texts = read_deduplicated(spark, data_dir, "raw_texts").withColumn("words", words)
    return _tag_texts_in_context(texts, "text_id", data_dir)


def pos_tag_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the context tagger to each distinct sentence, where word order is grammatical."""
    sentences = read_deduplicated(spark, data_dir, "sentences")
    sentences = sentences.withColumn("words", plain_words("sentence_text"))
    return _tag_texts_in_context(sentences, "sentence_id", data_dir)


def _tag_texts_in_context(texts: DataFrame, key_col: str, data_dir: str) -> DataFrame:
    texts = with_word_classes(
        texts, "words", "lang", *_read_tag_tables(texts.sparkSession, data_dir)
    )
    texts = materialize(
        texts.select(key_col, "lang", "words", "classes"), "word-classes"
    )
    tagged = ContextTagger.fit(texts, "lang").tag(texts, "lang", "tags")
    return tagged.select(
        key_col,
        join_words(attach_tags("words", "tags")).alias("tagged_text"),
        "n_ambiguous",
    )


def _read_tag_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lexicon"), read_table(
        spark, data_dir, "suffix_rules"
    )
