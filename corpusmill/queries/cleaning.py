"""Queries for individual cleaning steps and the full cleaning pipeline.

Duplicate rows are kept unless a query splits the data or states otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import entities, markup, rendering, text, unicode
from corpusmill.functions.text import join_words, plain_words, split_words
from corpusmill.operators.cleaner import Cleaner, CleaningResources
from corpusmill.operators.splitting import TEST, split_of, union_splits
from corpusmill.operators.word_lists import FrequentWords, StopWords, WordForms
from corpusmill.queries.inputs import read_raw_splits, save
from corpusmill.settings import CleaningSteps
from corpusmill.sources.tables import read_deduplicated, read_repartitioned, read_table


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML comments, scripts, styles and tags from each text and decode common entities."""
    return _transform_texts(spark, data_dir, clean_text=markup.strip_html("raw_text"))


def strip_html_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML from each text until it stops changing, and count the passes that changed it."""
    stripped = _transform_texts(
        spark, data_dir, result=markup.strip_html_repeatedly("raw_text")
    )
    return stripped.select("text_id", "result.*").toDF(
        "text_id", "clean_text", "n_rounds"
    )


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all HTML entities in each text in a single pass, preserving tags."""
    return _transform_texts(
        spark, data_dir, clean_text=entities.decode_entities("raw_text")
    )


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each web page to a single line of plain text and count its words."""
    pages = read_repartitioned(spark, data_dir, "pages")
    return pages.select(
        "page_id", split_words(markup.strip_html("html")).alias("words")
    ).select(
        "page_id",
        join_words("words").alias("page_text"),
        F.array_size("words").alias("n_words"),
    )


def html_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the browser-visible text of each page and raw text, tolerating malformed HTML."""

    def extract_visible_text(table: str, key_col: str, html_col: str) -> DataFrame:
        return read_repartitioned(spark, data_dir, table).select(
            F.lit(table).alias("source"),
            F.col(key_col).alias("source_id"),
            rendering.visible_text(html_col).alias("visible_text"),
        )

    return extract_visible_text("pages", "page_id", "html").union(
        extract_visible_text("raw_texts", "text_id", "raw_text")
    )


def remove_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every punctuation mark and symbol in each text with a space."""
    return _transform_texts(
        spark, data_dir, clean_text=text.remove_punctuation("raw_text")
    )


def handle_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with numbers removed and with numbers masked, plus the number count."""
    return _transform_texts(
        spark,
        data_dir,
        clean_text=text.remove_numbers("raw_text"),
        masked_text=text.mask_numbers("raw_text"),
        n_numbers=text.count_numbers("raw_text"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each text at three cumulative levels: lowercasing, NFKC and accent folding."""
    normalized_df = _transform_texts(
        spark,
        data_dir,
        lower_text=F.lower("raw_text"),
        nfkc_text=F.lower(unicode.nfkc("raw_text")),
    )
    return normalized_df.withColumn("folded_text", unicode.fold_accents("nfkc_text"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse and trim whitespace in each text."""
    return _transform_texts(
        spark, data_dir, clean_text=text.normalize_whitespace("raw_text")
    )


def add_special_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove existing reserved tokens from each text and wrap it in BOS and EOS tokens."""
    return _transform_texts(
        spark, data_dir, clean_text=text.add_special_tokens("raw_text")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove language-specific stop words from each text, ignoring case."""
    stop_words = StopWords.from_list(read_table(spark, data_dir, "stop_words"))
    texts = read_repartitioned(spark, data_dir, "raw_texts").withColumn(
        "words", split_words("raw_text")
    )
    filtered_df = stop_words.remove(texts, "words", "lang")
    return filtered_df.select("text_id", join_words("words").alias("clean_text"))


def remove_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten most frequent words in train and remove them from the train and val texts."""
    frequent_words = FrequentWords.fit(
        read_raw_splits(spark, data_dir).train, split_words("raw_text")
    )
    save(frequent_words.entries, "frequent-words")
    texts = read_deduplicated(spark, data_dir, "raw_texts").withColumn(
        "split", split_of("text_id")
    )
    tokenized_df = texts.filter(F.col("split") != TEST).withColumn(
        "words", split_words("raw_text")
    )
    filtered_df = frequent_words.remove(tokenized_df, "words")
    return filtered_df.select(
        "text_id", "split", join_words("words").alias("clean_text")
    )


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each text's words using the ``word_forms`` table and count the replacements."""
    normalized_df = _load_word_forms(spark, data_dir).replace(
        _read_texts_with_words(spark, data_dir), "words", "lang", "normal", lowered=True
    )
    return _select_with_change_count(normalized_df, "n_replaced")


def stem_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize deduplicated texts by word form lookup or else stemming; count changed words."""
    texts = read_deduplicated(spark, data_dir, "raw_texts").withColumn(
        "words", plain_words("raw_text")
    )
    stemmed = _load_word_forms(spark, data_dir).replace(
        texts, "words", "lang", "normal", lowered=True, stem_others=True
    )
    return _select_with_change_count(stemmed, "n_changed")


def word_forms_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each word's chain of replacement rules to its final form, flagging cycles."""
    return _load_word_forms(spark, data_dir).resolve_chains()


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all text cleaning steps on train and apply them to the train and val texts."""
    steps = CleaningSteps(
        nfkc=True,
        keep_tags=("NOUN", "VERB", "ADJ", "ADV", "X"),
        replace_words=True,
        encode_labels=False,
        one_hot=False,
    )
    table_names = ("stop_words", "lexicon", "suffix_rules", "word_forms")
    resources = CleaningResources(
        **{name: read_table(spark, data_dir, name) for name in table_names}
    )
    raw_splits = read_raw_splits(spark, data_dir)
    input_cols = ("text_id", "lang", "raw_text")
    cleaner, train = Cleaner.fit_transform(
        raw_splits.train.select(*input_cols), resources, steps
    )
    cleaned_df = union_splits(
        train=train, val=cleaner.transform(raw_splits.val.select(*input_cols))
    )
    return cleaned_df.select("text_id", "split", "clean_text", "n_words")


def _transform_texts(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    texts = read_repartitioned(spark, data_dir, "raw_texts")
    return texts.withColumns(columns).select("text_id", *columns)


def _read_texts_with_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "raw_texts").withColumn(
        "words", plain_words("raw_text")
    )


def _load_word_forms(spark: SparkSession, data_dir: str) -> WordForms:
    return WordForms.from_table(read_table(spark, data_dir, "word_forms"))


def _select_with_change_count(df: DataFrame, count_col: str) -> DataFrame:
    changed_flags = F.zip_with(
        "words", "normal", lambda word, normalized: word != normalized
    )
    n_changed = F.array_size(F.array_remove(changed_flags, False))
    return df.select(
        "text_id", join_words("normal").alias("clean_text"), n_changed.alias(count_col)
    )
