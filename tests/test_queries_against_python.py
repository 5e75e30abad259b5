"""Compare queries with Python reference implementations where SQL cannot express the exact result."""

import html
from collections import Counter

import pytest

from corpusmill.queries import cleaning, corpus, corpus_sql, ingest, tokens
from corpusmill.queries.inputs_sql import STORE_CTES
from tests import brute_force
from tests.brute_force import (
    build_min_value_lookup,
    nfkc,
    plain_words,
    assign_split,
    strip_html,
)
from tests.support import (
    assert_matches_sql,
    read_deduplicated_records,
    sort_rows,
    records,
    run_sql,
    tuples,
)


@pytest.mark.usefixtures("side_by_side")
def test_decodes_html_entities(spark, data_dir):
    expected = [
        (row["text_id"], row["raw_text"] and html.unescape(row["raw_text"]))
        for row in records(data_dir, "raw_texts")
    ]
    assert tuples(cleaning.decode_entities(spark, data_dir)) == sort_rows(expected)


@pytest.mark.usefixtures("side_by_side")
def test_normalizes_case_unicode_and_accents(spark, data_dir):
    def get_normalized_forms(text):
        if text is None:
            return None, None, None
        return (
            text.lower(),
            nfkc(text).lower(),
            brute_force.fold_accents(nfkc(text).lower()),
        )

    expected = [
        (row["text_id"], *get_normalized_forms(row["raw_text"]))
        for row in records(data_dir, "raw_texts")
    ]
    assert tuples(cleaning.normalize_text(spark, data_dir)) == sort_rows(expected)


@pytest.mark.usefixtures("either_lookup")
def test_clean_text_applies_all_cleaning_steps(spark, data_dir):
    def read_lookup_rows(table_name, key_col, value_col):
        return [
            (row["lang"], row[key_col], row[value_col])
            for row in records(data_dir, table_name)
        ]

    lexicon = build_min_value_lookup(read_lookup_rows("lexicon", "word", "tag"))
    suffix_tags = build_min_value_lookup(
        read_lookup_rows("suffix_rules", "suffix", "tag")
    )
    replacements = build_min_value_lookup(
        (lang, word, replacement.lower())
        for lang, word, replacement in read_lookup_rows(
            "word_forms", "word", "replacement"
        )
        if replacement and replacement.lower() != word.lower()
    )
    stop_words = _load_stop_words(data_dir, nfkc)

    def get_pos_tag(lang, word):
        candidate_tags = (
            suffix_tags.get((lang, word[start:])) for start in range(len(word))
        )
        return lexicon.get((lang, word)) or next(filter(None, candidate_tags), "X")

    def clean_and_tokenize(lang, text):
        return [
            token
            for word in plain_words(nfkc(strip_html(text)))
            if get_pos_tag(lang, word) in ("NOUN", "VERB", "ADJ", "ADV", "X")
            if (lang, word) not in stop_words
            for token in brute_force.split_words(replacements.get((lang, word), word))
        ]

    rows = [
        (
            row["text_id"],
            (
                None
                if row["raw_text"] is None
                else clean_and_tokenize(row["lang"], row["raw_text"])
            ),
        )
        for row in read_deduplicated_records(data_dir, "raw_texts")
        if assign_split(row["text_id"]) != "test"
    ]
    expected = [
        (key, assign_split(key), text, text and text.count(" ") - 1)
        for (key, _), text in zip(
            rows, brute_force.drop_frequent_words_and_add_markers(rows)
        )
    ]
    assert tuples(cleaning.clean_text(spark, data_dir)) == sort_rows(expected)


@pytest.mark.usefixtures("side_by_side")
def test_parses_json_lines(spark, data_dir):
    expected = _parse_uploads(data_dir, ".jsonl", brute_force.json_records)
    assert tuples(ingest.raw_ingest_json(spark, data_dir)) == expected


@pytest.mark.usefixtures("side_by_side")
def test_parses_csv_records(spark, data_dir):
    expected = _parse_uploads(data_dir, ".csv", brute_force.csv_records)
    assert tuples(ingest.raw_ingest_csv(spark, data_dir)) == expected


@pytest.mark.usefixtures("side_by_side")
def test_publishes_splits_from_stored_objects(spark, data_dir):
    statement = f"WITH {STORE_CTES} SELECT payload FROM store WHERE ends_with(object_name, '.jsonl')"
    texts = [
        (key, lang, text)
        for (payload,) in tuples(run_sql(statement, data_dir))
        for status, key, lang, _, text in brute_force.json_records(payload)
        if status == "ok"
    ]
    stop_words = _load_stop_words(data_dir)

    def clean_and_tokenize(lang, text):
        return [
            word
            for word in plain_words(strip_html(text))
            if (lang, word) not in stop_words
        ]

    rows = [
        (key, None if text is None else clean_and_tokenize(lang, text))
        for key, lang, text in texts
    ]
    expected = [
        (key, assign_split(key), raw if assign_split(key) == "test" else cleaned)
        for (key, _, raw), cleaned in zip(
            texts, brute_force.drop_frequent_words_and_add_markers(rows)
        )
    ]
    assert expected
    assert tuples(ingest.bucket_to_splits(spark, data_dir)) == sort_rows(expected)


def _load_stop_words(data_dir, normalize=str):
    return {
        (row["lang"], word)
        for row in records(data_dir, "stop_words")
        for word in plain_words(normalize(row["word"] or ""))
    }


def _parse_uploads(data_dir, extension, parse):
    return sort_rows(
        (upload["upload_id"], *record)
        for upload in read_deduplicated_records(data_dir, "uploads")
        if upload["payload"] is not None
        and (upload["object_name"] or "").endswith(extension)
        for record in parse(upload["payload"])
    )


def apply_default_cleaning(data_dir, texts: list[tuple]) -> list[list[str] | None]:
    """Return the cleaned words for each ``(lang, text)`` pair, before frequent-word removal."""
    stop_word_rows = records(data_dir, "stop_words")
    stop_words = {
        (row["lang"], word)
        for row in stop_word_rows
        for word in plain_words(row["word"])
    }

    def clean_and_tokenize(lang, text):
        return [
            word
            for word in plain_words(strip_html(text))
            if (lang, word) not in stop_words
        ]

    return [
        None if text is None else clean_and_tokenize(lang, text) for lang, text in texts
    ]


def sort_by_frequency(words) -> list[str]:
    counts = Counter(words)
    return sorted(counts, key=lambda word: (-counts[word], word))


def build_index(entries) -> dict:
    return {entry: index for index, entry in enumerate(entries)}


def token_ids(words) -> dict:
    return build_index(
        ["<pad>", "<unk>", "<bos>", "<eos>", *sort_by_frequency(words)[:19_996]]
    )


@pytest.mark.usefixtures("side_by_side")
def test_cleans_and_batches_pairs(spark, data_dir):
    pairs = read_deduplicated_records(data_dir, "text_pairs")
    pairs = [pair for pair in pairs if assign_split(pair["thread_id"]) != "test"]
    pair_texts = [
        (pair, pair[column])
        for pair in pairs
        for column in ("input_text", "target_text")
    ]
    word_lists = apply_default_cleaning(
        data_dir, [(pair["lang"], text) for pair, text in pair_texts]
    )
    thread_ids = [pair["thread_id"] for pair, _ in pair_texts]
    texts = brute_force.drop_frequent_words_and_add_markers(
        list(zip(thread_ids, word_lists))
    )
    token_lists = [(text or "").split(" ")[1:-1] for text in texts]
    vocab = token_ids(
        w
        for key, words in zip(thread_ids, token_lists)
        if assign_split(key) == "train"
        for w in words
    )

    def encode_and_pad(words, length):
        return [
            2,
            *(vocab.get(word, 1) for word in words[: length - 2]),
            3,
            *[0] * length,
        ][:length]

    result = tuples(tokens.pairs_to_batches(spark, data_dir))
    assert [row[:6] for row in result] == sort_rows(
        (pair["pair_id"], assign_split(pair["thread_id"]), *texts[2 * i : 2 * i + 2])
        + (
            encode_and_pad(token_lists[2 * i], 150),
            encode_and_pad(token_lists[2 * i + 1], 50),
        )
        for i, pair in enumerate(pairs)
    )
    train, val = (
        [row[6:] for row in result if row[1] == split] for split in ("train", "val")
    )
    assert val == [(i, i // 32) for i in range(len(val))]
    assert train != sorted(train) == [(i, i // 32) for i in range(len(train))]


@pytest.mark.usefixtures("side_by_side")
def test_refit_maps_old_ids_to_new_ids_for_every_entry(spark, data_dir):
    def fit_id_mappings(texts):
        train = [text for text in texts if assign_split(text["text_id"]) == "train"]
        word_lists = apply_default_cleaning(
            data_dir, [(text["lang"], text["raw_text"]) for text in train]
        )
        labels = [text["class_label"] for text in train]
        frequent_words = build_index(
            sort_by_frequency(word for words in word_lists for word in words or [])[:10]
        )
        labelled_words = (
            w
            for words, label in zip(word_lists, labels)
            if label is not None
            for w in words or []
        )
        ids = {
            "frequent": frequent_words,
            "label": build_index(sorted(set(labels) - {None})),
            "token": token_ids(
                word for word in labelled_words if word not in frequent_words
            ),
        }
        return {(kind, entry): ids[kind][entry] for kind in ids for entry in ids[kind]}

    old_ids = fit_id_mappings(read_deduplicated_records(data_dir, "raw_texts"))
    new_ids = fit_id_mappings(run_sql(corpus_sql.UPDATED_CORPUS, data_dir).to_pylist())
    expected = [
        (*entry, old_ids.get(entry), new_ids.get(entry)) for entry in old_ids | new_ids
    ]
    assert tuples(corpus.corpus_refit(spark, data_dir).drop("status")) == sort_rows(
        expected
    )


@pytest.mark.usefixtures("side_by_side")
def test_export_contains_splits_and_batches(spark, data_dir):
    exported_df = corpus.dataset_export(spark, data_dir)
    exported_df = exported_df.selectExpr("*", "replace(dataset, '_batches') AS split")
    splits_df = exported_df.filter("batch_id IS NULL")
    splits_df = splits_df.select(
        "text_id", "split", "saved_text", "label_id", "one_hot"
    )
    assert_matches_sql(splits_df, corpus_sql.PREPARED_SPLITS, data_dir)
    batched_df = exported_df.filter("batch_id IS NOT NULL")
    batched_df = batched_df.select(
        "text_id", "split", "input_ids", "label_id", "class_weight"
    )
    assert_matches_sql(batched_df, corpus_sql.WEIGHTED_EXAMPLES, data_dir)
