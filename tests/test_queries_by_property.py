"""Check invariants and statistical properties of the sampling, approximate and ML queries."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from corpusmill.plans.datasets import tokenize_pairs
from corpusmill.plans.prepare import read_raw_data
from corpusmill.plans.training import train_sequence_model
from corpusmill.queries import (
    cleaning,
    corpus,
    corpus_sql,
    reports,
    sampling,
    tagging,
    tokens,
    tokens_sql,
)
from corpusmill.queries.inputs import build_pair_settings
from corpusmill.settings import TokenizerSettings
from tests.brute_force import (
    build_min_value_lookup,
    plain_words,
    assign_split,
    strip_html,
)
from tests.support import (
    assert_matches_sql,
    read_deduplicated_records,
    sort_rows,
    records,
    tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

DATASET_CASES = [
    (tokens.tokenize_splits, tokens_sql.ENCODED_THREAD_PAIRS, ["pair_id"]),
    (tokens.build_dataset, tokens_sql.ENCODED_REPLY_PAIRS, ["conv_id", "turn"]),
    (corpus.corpus_to_batches, corpus_sql.WEIGHTED_EXAMPLES, ["text_id"]),
]
CLASSIFIER_QUERIES = {"val": corpus.label_classifier, "test": corpus.classify_raw_test}


@pytest.mark.parametrize(
    ("query", "statement", "key"),
    DATASET_CASES,
    ids=[query.__name__ for query, _, _ in DATASET_CASES],
)
def test_datasets_contain_all_examples_in_contiguous_batches(
    spark, data_dir, query, statement, key
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop("row_no", "batch_id"), statement, data_dir)
    positions = tuples(result_df.select("split", *key, "row_no", "batch_id"))
    assert all(row[-1] == row[-2] // 32 for row in positions)
    val, train = (
        [row[-2] for row in positions if row[0] == split] for split in ("val", "train")
    )
    assert val == list(range(len(val)))
    assert sorted(train) == list(range(len(train))) != train


def test_stratified_split_has_exact_proportions_per_label(spark, data_dir):
    result = tuples(sampling.split_stratified(spark, data_dir))
    texts = read_deduplicated_records(data_dir, "raw_texts")
    assert [row[:2] for row in result] == sort_rows(
        (t["text_id"], t["class_label"]) for t in texts
    )
    counts = Counter(row[1:] for row in result)
    for label, size in Counter(text["class_label"] for text in texts).items():
        assert counts[label, "test"] == size // 5
        assert counts[label, "val"] == (size - size // 5) // 5
    _assert_uncorrelated(
        range(len(result)), [split == "test" for _, _, split in result]
    )


def test_undersampling_reduces_each_class_to_minority_class_size(spark, data_dir):
    result = tuples(sampling.rebalance_under(spark, data_dir))
    train = _load_train_labels(data_dir)
    assert [row[:2] for row in result] == train
    class_sizes = Counter(label for _, label in train)
    sampled_sizes = Counter(label for _, label, is_kept in result if is_kept)
    assert sampled_sizes == dict.fromkeys(class_sizes, min(class_sizes.values()))
    _assert_uncorrelated(range(len(result)), [is_kept for _, _, is_kept in result])


def test_oversampling_increases_each_class_to_majority_class_size(spark, data_dir):
    result = tuples(sampling.rebalance_over(spark, data_dir))
    train = _load_train_labels(data_dir)
    assert [row[:2] for row in result] == train
    class_sizes = Counter(label for _, label in train)
    majority_size = max(class_sizes.values())
    for label, size in class_sizes.items():
        copy_counts = [
            n_copies for _, row_label, n_copies in result if row_label == label
        ]
        assert sum(copy_counts) == majority_size
        assert set(copy_counts) <= {majority_size // size, majority_size // size + 1}


def test_epochs_are_shuffled_independently_into_balanced_shards(spark, data_dir):
    result = tuples(sampling.shuffle_rows(spark, data_dir))
    ids = sorted(
        text["text_id"] for text in read_deduplicated_records(data_dir, "raw_texts")
    )
    epoch_orders = []
    for epoch in (1, 2):
        _, keys, shards, row_numbers = zip(*[row for row in result if row[0] == epoch])
        assert list(keys) == ids
        assert set(shards) == set(range(8))
        for shard, size in Counter(shards).items():
            assert abs(size - len(ids) / 8) <= 2 * math.sqrt(len(ids))
            assert sorted(n for s, n in zip(shards, row_numbers) if s == shard) == list(
                range(size)
            )
        _assert_uncorrelated(range(len(ids)), shards)
        _assert_uncorrelated(range(len(ids)), row_numbers)
        epoch_orders.append(row_numbers)
    _assert_uncorrelated(*epoch_orders)


def test_buffered_shuffle_permutes_each_site_locally(spark, data_dir):
    result = tuples(sampling.shuffle_buffered(spark, data_dir))
    texts = read_deduplicated_records(data_dir, "raw_texts")
    assert [row[:2] for row in result] == sort_rows(
        (t["text_id"], t["site"]) for t in texts
    )
    for site in {text["site"] for text in texts}:
        source_positions, shuffled_positions = zip(
            *[row[2:] for row in result if row[1] == site]
        )
        assert (
            list(source_positions)
            == sorted(shuffled_positions)
            == list(range(len(source_positions)))
        )
    assert all(row_no >= source_no - 63 for _, _, source_no, row_no in result)


def test_approx_frequent_word_counts_are_within_error_bound(spark, data_dir):
    texts = records(data_dir, "raw_texts")
    counts = Counter(word for text in texts for word in plain_words(text["raw_text"]))
    total = counts.total()
    result = tuples(reports.frequent_words_approx(spark, data_dir))
    assert {row[0] for row in result} >= {
        w for w, n in counts.items() if n * 1000 >= total
    }
    for word, estimate, n_total in result:
        assert n_total == total
        assert counts[word] >= 0.0008 * total
        assert abs(estimate - counts[word]) <= 0.0002 * total


def test_approx_distinct_word_counts_are_within_five_percent(spark, data_dir):
    words_by_group = {}
    for text in records(data_dir, "raw_texts"):
        for group in ((True, None), (False, text["lang"])):
            words_by_group.setdefault(group, []).extend(plain_words(text["raw_text"]))
    result = tuples(reports.distinct_words_approx(spark, data_dir))
    assert [row[:3] for row in result] == sort_rows(
        (*g, len(words)) for g, words in words_by_group.items()
    )
    for is_total, lang, _, estimate in result:
        exact = len(set(words_by_group[is_total, lang]))
        assert abs(estimate - exact) <= max(0.05 * exact, min(exact, 2))


def test_approx_length_percentiles_are_within_half_percent_rank_error(spark, data_dir):
    lengths_by_group = {}
    for pair in records(data_dir, "text_pairs"):
        for side in ("input", "target"):
            if (text := pair[f"{side}_text"]) is not None:
                lengths_by_group.setdefault((pair["lang"], side), []).append(
                    len(plain_words(text))
                )
    result = tuples(reports.length_quantiles_approx(spark, data_dir))
    expected = [
        (*group, percentile)
        for group in lengths_by_group
        for percentile in (50, 90, 95, 99)
    ]
    assert [row[:3] for row in result] == sort_rows(expected)
    for lang, side, percentile, n_texts, n_words in result:
        lengths = np.array(lengths_by_group[lang, side])
        assert n_texts == len(lengths) and n_words in lengths
        assert 100 * (lengths < n_words).mean() <= percentile + 0.5
        assert 100 * (lengths <= n_words).mean() >= percentile - 0.5


@pytest.mark.parametrize("split", CLASSIFIER_QUERIES)
def test_classifier_predicts_train_label_for_every_held_out_text(
    spark, awkward_dir, split
):
    result = tuples(CLASSIFIER_QUERIES[split](spark, awkward_dir))
    texts = [
        (t["text_id"], t["class_label"])
        for t in read_deduplicated_records(awkward_dir, "raw_texts")
    ]
    assert [row[:2] for row in result] == sort_rows(
        t for t in texts if assign_split(t[0]) == split
    )
    assert {row[2] for row in result} <= {
        label for _, label in _load_train_labels(awkward_dir)
    }


@pytest.mark.parametrize("split", CLASSIFIER_QUERIES)
def test_classifier_outperforms_majority_class_baseline(spark, sample_dir, split):
    predictions = [
        row for row in tuples(CLASSIFIER_QUERIES[split](spark, sample_dir)) if row[1]
    ]
    majority_label, _ = Counter(
        label for _, label in _load_train_labels(sample_dir)
    ).most_common(1)[0]
    baseline = np.mean([label == majority_label for _, label, _ in predictions])
    assert (
        np.mean([label == predicted for _, label, predicted in predictions])
        >= baseline + 0.10
    )


def test_learned_tagger_covers_oov_words_and_meets_suffix_baseline(spark, data_dir):
    lexicon = build_min_value_lookup(
        (e["lang"], e["word"], e["tag"]) for e in records(data_dir, "lexicon")
    )
    held_out = {
        entry: tag for entry, tag in lexicon.items() if assign_split(entry[1]) == "test"
    }
    train = {entry: tag for entry, tag in lexicon.items() if entry not in held_out}
    languages = {lang for lang, _ in train}
    oov_words = {
        (text["lang"], word)
        for text in records(data_dir, "raw_texts")
        for word in plain_words(text["raw_text"])
        if text["lang"] in languages and (text["lang"], word) not in lexicon
    }
    result = tuples(tagging.pos_tagger_learned(spark, data_dir))
    expected = [(*entry, entry in held_out) for entry in [*held_out, *oov_words]]
    assert [row[:3] for row in result] == sort_rows(expected)
    assert {row[3] for row in result} <= set(train.values())

    if len(held_out) >= 1000:
        tag_counts = Counter(
            (lang, word[-2:], tag) for (lang, word), tag in train.items()
        )
        keys_by_count = sorted(
            tag_counts, key=lambda key: (-tag_counts[key], key[2]), reverse=True
        )
        suffix_tags = {(lang, suffix): tag for lang, suffix, tag in keys_by_count}
        baseline = np.mean(
            [suffix_tags.get((lang, w[-2:])) == t for (lang, w), t in held_out.items()]
        )
        assert (
            np.mean([held_out[row[:2]] == row[3] for row in result if row[2]])
            >= baseline
        )


@pytest.mark.parametrize("table", ["raw_texts", "sentences"])
def test_context_tagger_preserves_words_and_respects_lexicon(spark, data_dir, table):
    allowed_tags = {}
    for entry in records(data_dir, "lexicon"):
        if entry["tag"]:
            tag = "X" if entry["tag"] == "other" else entry["tag"]
            allowed_tags.setdefault((entry["lang"], entry["word"].lower()), set()).add(
                tag
            )
    rows = read_deduplicated_records(data_dir, table)
    if table == "sentences":
        texts = [
            (row["sentence_id"], row["lang"], row["sentence_text"]) for row in rows
        ]
        result_df = tagging.pos_tag_sentences(spark, data_dir)
    else:
        stripped_texts = (
            row["raw_text"] and strip_html(row["raw_text"]) for row in rows
        )
        texts = [
            (row["text_id"], row["lang"], text)
            for row, text in zip(rows, stripped_texts)
        ]
        result_df = tagging.pos_tag_in_context(spark, data_dir)
    row_pairs = zip(sort_rows(texts), tuples(result_df), strict=True)
    for (expected_key, lang, text), (key, tagged_text, _) in row_pairs:
        assert (key, tagged_text is None) == (expected_key, text is None)
        tagged_words = [
            token.split("/") for token in (tagged_text or "").split(" ") if token
        ]
        assert [word for word, _ in tagged_words] == plain_words(text)
        assert all(
            tag in allowed_tags.get((lang, word), {tag}) for word, tag in tagged_words
        )


def test_stemmer_replaces_known_word_forms_and_stems_other_words(spark, data_dir):
    replacements = build_min_value_lookup(
        (row["lang"], row["word"], row["replacement"].lower())
        for row in records(data_dir, "word_forms")
        if row["replacement"] and row["replacement"].lower() != row["word"].lower()
    )
    texts = sorted(
        read_deduplicated_records(data_dir, "raw_texts"),
        key=lambda text: text["text_id"],
    )
    result = tuples(cleaning.stem_words(spark, data_dir))
    stems_by_lang = defaultdict(dict)
    for text, (_, stemmed, n_changed) in zip(texts, result, strict=True):
        assert (stemmed is None) == (text["raw_text"] is None)
        remaining, expected_changes = f"{stemmed} ", 0
        for word in plain_words(text["raw_text"]):
            replacement = replacements.get((text["lang"], word))
            stem = replacement or remaining.split(" ")[0]
            assert remaining.startswith(f"{stem} ")
            if not replacement:
                assert word.startswith(stem) or stem == f"{word[:2]}e"
                assert len(stem) >= min(len(word), 3)
                assert stems_by_lang[text["lang"]].setdefault(word, stem) == stem
            remaining = remaining[len(stem) + 1 :]
            expected_changes = expected_changes + (stem != word)
        assert (n_changed or 0) == expected_changes

    suffixes = {
        "en": "ed ing",
        "fr": "er ez",
        "de": "te test",
        "es": "ar ando",
        "ru": "ый ая",
    }
    for lang, suffix_pair in suffixes.items():
        stems, (first, second) = stems_by_lang[lang], suffix_pair.split()
        roots = {
            suffix: {
                word.removesuffix(suffix) for word in stems if word[4:].endswith(suffix)
            }
            for suffix in (first, second)
        }
        property_checks = (
            [
                stems[root + suffix] != root + suffix
                for suffix in roots
                for root in roots[suffix]
            ],
            [
                stems[root + first] == stems[root + second]
                for root in roots[first] & roots[second]
            ],
            [
                stems[word] == word
                for word in stems
                if lang == "en" and word.endswith("m")
            ],
        )
        assert all(
            np.mean(outcomes) >= 0.9
            for outcomes in property_checks
            if len(outcomes) >= 20
        )


@pytest.mark.parametrize("table", ["text_pairs", "reply_pairs"])
def test_sequence_model_training_reduces_validation_loss(spark, data_dir, table):
    pairs = read_deduplicated_records(data_dir, table)
    settings = build_pair_settings(spark, data_dir, table)
    query = (
        tokens.sequence_model_train
        if table == "text_pairs"
        else tokens.reply_model_train
    )
    result = tuples(query(spark, data_dir))
    val_ids = sorted(
        pair["pair_id"] for pair in pairs if assign_split(pair["thread_id"]) == "val"
    )
    assert [row[0] for row in result] == val_ids
    train_vocab = {
        word
        for pair in pairs
        if assign_split(pair["thread_id"]) == "train"
        for word in plain_words(pair["input_text"]) + plain_words(pair["target_text"])
    }
    assert {
        word for _, text, _ in result for word in text.split(" ")
    } <= train_vocab | {""}
    assert np.mean([loss for _, _, loss in result]) < math.log(len(train_vocab) + 4)

    if len(pairs) >= 500:
        settings = replace(settings, tokenizer=TokenizerSettings(plain_words=True))
        tokenize_pairs(read_raw_data(spark, settings), settings)
        untrained_losses = tuples(
            train_sequence_model(spark, settings.folders, epochs=0).select("loss")
        )
        assert (
            np.mean([loss for _, _, loss in result]) < np.mean(untrained_losses) - 0.1
        )


def _load_train_labels(data_dir):
    return sort_rows(
        (text["text_id"], text["class_label"])
        for text in read_deduplicated_records(data_dir, "raw_texts")
        if assign_split(text["text_id"]) == "train" and text["class_label"] is not None
    )


def _assert_uncorrelated(x, y):
    assert abs(np.corrcoef(x, y)[0, 1]) <= 4 / math.sqrt(len(x))
