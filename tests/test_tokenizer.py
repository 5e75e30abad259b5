"""Tests for the tokenizer and for saving and loading tokenizers and vocabularies."""

from pathlib import Path

import pytest

from corpusmill.operators import word_counts
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.settings import TokenizerSettings
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.vocabulary_files import load_vocabulary, save_vocabulary
from tests.support import make_df, tuples


def texts(spark, *values):
    return make_df(spark, list(enumerate(values)), "id int, text string")


def fit(spark, text, **settings):
    return Tokenizer.fit(
        texts(spark, text, None), ["text"], TokenizerSettings(**settings)
    )


def collect_vocabulary_tokens(tokenizer):
    return [
        token for _, token in tuples(tokenizer.vocabulary.select("token_id", "token"))
    ]


def test_vocabulary_lists_reserved_tokens_then_words_by_frequency(spark):
    reserved_tokens = ["<pad>", "<unk>", "<bos>", "<eos>"]
    assert collect_vocabulary_tokens(fit(spark, "c b <eos> a b")) == [
        *reserved_tokens,
        "b",
        "a",
        "c",
    ]
    assert collect_vocabulary_tokens(fit(spark, "c b a b", vocab_size=6)) == [
        *reserved_tokens,
        "b",
        "a",
    ]
    assert collect_vocabulary_tokens(
        fit(spark, "c B, a b", min_count=2, plain_words=True)
    ) == [*reserved_tokens, "b"]
    assert (
        collect_vocabulary_tokens(fit(spark, "c b a b", vocab_size=4))
        == reserved_tokens
    )


@pytest.mark.parametrize("n_words", [0, 1, 2, 4, 9])
def test_candidate_pruning_on_large_cluster_keeps_all_top_words(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(word_counts, "MAX_CONTENDERS", -1)
    tokenizer = fit(spark, "f e d d c c b b b a a a", vocab_size=4 + n_words)
    assert collect_vocabulary_tokens(tokenizer)[4:] == list("abcdef")[:n_words]


@pytest.mark.usefixtures("either_lookup")
def test_encode_decode_round_trip_for_known_words(spark):
    tokenizer = fit(spark, "b a b c")
    encoded_df = tokenizer.encode(
        texts(spark, "c a  b", "<bos> a z <eos>", "", None), "text", "ids"
    )
    assert tuples(tokenizer.decode(encoded_df, "ids", "text")) == [
        (0, "c a b", [6, 5, 4]),
        (1, "a <unk>", [2, 5, 1, 3]),
        (2, "", []),
        (3, None, None),
    ]


def test_loaded_tokenizer_preserves_ids_and_settings(spark, folder):
    fit(spark, "earlier").save(folder)
    fitted = fit(spark, "b a b", input_length=4, target_length=3, plain_words=True)
    fitted.save(folder)
    loaded = Tokenizer.load(spark, folder)
    assert loaded.settings == fitted.settings
    encoded_df = loaded.encode_input(texts(spark, "A, z", "b a b", None), "text")
    assert tuples(encoded_df.drop("text")) == [
        (0, [2, 5, 1, 3], False),
        (1, [2, 4, 5, 3], True),
        (2, [2, 3, 0, 0], False),
    ]


def test_load_rejects_incomplete_save_and_non_tokenizer_table(spark, folder):
    fit(spark, "a").vocabulary.write.parquet(f"{folder}/data-of-a-stopped-save")
    with pytest.raises(FileNotFoundError, match="No complete table"):
        Tokenizer.load(spark, folder)
    StoredTable(spark, folder).replace(spark.range(1))
    with pytest.raises(ValueError, match="no tokenizer"):
        Tokenizer.load(spark, folder)


def test_save_vocabulary_overwrites_single_text_file(spark, folder):
    save_vocabulary(fit(spark, "an earlier and longer vocabulary").vocabulary, folder)
    tokenizer = fit(spark, '"é," \\')
    save_vocabulary(tokenizer.vocabulary, folder)
    (vocab_path,) = Path(folder).iterdir()
    assert vocab_path.name == "vocab.txt"
    assert vocab_path.read_bytes() == '<pad>\n<unk>\n<bos>\n<eos>\n"é,"\n\\\n'.encode()
    assert collect_vocabulary_tokens(
        Tokenizer(load_vocabulary(spark, folder))
    ) == collect_vocabulary_tokens(tokenizer)


@pytest.mark.parametrize("entries", [[(0, "a"), (2, "b")], [(0, "two\nlines")]])
def test_save_vocabulary_rejects_id_gaps_and_multiline_tokens(spark, folder, entries):
    with pytest.raises(ValueError, match="must"):
        save_vocabulary(make_df(spark, entries, "token_id int, token string"), folder)


# The corrupt files are synthetic test data.
@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"", "empty file"),
        (b"\xff", "not UTF-8"),
        (b"a\n\nb", "empty line"),
        (b"a\na", "repeated"),
    ],
)
def test_load_vocabulary_rejects_corrupt_file_with_reason(
    spark, tmp_path, content, reason
):
    (tmp_path / "vocab.txt").write_bytes(content)
    with pytest.raises(ValueError, match=reason):
        load_vocabulary(spark, str(tmp_path))
