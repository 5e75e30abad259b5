"""Test the cleaner's step configuration and persistence."""

from dataclasses import replace

import pytest

from corpusmill.operators.cleaner import Cleaner, CleaningResources
from corpusmill.settings import CleaningSteps, ColumnSettings, OutputPaths
from tests.support import make_df, plan_of, tuples

CORPUS_SCHEMA = "id int, language string, topic string, body string"
COLUMNS = ColumnSettings(key="id", text="body", lang="language", label="topic")
TEXT = "<b>The</b>  the ﬁne Café, mice 1,5 <eos> a a"
ALL_STEPS_DISABLED = CleaningSteps(
    strip_html=False,
    lower_case=False,
    numbers="keep",
    remove_punctuation=False,
    normalize_whitespace=False,
    remove_stop_words=False,
    frequent_words=0,
    add_special_tokens=False,
    encode_labels=False,
    one_hot=False,
)
ALL_STEPS_ENABLED = CleaningSteps(
    nfkc=True,
    fold_accents=True,
    keep_tags=("NOUN", "X"),
    replace_words=True,
    frequent_words=1,
)


@pytest.fixture
def train(spark):
    return make_df(
        spark, [(1, "en", "pets", TEXT), (2, "en", None, None)], CORPUS_SCHEMA
    )


@pytest.fixture
def tables(spark):
    return CleaningResources(
        stop_words=make_df(spark, [("the", "en"), ("I'll", "en")], "stop_words"),
        lexicon=make_df(spark, [("mice", "en", "NOUN")], "lexicon"),
        suffix_rules=make_df(spark, [("ne", "en", "ADJ")], "suffix_rules"),
        word_forms=make_df(spark, [("mice", "en", "one mouse")], "word_forms"),
    )


@pytest.mark.parametrize(
    ("step", "value", "expected"),
    [
        ("encode_labels", True, TEXT),
        ("strip_html", True, " The   the ﬁne Café, mice 1,5   a a"),
        ("nfkc", True, TEXT.replace("ﬁ", "fi")),
        ("lower_case", True, TEXT.lower()),
        ("fold_accents", True, TEXT.replace("é", "e")),
        ("numbers", "remove", TEXT.replace("1,5", " ")),
        ("numbers", "mask", TEXT.replace("1,5", " num ")),
        ("remove_punctuation", True, " b The  b   the ﬁne Café  mice 1 5  eos  a a"),
        ("normalize_whitespace", True, TEXT.replace("  ", " ")),
        ("keep_tags", ["NOUN", "ADJ"], "ﬁne mice"),
        ("remove_stop_words", True, "<b>The</b> ﬁne Café, mice 1,5 <eos> a a"),
        ("replace_words", True, "<b>The</b> the ﬁne Café, one mouse 1,5 <eos> a a"),
        ("stem_words", True, "<b>The</b> the ﬁne Café, mic 1,5 <eos> a a"),
        ("frequent_words", 1, "<b>The</b> the ﬁne Café, mice 1,5 <eos>"),
        (
            "add_special_tokens",
            True,
            "<bos> <b>The</b>  the ﬁne Café, mice 1,5  a a <eos>",
        ),
    ],
)
def test_each_step_works_in_isolation(train, tables, step, value, expected):
    _, cleaned_df = Cleaner.fit_transform(
        train, tables, replace(ALL_STEPS_DISABLED, **{step: value}), COLUMNS
    )
    assert tuples(cleaned_df.select("id", "clean_text")) == [(1, expected), (2, None)]
    assert ("label_id" in cleaned_df.columns) == (step == "encode_labels")


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("once", "tab un broken <i>x"),
        ("repeatedly", "tab un broken x"),
        ("visible", "unbroken <i>x"),
    ],
)
def test_html_stripping_method_is_configurable(spark, tables, method, expected):
    page_df = make_df(
        spark,
        [(1, "en", None, "<title>tab</title>un<b>broken</b> &lt;i&gt;x")],
        CORPUS_SCHEMA,
    )
    steps = replace(
        ALL_STEPS_DISABLED,
        strip_html=True,
        html_method=method,
        normalize_whitespace=True,
    )
    assert (
        Cleaner.fit_transform(page_df, tables, steps, COLUMNS)[1].first().clean_text
        == expected
    )


def test_replaced_words_are_not_stemmed(spark, tables):
    df = make_df(spark, [(1, "en", None, "running mice")], CORPUS_SCHEMA)
    steps = replace(ALL_STEPS_DISABLED, replace_words=True, stem_words=True)
    _, cleaned_df = Cleaner.fit_transform(df, tables, steps, COLUMNS)
    assert cleaned_df.first().clean_text == "run one mouse"


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        (ALL_STEPS_ENABLED, ("<bos> cafe one mouse <eos>", 3, -1, [0])),
        (ALL_STEPS_DISABLED, (f"I'll {TEXT}", 10)),
    ],
    ids=["all steps", "no step"],
)
def test_loaded_cleaner_matches_fitted_cleaner(
    spark, train, tables, folder, steps, expected
):
    fitted = Cleaner.fit(train, tables, steps, COLUMNS)
    fitted.save(spark, OutputPaths(folder))
    val_df = make_df(spark, [(3, "en", "new", f"I'll {TEXT}")], CORPUS_SCHEMA)
    for cleaner in (fitted, Cleaner.load(spark, OutputPaths(folder))):
        assert tuples(cleaner.transform(val_df)) == [(3, "en", "new", *expected)]


def test_load_reports_missing_or_mismatched_artifacts(spark, train, tables, folder):
    cleaner = Cleaner.fit(train, tables, columns=COLUMNS)
    paths = OutputPaths(folder)
    cleaner.save(spark, paths)
    for artifact in (
        "stop_words",
        "frequent_words",
        "label_encoder",
        "one_hot_encoder",
    ):
        with pytest.raises(FileNotFoundError, match=artifact):
            Cleaner.load(spark, replace(paths, **{artifact: f"{folder}/nowhere"}))
    cleaner.save(spark, replace(paths, label_encoder=f"{folder}/elsewhere"))
    with pytest.raises(ValueError, match="different fits"):
        Cleaner.load(spark, paths)


def test_fit_raises_when_required_lookup_table_is_missing(train):
    with pytest.raises(ValueError, match="stop_words"):
        Cleaner.fit(train, CleaningResources(), columns=COLUMNS)


def test_default_plan_has_no_shuffle_or_python_udf(train, tables):
    plan = plan_of(
        Cleaner.fit(train, tables, columns=COLUMNS).transform(train.coalesce(1))
    )
    assert "regexp_extract_all" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_accented_lookup_entries_match_accent_folded_text(spark):
    resources = CleaningResources(
        lexicon=make_df(
            spark, [("Été", "fr", "NOUN"), ("étés", "fr", "NOUN")], "lexicon"
        ),
        suffix_rules=make_df(spark, [("ité", "fr", "NOUN")], "suffix_rules"),
        word_forms=make_df(spark, [("étés", "fr", "été")], "word_forms"),
    )
    steps = replace(
        ALL_STEPS_ENABLED,
        keep_tags=("NOUN",),
        remove_stop_words=False,
        frequent_words=0,
    )
    df = make_df(spark, [(1, "fr", None, "étés été déjà unité")], CORPUS_SCHEMA)
    cleaned_df = Cleaner.fit(df, resources, steps, COLUMNS).transform(df)
    assert cleaned_df.first()["clean_text"] == "<bos> ete ete unite <eos>"
