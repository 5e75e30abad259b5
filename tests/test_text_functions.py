"""Tests for the column functions against hand-computed expected values.

The malformed markup in this module is synthetic test data.
"""

from random import Random

import pytest
from pyspark.sql import functions as F

from corpusmill.functions import (
    entities,
    markup,
    rendering,
    sequences,
    subsequence,
    text,
    unicode,
)
from corpusmill.functions.stemming import stem
from tests import brute_force
from tests.support import evaluate_column_function, make_df, tuples

EXAMPLES = {
    text.split_words: {
        " a,b\xa0C\u200bd\r\n": ["a,b", "C\u200bd"],
        "": [],
        "\x1c": ["\x1c"],
    },
    text.plain_words: {"It's 2B½ ΟΔΟΣ🫠x": ["it", "s", "b½", "οδος", "x"], "?!": []},
    text.normalize_whitespace: {" a\t\xa0b\n\nc\u3000": "a b c", " \x85 ": ""},
    text.remove_punctuation: {"well-known, ¿qué? $5🙂_": "well known   qué   5  "},
    text.remove_numbers: {"1,234.50 a1b 2025-02-03 1..2 ½ ٣": "  a b  - -   ..  ½  "},
    text.mask_numbers: {"-5.": "- num ."},
    text.count_numbers: {"2025-02-03 1,2.3 x²": 4, "": 0},
    text.add_special_tokens: {
        "a <eos> <EOS> <eos>. <pad>": "<bos> a <EOS> <eos>. <eos>",
        "": "<bos> <eos>",
    },
    text.remove_special_tokens: {"<bos> a<eos> <unk>. <eos>": " a<eos> <unk>. "},
    markup.strip_html: {
        "<p>a</p><p>b</p>": " a  b ",
        '<SCRIPT>var t="</p>";\n</script ><!-- > --><b>hi': "   hi",
        "<scripted>a</script> <script>b <!-- c>d": " a   b  d",
        "1 < 2 and 3 > 2 <a": "1 < 2 and 3 > 2 <a",
        "&amp;lt; &lt;b&gt; &eacute; &AMP;": "&lt; <b> &eacute; &AMP;",
    },
    rendering.visible_text: {
        "<a title=\"x>y\" alt='>'>z</a>": "z",
        "<p>un<b>broken</b>\n word</p><p>next<br>line": "unbroken word\nnext\nline",
        "<title>tab</title><td>a</td><td>b</td>": "a b",
        "shown<script>if (a</b) hidden": "shown",
        "a<!-->b<!-- <p> --!>c<!-- never closed > d": "abc",
        "1 < 2 <> 3 &lt;p&gt; &eacute;&nbsp;&#x20AC; <a href=": "1 < 2 <> 3 <p> é €",
        "<p class=it's>a</p>": "a",
        '<p hidden>no<p title="is hidden here">a<div HIDDEN=""><div>no</div>no</div>b': "ab",
        "<ul><li hidden>no<ul><li>no</ul>no<li>a<li hidden>no</ul>b<input hidden>c": "a\nb c",
        "<dialog>no</dialog><dialog open>a</dialog>": "a",
        "<template><template>no</template>no</template>a": "a",
        "<textarea><b>1</b> &lt;\n2</textarea>": "<b>1</b> <\n2",
        "a\nb<pre>1\n<i>2\n3</i></pre>c\nd": "a b\n1\n2\n3\nc d",
        "&l<b></b>t;": "&lt;",
        "": "",
    },
    unicode.nfkc: {"E\N{COMBINING ACUTE ACCENT} ﬁ ｘ²": "É fi x2", "": ""},
    unicode.fold_accents: {"Éñß й 한": "Enß и 한", "\N{COMBINING ACUTE ACCENT}": ""},
    entities.decode_entities: {
        "&eacute;&Eacute;&#x20AC;&#128578;&amp;lt;&zzq;&<b>": "éÉ€🙂&lt;&zzq;&<b>",
        "&copy 5 &notit; &#65": "© 5 ¬it; A",
        "&#0;&#1;&#128;&#xD800;&#x110000;&#0000000065;": "�\x01€��A",
        "&#xFEFF;&#x81;&#;&#x;&#xg&NotEqualTilde;&amp": "\ufeff\x81&#;&#x;&#xg\u2242\u0338&",
        f"&#{'9' * 5000};": "�",
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_matches_examples_and_propagates_null(spark, function):
    examples = {**EXAMPLES[function], None: None}
    assert evaluate_column_function(spark, function, list(examples)) == list(
        examples.values()
    )


@pytest.mark.parametrize(
    "function",
    [text.normalize_whitespace, text.remove_punctuation, text.add_special_tokens],
)
def test_function_is_idempotent(spark, awkward_dir, function):
    texts_df = spark.read.parquet(f"{awkward_dir}/raw_texts.parquet")
    assert texts_df.filter(
        function(function("raw_text")) != function("raw_text")
    ).isEmpty()


def test_strips_html_at_any_escaping_depth(spark):
    deeply_escaped = "&" + "amp;" * 300 + "lt;b>x"
    results = evaluate_column_function(
        spark,
        markup.strip_html_repeatedly,
        ["a; b;", "&lt;b&gt;x", deeply_escaped, None],
    )
    assert results == [
        {"text": "a; b;", "n_passes": 0},
        {"text": " x", "n_passes": 2},
        {"text": " x", "n_passes": 302},
        None,
    ]


def test_strip_html_matches_reference_on_short_and_long_fuzzed_markup(spark):
    rng = Random(0)
    fragments = "< > <! - -- <!-- --> <script <STYLE </script> </style cript tyle <s / 🙂 &lt;".split()
    samples = ["".join(rng.choices([*fragments, " "], k=12)) for _ in range(1500)]
    texts = [*samples, *("x" * 20_000 + sample for sample in samples)]
    assert evaluate_column_function(spark, markup.strip_html, texts) == list(
        map(brute_force.strip_html, texts)
    )


def test_handles_very_long_texts_without_truncation(spark):
    body = "x " * 300_000
    assert evaluate_column_function(
        spark, text.count_numbers, ["1," * 300_000 + " 2"]
    ) == [2]
    assert evaluate_column_function(
        spark, markup.strip_html, [f"<style>{body}</style>a<p {body}>"]
    ) == [" a "]
    assert evaluate_column_function(
        spark, rendering.visible_text, [f"<p {'a=b ' * 300_000}>end"]
    ) == ["end"]


def test_many_unclosed_tags_do_not_take_quadratic_time(spark):
    count = 200_000
    texts = ["<!-- >" * count, "<script>" * count, ">" + "<a " * count]
    assert evaluate_column_function(spark, markup.strip_html, texts) == [
        " " * count,
        " " * count,
        texts[2],
    ]


def test_token_ids_get_bos_eos_padding_and_mask(spark):
    def pad_and_mask(token_ids):
        with_bos_eos = sequences.truncate_and_add_bos_eos(token_ids, 5)
        return F.array(
            sequences.pad(with_bos_eos, 5), sequences.padding_mask(with_bos_eos, 5)
        )

    assert evaluate_column_function(
        spark, pad_and_mask, [[0], [4, 5, 6, 7], None], "array<int>"
    ) == [
        [[2, 0, 3, 0, 0], [1, 1, 1, 0, 0]],
        [[2, 4, 5, 6, 3], [1, 1, 1, 1, 1]],
        [[2, 3, 0, 0, 0], [1, 1, 0, 0, 0]],
    ]


def test_sparse_counts(spark):
    assert evaluate_column_function(
        spark, sequences.sparse_counts, [[9, 1, 9, 0, 9], None], "array<int>"
    ) == [
        {"token_ids": [0, 1, 9], "token_counts": [1, 1, 3]},
        {"token_ids": [], "token_counts": []},
    ]


def test_related_word_forms_share_a_stem(spark):
    forms_by_lang_stem = {
        ("en", "run"): "run runs running runner",
        ("en", "class"): "class classes",
        ("en", "stud"): "study studies studied",
        ("en", "is"): "is",
        ("en", "use"): "use uses used using",
        ("en", "agr"): "agree agreed agreeing",
        ("en", "mother"): "mother mothers",
        ("en", "moth"): "moth moths",
        ("en", "corner"): "corner cornered",
        ("en", "earl"): "early",
        ("en", "string"): "string strings",
        ("fr", "chant"): "chanter chantons chantaient chanteuses chantées",
        ("de", "freund"): "freund freunde freundlichen freundschaften",
        ("es", "habl"): "hablar hablamos hablaron hablando hablo",
        ("ru", "книг"): "книга книги книгами",
        ("xx", "running"): "running",
        (None, "running"): "running",
    }
    rows = [
        (word, *lang_stem)
        for lang_stem, forms in forms_by_lang_stem.items()
        for word in forms.split()
    ]
    words_df = make_df(spark, rows, "word string, lang string, expected string")
    assert tuples(words_df.select("word", stem("word", "lang"))) == tuples(
        words_df.drop("lang")
    )


def test_subsequence_matching_agrees_with_brute_force(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("aA🙂\n.", k=rng.randrange(8))) for _ in range(150)]
    needles = sorted({"".join(rng.choices("aA🙂\n.", k=n % 4)) for n in range(40)})

    def enumerate_subsequences(haystack):
        masks = range(2 ** len(haystack))
        return {
            "".join(c for i, c in enumerate(haystack) if mask >> i & 1)
            for mask in masks
        }

    def match_individually(column):
        conditions = [
            subsequence.is_subsequence(F.lit(needle), column) for needle in needles
        ]
        return F.array_compact(
            F.array(
                [F.when(condition, index) for index, condition in enumerate(conditions)]
            )
        )

    def match_in_bulk(column):
        return subsequence.find_matching_needles(column, needles)

    expected = [
        [needles.index(n) for n in sorted(enumerate_subsequences(t) & {*needles})]
        for t in texts
    ]
    assert evaluate_column_function(spark, match_individually, [*texts, None]) == [
        *expected,
        [],
    ]
    assert evaluate_column_function(spark, match_in_bulk, [*texts, None]) == [
        *expected,
        [],
    ]


def test_long_needles_are_matched_in_full(spark):
    needles = ["ab" * 500, "ab" * 50_000, "ab" * 50_000 + "a"]
    texts = ["a-b" * 50_000]
    assert evaluate_column_function(
        spark, lambda t: subsequence.find_matching_needles(t, needles), texts
    ) == [[0, 1]]
    matches = evaluate_column_function(
        spark, lambda n: subsequence.is_subsequence(n, F.lit(texts[0])), needles
    )
    assert matches == [True, True, False]
