"""Tests that lookups and joins return the same results whether the table is inlined or joined."""

import pytest
from pyspark.sql import functions as F

from corpusmill import workspace
from corpusmill.operators import patterns
from corpusmill.operators.joins import salted_join, with_group_size
from corpusmill.operators.labels import LabelEncoder, OneHotEncoder
from corpusmill.operators.lookup import Lookup
from corpusmill.operators.tagging import Tagger, fit_suffix_rules
from corpusmill.operators.word_lists import FrequentWords, StopWords, WordForms
from corpusmill.sources.stored_table import StoredTable
from tests.support import with_read_counter, make_df, plan_of, tuples

WORD_LISTS_SCHEMA = "lang string, words array<string>"


@pytest.mark.usefixtures("either_lookup")
class TestEitherWay:
    def test_preserves_order_duplicates_and_nulls(self, spark):
        lookup_df = make_df(
            spark, [("a", 1), ('"\\\n', 2), ("", 3), (None, 4)], "word string, n int"
        )
        rows = [(["a", "zz", None, "a", '"\\\n', ""],)] * 2 + [([],), (None,)]
        result_df = Lookup(lookup_df, ["word"], "n").attach_each(
            make_df(spark, rows, "words array<string>"),
            "words",
            lambda word: [word],
            "words",
        )
        assert tuples(result_df) == [(None,), ([],), *[([1, None, None, 1, 2, 3],)] * 2]

    def test_removes_stop_words_per_language(self, spark):
        stop_words = StopWords.from_list(
            make_df(spark, [("THE", "en")] * 2, "stop_words")
        )
        words = ["The", "cat", "the,", "the", "cat"]
        df = make_df(
            spark, [("en", words), ("fr", words), (None, words)], WORD_LISTS_SCHEMA
        )
        filtered_rows = tuples(stop_words.remove(df, "words", "lang"))
        assert filtered_rows == [
            (None, words),
            ("en", ["cat", "the,", "cat"]),
            ("fr", words),
        ]

    def test_frequent_words_break_ties_by_code_point(self, spark):
        fitted = FrequentWords.fit(
            make_df(spark, [("en", list("bAbac"))], WORD_LISTS_SCHEMA), "words", 1
        )
        val = make_df(spark, [("en", list("abAcc"))], WORD_LISTS_SCHEMA)
        assert tuples(fitted.remove(val, "words")) == [("en", list("bcc"))]

    def test_lexicon_takes_precedence_over_longest_suffix(self, spark):
        lexicon = [("Fly", "en", "VERB"), ("fly", "en", "NOUN"), ("zz", "en", None)]
        rules = [
            ("y", "en", "ADJ"),
            ("LY", "en", "ADV"),
            ("", "en", "NOUN"),
            ("z", "fr", "VERB"),
        ]
        tagger = Tagger(
            make_df(spark, lexicon, "lexicon"), make_df(spark, rules, "suffix_rules")
        )
        df = make_df(
            spark, [("en", ["FLY", "slowly", "icy", "y", "zz"])], WORD_LISTS_SCHEMA
        )
        tags = tagger.tag(df, "words", "lang", "tags").first()["tags"]
        assert tags == ["NOUN", "ADV", "ADJ", "ADJ", "X"]

    @pytest.mark.parametrize(
        ("kind", "a", "b", "z"), [("string", "ｚ", "𐐀", ""), ("int", 9, 10, 0)]
    )
    def test_assigns_label_ids_in_ascending_order(self, spark, folder, kind, a, b, z):
        train = make_df(spark, [(b,), (a,), (b,), (None,)], f"label {kind}")
        df = make_df(spark, list(enumerate([a, b, z, None])), f"n int, label {kind}")
        LabelEncoder.fit(train, "label").save(folder)
        encoder = LabelEncoder.load(spark, folder)
        df = encoder.decode(encoder.encode(df, "label"), "label_id", "decoded")
        assert tuples(OneHotEncoder.fit(train, "label").encode(df, "label")) == [
            (0, a, 0, a, [1, 0]),
            (1, b, 1, b, [0, 1]),
            (2, z, -1, None, [0, 0]),
            (3, None, None, None, [0, 0]),
        ]


def test_tags_with_joined_lexicon_and_inlined_suffix_rules(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SMALL_TABLE_ROWS", 1)
    lexicon = make_df(spark, [("fly", "en", "NOUN"), ("go", "en", "VERB")], "lexicon")
    tagger = Tagger(lexicon, make_df(spark, [("ly", "en", "ADV")], "suffix_rules"))
    df = make_df(
        spark, [("en", ["fly", "slowly", "zz", "go"] * 20_000)], WORD_LISTS_SCHEMA
    )
    assert (
        tagger.tag(df, "words", "lang", "t").first().t
        == ["NOUN", "ADV", "X", "VERB"] * 20_000
    )


def test_inlines_only_tables_within_size_limits(spark):
    def is_inline(n_rows, key_length):
        key = F.lpad(F.col("id").cast("string"), key_length, "0").alias("key")
        return Lookup(spark.range(n_rows).select(key, "id"), ["key"], "id").is_inline()

    assert is_inline(0, 8)
    assert is_inline(workspace.SMALL_TABLE_ROWS, 8)
    assert not is_inline(workspace.SMALL_TABLE_ROWS + 1, 8)
    assert not is_inline(workspace.SMALL_TABLE_BYTES // 1000, 1000)
    assert not is_inline(1, 60_000)


def test_inlined_lookup_has_short_plan_without_shuffle_or_python_udf(spark):
    small_lookup, large_lookup = (
        Lookup(spark.range(n), ["id"], F.col("id") + 1) for n in (2_000, 10_000)
    )
    df = spark.range(5)
    scalar_df = small_lookup.attach(df, ["id"], "next")
    array_df = large_lookup.attach_each(df, F.array("id"), lambda item: [item], "next")
    for plan in map(plan_of, (scalar_df, array_df)):
        assert "Exchange" not in plan and "Python" not in plan
        assert len(plan) < 1000


def test_salted_join_preserves_all_rows_of_hot_key(spark):
    keys = ["hot"] * 500 + ["cold", "unlisted", None, None]
    df = make_df(spark, list(enumerate(keys)), "id int, key string")
    lookup_df = make_df(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], "key string, fact int"
    )
    joined_df = salted_join(df, lookup_df, ["key"], ["id"]).select("id", "fact")
    assert tuples(joined_df) == list(enumerate([1] * 500 + [2, None, None, None]))
    group_sizes_df = with_group_size(df, "key", ["id"], "n").select("id", "n")
    assert tuples(group_sizes_df) == list(enumerate([500] * 500 + [1, 1, 2, 2]))


def test_resolves_long_chains_and_flags_cycles(spark):
    chain = [(f"c{n}", "en", f"c{n + 1}") for n in range(130)]
    cycle = [(f"l{n}", "en", f"l{(n + 1) % 7}") for n in range(7)] + [
        ("in", "en", "l0")
    ]
    word_forms_df = make_df(spark, [*chain, *cycle, ("c5", "fr", "c6")], "word_forms")
    assert tuples(WordForms.from_table(word_forms_df).resolve_chains()) == sorted(
        [("en", f"c{n}", "c130", 130 - n, False) for n in range(130)]
        + [("en", word, None, None, True) for word, _, _ in cycle]
        + [("fr", "c5", "c6", 1, False)]
    )


def test_tagger_accepts_saved_suffix_rules(spark, folder):
    entries = [(f"{n}ly", "en", "ADV" if n else "NOUN") for n in range(20)]
    rules_table = StoredTable(spark, folder)
    rules_table.replace(fit_suffix_rules(make_df(spark, entries, "lexicon")))
    assert tuples(rules_table.read()) == [
        ("en", "ly", "ADV", 20, 0.95),
        ("en", "y", "ADV", 20, 0.95),
    ]
    tagger = Tagger(make_df(spark, [], "lexicon"), rules_table.read())
    tagged_df = tagger.tag(
        make_df(spark, [("en", ["newly", "new"])], WORD_LISTS_SCHEMA),
        "words",
        "lang",
        "t",
    )
    assert tagged_df.first()["t"] == ["ADV", "X"]


def test_matches_all_patterns_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(patterns, "NEEDLES_PER_BLOCK", 2)
    patterns_df = make_df(
        spark, [(n,) for n in ["abc", "axc", "", "d", "d", "q", None]], "needle string"
    )
    texts_df = make_df(
        spark,
        [(2, "ahbgdc"), (2, "ahbgdc"), (1, "d"), (0, None)],
        "id int, text string",
    )
    assert tuples(
        patterns.count_subsequence_matches(
            patterns_df, "needle", texts_df, "id", "text"
        )
    ) == [
        (None, 0, None),
        ("", 2, 1),
        ("abc", 1, 2),
        ("axc", 0, None),
        ("d", 2, 1),
        ("d", 2, 1),
        ("q", 0, None),
    ]


def test_joins_table_over_byte_limit_without_collecting_it(spark, monkeypatch):
    lookup_df = spark.range(50).select("id", F.repeat(F.lit("x"), 4_000).alias("value"))
    collected_tables = []
    to_arrow = type(lookup_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(workspace, "SMALL_TABLE_BYTES", 100_000)
    monkeypatch.setattr(type(lookup_df), "toArrow", spy_to_arrow)
    result_df = Lookup(lookup_df, ["id"], "value").attach(
        spark.range(49, 51), ["id"], "value"
    )
    assert sum(table.nbytes for table in collected_tables) < 4_000
    assert tuples(result_df) == [(49, "x" * 4_000), (50, None)]
    assert len(workspace.collect_if_small(lookup_df.filter("id < 20"))) == 20


def test_scalar_lookup_uses_broadcast_join_for_medium_table(spark):
    squares = Lookup(spark.range(5_000), ["id"], F.col("id") * F.col("id"))
    result_df = squares.attach(spark.range(4_999, 5_001), ["id"], "square")
    assert "BroadcastHashJoin" in plan_of(result_df)
    assert tuples(result_df) == [(4_999, 4_999**2), (5_000, None)]


@pytest.mark.parametrize("block", [2048, 300], ids=["one block", "several"])
def test_matches_many_patterns_in_single_scan(spark, monkeypatch, block):
    monkeypatch.setattr(patterns, "NEEDLES_PER_BLOCK", block)
    monkeypatch.setattr(patterns, "TEXT_BYTES_PER_BLOCK", 30)
    rows = [(1, "1-2-3-4"), (1, "1-2-3-4"), (2, "123"), (3, None)]
    texts_df, n_read = with_read_counter(make_df(spark, rows, "id int, text string"))
    patterns_df = make_df(spark, [(f"{n:03}",) for n in range(1000)], "needle string")
    counts = tuples(
        patterns.count_subsequence_matches(
            patterns_df, "needle", texts_df, "id", "text"
        )
    )
    assert len(counts) == 1000 and n_read.value == len(rows)
    matches = [row for row in counts if row[1]]
    assert matches == [("123", 2, 1), ("124", 1, 1), ("134", 1, 1), ("234", 1, 1)]
