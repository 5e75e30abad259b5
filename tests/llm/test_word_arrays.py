"""Test that vectorized tokenization and hashing match row-by-row processing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from corpusmill.llm.shingles import JaccardSimilarity
from corpusmill.llm.word_arrays import Words, build_byte_class_table, iter_chunk_slices
from tests.llm.samples import plain_words

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbÉé\x00 \n", max_size=40), max_size=8)


@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(
        pa.array(["cut off", *texts], pa.string())[1:],
        build_byte_class_table(rb"[^ \n]"),
    )
    expected = [plain_words(text, r"[^ \n]+") for text in texts]
    assert words.counts.tolist() == [len(row_words) for row_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@given(TEXTS_STRATEGY)
def test_shingles_are_independent_of_adjacent_rows(texts):
    def compute_shingle_sets(values):
        return [
            shingles.tolist()
            for shingles in JaccardSimilarity(3).sets(pa.array(values, pa.string()))
        ]

    assert compute_shingle_sets(texts) == [
        compute_shingle_sets([text])[0] for text in texts
    ]


@given(TEXTS_STRATEGY)
def test_chunk_slices_cover_each_row_exactly_once(texts):
    chunk_slices = iter_chunk_slices(pa.array(texts, pa.string()), 16)
    assert [
        text for chunk_slice in chunk_slices for text in texts[chunk_slice]
    ] == texts
