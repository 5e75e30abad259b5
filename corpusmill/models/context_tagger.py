"""Unsupervised part-of-speech tagging of ambiguous words, based on their neighbours.

As in Kupiec, "Robust part-of-speech tagging using a hidden Markov model" (1992), a word is
represented by its ambiguity class: the set of tags allowed by the lexicon, or else by the suffix
rules. Spark aggregates the corpus into class bigram counts in one pass. The number of bigrams is
bounded by the tag set, so each language's model can then be fitted in a single small task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.lookup import Lookup, attach_first_match
from corpusmill.operators.tagging import UNKNOWN_TAG, SuffixTable
from corpusmill.workspace import materialize

# The universal tag set of Petrov, Das and McDonald (LREC 2012). A class is a bitmask of these tags.
TAGS = (
    "NOUN",
    "VERB",
    "ADJ",
    "ADV",
    "PRON",
    "DET",
    "ADP",
    "NUM",
    "CONJ",
    "PRT",
    ".",
    "X",
)
OPEN_CLASS_TAGS = ("NOUN", "VERB", "ADJ", "ADV")

_N_STATES = len(TAGS) + 1
_BOUNDARY_CLASS = 1 << len(TAGS)
# For each weight column, the bit offset within a packed context of the class used to look it up.
_CONTEXT_BIT_OFFSETS = {"own": 0, "next": _N_STATES, "prior": 2 * _N_STATES}
_SMOOTHING = 0.01
_MODEL_SCHEMA = "lang string, word_class int, next array<double>, own array<double>, prior array<double>"


def with_word_classes(
    df: DataFrame,
    words_col: str,
    lang_col: str,
    lexicon: DataFrame,
    suffix_rules: DataFrame,
) -> DataFrame:
    """Add the ambiguity ``classes`` of the lowercase words, padded with a boundary class each side.

    A word matched by neither table gets all open-class tags, or only ``X`` in an unknown language.
    """
    rules = suffix_rules.filter(F.col("suffix") != "").select("lang", "suffix", "tag")
    languages = lexicon.select("lang").union(rules.select("lang"))
    fallback_rules = languages.select(
        "lang", F.lit(""), F.explode(F.lit(list(OPEN_CLASS_TAGS)))
    )
    lexicon_lookup = Lookup(_classes(lexicon, "word"), ["word", "lang"], "word_class")
    suffix_table = SuffixTable(
        _classes(rules.union(fallback_rules), "suffix"), "word_class"
    )
    matched = attach_first_match(
        df,
        words_col,
        lambda word: [
            (lexicon_lookup, [word, lang_col]),
            *suffix_table.attempts(word, lang_col),
        ],
        "classes",
        lambda word, tag_mask: F.coalesce(
            tag_mask, F.lit(1 << TAGS.index(UNKNOWN_TAG))
        ),
    )
    boundary = F.array(F.lit(_BOUNDARY_CLASS))
    return matched.withColumn("classes", F.concat(boundary, "classes", boundary))


class ContextTagger:
    """Assigns each word its most likely allowed tag, given its two neighbours.

    Expects the output of ``with_word_classes``. For each language and class, ``model`` has three
    weights per tag: for the ``next`` word's tag, the word's ``own`` tag and the ``prior`` word's.
    """

    def __init__(self, model: DataFrame) -> None:
        self.model = model

    @classmethod
    def fit(cls, df: DataFrame, lang_col: str, iterations: int = 20) -> "ContextTagger":
        """Estimate tag transition and emission probabilities by expectation maximization."""
        n_bigrams = F.size("classes") - 1
        bigrams = F.arrays_zip(
            F.slice("classes", 1, n_bigrams), F.slice("classes", 2, n_bigrams)
        )
        counts = (
            df.select(
                F.col(lang_col).alias("lang"), F.inline(bigrams).alias("left", "right")
            )
            .groupBy("lang", "left", "right")
            .count()
        )
        model = counts.groupBy("lang").applyInArrow(
            lambda table: _fit_language(table, iterations), _MODEL_SCHEMA
        )
        return cls(materialize(model, "context-tagger"))

    def tag(self, df: DataFrame, lang_col: str, output_col: str) -> DataFrame:
        """Add each word's tag, and ``n_ambiguous``, the number of words with several allowed tags.

        A corpus has far fewer distinct contexts than words, so each is resolved once and looked up.
        """
        n_ambiguous = F.array_size(
            F.filter("classes", lambda tag_mask: F.bit_count(tag_mask) > 1)
        )
        df = df.withColumns(
            {output_col: _encode_contexts(F.col("classes")), "n_ambiguous": n_ambiguous}
        )
        contexts = df.select(
            F.col(lang_col).alias("lang"), F.explode_outer(output_col).alias("context")
        )
        ambiguous_contexts = contexts.distinct().filter(
            F.bit_count(_unpack_word_class("context", "own")) > 1
        )
        state_lookup = Lookup(
            self._decide(ambiguous_contexts), ["context", "lang"], "state"
        )

        def get_tag_name(context: Column, state: Column) -> Column:
            unambiguous_state = F.bit_count(context - 1)
            return F.get(F.lit(list(TAGS)), F.coalesce(state, unambiguous_state))

        return state_lookup.attach_each(
            df,
            output_col,
            lambda context: [context, lang_col],
            output_col,
            get_tag_name,
        )

    def _decide(self, contexts: DataFrame) -> DataFrame:
        """Return each context's most likely allowed ``state``. Unseen classes get a weight of 1."""
        state, likelihood = F.col("state"), F.lit(1.0)
        for weight_col in _CONTEXT_BIT_OFFSETS:
            class_weights = self.model.select("lang", "word_class", weight_col)
            contexts = contexts.withColumn(
                "word_class", _unpack_word_class("context", weight_col)
            )
            contexts = contexts.join(class_weights, ["lang", "word_class"], "left")
            likelihood *= F.coalesce(F.col(weight_col)[state], F.lit(1.0))
        return (
            contexts.withColumn("state", F.explode(F.lit(list(range(len(TAGS))))))
            .filter(F.getbit("context", state) == 1)
            .groupBy("lang", "context")
            .agg(F.min_by(state, F.struct(-likelihood, state)).alias("state"))
        )


def _classes(entries: DataFrame, key_col: str) -> DataFrame:
    tag_index = F.array_position(F.lit(list(TAGS)), F.col("tag")).cast("int") - 1
    bit_index = F.when(tag_index >= 0, tag_index).otherwise(TAGS.index(UNKNOWN_TAG))
    return (
        entries.filter(F.col("tag").isNotNull())
        .groupBy("lang", F.lower(key_col).alias(key_col))
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), bit_index)).alias(
                "word_class"
            )
        )
    )


def _encode_contexts(classes: Column) -> Column:
    """Pack each word's class and, if it is ambiguous, its neighbours' classes into one integer."""

    def pack_context(word_class: Column, position: Column) -> Column:
        left_bits = F.shiftleft(
            classes[position].cast("bigint"), _CONTEXT_BIT_OFFSETS["next"]
        )
        right_bits = F.shiftleft(
            classes[position + 2].cast("bigint"), _CONTEXT_BIT_OFFSETS["prior"]
        )
        return word_class + F.when(
            F.bit_count(word_class) > 1, left_bits + right_bits
        ).otherwise(0)

    return F.transform(F.slice(classes, 2, F.size(classes) - 2), pack_context)


def _unpack_word_class(context_col: str, weight_col: str) -> Column:
    return F.shiftright(context_col, _CONTEXT_BIT_OFFSETS[weight_col]).bitwiseAND(
        2**_N_STATES - 1
    )


def _fit_language(counts: pa.Table, iterations: int) -> pa.Table:
    """Fit one language's tag bigram probabilities and tag-to-class emission probabilities."""
    classes, class_indices = np.unique(
        [counts["left"], counts["right"]], return_inverse=True
    )
    observed = np.zeros((len(classes), len(classes)))
    observed[tuple(class_indices.reshape(2, -1))] = counts["count"]
    allowed = (classes[:, None] >> np.arange(_N_STATES)) & 1

    # Initialize from unambiguous words, which anchors each hidden state to its tag.
    unambiguous = allowed * (allowed.sum(axis=1, keepdims=True) == 1)
    transition_counts = unambiguous.T @ observed @ unambiguous
    emission_counts = (
        allowed
        * observed.sum(axis=1, keepdims=True)
        / allowed.sum(axis=1, keepdims=True)
    )
    for _ in range(iterations + 1):
        joint = (transition_counts + _SMOOTHING) / (
            transition_counts + _SMOOTHING
        ).sum()
        emission = (emission_counts + _SMOOTHING * allowed) / (
            emission_counts.sum(axis=0) + _SMOOTHING * len(classes)
        )
        observed_ratio = observed / (emission @ joint @ emission.T)
        transition_counts = joint * (emission.T @ observed_ratio @ emission)
        emission_counts = emission * (
            observed_ratio @ emission @ joint.T + observed_ratio.T @ emission @ joint
        )

    return pa.table(
        {
            "lang": pa.repeat(counts["lang"][0], len(classes)),
            "word_class": classes.astype(np.int32),
            "next": (emission @ joint).tolist(),
            "own": emission.tolist(),
            "prior": (emission @ joint.T / joint.sum(axis=1)).tolist(),
        }
    )
