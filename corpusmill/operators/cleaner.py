"""Single-pass text cleaning pipeline, fitted on the training set and applicable to any other data."""

import uuid
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import text as text_functions
from corpusmill.functions.markup import strip_html, strip_html_repeatedly
from corpusmill.functions.rendering import visible_text
from corpusmill.functions.stemming import stem
from corpusmill.functions.text import (
    BOS,
    EOS,
    extract_words,
    join_words,
    add_bos_eos,
    split_words,
)
from corpusmill.functions.unicode import fold_accents, nfkc
from corpusmill.operators.labels import LabelEncoder, OneHotEncoder, build_label_index
from corpusmill.operators.splitting import SPLIT_NAMES, TEST, Splits
from corpusmill.operators.tagging import Tagger, filter_by_tags
from corpusmill.operators.word_lists import FrequentWords, StopWords, WordForms
from corpusmill.session import run_concurrently
from corpusmill.settings import CleaningSteps, ColumnSettings, OutputPaths
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import materialize

CLEAN_PAIR_COLUMNS = ("clean_input", "clean_target")

_TEXT, _WORDS = "_text", "_words"

_HTML_METHODS = {
    "once": strip_html,
    "repeatedly": lambda text: strip_html_repeatedly(text)["text"],
    "visible": visible_text,
}


@dataclass(frozen=True)
class CleaningResources:
    """Manually maintained lookup tables. Each is required only if its cleaning step is enabled."""

    stop_words: DataFrame | None = None
    lexicon: DataFrame | None = None
    suffix_rules: DataFrame | None = None
    word_forms: DataFrame | None = None

    def require(self, name: str) -> DataFrame:
        """Return the named table, or raise ``ValueError`` if it was not provided."""
        table = getattr(self, name)
        if table is None:
            raise ValueError(f"The chosen cleaning steps need the table {name}.")
        return table


@dataclass(frozen=True)
class Cleaner:
    """The cleaning steps and their fitted state. A component is None if its step is disabled.

    Cleaning replaces the text column with ``clean_text`` and ``n_words``, adds ``label_id`` and
    ``one_hot``, and keeps every row and all other columns. A ``paired`` cleaner applies the same
    steps to the text and target columns, and replaces them with ``CLEAN_PAIR_COLUMNS``.
    """

    steps: CleaningSteps
    columns: ColumnSettings
    tagger: Tagger | None = None
    stop_words: StopWords | None = None
    word_forms: WordForms | None = None
    frequent_words: FrequentWords | None = None
    label_encoder: LabelEncoder | None = None
    one_hot_encoder: OneHotEncoder | None = None
    paired: bool = False

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        resources: CleaningResources,
        steps: CleaningSteps = CleaningSteps(),
        columns: ColumnSettings = ColumnSettings(),
    ) -> "Cleaner":
        """Fit the frequent-word list and the label encoders on ``train``."""
        unfitted = cls._from_tables(resources, steps, columns)
        return unfitted._fitted_on(unfitted._to_words(train))

    @classmethod
    def fit_transform(
        cls,
        train: DataFrame,
        resources: CleaningResources,
        steps: CleaningSteps = CleaningSteps(),
        columns: ColumnSettings = ColumnSettings(),
    ) -> tuple["Cleaner", DataFrame]:
        """Fit on ``train`` and clean it, running the expensive shared steps only once."""
        unfitted = cls._from_tables(resources, steps, columns)
        tokenized = unfitted._to_words(train)
        if steps.frequent_words:
            tokenized = unfitted._staged(tokenized)
        cleaner = unfitted._fitted_on(tokenized)
        return cleaner, cleaner._finish(tokenized)

    @classmethod
    def fit_splits(
        cls,
        df: DataFrame,
        split_col: str,
        resources: CleaningResources,
        steps: CleaningSteps = CleaningSteps(),
        columns: ColumnSettings = ColumnSettings(),
        paired: bool = False,
    ) -> tuple["Cleaner", Splits]:
        """Fit on train, clean train and val, and leave test raw, scanning ``df`` only once.

        ``split_col`` holds each row's split name and is dropped from the result.
        """
        unfitted = replace(cls._from_tables(resources, steps, columns), paired=paired)
        is_test = F.col(split_col) == TEST
        text_cols = unfitted._texts()
        raw_cols = {
            text_col: f"_raw_{clean_col}" for text_col, clean_col in text_cols.items()
        }
        masked = df.withColumns(
            {
                raw_cols[text_col]: F.when(is_test, F.col(text_col))
                for text_col in text_cols
            }
            | {text_col: F.when(~is_test, F.col(text_col)) for text_col in text_cols}
        )
        staged = unfitted._staged(unfitted._to_words(masked), by=split_col)
        train, val, test = (
            staged.filter(F.col(split_col) == name).drop(split_col)
            for name in SPLIT_NAMES
        )
        cleaner = unfitted._fitted_on(train)
        cleaned = (
            cleaner._finish(split_df.drop(*raw_cols.values()))
            for split_df in (train, val)
        )
        restored_cols = (
            F.col(raw_cols.get(name, name)).alias(name)
            for name in df.drop(split_col).columns
        )
        return cleaner, Splits(*cleaned, test.select(*restored_cols))

    def transform(self, df: DataFrame) -> DataFrame:
        """Clean ``df`` the same way as the training set, without changing the fitted state."""
        return self._finish(self._to_words(df))

    def without_encoders(self) -> "Cleaner":
        """Return a copy without the label encoders, for cleaning unlabelled data."""
        return replace(self, label_encoder=None, one_hot_encoder=None)

    def save(self, spark: SparkSession, paths: OutputPaths) -> None:
        """Save one table per component, so new data can be cleaned without the training set.

        Files from an earlier save in the same run are then deleted.
        """
        metadata = {
            "fit_id": uuid.uuid4().hex,
            "steps": asdict(self.steps),
            "columns": asdict(self.columns),
            "paired": self.paired,
        }
        state = self._state()
        empty_df = spark.range(0).limit(0)
        tables = _build_state_tables(spark, paths, self.steps)
        writes = (
            partial(tables[name].replace, state.get(name, empty_df), metadata)
            for name in tables
        )
        run_concurrently(spark, *writes)
        for table in tables.values():
            table.discard_superseded()

    @classmethod
    def load(cls, spark: SparkSession, paths: OutputPaths) -> "Cleaner":
        """Load a saved cleaner. Fails if a component is missing or comes from a different fit."""
        metadata = _load_table_metadata(
            "stop_words", StoredTable(spark, paths.stop_words)
        )
        steps = CleaningSteps(**metadata["steps"])
        state = {}
        for name, table in _build_state_tables(spark, paths, steps).items():
            if _load_table_metadata(name, table) != metadata:
                raise ValueError(
                    f"{table.folder} and the stop words stem from different fits."
                )
            state[name] = table.read()
        return cls(
            steps,
            ColumnSettings(**metadata["columns"]),
            (
                Tagger(state["lexicon"], state["suffix_rules"])
                if steps.keep_tags
                else None
            ),
            StopWords(state["stop_words"]) if steps.remove_stop_words else None,
            WordForms(state["word_forms"]) if steps.replace_words else None,
            FrequentWords(state["frequent_words"]) if steps.frequent_words else None,
            LabelEncoder(state["label_encoder"]) if steps.encode_labels else None,
            OneHotEncoder(state["one_hot_encoder"]) if steps.one_hot else None,
            metadata.get("paired", False),
        )

    @staticmethod
    def saved_fit_id(spark: SparkSession, paths: OutputPaths) -> str:
        """Return the saved fit ID, which changes whenever a cleaner is saved to these paths."""
        return _load_table_metadata("stop_words", StoredTable(spark, paths.stop_words))[
            "fit_id"
        ]

    @classmethod
    def _from_tables(
        cls, resources: CleaningResources, steps: CleaningSteps, columns: ColumnSettings
    ) -> "Cleaner":
        def get_normalized_table(name: str, *word_cols: str) -> DataFrame:
            table = resources.require(name)
            for column in word_cols if steps.fold_accents else ():
                table = _normalize_letters(table, column, steps)
            return table

        components = {}
        if steps.keep_tags:
            lexicon = get_normalized_table("lexicon", "word")
            components["tagger"] = Tagger(
                lexicon, get_normalized_table("suffix_rules", "suffix")
            )
        if steps.remove_stop_words:
            components["stop_words"] = normalize_stop_words(
                resources.require("stop_words"), steps
            )
        if steps.replace_words:
            forms = get_normalized_table("word_forms", "word", "replacement")
            components["word_forms"] = WordForms.from_table(forms)
        return cls(steps, columns, **components)

    def _fitted_on(self, train: DataFrame) -> "Cleaner":
        steps = self.steps

        def fit_frequent_words() -> FrequentWords | None:
            if not steps.frequent_words:
                return None
            documents = train.select(
                F.explode(F.array(*self._word_columns())).alias(_WORDS)
            )
            return FrequentWords.fit(
                documents, _WORDS, steps.frequent_words, steps.lower_case
            )

        def fit_classes() -> DataFrame | None:
            if not (steps.encode_labels or steps.one_hot):
                return None
            return build_label_index(train, self.columns.label)

        frequent_words, classes = run_concurrently(
            train.sparkSession, fit_frequent_words, fit_classes
        )
        return replace(
            self,
            frequent_words=frequent_words,
            label_encoder=LabelEncoder(classes) if steps.encode_labels else None,
            one_hot_encoder=OneHotEncoder(classes) if steps.one_hot else None,
        )

    def _texts(self) -> dict[str, str]:
        """Map each raw text column name to the name of the cleaned column that replaces it."""
        if self.paired:
            return dict(
                zip((self.columns.text, self.columns.target), CLEAN_PAIR_COLUMNS)
            )
        return {self.columns.text: "clean_text"}

    def _word_columns(self) -> list[str]:
        return [
            _temp_column_names(clean_col)[_WORDS]
            for clean_col in self._texts().values()
        ]

    def _staged(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Materialize ``df``, storing word arrays as joined strings, which are faster in Parquet."""
        word_cols = self._word_columns()
        joined = df.withColumns({name: join_words(name) for name in word_cols})
        materialized = materialize(joined, "words", by)
        return materialized.withColumns(
            {name: text_functions.split_joined_words(name) for name in word_cols}
        )

    def _to_words(self, df: DataFrame) -> DataFrame:
        """Run the steps that do not depend on fitted state."""
        for text_col, clean_col in self._texts().items():
            df = self._cut(df.withColumnRenamed(text_col, _TEXT)).withColumnsRenamed(
                _temp_column_names(clean_col)
            )
        return df

    def _cut(self, df: DataFrame) -> DataFrame:
        steps = self.steps
        lang = self.columns.lang
        is_lowercased = self.steps.lower_case
        if steps.strip_html:
            df = df.withColumn(_TEXT, _HTML_METHODS[steps.html_method](_TEXT))
        df = _normalize_letters(df, _TEXT, steps).withColumn(
            _WORDS, _tokenize(_TEXT, steps)
        )
        if not self._keeps_spacing():
            df = df.drop(_TEXT)
        if self.tagger:
            df = self.tagger.tag(df, _WORDS, lang, "_tags", is_lowercased)
            filtered_words = filter_by_tags(_WORDS, "_tags", steps.keep_tags)
            df = df.withColumn(_WORDS, filtered_words).drop("_tags")
        if self.stop_words:
            df = self.stop_words.remove(df, _WORDS, lang, is_lowercased)
        if self.word_forms:
            df = self.word_forms.replace(
                df, _WORDS, lang, _WORDS, is_lowercased, steps.stem_words
            )
            df = df.withColumn(_WORDS, split_words(join_words(_WORDS)))
        elif steps.stem_words:
            df = df.withColumn(
                _WORDS, F.transform(_WORDS, lambda word: stem(word, lang))
            )
        return df

    def _finish(self, df: DataFrame) -> DataFrame:
        """Run the steps that depend on fitted state."""
        for clean_col in self._texts().values():
            df = df.withColumnsRenamed(
                {temp: name for name, temp in _temp_column_names(clean_col).items()}
            )
            if self.frequent_words:
                df = self.frequent_words.remove(df, _WORDS, self.steps.lower_case)
            count_cols = {} if self.paired else {"n_words": F.array_size(_WORDS)}
            df = df.withColumns({clean_col: self._final_text(), **count_cols}).drop(
                _TEXT, _WORDS
            )
        if self.label_encoder:
            df = self.label_encoder.encode(df, self.columns.label)
        if self.one_hot_encoder:
            df = self.one_hot_encoder.encode(df, self.columns.label)
        return df

    def _final_text(self) -> Column:
        add_special_tokens = self.steps.add_special_tokens
        if not self._keeps_spacing():
            return join_words(add_bos_eos(_WORDS) if add_special_tokens else _WORDS)
        text = _replace_non_words(_TEXT, self.steps)
        return (
            F.concat(F.lit(f"{BOS} "), text, F.lit(f" {EOS}"))
            if add_special_tokens
            else text
        )

    def _keeps_spacing(self) -> bool:
        steps = self.steps
        changes_words = steps.word_tables() or steps.stem_words or steps.frequent_words
        return not (steps.normalize_whitespace or changes_words)

    def _state(self) -> dict[str, DataFrame]:
        state = {}
        if self.tagger:
            state |= {
                "lexicon": self.tagger.lexicon,
                "suffix_rules": self.tagger.suffix_rules,
            }
        if self.stop_words:
            state["stop_words"] = self.stop_words.entries
        if self.word_forms:
            state["word_forms"] = self.word_forms.rules
        if self.frequent_words:
            state["frequent_words"] = self.frequent_words.entries
        if self.label_encoder:
            state["label_encoder"] = self.label_encoder.classes
        if self.one_hot_encoder:
            state["one_hot_encoder"] = self.one_hot_encoder.classes
        return state


def normalize_stop_words(
    stop_list: DataFrame, steps: CleaningSteps = CleaningSteps()
) -> StopWords:
    """Normalize and tokenize stop words the same way as the texts, so that ``I'll`` still matches."""
    normalized = _normalize_letters(stop_list, "word", steps)
    tokens = normalized.select(
        "lang", F.explode(_tokenize("word", steps)).alias("word")
    )
    return StopWords.from_list(tokens)


def _temp_column_names(clean_col: str) -> dict[str, str]:
    """Map the working columns to the per-text names used between the pre-fit and post-fit steps."""
    return {name: f"{name}_{clean_col}" for name in (_TEXT, _WORDS)}


def _normalize_letters(df: DataFrame, text_col: str, steps: CleaningSteps) -> DataFrame:
    normalizers = (
        (steps.nfkc, nfkc),
        (steps.lower_case, F.lower),
        (steps.fold_accents, fold_accents),
    )
    for enabled, normalize in normalizers:
        if enabled:
            df = df.withColumn(text_col, normalize(text_col))
    return df


def _replace_non_words(text_col: str, steps: CleaningSteps) -> Column:
    result = F.col(text_col)
    if steps.numbers == "remove":
        result = text_functions.remove_numbers(result)
    elif steps.numbers == "mask":
        result = text_functions.mask_numbers(result)
    if steps.remove_punctuation:
        return text_functions.remove_punctuation(result)
    return (
        text_functions.remove_special_tokens(result)
        if steps.add_special_tokens
        else result
    )


def _tokenize(text_col: str, steps: CleaningSteps) -> Column:
    if steps.numbers == "remove" and steps.remove_punctuation:
        return extract_words(text_col)
    return split_words(_replace_non_words(text_col, steps))


def _build_state_tables(
    spark: SparkSession, paths: OutputPaths, steps: CleaningSteps
) -> dict[str, StoredTable]:
    """Return the four tables that every cleaner saves, plus any that the enabled steps require."""
    required = ("stop_words", "frequent_words", "label_encoder", "one_hot_encoder")
    optional = {
        name: StoredTable(spark, paths.word_tables, name)
        for name in steps.word_tables()
    }
    return optional | {
        name: StoredTable(spark, getattr(paths, name)) for name in required
    }


def _load_table_metadata(name: str, table: StoredTable) -> dict:
    metadata = table.notes()
    if not metadata:
        raise FileNotFoundError(f"The cleaner's table {name} is not in {table.folder}.")
    return metadata
