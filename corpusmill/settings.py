"""Settings for the cleaning and tokenization jobs, and settings file I/O."""

import json
import tomllib
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, fields

from pyspark.sql import SparkSession

from corpusmill import schemas
from corpusmill.sources import files

DEFAULT_SEED = 42
MAX_VOCAB_SIZE = 2_000_000


def _require_choice(name: str, value: object, choices: Collection) -> None:
    if value not in choices:
        raise ValueError(f"Unknown {name}: {value!r}. Choose from {list(choices)}.")


def _require_range(
    name: str, value: float, low: float, high: float = float("inf")
) -> None:
    if not low <= value <= high:
        raise ValueError(f"{name} must lie between {low} and {high}, not at {value!r}.")


@dataclass(frozen=True)
class RawDataSettings:
    """Location, format and schema of the raw corpus. ``drop_repeats`` deduplicates rows by key."""

    path: str
    file_format: str = "parquet"
    schema: str = schemas.RAW_TEXTS
    drop_repeats: bool = True


@dataclass(frozen=True)
class ColumnSettings:
    """Column names of the corpus.

    ``target`` is the second text of a pair. Rows with the same value in the optional ``group``
    column, such as a thread id, are always assigned to the same split.
    """

    key: str = "text_id"
    text: str = "raw_text"
    lang: str = "lang"
    label: str = "class_label"
    target: str = "target_text"
    group: str | None = None

    @property
    def split_key(self) -> str:
        """The column that determines a row's split."""
        return self.group or self.key


@dataclass(frozen=True)
class WordTablePaths:
    """Paths to word lookup tables, in Parquet or ``StoredTable`` format.

    Each is required only by the step that uses it. If ``stop_words`` is unset, Spark's built-in
    stop word lists are used.
    """

    stop_words: str | None = None
    lexicon: str | None = None
    suffix_rules: str | None = None
    word_forms: str | None = None


@dataclass(frozen=True)
class OutputPaths:
    """Output directories. Any path left unset defaults to ``<root>/<field name>``."""

    root: str
    clean_data: str = ""
    stop_words: str = ""
    frequent_words: str = ""
    label_encoder: str = ""
    one_hot_encoder: str = ""
    word_tables: str = ""
    vocabulary: str = ""
    vectorizer: str = ""
    datasets: str = ""
    models: str = ""
    reports: str = ""

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("folders.root must name a folder")
        for name, path in asdict(self).items():
            if not path:
                object.__setattr__(self, name, files.join(self.root, name))


@dataclass(frozen=True)
class SplitSettings:
    """Split ratios: test gets ``test_ratio`` of the corpus and val gets ``val_ratio`` of the rest.

    By default a row's split depends only on its key. With ``stratify``, the ratios are exact for
    every label, but adding rows can move existing rows to another split.
    """

    test_ratio: float = 0.2
    val_ratio: float = 0.2
    seed: int = DEFAULT_SEED
    stratify: bool = False

    def __post_init__(self) -> None:
        _require_range("test_ratio", self.test_ratio, 0, 1)
        _require_range("val_ratio", self.val_ratio, 0, 1)


@dataclass(frozen=True)
class CleaningSteps:
    """Options for each cleaning step, listed in execution order.

    To disable them, leave ``keep_tags`` empty, set ``frequent_words`` to 0 and ``rebalance`` to
    None. Steps that drop or replace words rejoin the text with single spaces, so
    ``normalize_whitespace=False`` preserves the original spacing only if those are disabled too.

    ``html_method`` strips markup ``"once"``, ``"repeatedly"`` to handle escaped markup, or keeps
    only the text ``"visible"`` in a browser. ``stem_words`` skips words that were replaced.
    """

    strip_html: bool = True
    html_method: str = "once"
    nfkc: bool = False
    lower_case: bool = True
    fold_accents: bool = False
    numbers: str = "remove"
    remove_punctuation: bool = True
    normalize_whitespace: bool = True
    keep_tags: tuple[str, ...] = ()
    remove_stop_words: bool = True
    replace_words: bool = False
    stem_words: bool = False
    frequent_words: int = 10
    add_special_tokens: bool = True
    encode_labels: bool = True
    one_hot: bool = True
    rebalance: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "keep_tags", tuple(self.keep_tags))
        _require_choice(
            "html_method", self.html_method, ("once", "repeatedly", "visible")
        )
        _require_choice("numbers", self.numbers, ("remove", "mask", "keep"))
        _require_choice("rebalance", self.rebalance, (None, "under", "over", "weights"))
        _require_range("frequent_words", self.frequent_words, 0, MAX_VOCAB_SIZE)

    def word_tables(self) -> list[str]:
        """Return the names of the word tables required by the enabled steps."""
        is_required = {
            "lexicon": self.keep_tags,
            "suffix_rules": self.keep_tags,
            "stop_words": self.remove_stop_words,
            "word_forms": self.replace_words,
        }
        return [name for name in is_required if is_required[name]]


@dataclass(frozen=True)
class TokenizerSettings:
    """Tokenizer options. The vocabulary size and sequence lengths include the reserved tokens.

    With ``plain_words``, text is lowercased and also split on punctuation and digits. Otherwise
    it is split on whitespace only, with no normalization.
    """

    vocab_size: int = 20_000
    min_count: int = 1
    input_length: int = 150
    target_length: int = 50
    plain_words: bool = False

    def __post_init__(self) -> None:
        _require_range("vocab_size", self.vocab_size, 4, MAX_VOCAB_SIZE)
        _require_range("min_count", self.min_count, 1)
        _require_range("input_length", self.input_length, 2)
        _require_range("target_length", self.target_length, 2)


@dataclass(frozen=True)
class BatchSettings:
    """Batching and shuffling options.

    The train split is shuffled globally (``"full"``) or through a shuffle buffer of
    ``buffer_size`` rows (``"buffer"``). ``n_shards`` applies when train is written once per epoch,
    with one shard per parallel data loader.
    """

    batch_size: int = 32
    buffer_size: int = 64
    shuffle: str = "full"
    drop_remainder: bool = False
    n_shards: int = 8
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        _require_range("batch_size", self.batch_size, 1)
        _require_range("buffer_size", self.buffer_size, 1)
        _require_range("n_shards", self.n_shards, 1)
        _require_choice("shuffle", self.shuffle, ("full", "buffer"))


@dataclass(frozen=True)
class Settings:
    """All settings for a corpus. Each field maps to one section of the settings file."""

    raw_data: RawDataSettings
    folders: OutputPaths
    word_tables: WordTablePaths = WordTablePaths()
    columns: ColumnSettings = ColumnSettings()
    split: SplitSettings = SplitSettings()
    cleaning: CleaningSteps = CleaningSteps()
    tokenizer: TokenizerSettings = TokenizerSettings()
    batching: BatchSettings = BatchSettings()

    def __post_init__(self) -> None:
        if (
            self.cleaning.rebalance or self.split.stratify
        ) and not self.raw_data.drop_repeats:
            raise ValueError(
                "Rebalancing and stratifying need unique keys; set drop_repeats."
            )
        if self.split.stratify and self.columns.group:
            raise ValueError(
                "A split cannot both keep groups whole and give labels exact shares."
            )

    @property
    def train_key(self) -> list[str]:
        """The unique key of the prepared train split, including ``copy_no`` when oversampling."""
        return [
            self.columns.key,
            *(["copy_no"] if self.cleaning.rebalance == "over" else []),
        ]

    @classmethod
    def from_dict(cls, sections: Mapping[str, Mapping]) -> "Settings":
        """Build settings from nested mappings. Unknown sections or keys raise ``ValueError``."""
        section_types = {field.name: field.type for field in fields(cls)}
        for section, values in sections.items():
            _require_choice("section", section, section_types)
            valid_names = [field.name for field in fields(section_types[section])]
            for name in values:
                _require_choice(f"setting in {section}", name, valid_names)
        return cls(
            **{
                section: section_types[section](**values)
                for section, values in sections.items()
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Settings":
        """Read a JSON, TOML or YAML settings file from any file system that Spark supports."""
        text = files.read_text(spark, path)
        if path.endswith(".toml"):
            return cls.from_dict(tomllib.loads(text))
        if path.endswith((".yaml", ".yml")):
            return cls.from_dict(_parse_yaml(text))
        return cls.from_dict(json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings, including defaults, to a JSON file that ``load`` can read."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))


def _parse_yaml(text: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML settings need PyYAML; JSON and TOML need nothing."
        ) from error
    return yaml.safe_load(text)
