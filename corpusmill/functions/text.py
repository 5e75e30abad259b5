"""Word tokenization and character-level text cleaning. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column

# Each reserved token's index in this tuple is its token id.
RESERVED_TOKENS = PAD, UNK, BOS, EOS = "<pad>", "<unk>", "<bos>", "<eos>"

# Contents of regex character classes. The pictograph blocks are listed explicitly because the JVM
# does not recognize emoji that are newer than its own Unicode tables.
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
PUNCTUATION = r"\p{P}\p{S}\x{1F300}-\x{1FAFF}"
DIGIT = r"\p{Nd}"

_NUMBER_PATTERN = f"{DIGIT}++(?:[.,]{DIGIT}++)*+"
# The leading ASCII ranges are redundant, but let most characters skip the slow Unicode checks.
_WHITESPACE_TOKEN_PATTERN = f"[!-~[^{WHITE_SPACE}]]+"
_BARE_WORD_PATTERN = f"[a-z[^ -@[{WHITE_SPACE}{PUNCTUATION}{DIGIT}]]]+"


def split_words(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens, without normalizing them."""
    return F.regexp_extract_all(text, F.lit(_WHITESPACE_TOKEN_PATTERN), 0)


def extract_words(text: Column | str) -> Column:
    """Split text on whitespace, punctuation, symbols and decimal digits into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(_BARE_WORD_PATTERN), 0)


def plain_words(text: Column | str) -> Column:
    """Lowercase the text and extract its words, dropping punctuation, symbols and digits."""
    return extract_words(F.lower(text))


def join_words(words: Column | str) -> Column:
    """Join words with single spaces."""
    return F.array_join(words, " ")


def split_joined_words(text: Column | str) -> Column:
    """Split the output of ``join_words``. Much cheaper than tokenizing arbitrary text."""
    return F.when(as_column(text) == "", F.array()).otherwise(F.split(text, " "))


def count_words(words: Column | str) -> Column:
    """Return the length of a word array, or 0 if it is null."""
    return F.coalesce(F.array_size(words), F.lit(0))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def remove_punctuation(text: Column | str) -> Column:
    """Replace each punctuation mark and symbol, including emoji, with one space."""
    return F.regexp_replace(text, f"[{PUNCTUATION}]", " ")


def remove_numbers(text: Column | str) -> Column:
    """Replace each number, in any script, with one space. ``1,234.50`` counts as one number."""
    return F.regexp_replace(text, _NUMBER_PATTERN, " ")


def mask_numbers(text: Column | str, placeholder: str = "num") -> Column:
    """Replace each number with a placeholder word surrounded by spaces."""
    escaped = placeholder.replace("\\", r"\\").replace("$", r"\$")
    return F.regexp_replace(text, _NUMBER_PATTERN, f" {escaped} ")


def count_numbers(text: Column | str) -> Column:
    """Count the numbers in the text."""
    return F.regexp_count(text, F.lit(_NUMBER_PATTERN))


def drop_reserved_tokens(words: Column | str) -> Column:
    """Remove array elements that exactly match a reserved token."""
    for token in RESERVED_TOKENS:
        words = F.array_remove(words, token)
    return words


def add_bos_eos(words: Column | str) -> Column:
    """Wrap a word array in BOS and EOS tokens."""
    return F.concat(F.array(F.lit(BOS)), words, F.array(F.lit(EOS)))


def add_special_tokens(text: Column | str) -> Column:
    """Wrap text in BOS and EOS, first dropping reserved tokens that could be mistaken for them."""
    return join_words(add_bos_eos(drop_reserved_tokens(split_words(text))))


def remove_special_tokens(text: Column | str) -> Column:
    """Remove words that exactly match a reserved token, preserving all whitespace."""
    token_pattern = "|".join(RESERVED_TOKENS)
    return F.regexp_replace(
        text, f"(?=<)(?<![^{WHITE_SPACE}])(?:{token_pattern})(?![^{WHITE_SPACE}])", ""
    )
