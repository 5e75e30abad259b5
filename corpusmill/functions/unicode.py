"""Unicode normalization that Spark has no built-in function for.

These are the only cleaning steps that use Python UDFs, and none is enabled by default. Texts are
transferred in Arrow batches, and null input returns null.
"""

import re
import unicodedata
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII = re.compile(r"[^\x00-\x7f]")


def nfkc(text: Column | str) -> Column:
    """Normalize to NFKC, mapping decomposed, full-width and ligature forms to standard ones."""
    return _transform_non_ascii(text, _nfkc)


def fold_accents(text: Column | str) -> Column:
    """Remove the nonspacing marks of every script, so that ``é`` becomes ``e``."""
    return _transform_non_ascii(text, _fold_accents)


def _transform_non_ascii(text: Column | str, func: Callable[[str], str]) -> Column:
    """Apply ``func``, which must be a no-op on ASCII, converting only non-ASCII texts to Python."""

    @F.arrow_udf("string")
    def transform_batch(texts: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
        transformed = pa.array(
            map(func, texts.filter(is_non_ascii).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, is_non_ascii, transformed)

    return transform_batch(text)


def _nfkc(text: str) -> str:
    return unicodedata.normalize("NFKC", text)


def _fold_accents(text: str) -> str:
    text = unicodedata.normalize("NFD", text)
    for character in set(_NON_ASCII.findall(text)):
        if unicodedata.category(character) == "Mn":
            text = text.replace(character, "")
    return unicodedata.normalize("NFC", text)
