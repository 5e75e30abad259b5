"""Brute-force Python reference implementations of the steps that have no SQL equivalent."""

import csv
import hashlib
import io
import json
import unicodedata
from collections import Counter

import regex

FIELDS = ("text_id", "lang", "class_label", "raw_text")
BAD_RECORD = ("bad", None, None, None, None)

_WHITESPACE_CHARS = r"\t-\r\x85\p{Z}"
_MARKUP_PATTERN = regex.compile(
    rf"(?is)<!--.*?-->|<script[{_WHITESPACE_CHARS}/>].*?</script[{_WHITESPACE_CHARS}]*>"
    rf"|<style[{_WHITESPACE_CHARS}/>].*?</style[{_WHITESPACE_CHARS}]*>|<(?-i:[a-zA-Z/!?])[^>]*>"
)
_HTML_ENTITIES = dict(
    zip("lt gt amp quot apos #39 copy middot nbsp".split(), "<>&\"''©·\xa0")
)


def assign_split(key: object) -> str:
    hash_value = int(hashlib.md5(f"42:split:{key}".encode()).hexdigest()[:8], 16)
    return (
        "test"
        if hash_value < 858993459
        else "val" if hash_value < 1546188226 else "train"
    )


def split_words(text: str) -> list[str]:
    return regex.findall(f"[^{_WHITESPACE_CHARS}]+", text)


def plain_words(text: str | None) -> list[str]:
    return regex.findall(
        rf"[^{_WHITESPACE_CHARS}\p{{P}}\p{{S}}\p{{Nd}}]+", (text or "").lower()
    )


def strip_html(text: str) -> str:
    entity_pattern = f"&({'|'.join(_HTML_ENTITIES)});"
    return regex.sub(
        entity_pattern,
        lambda match: _HTML_ENTITIES[match[1]],
        _MARKUP_PATTERN.sub(" ", text),
    )


def nfkc(text: str) -> str:
    return unicodedata.normalize("NFKC", text)


def fold_accents(text: str) -> str:
    base_chars = [
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    ]
    return unicodedata.normalize("NFC", "".join(base_chars))


def build_min_value_lookup(entries) -> dict:
    """Map each language and lowercased key in ``(lang, key, value)`` triples to its minimum value."""
    non_null_entries = [
        (lang, key.lower(), value) for lang, key, value in entries if value is not None
    ]
    return {
        (lang, key): value
        for lang, key, value in sorted(non_null_entries, reverse=True)
    }


def drop_frequent_words_and_add_markers(
    rows: list[tuple[int, list[str] | None]],
) -> list[str | None]:
    """Drop the top ten training words from ``(text_id, words)`` pairs and add BOS/EOS markers."""
    counts = Counter(
        w for key, words in rows if assign_split(key) == "train" for w in words or []
    )
    frequent_words = sorted(counts, key=lambda word: (-counts[word], word))[:10]

    def build_text(words: list[str]) -> str:
        return " ".join(
            ["<bos>", *(word for word in words if word not in frequent_words), "<eos>"]
        )

    return [None if words is None else build_text(words) for _, words in rows]


def json_records(payload: bytes) -> list[tuple]:
    """Parse a JSON Lines payload and return the status and fields of each non-blank line."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse(line: str) -> tuple:
        try:
            record = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            return BAD_RECORD
        if not isinstance(record, dict) or not _is_valid_id(record.get("text_id")):
            return BAD_RECORD
        values = [
            None if record.get(name) is None else str(record[name])
            for name in FIELDS[1:]
        ]
        return "ok", record["text_id"], *values

    lines = regex.split("\r?\n", payload.decode(errors="replace"))
    return [parse(line) for line in lines if line.strip(" ")]


def csv_records(payload: bytes) -> list[tuple]:
    """Parse a CSV payload and return the status and fields of each record after the header."""

    def parse(fields: list[str]) -> tuple:
        text_id, *values = fields
        if (
            len(values) == 3
            and regex.fullmatch("[+-]?[0-9]+", text_id)
            and _is_valid_id(int(text_id))
        ):
            return "ok", int(text_id), *[value or None for value in values]
        return BAD_RECORD

    csv.field_size_limit(max(len(payload), csv.field_size_limit()))
    rows = [row for row in csv.reader(io.StringIO(payload.decode(), newline="")) if row]
    return [parse(fields) for fields in rows[1:]]


def _is_valid_id(value: object) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63
