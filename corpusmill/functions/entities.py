"""HTML entity decoding with native Spark expressions. Null input returns null."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column, once

# These match the text after the ampersand. Legacy names need no semicolon; the longest match wins.
_NUMERIC_ENTITY_PATTERN = r"\A#(?:[0-9]++|[xX][0-9a-fA-F]++);?"
_NAMED_ENTITY_PATTERN = r"\A[A-Za-z0-9]++;"
_LEGACY_ENTITY_PATTERN = rf"\A(?:{'|'.join(sorted((n for n in html5 if n[-1] != ';'), key=len, reverse=True))})"

_MAX_CODE_POINT = 0x10FFFF
_REPLACEMENT_CODE_POINT = 0xFFFD
# Browsers decode code points in the C1 control range as Windows-1252, where a mapping exists.
_C1_CONTROLS = range(0x80, 0xA0)
_C1_CP1252_CHARS = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in _C1_CONTROLS
)


def decode_entities(text: Column | str) -> Column:
    """Decode named, decimal and hexadecimal entities once, using HTML5's rules for text content."""
    text = as_column(text)

    def decode_segment(segment: Column, index: Column) -> Column:
        matches = F.array(
            *(
                F.regexp_extract(segment, pattern, 0)
                for pattern in (
                    _NUMERIC_ENTITY_PATTERN,
                    _NAMED_ENTITY_PATTERN,
                    _LEGACY_ENTITY_PATTERN,
                )
            )
        )

        def replace_entity(entity: Column) -> Column:
            is_numeric = entity.startswith("#")
            replacement = F.when(is_numeric, _decode_numeric_entity(entity)).otherwise(
                _decode_named_entity(entity)
            )
            return F.concat(replacement, F.substr(segment, F.length(entity) + 1))

        candidates = F.transform(F.array_remove(matches, ""), replace_entity)
        decoded = F.coalesce(
            F.get(F.array_compact(candidates), 0), F.concat(F.lit("&"), segment)
        )
        return F.when(index == 0, segment).otherwise(decoded)

    segments = F.transform(F.split(text, "&"), decode_segment)
    return F.when(text.contains("&"), F.array_join(segments, "")).otherwise(text)


def _decode_named_entity(name: Column) -> Column:
    """Return the characters for an entity name, or null if the name is unknown.

    The lookup table is bucketed by first letter because Spark map lookups are linear scans.
    """
    entities_by_letter = {}
    for entity_name, characters in html5.items():
        entities_by_letter.setdefault(entity_name[0], {})[entity_name] = characters
    lookup_json = json.dumps(
        entities_by_letter, ensure_ascii=False, separators=(",", ":")
    )
    return F.from_json(F.lit(lookup_json), "map<string, map<string, string>>")[
        name.substr(1, 1)
    ][name]


def _decode_numeric_entity(entity: Column) -> Column:
    def to_character(code_point: Column) -> Column:
        is_valid = code_point.between(1, _MAX_CODE_POINT) & ~code_point.between(
            0xD800, 0xDFFF
        )
        hex_code = F.lpad(
            F.hex(F.when(is_valid, code_point).otherwise(_REPLACEMENT_CODE_POINT)),
            8,
            "0",
        )
        unicode_char = F.decode(
            F.unhex(F.concat(F.lit("0000FEFF"), hex_code)), "UTF-32"
        )
        cp1252_char = F.lit(_C1_CP1252_CHARS).substr(
            (code_point - _C1_CONTROLS[0] + 1).cast("int"), F.lit(1)
        )
        return F.when(
            code_point.between(_C1_CONTROLS[0], _C1_CONTROLS[-1]), cp1252_char
        ).otherwise(unicode_char)

    # Eight significant digits exceed the maximum code point in either base, so ignore the rest.
    digits = F.regexp_extract(entity, r"\A#[xX]?0*+(\w{0,8})", 1)
    decimal = F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10)).otherwise(digits)
    return once(decimal.try_cast("bigint"), to_character)
