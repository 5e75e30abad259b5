"""DuckDB expressions and CTEs shared by the reference SQL.

They are written from the specification and reuse none of the Spark code's constants, so a bug in
either implementation shows up as a mismatch.
"""

WHITESPACE_CHARS = r"\t\n\x0B\f\r\x{85}\p{Z}"

_MARKUP_PATTERN = (
    r"(?is)<!--.*?-->"
    rf"|<script[{WHITESPACE_CHARS}/>].*?</script[{WHITESPACE_CHARS}]*>"
    rf"|<style[{WHITESPACE_CHARS}/>].*?</style[{WHITESPACE_CHARS}]*>"
    r"|<(?-i:[a-zA-Z/!?])[^>]*>"
)
# Common HTML entities and their code points. The ampersand goes last to avoid double decoding.
_HTML_ENTITIES = {
    "lt": 60,
    "gt": 62,
    "quot": 34,
    "apos": 39,
    "#39": 39,
    "copy": 169,
    "middot": 183,
    "nbsp": 160,
    "amp": 38,
}


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's built-in mishandles dotted I and final sigma."""
    final_sigma_expr = (
        rf"regexp_replace({text}, '([\p{{Lu}}\p{{Ll}}])Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma_expr}, 'İ', 'i' || chr(775)))"


def split_words(text: str) -> str:
    """Build SQL that splits text into a list of words on whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def plain_words(text: str) -> str:
    """Build SQL that lowercases text and splits it on whitespace, punctuation, symbols and digits."""
    return rf"regexp_extract_all({lower(text)}, '[^{WHITESPACE_CHARS}\p{{P}}\p{{S}}\p{{Nd}}]+')"


def joined(words_expr: str) -> str:
    """Build SQL that joins words with spaces, giving '' for an empty list and null for null."""
    return f"if({words_expr} IS NULL, NULL, coalesce(array_to_string({words_expr}, ' '), ''))"


def strip_html(text: str) -> str:
    """Build SQL that strips HTML markup and decodes common entities."""
    stripped_expr = f"regexp_replace({text}, '{_MARKUP_PATTERN}', ' ', 'g')"
    for entity, code_point in _HTML_ENTITIES.items():
        stripped_expr = f"replace({stripped_expr}, '&{entity};', chr({code_point}))"
    return stripped_expr


def assign_split_sql(key: str) -> str:
    """Build SQL that assigns a key to the train, val or test split by its hash."""
    hash_expr = f"('0x' || substr(md5('42:split:' || {key}), 1, 8))::BIGINT"
    return f"if({hash_expr} < 858993459, 'test', if({hash_expr} < 1546188226, 'val', 'train'))"


def explode_words_sql(table: str) -> str:
    """Build a subquery that explodes ``words`` into one row per ``word`` with its 1-based ``position``."""
    return f"""(
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS position
        FROM {table}
    )"""


def numbered_texts_cte(words_expr: str) -> str:
    """Build the ``texts`` CTE: every raw row with a unique ``row_id`` and a ``words`` list."""
    return f"""texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, text_id, lang, {words_expr} AS words FROM raw_texts
    )"""


def window_start(timestamp_expr: str, window_seconds: int) -> str:
    """Build SQL for the start of the epoch-aligned tumbling window that contains a timestamp."""
    return f"time_bucket(INTERVAL {window_seconds} SECOND, {timestamp_expr}, TIMESTAMPTZ '1970-01-01 00:00:00+00')"


TEXTS_CTE = f"texts AS (SELECT DISTINCT *, {assign_split_sql('text_id')} AS split FROM raw_texts)"

STOP_WORDS_CTE = f"""stops AS (
    SELECT DISTINCT lang, unnest({plain_words("word")}) AS word FROM stop_words
)"""

VALID_NAME_EXPR = """coalesce(
    regexp_full_match(bucket_name, '[a-z0-9][a-z0-9.-]{1,61}[a-z0-9]')
    AND list_bool_and(
        [strlen(p) BETWEEN 1 AND 255 AND p NOT IN ('.', '..') FOR p IN split(object_name, '/')]
    ),
    false
)"""

STORE_CTES = f"""valid AS (
    SELECT DISTINCT *, octet_length(payload) AS n_bytes
    FROM uploads WHERE payload IS NOT NULL AND {VALID_NAME_EXPR}
), store AS (
    SELECT DISTINCT ON (bucket_name, object_name) *
    FROM valid ORDER BY uploaded_at DESC, upload_id DESC
)"""
