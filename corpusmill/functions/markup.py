"""Functions for stripping HTML from text. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column, once
from corpusmill.functions.text import WHITE_SPACE

# Entities decoded by strip_html. The ampersand comes last to avoid double decoding.
COMMON_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&copy;": "\N{COPYRIGHT SIGN}",
    "&middot;": "\N{MIDDLE DOT}",
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&amp;": "&",
}

_TAG_NAME_END = f"(?=[{WHITE_SPACE}/>])"
_TAG_CLOSE = f"[{WHITE_SPACE}]*+>"
_MARKUP_PATTERN = rf"(?is)<(?:!--.*?-->|(script|style){_TAG_NAME_END}.*?</\1{_TAG_CLOSE}|[a-z/!?][^>]*+>)"

# Each pattern skips to its last closing delimiter, then matches the unclosed openers after it.
_UNCLOSED_MARKUP_PATTERNS = (
    r"(?s)(\A.*-->)|(<!)--++",
    rf"(?is)(\A.*</script{_TAG_CLOSE})|(<s)cript{_TAG_NAME_END}",
    rf"(?is)(\A.*</style{_TAG_CLOSE})|(<s)tyle{_TAG_NAME_END}",
)
_LONG_TEXT_BYTES = 16_384


def strip_html(text: Column | str) -> Column:
    """Replace each comment, script, style and tag with a space, then decode the common entities.

    An unclosed comment, script or style is treated as an ordinary tag, so the text after it is
    preserved. A ``<`` that does not start a tag is kept, as are tags produced by entity decoding.
    """
    text = as_column(text)
    stripped = (
        F.when(~text.contains(">"), text)
        .when(
            F.octet_length(text) > _LONG_TEXT_BYTES, _remove_markup_in_linear_time(text)
        )
        .otherwise(F.regexp_replace(text, _MARKUP_PATTERN, " "))
    )
    decoded = stripped
    for entity, character in COMMON_ENTITIES.items():
        decoded = F.replace(decoded, F.lit(entity), F.lit(character))
    return F.when(text.contains("&"), decoded).otherwise(stripped)


def strip_html_repeatedly(text: Column | str) -> Column:
    """Apply ``strip_html`` until the text stops changing, removing markup escaped to any depth.

    Returns a struct of the final ``text`` and ``n_passes``, the number of passes that changed it.
    Another pass is only needed after decoding an entity, which consumes a semicolon. The semicolon
    count therefore bounds the number of passes, so the loop can run as a per-row expression.
    """
    text = as_column(text)

    def make_state(current_text: Column, n_passes: Column) -> Column:
        return F.struct(current_text.alias("text"), n_passes.alias("n_passes"))

    def run_pass(acc: Column, pass_index: Column) -> Column:
        def next_state(stripped: Column) -> Column:
            return make_state(
                stripped, acc.n_passes + (stripped != acc.text).cast("int")
            )

        still_changing = acc.n_passes == pass_index
        return F.when(still_changing, once(strip_html(acc.text), next_state)).otherwise(
            acc
        )

    n_semicolons = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(";")))
    initial_state = make_state(text, F.when(text.isNotNull(), 0))
    return F.aggregate(F.sequence(F.lit(0), n_semicolons), initial_state, run_pass)


def _remove_markup_in_linear_time(text: Column) -> Column:
    """Remove markup like ``_MARKUP_PATTERN``, without scanning to the end for each unclosed opener.

    Text after the last ``>`` contains no markup and is left as is. In the rest, unclosed comments,
    scripts and styles are first rewritten as ordinary tags, which is how they are treated anyway.
    """
    tail = F.substring_index(text, ">", -1)
    head = F.left(text, F.length(text) - F.length(tail))
    for pattern in _UNCLOSED_MARKUP_PATTERNS:
        head = F.regexp_replace(head, pattern, "$1$2")
    return F.concat(F.regexp_replace(head, _MARKUP_PATTERN, " "), tail)
