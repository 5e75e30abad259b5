"""Visible text extraction from HTML pages. Null input returns null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import once
from corpusmill.functions.entities import decode_entities

# Raw text elements, whose content is not parsed as markup. Of these, only textarea is rendered.
_RAW_ELEMENTS = "iframe noembed noframes noscript script style textarea title".split()
# Block elements are rendered on their own lines; cell elements are space-separated within a line.
_BLOCK_ELEMENTS = """
    address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary
    table tr ul
""".split()
_CELL_ELEMENTS = "button img input td th".split()
# Void elements have no content. Items are implicitly closed by the next item with the same tag
# name, and lists are the containers of those items.
_VOID_ELEMENTS = (
    "area base br col embed hr img input link meta source track wbr".split()
)
_ITEM_ELEMENTS = "dd dt li option td th tr".split()
_LIST_ELEMENTS = "dl ol select table ul".split()

# Match a tag's attributes and closing bracket. A ">" inside a quoted value does not end the tag.
_ATTRIBUTE_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"|'[^']*+')?+"""
_TAG_TAIL_PATTERN = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE_PATTERN})*+>?"
_RAW_ELEMENT_PATTERN = rf"({'|'.join(_RAW_ELEMENTS)})(?=[\s/>]){_TAG_TAIL_PATTERN}(.*?)(?:</\1(?=[\s/>]){_TAG_TAIL_PATTERN}|\z)"
_TOKEN_PATTERN = (
    rf"(?is)<(?:!--(?:-?>|.*?(?:--!?>|\z))|{_RAW_ELEMENT_PATTERN}|/?[a-z]{_TAG_TAIL_PATTERN}|[/!?][^>]*+>?)"
    r"|(?:[^<]++|<(?![a-z/!?]))++"
)
_HIDDEN_ATTRIBUTE_PATTERN = (
    rf"(?is)\A<(?:[^>=\s]++|{_ATTRIBUTE_VALUE_PATTERN}|\s(?!hidden[\s=/>]))*+\shidden"
)
_OPEN_ATTRIBUTE_PATTERN = _HIDDEN_ATTRIBUTE_PATTERN.replace("hidden", "open")


def visible_text(html: Column | str) -> Column:
    """Extract the text that a browser would display, one line per block, ignoring CSS.

    Unlike ``strip_html``, this parses malformed markup as browsers do: a quoted ``>`` does not end
    its tag, an unclosed comment or script hides the rest of the page, inline tags do not split
    words, the title is excluded, and all entities are decoded. Templates, closed dialogs and
    ``hidden`` elements are omitted. Line breaks in ``pre`` and ``textarea`` are preserved.
    """
    tokens = F.transform(
        F.regexp_extract_all(html, F.lit(_TOKEN_PATTERN), 0), _parse_token
    )
    text = F.regexp_replace(
        once(tokens, _render_visible_tokens), r"[\t\x0B-\r\x{85}\p{Z}]+", " "
    )
    return F.btrim(F.regexp_replace(text, " ?\n[ \n]*", "\n"), F.lit(" \n"))


def _parse_token(source: Column, place: Column) -> Column:
    """Build a token struct. ``name`` is the tag name, empty for other markup and null for text."""
    name = F.lower(F.regexp_extract(source, r"\A</?([A-Za-z][^\s/>]*+)", 1))
    return F.struct(
        place.alias("place"),
        source.alias("source"),
        F.when(source.rlike(r"\A<[A-Za-z/!?]"), name).alias("name"),
        source.startswith("</").alias("is_end"),
    )


def _render_visible_tokens(tokens: Column) -> Column:
    def is_hidden(tag: Column) -> Column:
        is_closed_dialog = (tag["name"] == "dialog") & ~tag["source"].rlike(
            _OPEN_ATTRIBUTE_PATTERN
        )
        return (
            (tag["name"] == "template")
            | is_closed_dialog
            | tag["source"].rlike(_HIDDEN_ATTRIBUTE_PATTERN)
        )

    def render(spans: Column) -> Column:
        def render_token(token: Column) -> Column:
            name, source = token["name"], token["source"]

            def is_in_span(span_type: str) -> Column:
                return F.exists(
                    spans[span_type],
                    lambda span: token["place"].between(span[0], span[1]),
                )

            textarea_content = F.format_string(
                "\n%s\n", F.regexp_extract(source, f"(?is)<{_RAW_ELEMENT_PATTERN}", 2)
            )
            return (
                F.when(is_in_span("hidden"), "")
                .when(name.isNull() & is_in_span("pre"), source)
                .when(name.isNull(), F.replace(source, F.lit("\n"), F.lit(" ")))
                .when((name == "textarea") & ~is_hidden(token), textarea_content)
                .when(name.isin("br", *_BLOCK_ELEMENTS), "\n")
                .when(name.isin(_CELL_ELEMENTS), " ")
            )

        return F.array_join(
            F.transform(F.transform(tokens, render_token), decode_entities), ""
        )

    hidden_spans = _find_element_spans(tokens, is_hidden)
    pre_spans = _find_element_spans(tokens, lambda tag: tag["name"] == "pre")
    return once(F.struct(hidden_spans.alias("hidden"), pre_spans.alias("pre")), render)


def _find_element_spans(
    tokens: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the token index range of each outermost element whose start tag matches."""

    def opens_span(tag: Column) -> Column:
        has_content = ~tag["name"].isin("", *_VOID_ELEMENTS, *_RAW_ELEMENTS)
        return F.when(has_content & ~tag["is_end"], predicate(tag))

    def make_state(spans: Column, start_tag: Column, depth: Column | int) -> Column:
        return F.struct(
            spans.alias("found"), start_tag.alias("start"), F.lit(depth).alias("depth")
        )

    def append_span(acc: Column, end_index: Column) -> Column:
        return F.array_append(acc["found"], F.array(acc["start"]["place"], end_index))

    def next_state(acc: Column, tag: Column) -> Column:
        start_tag = acc["start"]
        depth = acc["depth"]
        is_end = tag["is_end"]
        is_item = start_tag["name"].isin(_ITEM_ELEMENTS)
        is_same_name = tag["name"] == start_tag["name"]
        changes_depth = F.when(is_item, tag["name"].isin(_LIST_ELEMENTS)).otherwise(
            is_same_name
        )
        closes_explicitly = (depth == 1) & is_same_name & is_end
        closes_implicitly = (
            (depth == 1) & is_item & (is_same_name | (changes_depth & is_end))
        )
        closes_implicitly |= (start_tag["name"] == "p") & tag["name"].isin(
            _BLOCK_ELEMENTS
        )
        initial_depth = F.when(opens_span(tag), 1).otherwise(0)
        return (
            F.when(depth == 0, make_state(acc["found"], tag, initial_depth))
            .when(closes_explicitly, make_state(append_span(acc, tag["place"]), tag, 0))
            .when(
                closes_implicitly,
                make_state(append_span(acc, tag["place"] - 1), tag, initial_depth),
            )
            .when(
                changes_depth,
                make_state(
                    acc["found"], start_tag, depth + F.when(is_end, -1).otherwise(1)
                ),
            )
            .otherwise(acc)
        )

    def finish(acc: Column) -> Column:
        return F.when(acc["depth"] > 0, append_span(acc, F.size(tokens))).otherwise(
            acc["found"]
        )

    initial_state = make_state(F.array().cast("array<array<int>>"), F.get(tokens, 0), 0)
    return F.when(
        F.exists(tokens, opens_span),
        F.aggregate(tokens, initial_state, next_state, finish),
    )
