"""Parse possibly malformed HTML into a tree of block elements and their paragraphs."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Containers group paragraphs. Any block element starts a new paragraph.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend"
        " li menu ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
# Void elements, and elements whose content is not prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncates decimal entities: int() rejects thousands of digits, and eight already exceed the Unicode range.
_DECIMAL_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Block:
    """A block element. ``level`` is its index in the parser's stack of open elements."""

    tag: str
    attributes: dict[str, str]
    parent: "Block | None"
    level: int


class Paragraph(NamedTuple):
    """Text between two block boundaries, with entities decoded and whitespace collapsed."""

    block: Block
    text: str
    link_chars: int
    n_links: int


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    is_silent: bool
    is_link: bool


class PageTree(HTMLParser):
    """A parsed page, with ``blocks`` in document order (root first) and its visible ``paragraphs``.

    Inline elements whose attributes satisfy ``should_skip`` are omitted, except inside ``pre`` or
    ``code``. ``title`` is the text of the page's title element.
    """

    def __init__(
        self, html: str, should_skip: Callable[[dict[str, str]], bool]
    ) -> None:
        super().__init__()
        self._unwanted = should_skip
        self.blocks = [Block("body", {}, None, 0)]
        self.paragraphs: list[Paragraph] = []
        self.title = ""
        self._open = [_OpenElement("body", self.blocks[0], False, False)]
        self._n_open = Counter()
        self._run = []
        self._link_chars = 0
        self._n_links = 0
        # Browsers treat marked sections ("<![") as comments, but some HTMLParser versions reject them.
        self.feed(_DECIMAL_ENTITY_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
        self.close()
        self._end_paragraph()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
            while (
                self._open[-1].block.tag in _IMPLIED_END_TAGS.get(tag, {"p"})
                and not self._in_widget()
            ):
                self._close_from(self._open[-1].block.level)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        _, block, is_skipped, is_link = self._open[-1]
        if tag in _BLOCK_TAGS:
            block = Block(tag, attributes, block, len(self._open))
            self.blocks.append(block)
        elif attributes and not (self._n_open["pre"] or self._n_open["code"]):
            is_skipped = is_skipped or self._unwanted(attributes)
        is_skipped = is_skipped or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        is_link = is_link or (tag == "a" and "href" in attributes)
        self._open.append(_OpenElement(tag, block, is_skipped, is_link))
        self._n_open[tag] += 1
        self._n_links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
        if self._n_open[tag]:
            levels = reversed(range(len(self._open)))
            self._close_from(
                next(level for level in levels if self._open[level].tag == tag)
            )

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_silent:
            self._run.append(data)
            self._link_chars += current.is_link and len(data.strip())
        elif current.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def _in_widget(self) -> bool:
        return self._open[-1].is_silent and any(
            self._n_open[tag] for tag in _NON_TEXT_TAGS
        )

    def _close_from(self, level: int) -> None:
        if level <= self._open[-1].block.level:
            self._end_paragraph()
        while len(self._open) > level:
            self._n_open[self._open.pop().tag] -= 1

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._link_chars, len(text))
            self.paragraphs.append(
                Paragraph(self._open[-1].block, text, link_chars, self._n_links)
            )
        self._run, self._link_chars, self._n_links = [], 0, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
