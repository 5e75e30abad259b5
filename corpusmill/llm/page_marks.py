"""Markup heuristics that classify a page's blocks as boilerplate or content.

Boilerplate covers menus, headers, footers, sidebars, notices, adverts, forms and reader comments.
It is detected by tag, ARIA role or label, class or id, or by the heading that introduces it.
"""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

from corpusmill.llm.page_tree import HEADING_TAGS, Block, PageTree

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar"
    " navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment"
    " comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply respond responses share sharing side sidebar signup social sponsor"
    " sponsored submenu subscribe toolbar topbar widget widgets".split()
)
# Also match keywords with a position prefix or container suffix, as in "sitefooter" or "cookiebar".
_BOILERPLATE_WORD_PATTERN = re.compile(
    f"(?:bottom|left|main|page|reader|right|site|top|user)?(?:{'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:area|banner|bar|block|box|bygoogle|container|links|list|notice|section|slot|unit|wrap)?"
)
# Classes such as "has-sidebar", "tag-cookies" and "comments-open" do not indicate boilerplate.
_MODIFIER_WORDS = frozenset(
    "anchor category closed has no open tag with without".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class/id patterns for containers that act as an article element, and for column layout wrappers.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)?", re.IGNORECASE
)
_LAYOUT_NAME_PATTERN = re.compile(r"content[-_]sidebar|layout", re.IGNORECASE)
# Headings and ARIA labels that introduce boilerplate.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |no |readers?'? |user )?comments|\d+ (?:comment|repl(?:y|ies)|responses?)"
    r"|(?:add|leave|post) a (?:comment|reply)|advertisements?|sponsored(?: content| links)?"
    r"|related (?:articles|posts|stories)|share this)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_WRAPPER_CHARS = 200


def find_boilerplate(page: PageTree, headline_ancestors: set[Block]) -> set[Block]:
    """Return the blocks marked as boilerplate and their descendants, excluding content wrappers.

    Within an article's own header, the headline is kept. Articles nested in the one containing the
    headline count as boilerplate, since the HTML standard treats them as comments or teasers.
    """
    marked = set(filter(_is_marked_boilerplate, page.blocks)) | (
        _find_boilerplate_sections(page) - headline_ancestors
    )
    marked -= with_ancestors(block for block in page.blocks if block.tag == "main")
    marked -= _find_content_wrappers(page, marked, headline_ancestors)
    boilerplate = set()
    article_blocks = set()
    main_article_blocks = set()
    headers = set()
    for block in page.blocks[1:]:
        if is_article(block) or is_story_box(block) or block.parent in article_blocks:
            article_blocks.add(block)
        if block.parent in main_article_blocks or (
            block.tag == "article" and block in headline_ancestors
        ):
            main_article_blocks.add(block)
        is_nested = (
            block.tag == "article"
            and block in main_article_blocks
            and block not in headline_ancestors
        )
        if block.parent in boilerplate or is_nested:
            boilerplate.add(block)
        elif block in marked or block.parent in headers:
            (
                headers
                if block in headline_ancestors and block in article_blocks
                else boilerplate
            ).add(block)
    return boilerplate


def names_furniture(attributes: dict[str, str]) -> bool:
    """Return whether an element's attributes mark it as boilerplate."""
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "itemprop")
    ).split()
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or any(map(_is_boilerplate_name, names))
        # Match only the class: as an id, "discussion" more often names a section of a paper.
        or "discussion" in attributes.get("class", "").split()
        or bool(
            _BOILERPLATE_HEADING_PATTERN.fullmatch(attributes.get("aria-label", ""))
        )
    )


def is_article(block: Block) -> bool:
    """Return whether a block's tag, role or itemprop declares it as page content."""
    markers = {
        block.tag,
        block.attributes.get("role"),
        block.attributes.get("itemprop"),
    }
    return not markers.isdisjoint(("article", "main", "articleBody"))


def is_story_box(block: Block) -> bool:
    """Whether a block is named like an article, as in ``post`` or ``entry-content``."""
    return any(map(_ARTICLE_NAME_PATTERN.fullmatch, _get_class_and_id(block).split()))


def with_ancestors(blocks: Iterable[Block]) -> set[Block]:
    """Return the given blocks and all their ancestors."""
    visited = set()
    for block in blocks:
        while block and block not in visited:
            visited.add(block)
            block = block.parent
    return visited


def _find_boilerplate_sections(page: PageTree) -> set[Block]:
    """Return boilerplate headings such as "3 comments" and their following siblings.

    A heading followed by a regular heading of the same or higher rank is a section of the main
    text, and is excluded.
    """
    boilerplate_headings = {
        block
        for block, text, *_ in page.paragraphs
        if block.tag in HEADING_TAGS
        and block.tag != "h1"
        and _BOILERPLATE_HEADING_PATTERN.fullmatch(text)
    }
    sections_by_parent = {}
    for block in page.blocks if boilerplate_headings else ():
        section = sections_by_parent.setdefault(block.parent, [])
        if (
            section
            and block.tag in HEADING_TAGS
            and block.tag <= section[0].tag
            and block not in boilerplate_headings
        ):
            section.clear()
        elif section or block in boilerplate_headings:
            section.append(block)
    return set().union(*sections_by_parent.values())


def _find_content_wrappers(
    page: PageTree, marked: set[Block], headline_ancestors: set[Block]
) -> set[Block]:
    """Return marked forms and generic containers that wrap the main article, or a heading and most of the text."""
    blocks_with_heading = with_ancestors(
        block for block in page.blocks if block.tag in HEADING_TAGS
    )
    article_ancestors = with_ancestors(
        block for block in page.blocks if block.tag == "article"
    )

    def is_wrapper_candidate(block: Block) -> bool:
        if block.tag != "form" and block.tag in _BOILERPLATE_TAGS:
            return False
        is_layout = block.tag == "form" or bool(
            _LAYOUT_NAME_PATTERN.search(_get_class_and_id(block))
        )
        may_contain_article = block in article_ancestors or not headline_ancestors
        return block in headline_ancestors or (is_layout and may_contain_article)

    candidates = set(filter(is_wrapper_candidate, marked & blocks_with_heading))
    if not candidates:
        return candidates
    char_counts = Counter()
    for paragraph in page.paragraphs:
        char_counts[paragraph.block] += len(paragraph.text)
    for block in reversed(page.blocks):
        char_counts[block.parent] += char_counts[block]
    char_threshold = max(char_counts[page.blocks[0]] / 2, _WRAPPER_CHARS)
    main_article_ancestors = with_ancestors(
        block for block in headline_ancestors if block.tag == "article"
    )
    return {
        block
        for block in candidates
        if char_counts[block] > char_threshold or block in main_article_ancestors
    }


def _is_marked_boilerplate(block: Block) -> bool:
    if block.tag in HEADING_TAGS:
        return False
    return block.tag in _BOILERPLATE_TAGS or names_furniture(block.attributes)


def _get_class_and_id(block: Block) -> str:
    return f"{block.attributes.get('class', '')} {block.attributes.get('id', '')}"


@lru_cache(maxsize=2**12)
def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    return words.isdisjoint(_MODIFIER_WORDS) and any(
        map(_BOILERPLATE_WORD_PATTERN.fullmatch, words)
    )
