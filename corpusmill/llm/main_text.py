"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph scores points for its length and comma count, which propagate to its ancestor
containers with decreasing weight. A container's score is its points discounted by its link density.
The highest-scoring container is selected, along with siblings that appear to continue its content.

Boilerplate, as detected by ``page_marks``, is excluded from both scoring and output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.page_marks import (
    with_ancestors,
    find_boilerplate,
    is_article,
    is_story_box,
    names_furniture,
)
from corpusmill.llm.page_tree import CONTAINER_TAGS, HEADING_TAGS, Block, PageTree
from corpusmill.llm.word_arrays import iter_chunk_slices

# Fraction of a paragraph's points added to each ancestor container, nearest first.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Bonus for an element marked up as content, and an extra one for an article with the headline.
_CONTENT_BONUS, _STORY_BONUS = 25, 75
# Paragraphs score one point per _CHARS_PER_POINT characters; commas count from _SENTENCE_CHARS up.
_CHARS_PER_POINT = 100
_SENTENCE_CHARS = 25
# Minimum points for a sibling of a different kind: absolute, and relative to the best container.
_SIBLING_POINTS, _SIBLING_SHARE = 10, 0.2
_LOOSE_PARAGRAPH_CHARS = 80
_LOOSE_PARAGRAPH_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_COMMAS = ",،、，"


def extract_main_text(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns, ``blocks`` and ``score`` for each row of ``pages``.

    ``blocks`` holds the article paragraphs from ``html`` in document order, with character
    references decoded and whitespace collapsed. ``score`` is the best container's score; ties go
    to the first container. Null, empty or boilerplate-only pages have no blocks and score 0.
    Pages are processed in full and independently, so there is no shuffle and duplicate rows are
    preserved.
    """
    html_df = pages.select(*keep, F.make_valid_utf8("html").alias("html"))
    schema_df = html_df.select(*keep).withColumns(
        {
            "blocks": F.lit(None).cast("array<string>"),
            "score": F.lit(None).cast("double"),
        }
    )
    return html_df.mapInArrow(_extract_batches, schema_df.schema)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["html"]):
            pages = batch[chunk]
            blocks, scores = zip(
                *(extract_main_blocks(html or "") for html in pages["html"].to_pylist())
            )
            yield (
                pages.drop_columns("html")
                .append_column("blocks", pa.array(blocks, pa.list_(pa.string())))
                .append_column("score", pa.array(scores, pa.float64()))
            )


@dataclass(slots=True)
class _BlockStats:
    """Text and link counts for a block, excluding boilerplate, and its accumulated points."""

    chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    points: float = 0
    own_points: float = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


def extract_main_blocks(html: str) -> tuple[list[str], float]:
    """Return the article paragraphs of a single page and the score of their container."""
    page = PageTree(html, names_furniture)
    headline_ancestors = with_ancestors(
        block for block in page.blocks if block.tag == "h1"
    )
    block_stats = _compute_block_stats(page, find_boilerplate(page, headline_ancestors))
    headline_containers = _find_headline_containers(page, block_stats)

    def score(block: Block) -> float:
        is_story = block.tag == "article" or is_story_box(block)
        bonus = _CONTENT_BONUS * (
            is_story or is_article(block) or block in headline_containers
        )
        bonus += _STORY_BONUS * (is_story and block in headline_ancestors)
        return (block_stats[block].points + bonus) * (
            1 - block_stats[block].link_density
        )

    candidates = [
        block
        for block, stats in block_stats.items()
        if stats.points and not _is_menu(stats)
    ]
    if not candidates:
        return [], 0.0
    best = max(candidates, key=score)
    selected = _include_siblings(best, block_stats, headline_ancestors)
    for block, stats in block_stats.items():
        if block.parent in selected and (block.tag == "p" or not _is_menu(stats)):
            selected.add(block)
    return [
        paragraph.text for paragraph in page.paragraphs if paragraph.block in selected
    ], score(best)


def _compute_block_stats(
    page: PageTree, boilerplate: set[Block]
) -> dict[Block, _BlockStats]:
    """Return statistics for each block not in ``boilerplate``, in document order."""
    block_stats = {
        block: _BlockStats() for block in page.blocks if block not in boilerplate
    }
    nearest_container = {None: None}
    for block in block_stats:
        is_container = block.tag in CONTAINER_TAGS or block.parent is None
        nearest_container[block] = (
            block if is_container else nearest_container[block.parent]
        )
    for block, text, link_chars, n_links in page.paragraphs:
        if block in boilerplate:
            continue
        _accumulate_stats(
            block_stats[block], _BlockStats(len(text), link_chars, n_links)
        )
        points = len(text) / _CHARS_PER_POINT
        if len(text) >= _SENTENCE_CHARS:
            points += 1 + sum(map(text.count, _COMMAS))
        ancestor = nearest_container[block]
        block_stats[ancestor].own_points += points
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            if ancestor:
                block_stats[ancestor].points += weight * points
                ancestor = nearest_container[ancestor.parent]
    for block in reversed(block_stats):
        if block.parent:
            _accumulate_stats(block_stats[block.parent], block_stats[block])
    return block_stats


def _accumulate_stats(total: _BlockStats, stats: _BlockStats) -> None:
    total.chars += stats.chars
    total.link_chars += stats.link_chars
    total.n_links += stats.n_links


def _find_headline_containers(
    page: PageTree, block_stats: dict[Block, _BlockStats]
) -> set[Block]:
    """Return containers with both a heading matching most of the page title and other text."""
    return {
        block.parent
        for block, text, *_ in page.paragraphs
        if block.tag in HEADING_TAGS and block in block_stats and block.parent.parent
        if 2 * len(text) >= len(page.title) and text in page.title
        if block_stats[block.parent].chars > len(text)
    }


def _expand_container(best: Block, block_stats: dict[Block, _BlockStats]) -> Block:
    """Expand ``best`` to its enclosing article, or else the outermost wrapper with no more text."""
    ancestors = [best]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    articles = [block for block in ancestors if block.tag == "article"]
    best = next(iter(articles or filter(is_story_box, ancestors)), best)
    while (
        not articles
        and best.parent
        and block_stats[best.parent].chars == block_stats[best].chars
    ):
        best = best.parent
    return best


def _include_siblings(
    best: Block, block_stats: dict[Block, _BlockStats], headline_ancestors: set[Block]
) -> set[Block]:
    """Return the best container, related siblings, the headline and lists or tables in between."""
    min_points = max(_SIBLING_POINTS, _SIBLING_SHARE * block_stats[best].points)
    best = _expand_container(best, block_stats)
    parents = {block.parent for block in block_stats}
    headline_lengths = {
        block_stats[block].chars for block in block_stats if block.tag == "h1"
    }

    def is_same_kind(sibling: Block) -> bool:
        """Match on tag and class. Without a class, only sections and leaf containers can match."""
        css_class = best.attributes.get("class")
        are_leaves = best.tag != "td" and parents.isdisjoint((best, sibling))
        is_mergeable = css_class or best.tag == "section" or are_leaves
        return is_mergeable and (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            css_class,
        )

    def should_include(sibling: Block, stats: _BlockStats) -> bool:
        if stats.link_density >= 0.25 or (is_article(best) and sibling.tag != best.tag):
            return False
        is_nested = best.parent.parent is not None
        if (
            is_nested
            and sibling in headline_ancestors
            and stats.chars in headline_lengths
        ):
            return True
        if sibling.tag in CONTAINER_TAGS:
            return is_same_kind(sibling) or (
                stats.own_points >= min_points and not is_story_box(best)
            )
        is_heading_or_long = (
            sibling.tag in HEADING_TAGS or stats.chars > _LOOSE_PARAGRAPH_CHARS
        )
        return sibling.tag in _LOOSE_PARAGRAPH_TAGS and (
            is_heading_or_long or is_nested
        )

    siblings = [block for block in block_stats if block.parent is best.parent]
    indices = [
        i
        for i, block in enumerate(siblings)
        if block is best or should_include(block, block_stats[block])
    ]
    between = (
        block
        for block in siblings[indices[0] : indices[-1]]
        if block.tag not in CONTAINER_TAGS
    )
    return {siblings[i] for i in indices} | {
        block for block in between if not _is_menu(block_stats[block])
    }


def _is_menu(stats: _BlockStats) -> bool:
    return stats.link_density > 0.5 and stats.n_links > 1
