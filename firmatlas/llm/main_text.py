"""Extract the main text of web pages using tag-path ratios, based on Wu, Li, Hu and Wu (2013).

Blocks that share a tag path from the root have the same role in a page, and article paths contain
far more text and punctuation than other paths. Each path's text and punctuation ratios are smoothed
over the path tree, so that headings and lists inherit the ratios of adjacent paragraphs, and then
combined into one score. Paths that score close to the page's maximum are selected as content.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from firmatlas.llm.arrays import slice_text_batches
from firmatlas.llm.markup import HEADING_TAGS, PROSE_TAGS, Block, Element, parse_page

# Tags and class/id/role tokens that identify article content and the surrounding boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_COMMENT_NAMES = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_HEADER_NAMES = frozenset("banner header masthead".split())
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright disclaimer foot footer gdpr login menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Clause and sentence punctuation in Latin, CJK, Arabic and Indic scripts.
_PUNCTUATION = ".,;:!?。，、；：！？،؟।"

# Score multiplier, applied once for paths inside an article or main element, once for paths inside
# the headline's container, and once more if both are the same element.
LANDMARK_BOOST = 4.0
# Fraction of a ratio that is retained when it propagates across a region boundary.
BOUNDARY_DECAY = 0.2
# Paths with a higher fraction of link text are treated as link lists.
MAX_LINK_DENSITY = 0.6
# Containers next to or inside the body are treated as ads or teasers at or above this link density.
CONTAINER_LINK_DENSITY = 0.25


@dataclass(slots=True, eq=False)
class _TagPath:
    """Statistics for all elements that share a path of tags and names, and the blocks they directly contain."""

    parent: _TagPath | None
    tag: str
    in_article: bool = False
    has_headline: bool = False
    gain: float = 1.0
    elements: int = 0
    blocks_below: int = 0
    blocks: int = 0
    length: int = 0
    unlinked: float = 0.0
    punctuation: int = 0
    ratios: tuple[float, float] = (0.0, 0.0)

    def take(self, other: _TagPath, decay: float) -> None:
        self.ratios = max(self.ratios[0], decay * other.ratios[0]), max(
            self.ratios[1], decay * other.ratios[1]
        )

    @property
    def is_text(self) -> bool:
        return self.blocks > 0 and (
            self.tag in HEADING_TAGS
            or self.unlinked >= (1 - MAX_LINK_DENSITY) * self.length
        )

    @property
    def score(self) -> float:
        """Geometric mean of the ratios. Length has double weight, since some scripts and texts use little punctuation."""
        return math.cbrt(self.ratios[0] ** 2 * self.ratios[1]) if self.is_text else 0.0


def _subtree_sums(
    elements: list[Element], values: Iterable[tuple[int, int]]
) -> list[int]:
    """Sum the ``(element index, value)`` pairs over each element and its descendants."""
    sums = [0] * len(elements)
    for index, value in values:
        sums[index] += value
    for index in reversed(range(1, len(elements))):
        sums[elements[index].parent] += sums[index]
    return sums


def _drop_boilerplate_blocks(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Filter out blocks that the page's markup identifies as boilerplate.

    A form or a class such as ``with-sidebar`` may wrap the entire page, so both are ignored on elements
    that contain the main region or a headline, or most of the text plus an element marked as content.
    For headers inside the content, only the headings are kept.
    """
    is_content = [
        bool({element.tag, *element.names} & _CONTENT_NAMES)
        and not element.names & _BOILERPLATE_NAMES
        for element in elements
    ]
    content_counts = _subtree_sums(elements, enumerate(is_content))
    landmark_counts = _subtree_sums(
        elements, enumerate(element.tag in ("main", "h1") for element in elements)
    )
    text_lengths = _subtree_sums(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    dropped, in_header, in_content = ([False] * len(elements) for _ in range(3))
    seen_headline = False
    for index, element in enumerate(elements):
        tag = element.tag
        names = element.names
        parent = element.parent
        has_content = (content_counts[index] or tag == "article") and 2 * text_lengths[
            index
        ] > text_lengths[0]
        # A comment thread can be indistinguishable from content, except that it follows the headline.
        is_comment_thread = names & _COMMENT_NAMES and (
            seen_headline or not landmark_counts[index]
        )
        is_wrapper = (landmark_counts[index] or has_content) and not is_comment_thread
        has_boilerplate_hint = tag == "form" or bool(names & _BOILERPLATE_NAMES)
        is_header = (
            tag == "header"
            or tag not in PROSE_TAGS
            and bool(names & _HEADER_NAMES)
            and not has_content
        )
        dropped[index] = (
            dropped[parent]
            or tag in _BOILERPLATE_TAGS
            or has_boilerplate_hint
            and not is_wrapper
        )
        in_header[index] = (in_header[parent] or is_header) and tag not in (
            "article",
            "main",
        )
        in_content[index] = in_content[parent] or is_content[index] or tag == "article"
        seen_headline |= tag == "h1" and (in_content[index] or not in_header[index])
    return [
        block
        for block in blocks
        if not dropped[index := block.element]
        and (
            not in_header[index]
            or in_content[index]
            and elements[index].tag in HEADING_TAGS
        )
    ]


def _group_by_tag_path(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[_TagPath], list[_TagPath]]:
    """Return all tag paths, parents before children, and the path of each block."""
    block_counts = _subtree_sums(elements, ((block.element, 1) for block in blocks))
    paths, path_by_element = {}, {}
    for index, element in enumerate(elements):
        if block_counts[index]:
            parent = path_by_element.get(element.parent)
            # Containers without a class, id or role can only be distinguished by position.
            is_anonymous = (
                element.tag in ("div", "td")
                and not element.names
                and block_counts[index] > 1
            )
            path_key = parent, element.tag, index if is_anonymous else element.names
            if path_key not in paths:
                in_article = parent is not None and (
                    parent.in_article or parent.tag == "article"
                )
                paths[path_key] = _TagPath(parent, element.tag, in_article)
            path = path_by_element[index] = paths[path_key]
            path.elements += 1
            path.blocks_below += block_counts[index]
            if element.tag == "h1":
                (
                    parent.parent if parent.tag in ("header", "hgroup") else parent
                ).has_headline = True
    for block in blocks:
        path = path_by_element[block.element]
        path.blocks += 1
        path.length += len(block.text)
        path.unlinked += len(block.text) * (1 - block.linked)
        path.punctuation += sum(map(block.text.count, _PUNCTUATION))
    return list(paths.values()), [path_by_element[block.element] for block in blocks]


def _compute_text_density(paths: list[_TagPath]) -> None:
    """Set each path's text and punctuation ratios from the geometric mean of per-block and per-container density.

    A long comment thread can have as much text as an article, but spreads it over one container per comment.
    """
    for path in paths:
        is_landmark = path.tag in ("article", "main") and path.elements == 1
        num_boosts = (
            is_landmark + path.has_headline + (is_landmark and path.has_headline)
        )
        path.gain = (
            path.parent.gain if path.parent else 1
        ) * LANDMARK_BOOST**num_boosts
        if path.is_text:
            scale = path.gain / math.sqrt(
                path.blocks * (path.parent.elements if path.parent else 1)
            )
            path.ratios = scale * path.unlinked, scale * (path.punctuation + 1)


def _smooth_ratios(paths: list[_TagPath]) -> None:
    """Propagate ratios up and then down the path tree, unchanged within prose and decayed across region boundaries."""
    for path in reversed(paths[1:]):
        is_region = (
            (path.tag not in PROSE_TAGS or path.tag == "td")
            and path.elements == 1
            and path.blocks_below > 1
        )
        path.parent.take(
            path,
            (
                BOUNDARY_DECAY
                if (is_region or path.tag == "article") and not path.in_article
                else 1
            ),
        )
    for path in paths[1:]:
        is_prose = path.tag in PROSE_TAGS or path.in_article and path.tag != "article"
        path.take(path.parent, 1 if is_prose else BOUNDARY_DECAY)


def _find_link_heavy_paths(paths: list[_TagPath], body_path: _TagPath) -> set[_TagPath]:
    """Return the paths inside containers that have high link density and do not contain ``body_path``."""
    link_excess = {
        path: path.length * (1 - CONTAINER_LINK_DENSITY) - path.unlinked
        for path in paths
    } | {body_path: -math.inf}
    for path in reversed(paths[1:]):
        link_excess[path.parent] += (
            min(link_excess[path], 0) if path.tag == "h1" else link_excess[path]
        )
    link_heavy_paths = set()
    for path in paths:
        if (
            path.parent in link_heavy_paths
            or path.tag not in PROSE_TAGS
            and link_excess[path] >= 0
        ):
            link_heavy_paths.add(path)
    return link_heavy_paths


def extract_page_text(html: str | None, threshold: float = 0.5) -> str:
    """Return the main text of a single page, with one content block per line."""
    elements, blocks = parse_page(html or "")
    blocks = _drop_boilerplate_blocks(elements, blocks)
    paths, block_paths = _group_by_tag_path(elements, blocks)
    _compute_text_density(paths)
    body_path = max(paths, key=lambda path: path.score, default=None)
    if body_path is None or not body_path.score:
        return ""
    _smooth_ratios(paths)
    min_score = threshold * max(path.score for path in paths)
    content_paths = {path for path in paths if path.is_text and path.score >= min_score}

    # Include prose between the first and last body blocks unless it is link-heavy, plus the preceding headline.
    start = block_paths.index(body_path)
    end = len(block_paths) - block_paths[::-1].index(body_path)
    content_paths.update(
        path
        for path in block_paths[start:end]
        if path.is_text and path.tag in PROSE_TAGS
    )
    content_paths -= _find_link_heavy_paths(paths, body_path)
    content_paths.update(
        [path for path in block_paths[:start] if path.tag == "h1"][-1:]
    )
    return "\n".join(
        block.text for block, path in zip(blocks, block_paths) if path in content_paths
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, name="html"):
        texts = pa.array(
            [extract_page_text(html, threshold) for html in batch["html"].to_pylist()],
            pa.string(),
        )
        yield batch.drop_columns("html").append_column("text", texts)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract the article from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars`` (in code points).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed. A path counts as content if it scores at least ``threshold`` times the page's maximum.

    Pages are processed independently, so there is no shuffle and no host or template can become a hot key.
    Pages are never truncated; time and memory depend only on page size. Null html, or a page
    without an article, yields an empty string. Tied paths are all included, null urls are
    preserved, duplicate rows are not removed, and rows with a null id are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    pages = pages.filter("page_id IS NOT NULL").select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        make_valid_utf8(col("html").cast("string")).alias("html"),
    )
    texts = pages.mapInArrow(
        partial(_extract_text_batches, threshold=threshold),
        "page_id long, url string, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
