"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently by its length, link density, stop-word density and
page region. The second pass resolves undecided blocks from the labels of their neighbours.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from airtally.llm.html_blocks import HEADINGS, Block, Element, Page
from airtally.llm.inputs import use_small_batches, to_utf8_bytes
from airtally.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
UNDECIDED = "undecided"

# Tags, ARIA roles and class-name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice overlay pager pagination popup promo recommended related replies reply respond share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class-name tokens that indicate article content.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = frozenset("content main".split())
_HEADER_NAMES = frozenset("head header heading headline title".split())
_SENTENCE_ENDS = tuple(".!?…\"'”»)。")


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> str:
        """Return a block's first-pass label, without considering its neighbours."""
        if block.link_density > (
            self.max_link_density_in_article if in_article else self.max_link_density
        ):
            is_sentence = (
                block.link_density < 1
                and block.element.tag == "p"
                and block.text.endswith(_SENTENCE_ENDS)
            )
            return (
                UNDECIDED
                if in_article and (is_sentence or block.element.tag == "h1")
                else BAD
            )
        if not in_article and "©" in block.text:
            return BAD
        if len(block.text) < self.short_length:
            return UNDECIDED
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return (
            NEAR_GOOD
            if stop_density >= self.low_stop_density or in_article
            else UNDECIDED
        )


def extract_text(
    pages: DataFrame, html: str = "html", rules: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line, or an empty string if there is none.

    Nulls are treated as empty pages, malformed markup is parsed on a best-effort basis, and duplicate
    rows are preserved. Does not shuffle.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(source.as_py().decode(errors="replace"), rules)
                for source in batch
            ],
            pa.string(),
        )

    use_small_batches(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf(to_utf8_bytes(html)))


def extract_main_text(html: str, rules: BlockThresholds = BlockThresholds()) -> str:
    """Extract the article text from a single page.

    Both passes run over all non-boilerplate blocks. Article markup is treated as a hint: blocks inside
    it are classified more leniently, and undecided blocks at its start and end are also kept.
    """
    page = Page(html)
    blocks = _remove_boilerplate(page)
    article_indices = _find_marked_article(page, blocks)
    article_index_set = set(article_indices)
    labels = [
        rules.classify(block, in_article=i in article_index_set)
        for i, block in enumerate(blocks)
    ]
    for i in _find_trailing_teaser(blocks, labels, article_indices):
        labels[i] = UNDECIDED
    content_indices = _select_content_indices(
        blocks, labels, range(len(blocks)), edge=BAD
    ) | _select_content_indices(blocks, labels, article_indices, edge=GOOD)
    return "\n".join(blocks[i].text for i in sorted(content_indices))


def propagate_labels(blocks: list[Block], labels: list[str], edge: str) -> list[str]:
    """Resolve each run of undecided or near-good blocks from the labels on either side (second pass).

    ``edge`` is the label assumed before the first block and after the last. If the two sides disagree,
    GOOD extends from the good side to the farthest block that is near good or sibling prose.
    """
    resolved_labels = list(labels)
    for is_decided, run in groupby(
        range(len(blocks)), lambda i: labels[i] in (GOOD, BAD)
    ):
        if is_decided:
            continue
        run = list(run)
        before, after = (
            labels[i] if 0 <= i < len(blocks) else edge
            for i in (run[0] - 1, run[-1] + 1)
        )
        n_good = len(run) if before == after == GOOD else 0
        if before != after:
            good_index, run = (
                (run[0] - 1, run) if before == GOOD else (run[-1] + 1, run[::-1])
            )
            neighbour = blocks[min(max(good_index, 0), len(blocks) - 1)]
            for distance, i in enumerate(run, 1):
                if labels[i] == NEAR_GOOD or _is_sibling_prose(
                    blocks[i], neighbour, precedes=after == GOOD
                ):
                    n_good = distance
        for distance, i in enumerate(run):
            resolved_labels[i] = GOOD if distance < n_good else BAD
    return resolved_labels


def _select_content_indices(
    blocks: list[Block], labels: list[str], indices: Sequence[int], edge: str
) -> set[int]:
    """Return the ``indices`` that the second pass labels GOOD.

    If none is GOOD initially, the longest NEAR_GOOD block is promoted first.
    """
    blocks, labels = [blocks[i] for i in indices], [labels[i] for i in indices]
    if GOOD not in labels and NEAR_GOOD in labels:
        labels[
            max(
                range(len(blocks)),
                key=lambda i: (labels[i] == NEAR_GOOD, len(blocks[i].text)),
            )
        ] = GOOD
    return {
        i
        for i, label in zip(indices, propagate_labels(blocks, labels, edge))
        if label == GOOD
    }


def _find_trailing_teaser(
    blocks: list[Block], labels: list[str], article_indices: list[int]
) -> list[int]:
    """Return a list with the index of a likely teaser, or an empty list if there is none.

    A teaser is a single paragraph without article markup that follows a titled article with several GOOD blocks.
    """
    has_title = any(blocks[i].element.tag == "h1" for i in article_indices)
    if not has_title or sum(labels[i] == GOOD for i in article_indices) < 2:
        return []
    trailing_indices = [
        i
        for i in range(article_indices[-1] + 1, len(labels))
        if labels[i] in (GOOD, NEAR_GOOD)
    ]
    if len(trailing_indices) != 1:
        return []
    element = blocks[trailing_indices[0]].element
    while element and not element.names & _ARTICLE_NAMES:
        element = element.parent
    return [] if element else trailing_indices


def _is_sibling_prose(block: Block, good_block: Block, precedes: bool) -> bool:
    if block.element.tag in HEADINGS:
        return precedes or block.element.tag == "h1"
    is_sibling = (
        block.element.container is good_block.element.container
        and not block.text.endswith(":")
    )
    return is_sibling and (
        block.element.tag == "p" or block.text.endswith(_SENTENCE_ENDS)
    )


def _remove_boilerplate(page: Page) -> list[Block]:
    title_lengths = _sum_prose_length_by_element(
        page, [block for block in page.blocks if block.element.tag == "h1"]
    )
    prose_lengths = _sum_prose_length_by_element(page, page.blocks)
    boilerplate, article_elements = set(), set()
    for element in page.elements[1:]:
        if (
            element.parent in article_elements
            or element.tag in ("article", "main")
            or element.names & _ARTICLE_NAMES
        ):
            article_elements.add(element)
        is_header = (
            element.tag == "header" or "header" in element.names
        ) and element not in article_elements
        is_likely_boilerplate = (
            is_header or element.tag == "form" or element.names & _BOILERPLATE_NAMES
        )
        # A form or an element with a class like "has-sidebar" can wrap the whole article.
        is_wrapper = element.tag in ("html", "body", "main") or (
            element in title_lengths
            and prose_lengths[element]
            > max(title_lengths[element], prose_lengths[page.elements[0]] / 2)
        )
        is_explicit_boilerplate = (
            element.tag in _BOILERPLATE_TAGS or element.role in _BOILERPLATE_ROLES
        )
        if (
            element.parent in boilerplate
            or is_explicit_boilerplate
            or (is_likely_boilerplate and not is_wrapper)
        ):
            boilerplate.add(element)
    return [block for block in page.blocks if block.element not in boilerplate]


def _find_marked_article(page: Page, blocks: list[Block]) -> list[int]:
    """Return the indices of blocks inside article markup, if it contains the title or at least a third of the prose."""
    title_lengths = _sum_prose_length_by_element(
        page, [block for block in blocks if block.element.tag == "h1"]
    )
    prose_lengths = _sum_prose_length_by_element(page, blocks)
    min_length = prose_lengths[page.elements[0]] / 3
    inner_elements = [
        element
        for element in page.elements
        if element in prose_lengths and element.tag not in ("html", "body")
    ]
    candidate_groups = (
        [e for e in inner_elements if e.tag == "article" or e.role == "article"],
        [e for e in inner_elements if e.names & _ARTICLE_NAMES],
        [e for e in inner_elements if e.tag == "main" or e.role == "main"],
        [e for e in inner_elements if e.names & _MAIN_NAMES],
        [
            e
            for e in inner_elements
            if e in title_lengths
            and prose_lengths[e] > max(title_lengths[e], min_length)
        ][-1:],
    )
    for candidates in candidate_groups:
        titled_elements = {
            element
            for element in candidates
            if element in title_lengths
            and prose_lengths[element] > title_lengths[element]
        }
        article_elements = titled_elements or set(candidates)
        has_title = bool(titled_elements)
        # When "post-header" and "post-body" are siblings, only the header contains the title.
        header_parents = {
            element.parent
            for element in titled_elements
            if element.tag == "header" or element.names & _HEADER_NAMES
        }
        article_elements |= {
            element for element in candidates if element.parent in header_parents
        }
        for element in page.elements if article_elements else ():
            if element.parent in article_elements:
                article_elements.add(element)
        indices = [
            i for i, block in enumerate(blocks) if block.element in article_elements
        ]
        if indices and (
            has_title or sum(_prose_length(blocks[i]) for i in indices) >= min_length
        ):
            preceding_titles = (
                []
                if has_title
                else [i for i in range(indices[0]) if blocks[i].element.tag == "h1"]
            )
            return preceding_titles[-1:] + indices
    return []


def _sum_prose_length_by_element(page: Page, blocks: list[Block]) -> Counter[Element]:
    """Sum the blocks' non-link text length for each enclosing element."""
    totals = Counter()
    for block in blocks:
        totals[block.element] += _prose_length(block)
    for element in page.elements[:0:-1]:
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _prose_length(block: Block) -> int:
    return round(len(block.text) * (1 - block.link_density))
