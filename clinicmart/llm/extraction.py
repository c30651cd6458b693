"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decreasing
weight. A container's score is discounted by its link density. The top-scoring container is kept, along with any
siblings that continue its content. User comments are never scored, regardless of how many there are.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from clinicmart.llm.batches import apply_text_udf
from clinicmart.llm.html_tree import HEADINGS, Block, Element, parse
from clinicmart.llm.page_outline import (
    LONG_PARAGRAPH_CHARS,
    find_headline,
    find_lead_paragraph,
    find_comment_threads,
    is_long_paragraph,
    subtree_sums,
    with_ancestors,
    with_descendants,
)

# Paragraphs and other text flow elements. Their scores are credited to the enclosing container.
_FLOW_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure header hgroup li ol p pre ul".split()
)
_PAGE_ROOT_TAGS = ("root", "html", "body")
# Fraction of a paragraph's score credited to its container, then to each successive ancestor that contains more text.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
# Score multipliers for a container whose name suggests content, that is an article element, or that contains the
# first paragraph after the headline.
_NAME_FACTOR = 1.5
_ARTICLE_FACTOR = 2
_LEAD_FACTOR = 2
# A sibling must reach this fraction of the best container's raw score and, unless styled the same, the minimum score.
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MAX_LINK_DENSITY = 0.5
_MAX_PROSE_LINK_DENSITY = 0.25
_MAX_PARAGRAPH_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article in each page's ``html``, without menus, ads, comments or other boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space in document
    order. The whole page is parsed regardless of length or nesting depth. Null, empty or boilerplate-only HTML yields
    an empty string. Ties between containers go to the first. Rows are processed independently, so duplicates are
    preserved and empty input produces empty output. An existing ``text`` column is replaced; other columns are kept.
    """

    def extract_batch(batch: list[bytes]) -> pa.Array:
        return pa.array(
            [extract_article_text(html.decode(errors="replace")) for html in batch],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf("html", extract_batch, "string"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse(html)
    title = next((block.text for block in blocks if block.element.tag == "title"), "")
    blocks = _remove_boilerplate(elements, blocks)
    tree = _ScoredTree(elements, blocks, title)
    selected = tree.best_with_siblings()
    for element in elements:
        if (
            element.parent in selected
            and element not in tree.titled_threads
            and not tree.is_link_list(element)
        ):
            selected.add(element)
    return " ".join(block.text for block in blocks if block.element in selected)


def _score_paragraph(text: str) -> float:
    comma_count = text.count(",") + text.count("，") + text.count("、")
    return (
        min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
        + min(len(text) / 100, 3)
        + comma_count
    )


def _find_page_wrappers(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find elements that look like boilerplate but contain a landmark and most of the non-boilerplate text.

    Some sites wrap the whole page in a form, or name the layout wrapper after its sidebar.
    """
    landmark_ancestors = with_ancestors(
        elements, (element for element in elements if element.tag in ("h1", "main"))
    )
    content_ancestors = with_ancestors(
        elements, (element for element in elements if element.promising)
    )
    likely_boilerplate = {element for element in elements if element.suspect}
    candidates = likely_boilerplate & (
        landmark_ancestors
        | {element for element in content_ancestors if element.tag == "form"}
    )
    if not candidates:
        return candidates
    boilerplate = with_descendants(
        elements,
        likely_boilerplate - candidates
        | {element for element in elements if element.furniture},
    )
    char_counts = subtree_sums(
        elements,
        blocks,
        [len(block.text) * (block.element not in boilerplate) for block in blocks],
    )
    return {
        element
        for element in candidates
        if 2 * char_counts[element] > char_counts[elements[0]]
    }


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate elements. Within an article header, keep only headings and long paragraphs."""
    wrappers = _find_page_wrappers(elements, blocks)
    dropped = set()
    in_article = set()
    in_header = set()
    for element in elements[1:]:
        is_page_header = element.tag == "header" and element.parent not in in_article
        if (
            element.parent in dropped
            or element.furniture
            or is_page_header
            or element.suspect
            and element not in wrappers
        ):
            dropped.add(element)
        if (
            element.tag in ("article", "main", "section")
            or element.parent in in_article
        ):
            in_article.add(element)
        if element.tag == "header" or element.parent in in_header:
            in_header.add(element)

    def is_byline(block: Block) -> bool:
        return (
            block.element in in_header
            and block.element.tag not in HEADINGS
            and not is_long_paragraph(block)
        )

    return [
        block
        for block in blocks
        if block.element not in dropped and not is_byline(block)
    ]


def _find_scoring_containers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, Element]:
    """Map each element to its scoring container. A nested leaf ``div`` with one text block counts as a paragraph."""
    block_counts = Counter(block.element for block in blocks)
    parents = {element.parent for element in elements}
    container_of = {}
    for element in elements:
        is_text_div = (
            element.tag == "div"
            and block_counts[element] == 1
            and element not in parents
            and not element.promising
        )
        is_flow = (
            element.tag in _FLOW_TAGS
            or is_text_div
            and element.parent.tag not in _PAGE_ROOT_TAGS
        )
        container_of[element] = container_of[element.parent] if is_flow else element
    return container_of


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element, followed by its ancestors up to the root."""
    while element is not None:
        yield element
        element = element.parent


class _ScoredTree:
    def __init__(self, elements: list[Element], blocks: list[Block], title: str):
        self.elements = elements
        self.chars = subtree_sums(
            elements, blocks, [len(block.text) for block in blocks]
        )
        self.link_chars = subtree_sums(
            elements, blocks, [block.link_chars for block in blocks]
        )
        container_of = _find_scoring_containers(elements, blocks)

        headline = find_headline(blocks, title)
        lead = find_lead_paragraph(blocks, headline or 0)
        threads, self.titled_threads = find_comment_threads(
            elements, blocks, self.chars, len(blocks) if lead is None else lead
        )
        self.in_thread = with_descendants(elements, threads)
        # ``lead`` is the lead paragraph's container. ``story`` is the headline's, set only if the two belong together.
        self.lead = self.story = None
        if headline is not None and lead is not None:
            self.lead = container_of[blocks[lead].element]
            story = container_of[blocks[headline].element]
            link_block_count = sum(
                block.link_chars > 0 for block in blocks[headline + 1 : lead]
            )
            if (
                story.tag not in _PAGE_ROOT_TAGS
                and story in _iter_self_and_ancestors(self.lead)
                and link_block_count < 2
            ):
                self.story = story
        self.around_story = set(_iter_self_and_ancestors(self.story))
        self._pass_points(
            [block for block in blocks if block.element not in self.in_thread],
            container_of,
        )

    def _pass_points(
        self, blocks: list[Block], container_of: dict[Element, Element]
    ) -> None:
        self.points: Counter[Element] = Counter()
        self.own_points: Counter[Element] = Counter()
        for block in blocks:
            self.own_points[container_of[block.element]] += _score_paragraph(block.text)
        larger_ancestor = {self.elements[0]: None}
        for element in self.elements[1:]:
            parent_is_wrapper = self.chars[element.parent] == self.chars[element]
            larger_ancestor[element] = (
                larger_ancestor[element.parent] if parent_is_wrapper else element.parent
            )
        for ancestor, points in self.own_points.items():
            for weight in _ANCESTOR_WEIGHTS:
                self.points[ancestor] += weight * points
                if (ancestor := larger_ancestor[ancestor]) is None:
                    break
        # A wrapper that adds no text inherits its child's score.
        for element in reversed(self.elements[1:]):
            if self.chars[element.parent] == self.chars[element]:
                for points in (self.points, self.own_points):
                    points[element.parent] = max(
                        points[element.parent], points[element]
                    )

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        signals = (
            element.promising,
            element.tag == "article",
            element in (self.lead, self.story),
        )
        boost = math.prod(
            compress((_NAME_FACTOR, _ARTICLE_FACTOR, _LEAD_FACTOR), signals)
        )
        # Discount inherited scores twice; otherwise a page wrapping a short article and menus would outscore the article.
        non_link_ratio = 1 - self.link_density(element)
        own_points = self.own_points[element]
        return (
            boost
            * non_link_ratio
            * (own_points + non_link_ratio * (self.points[element] - own_points))
        )

    def is_link_list(self, element: Element) -> bool:
        """Check whether an element is navigation. Headings, list items, table rows and cells defer to their parent."""
        if element.tag in HEADINGS or element.tag in ("li", "td", "th", "tr"):
            return False
        if element.tag == "p":
            is_short = self.chars[element] < _FULL_PARAGRAPH_CHARS
            return (
                not is_short
                and self.link_density(element) > _MAX_PARAGRAPH_LINK_DENSITY
            )
        return self.link_density(element) > _MAX_LINK_DENSITY

    def best_with_siblings(self) -> set[Element]:
        best = max(
            (element for element in self.elements if self.points[element]),
            key=self.score,
            default=None,
        )
        if best is None or self.score(best) <= 0:
            return set()
        min_score = _SIBLING_SCORE_RATIO * self.points[best]
        best = self._widened(best)
        siblings = (
            element for element in self.elements if element.parent is best.parent
        )
        return {
            element
            for element in siblings
            if element is best or self._continues(best, element, min_score)
        }

    def _widened(self, best: Element) -> Element:
        """Expand ``best`` to its enclosing article, else the enclosing prose child of ``story``, else its outermost wrapper."""
        ancestors = list(_iter_self_and_ancestors(best))
        articles = (ancestor for ancestor in ancestors if ancestor.tag == "article")
        story_children = (
            ancestor for ancestor in ancestors[:-1] if ancestor.parent is self.story
        )
        wrappers = [
            ancestor
            for ancestor in ancestors
            if self.chars[ancestor] == self.chars[best]
        ]
        return (
            next(articles, None)
            or next(filter(self._is_prose, story_children), None)
            or wrappers[-1]
        )

    def _is_prose(self, element: Element) -> bool:
        return (
            self.chars[element] >= LONG_PARAGRAPH_CHARS
            and self.link_density(element) <= _MAX_PROSE_LINK_DENSITY
        )

    def _continues(self, best: Element, sibling: Element, min_score: float) -> bool:
        if self.is_link_list(sibling) or sibling in self.in_thread:
            return False
        same_style = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        if best.tag in ("article", "main"):
            return same_style and self.score(sibling) >= min_score
        if best.parent is self.story:
            return (
                same_style
                or sibling.tag in _FLOW_TAGS
                or sibling.tag == "table"
                or self._is_prose(sibling)
            )
        if sibling.tag in HEADINGS:
            return best not in self.around_story
        if sibling.tag in _FLOW_TAGS:
            return self.chars[sibling] >= LONG_PARAGRAPH_CHARS
        if same_style and (best.classes or best.tag == "section"):
            return best.promising or self.score(sibling) >= min_score
        if sibling is self.story:
            return True
        # A comment thread wraps each comment in its own element, so it has no direct paragraphs to score.
        return self.own_points[sibling] * (1 - self.link_density(sibling)) >= max(
            min_score, _MIN_SIBLING_SCORE
        )
