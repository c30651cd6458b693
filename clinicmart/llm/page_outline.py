"""Detect the headline, lead paragraph and reader comments from page structure when tags and classes don't mark them."""

import re
from collections import Counter
from collections.abc import Iterable

from clinicmart.llm.html_tree import HEADINGS, Block, Element

LONG_PARAGRAPH_CHARS = 80

_SIGNATURE_CHARS = 60
# Minimum fraction of a thread's text that must be inside its entries.
_THREAD_ENTRY_FRACTION = 0.8
# Comment section titles in English, German, French and Spanish.
_THREAD_TITLE_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?\W*|user )?comments?|replies|responses|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)


def is_long_paragraph(block: Block) -> bool:
    return len(block.text) - block.link_chars >= LONG_PARAGRAPH_CHARS


def subtree_sums(
    elements: list[Element], blocks: list[Block], values: Iterable[float]
) -> Counter[Element]:
    """Sum the per-block values over each element's subtree."""
    sums: Counter[Element] = Counter()
    for block, value in zip(blocks, values):
        sums[block.element] += value
    for element in reversed(elements[1:]):
        sums[element.parent] += sums[element]
    return sums


def with_descendants(
    elements: list[Element], selected: Iterable[Element]
) -> set[Element]:
    descendants = set(selected)
    for element in elements if descendants else ():
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def with_ancestors(
    elements: list[Element], selected: Iterable[Element]
) -> set[Element]:
    ancestors = set(selected)
    for element in reversed(elements[1:]):
        if element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def find_headline(blocks: list[Block], title: str) -> int | None:
    """Return the index of the heading that makes up most of the page title, or else the first ``h1`` without links."""
    heading_indices = [
        index for index, block in enumerate(blocks) if block.element.tag in ("h1", "h2")
    ]
    for index in heading_indices:
        if 2 * len(blocks[index].text) > len(title) and blocks[index].text in title:
            return index
    return next(
        (
            i
            for i in heading_indices
            if blocks[i].element.tag == "h1" and not blocks[i].link_chars
        ),
        None,
    )


def find_lead_paragraph(blocks: list[Block], start: int) -> int | None:
    """Return the index of the first long paragraph at or after ``start``."""
    indices = range(start, len(blocks))
    return next(
        (
            i
            for i in indices
            if blocks[i].element.tag not in HEADINGS and is_long_paragraph(blocks[i])
        ),
        None,
    )


def find_comment_threads(
    elements: list[Element],
    blocks: list[Block],
    char_counts: Counter[Element],
    lead_index: int,
) -> tuple[set[Element], set[Element]]:
    """Return the elements after the lead paragraph that look like comment threads, and the subset titled as such.

    An entry is a short line, such as an author name, followed by more text. A thread consists of several entries, or
    has at least one under a title such as "3 comments".
    """
    first_index = dict.fromkeys(elements, len(blocks))
    for index in reversed(range(len(blocks))):
        first_index[blocks[index].element] = index
    for element in reversed(elements[1:]):
        first_index[element.parent] = min(
            first_index[element.parent], first_index[element]
        )

    entry_counts = Counter()
    entry_chars = Counter()
    entry_containers = set()
    inferred_threads = set()
    titled_threads = set()
    for element in reversed(elements):
        if not lead_index < first_index[element] < len(blocks):
            continue
        first_block = blocks[first_index[element]]
        is_short = len(first_block.text) <= _SIGNATURE_CHARS
        if (
            is_short
            and element in entry_containers
            and _THREAD_TITLE_PATTERN.fullmatch(first_block.text)
        ):
            titled_threads.add(element)
            continue
        if (
            entry_counts[element] > 1
            and entry_chars[element] >= _THREAD_ENTRY_FRACTION * char_counts[element]
        ):
            inferred_threads.add(element)
        has_byline = (
            is_short
            and first_block.element.tag not in ("h1", "h2", "h3")
            and first_block.text[-1] not in ".!?"
        )
        if (
            has_byline
            and char_counts[element] > 2 * len(first_block.text)
            and element.tag in ("article", "div", "li", "section")
        ):
            entry_counts[element.parent] += 1
            entry_chars[element.parent] += char_counts[element]
            entry_containers.add(element)
        if element in entry_containers:
            entry_containers.add(element.parent)
    return inferred_threads | titled_threads, titled_threads
