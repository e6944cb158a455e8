"""Extract articles by wrapper induction, separating a site's shared template from page content.

Each page's tree is aligned with an incrementally built wrapper by simple tree matching (Yang,
1991), and its unmatched nodes are inserted, as in the partial tree alignment of Zhai and Liu
(2005). A wrapper slot whose text is the same across aligned pages is part of the template. Ads,
menus and comments also vary, so the article is the region with the most varying text, excluding
links and elements whose markup identifies them as boilerplate.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby, islice
from math import isqrt

import numpy as np

from tallyhall.llm import dom

# A text is constant if it appears on these fractions of the slot's and the site's distinct pages.
# Marking a whole slot constant takes few pages; a single paragraph among varying ones takes more.
_CONSTANT_SHARE, _SITE_SHARE = 0.9, 0.2
_PAGES_FOR_SLOT, _PAGES_FOR_PARAGRAPH = 2, 10

# Link density above 0.5 indicates a menu, but paragraphs may exceed it and a title may be one link.
_MAX_LINK_DENSITY = {"p": 0.8, "h1": 1}

# At this many (slot, child) pairs or more, vectorized matching is faster than the equivalent loop.
_PAIRS_FOR_ARRAYS = 1024


@dataclass(slots=True, eq=False)
class _Slot:
    """A wrapper node, with text statistics from the pages aligned to it."""

    label: tuple[str, str, str]
    children: list[_Slot] = field(default_factory=list)
    texts: Counter[str] = field(default_factory=Counter)
    constants: frozenset[str] = frozenset()
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    weight: float = 0.0


class _Node:
    """A page element, or consecutive similar siblings (such as paragraphs) merged into one node."""

    def __init__(self, elements: list[dom.Element]) -> None:
        self.label = self.tag, self.name, self.hint = _label(elements[0])
        self.blocks = [block for element in elements for block in element.blocks]
        children = (child for element in elements for child in element.children)
        self.children = [
            _Node(list(group)) for _, group in groupby(children, _sibling_group_key)
        ]
        self.tags = {self.tag}.union(*(child.tags for child in self.children))
        self.chars = sum(len(block.text) - block.link_chars for block in self.blocks)
        self.chars += sum(child.chars for child in self.children)
        self.slot: _Slot | None = None
        self.weight = 0.0

    def walk(self, *, furniture: bool) -> Iterator[_Node]:
        yield self
        for child in self.children:
            if not child.hint or (furniture and child.hint == dom.FURNITURE):
                yield from child.walk(furniture=furniture)


class _Level:
    """Concatenated sibling lists for vectorized comparison of a slot with all their nodes.

    Each list is preceded by a sentinel. A row of the dynamic programming (DP) table has one score
    per position, plus a ``floor`` offset that increases with each list to keep them independent.
    """

    def __init__(self, sibling_lists: list[list[_Node]]) -> None:
        nodes = [node for siblings in sibling_lists for node in (None, *siblings)]
        widths = [len(siblings) + 1 for siblings in sibling_lists]
        self.floor = np.repeat(
            np.arange(len(sibling_lists), dtype=np.int64) << 32, widths
        )
        self.ends = np.cumsum(widths) - 1
        by_label = defaultdict(list)
        by_text = defaultdict(list)
        for position, node in enumerate(nodes):
            if node:
                by_label[node.label].append(position)
                if node.blocks:
                    by_text[node.label, node.blocks[0].text].append(position)
        self.labels = {
            label: np.array(positions) for label, positions in by_label.items()
        }
        self.texts = {key: np.array(positions) for key, positions in by_text.items()}
        self.below = {
            label: _Level(children)
            for label, positions in by_label.items()
            if any(children := [nodes[position].children for position in positions])
        }

    def next_row(self, prev_row: np.ndarray, slot: _Slot) -> np.ndarray:
        """Compute the next DP row: the best score up to each position after adding ``slot``."""
        if (positions := self.labels.get(slot.label)) is None:
            return prev_row
        row = np.zeros_like(prev_row)
        row[positions] = prev_row[positions - 1] + 1
        if child_level := self.below.get(slot.label):
            child_row = child_level.floor
            for child_slot in slot.children:
                child_row = child_level.next_row(child_row, child_slot)
            row[positions] += (child_row - child_level.floor)[child_level.ends]
        for text in slot.texts:
            if (text_matches := self.texts.get((slot.label, text))) is not None:
                row[text_matches] += 1
        return np.maximum.accumulate(np.maximum(row, prev_row))


def extract_articles(pages: Sequence[str]) -> list[str]:
    """Induce a wrapper from pages of the same site and return each page's article text."""
    trees = [_Node([dom.parse(html)]) for html in pages]
    wrapper, seen = _Slot(("body", "", "")), set()
    for tree in trees:
        _clear_layout_hints(tree, tree.chars)
        # Count duplicate articles once so their text is not misclassified as template.
        content = tuple(
            block.text for node in tree.walk(furniture=False) for block in node.blocks
        )
        _merge(wrapper, tree, _match(wrapper, tree)[1], counts=content not in seen)
        seen.add(content)
    _compute_slot_weights(wrapper, wrapper.pages)
    return [_extract_article_text(tree) for tree in trees]


def _label(element: dom.Element) -> tuple[str, str, str]:
    return element.tag, element.name, element.hint


def _sibling_group_key(element: dom.Element) -> object:
    """Return the grouping key. Unnamed containers are never grouped, as their roles may differ."""
    return (
        element
        if element.tag in dom.CONTAINERS and not element.name
        else _label(element)
    )


def _clear_layout_hints(node: _Node, page_chars: int) -> None:
    """Clear boilerplate hints on elements that wrap the article, e.g. a ``has-sidebar`` layout."""
    for child in node.children:
        has_article_tag = "article" in child.tags and child.hint != dom.COMMENTS
        contains_article = has_article_tag or {"h1", "p"} <= child.tags
        if "main" in child.tags or (contains_article and 2 * child.chars >= page_chars):
            child.hint = ""
            _clear_layout_hints(child, page_chars)


def _match(slot: _Slot, node: _Node) -> tuple[int, tuple | None]:
    """Return the score and pairs of the best order-preserving matching of two subtrees.

    Pairs form a reversed linked list of (slot child index, node child index, child pairs, next).
    """
    is_wide = len(slot.children) * len(node.children) >= _PAIRS_FOR_ARRAYS
    score, pairs = (_match_large if is_wide else _match_small)(
        slot.children, node.children
    )
    same_text = bool(node.blocks) and node.blocks[0].text in slot.texts
    return score + 1 + same_text, pairs


def _match_small(slots: list[_Slot], nodes: list[_Node]) -> tuple[int, tuple | None]:
    best = [(0, None)] * (len(nodes) + 1)
    for row, slot in enumerate(slots):
        diagonal = best[0]
        for column, node in enumerate(nodes):
            above = best[column + 1]
            choice = above if above[0] >= best[column][0] else best[column]
            if slot.label == node.label:
                score, pairs = _match(slot, node)
                if diagonal[0] + score > choice[0]:
                    choice = (diagonal[0] + score, (row, column, pairs, diagonal[1]))
            diagonal, best[column + 1] = above, choice
    return best[-1]


def _match_large(slots: list[_Slot], nodes: list[_Node]) -> tuple[int, tuple | None]:
    """Fill the DP table by row. To save memory, backtracking recomputes rows from checkpoints."""
    level, stride = _Level([nodes]), isqrt(len(slots))
    checkpoints = list(
        islice(accumulate(slots, level.next_row, initial=level.floor), 0, None, stride)
    )
    matched, column = [], len(nodes)
    for start in reversed(range(0, len(slots), stride)):
        chunk = slots[start : start + stride]
        rows = list(
            accumulate(chunk, level.next_row, initial=checkpoints[start // stride])
        )
        for row in reversed(range(len(chunk))):
            if (score := rows[row + 1][column]) > rows[row][column]:
                column = int(np.searchsorted(rows[row + 1], score)) - 1
                matched.append((start + row, column))
    total, pairs = 0, None
    for row, column in reversed(matched):
        score, child_pairs = _match(slots[row], nodes[column])
        total = total + score
        pairs = (row, column, child_pairs, pairs)
    return total, pairs


def _merge(slot: _Slot, node: _Node, pairs: tuple | None, *, counts: bool) -> None:
    """Merge a page node into its slot, inserting new slots for unmatched children."""
    node.slot = slot
    if counts or not slot.pages:
        blocks = {block.text: block for block in node.blocks}
        slot.pages += 1
        slot.texts.update(blocks.keys())
        slot.chars += sum(map(len, blocks))
        slot.link_chars += sum(block.link_chars for block in blocks.values())
    alignment = {}
    while pairs:
        row, column, child_pairs, pairs = pairs
        alignment[column] = row, child_pairs
    merged, num_consumed = [], 0
    for column, child in enumerate(node.children):
        row, child_pairs = alignment.get(column, (None, None))
        if row is None:
            merged.append(_Slot(child.label))
        else:
            merged += slot.children[num_consumed : row + 1]
            num_consumed = row + 1
        _merge(merged[-1], child, child_pairs, counts=counts)
    slot.children[:num_consumed] = merged


def _compute_slot_weights(slot: _Slot, total_pages: int) -> None:
    """Find each slot's constant texts and weight it by varying, non-link characters per page."""
    min_pages = max(
        _PAGES_FOR_SLOT, _CONSTANT_SHARE * slot.pages, _SITE_SHARE * total_pages
    )
    constants = frozenset(
        text for text, count in slot.texts.items() if count >= min_pages
    )
    constant_chars = sum(len(text) * slot.texts[text] for text in constants)
    # If most but not all of the text is constant, the pages are versions of the same article.
    mostly_varying = (
        slot.pages >= _PAGES_FOR_PARAGRAPH and 2 * constant_chars < slot.chars
    )
    if mostly_varying or len(constants) == len(slot.texts):
        slot.constants = constants
    varying_chars = slot.chars - (constant_chars if slot.constants else 0)
    slot.weight = max(varying_chars - slot.link_chars, 0) / max(slot.pages, 1)
    for child in slot.children:
        _compute_slot_weights(child, total_pages)


def _extract_article_text(tree: _Node) -> str:
    for node in reversed(list(tree.walk(furniture=False))):
        node.weight = node.slot.weight + sum(child.weight for child in node.children)
    region = _find_main_region(tree)
    nodes = [node for node in region.walk(furniture=False) if not _is_link_list(node)]
    if not any(node.tag == "h1" for node in nodes):
        nodes += _find_headline(tree, region)
    blocks = []
    for node in nodes:
        # Constant text can be content: duplicate articles share all text, and versions the title.
        keep_constants = not region.weight or (node.tag, region.tag) == (
            "h1",
            "article",
        )
        template = () if keep_constants else node.slot.constants
        blocks += (block for block in node.blocks if block.text not in template)
    return "\n".join(block.text for block in sorted(blocks))


def _find_main_region(tree: _Node) -> _Node:
    """Find the article by semantic tag, falling back to the deepest node with most of the weight."""
    region = tree
    for tag in ("main", "article"):
        candidates = [
            node
            for node in region.walk(furniture=False)
            if node.tag == tag
            and ("h1" in node.tags or 4 * node.weight >= region.weight)
        ]
        region = max(
            candidates,
            key=lambda node: ("h1" in node.tags, node.weight),
            default=region,
        )
    while (
        region.tag != "article"
        and region.weight
        and (child := _find_dominant_container(region))
    ):
        region = child
    return region


def _find_dominant_container(region: _Node) -> _Node | None:
    """Return the single child container holding the article, if the region has no prose itself."""
    containers = [
        child
        for child in region.children
        if child.tag in dom.CONTAINERS and child.weight
    ]
    has_prose = {"h1", "p"} <= {child.tag for child in region.children if child.weight}
    if has_prose or sum(c.weight for c in containers) < 0.8 * region.weight:
        return None
    titled = [
        c for c in containers if {"h1", "p"} <= c.tags and 4 * c.weight >= region.weight
    ]
    best = max(titled or containers, key=lambda c: c.weight)
    # An article may span several sections, or several containers with the same name.
    is_split = (best.name or best.tag == "section") and sum(
        c.label == best.label for c in containers
    ) > 1
    return (
        best
        if (titled or best.weight >= 0.6 * region.weight) and not is_split
        else None
    )


def _is_link_list(node: _Node) -> bool:
    return node.slot.link_chars > _MAX_LINK_DENSITY.get(node.tag, 0.5) * node.slot.chars


def _find_headline(tree: _Node, region: _Node) -> list[_Node]:
    """Find the first non-template ``h1`` in the region's header, or else elsewhere on the page."""
    candidates = [*region.walk(furniture=True), *tree.walk(furniture=False)]
    return [node for node in candidates if node.tag == "h1" and node.slot.weight][:1]
