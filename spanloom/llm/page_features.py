"""DOM node features for separating article content from boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from enum import IntEnum
from itertools import accumulate

from spanloom.llm.dom import HEADING_TAGS, Node

# Tags and class, id or role tokens that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert aside author banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright discussion feedback foot footer gdpr header legal login
    masthead menu meta modal nav navbar navigation newsletter notice pagination popup promo recommended related replies
    reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser
    thread toolbar topbar widget""".split()
)

# Tags and tokens that mark the article itself, and the main content area that contains it.
_ARTICLE_MARKERS = frozenset("article entry post story".split())
_MAIN_MARKERS = _ARTICLE_MARKERS | {"content", "main"}

_PROSE_TAGS = frozenset("blockquote p pre".split())
_ITEM_TAGS = frozenset(
    "caption dd dl dt figcaption figure li ol table tbody td th thead tr ul".split()
)
_BODY_TEXT_TAGS = (_PROSE_TAGS | HEADING_TAGS | _ITEM_TAGS) - {"td"}

_COPYRIGHT_PATTERN = re.compile(r"\A©|all rights reserved", re.IGNORECASE)
_NOTICE_PATTERN = re.compile(
    r"cookies|privacy policy|newsletter|advertisement", re.IGNORECASE
)
_MAX_NOTICE_CHARS = 300

# A byline of this many characters between the headline and a container's prose halves that container's score.
_BYLINE_CHARS = 80

# Weight of each feature before training, in log-odds of being content.
PRIOR_WEIGHTS = {
    "text": 0.0,
    "furniture": -14.0,
    "in_article": 3.0,
    "beside_main": -4.0,
    "in_focus": 3.0,
    "beside_focus": -6.0,
    "headline": 6.0,
    "before_headline": -8.0,
    "link_share": -8.0,
    "length": 0.5,
    "in_prose": 1.5,
    "in_heading": 2.0,
    "in_item": 2.5,
    "loose": -2.0,
    "sentence": 0.5,
    "notice": -2.0,
    "copyright": -7.0,
}


class NodeKind(IntEnum):
    """Node category, which determines how a node's label depends on its parent's."""

    TEXT = 0
    PARAGRAPH = 1
    CONTAINER = 2
    # A container that is its parent's only child. A separate kind, so that nested wrappers incur no penalty.
    WRAPPED = 3


def classify_nodes(nodes: Sequence[Node]) -> list[NodeKind]:
    """Return each node's kind. Body text elements and elements that only wrap one text node count as paragraphs."""
    n_children = Counter(node.parent for node in nodes)
    n_texts = Counter(node.parent for node in nodes if node.text)

    def classify(i: int, node: Node) -> NodeKind:
        if node.text:
            return NodeKind.TEXT
        if (
            node.tag in _BODY_TEXT_TAGS
            or n_children[i] == n_texts[i] <= 1
            and node.tag not in _MAIN_MARKERS
        ):
            return NodeKind.PARAGRAPH
        return NodeKind.WRAPPED if n_children[node.parent] == 1 else NodeKind.CONTAINER

    return [classify(i, node) for i, node in enumerate(nodes)]


def _has_marker(node: Node, markers: frozenset[str]) -> bool:
    return node.tag in markers or not node.names.isdisjoint(markers)


def _sum_subtrees(nodes: Sequence[Node], values: Sequence[int]) -> list[int]:
    totals = list(values)
    for i in range(len(totals) - 1, 0, -1):
        totals[nodes[i].parent] += totals[i]
    return totals


def _propagate_to_descendants(
    nodes: Sequence[Node], flags: Sequence[bool]
) -> list[bool]:
    propagated = list(flags)
    for i in range(1, len(propagated)):
        propagated[i] = propagated[i] or propagated[nodes[i].parent]
    return propagated


def furniture(nodes: Sequence[Node]) -> list[bool]:
    """Flag nodes marked as boilerplate and their descendants, except wrappers of the page or the article's headline.

    An article nested in the one containing the headline is treated as a user comment.
    """
    prose_chars = _sum_subtrees(
        nodes, [len(node.text) - node.link_chars for node in nodes]
    )
    n_mains, n_headlines = (
        _sum_subtrees(nodes, [node.tag == tag for node in nodes])
        for tag in ("main", "h1")
    )
    n_articles = _sum_subtrees(
        nodes,
        [
            n > 0 and _has_marker(node, _MAIN_MARKERS)
            for node, n in zip(nodes, n_headlines)
        ],
    )
    in_main = _propagate_to_descendants(
        nodes, [_has_marker(node, _MAIN_MARKERS) for node in nodes]
    )
    in_article = _propagate_to_descendants(
        nodes, [node.tag == "article" and n > 0 for node, n in zip(nodes, n_headlines)]
    )
    flags = [False] * len(nodes)
    article_headers = set()
    for i, node in enumerate(nodes):
        markers = (node.names & _BOILERPLATE_NAMES) | (_BOILERPLATE_TAGS & {node.tag})
        if node.parent in article_headers:
            flags[i] = not n_headlines[i]
        elif markers == {"header"} and n_headlines[i] and in_main[i]:
            article_headers |= set() if node.tag == "h1" else {i}
        elif markers or node.tag == "article" and in_article[node.parent]:
            flags[i] = not (
                n_mains[i]
                or n_articles[i]
                or n_headlines[i]
                and 2 * prose_chars[i] > prose_chars[0]
            )
    return _propagate_to_descendants(nodes, flags)


def extract_marked_article(nodes: Sequence[Node]) -> list[str]:
    """Return the non-boilerplate texts in the page's `<article>`, or an empty list unless exactly one has any."""
    is_text = [
        bool(node.text) and not is_excluded
        for node, is_excluded in zip(nodes, furniture(nodes))
    ]
    is_article = [
        node.tag == "article" and n > 0
        for node, n in zip(nodes, _sum_subtrees(nodes, is_text))
    ]
    in_article = _propagate_to_descendants(nodes, is_article)
    return (
        [node.text for i, node in enumerate(nodes) if is_text[i] and in_article[i]]
        if sum(is_article) == 1
        else []
    )


def _find_nearest_containers(nodes: Sequence[Node]) -> list[int]:
    """Return the index of each node's nearest enclosing container, which may be the node itself."""
    nearest = [0] * len(nodes)
    for i, kind in enumerate(classify_nodes(nodes)[1:], 1):
        nearest[i] = i if kind >= NodeKind.CONTAINER else nearest[nodes[i].parent]
    return nearest


class _FocusRegion:
    """The page's highest-scoring prose region: its `containers` and its `headline` index (-1 if there is none)."""

    def __init__(
        self, nodes: Sequence[Node], prose_chars: Sequence[int], in_main: Sequence[bool]
    ):
        self._nodes = nodes
        self._container = _find_nearest_containers(nodes)
        text_indices = [i for i, n_chars in enumerate(prose_chars) if n_chars]
        title_headings = [
            i
            for i in text_indices
            if nodes[i].is_title and self._tag_of(i) in HEADING_TAGS
        ]
        headlines = title_headings or [
            i for i in text_indices if self._tag_of(i) == "h1"
        ]
        scores, starts = self._claims(text_indices, prose_chars, set(headlines))
        focus = max(
            scores,
            key=lambda container: scores[container] * (3 if in_main[container] else 1),
            default=0,
        )
        start = starts.get(focus, len(nodes))
        self.headline = max((i for i in headlines if i < start), default=-1)
        has_own_heading = start < len(nodes) and self._tag_of(start) in HEADING_TAGS
        if (
            not title_headings
            and has_own_heading
            and any(node.link_chars for node in nodes[self.headline : start])
        ):
            # In this case, a heading that precedes a menu is the site name rather than the headline.
            self.headline = -1
        self.containers = self._sections_like(focus)
        focus_indices = [i for i in text_indices if self._container[i] == focus]
        self.is_loose = (
            sum(
                prose_chars[i] * (-1 if self._tag_of(i) in _BODY_TEXT_TAGS else 1)
                for i in focus_indices
            )
            > 0
        )

    def _tag_of(self, text_index: int) -> str:
        return self._nodes[self._nodes[text_index].parent].tag

    def _claims(
        self,
        text_indices: Sequence[int],
        prose_chars: Sequence[int],
        headlines: set[int],
    ) -> tuple[dict[int, float], dict[int, int]]:
        """Return each container's score (prose length discounted by distance from a headline) and first text index."""
        offsets = [0, *accumulate(prose_chars)]
        scores = {}
        starts = {}
        discounts = {}
        headline = None
        for i in text_indices:
            container = self._container[i]
            if i in headlines:
                headline = i
                discounts.pop(container, None)
                continue
            if container not in discounts:
                gap = (
                    2 * _BYLINE_CHARS
                    if headline is None
                    else offsets[i] - offsets[headline + 1]
                )
                starts[container], discounts[container] = (
                    i,
                    1 + (gap / _BYLINE_CHARS) ** 2,
                )
            scores[container] = (
                scores.get(container, 0.0) + prose_chars[i] / discounts[container]
            )
        return scores, starts

    def _sections_like(self, focus: int) -> set[int]:
        """Return `focus` and, if the article is split into sections, its siblings with the same tag and label."""
        focus_node = self._nodes[focus]
        is_below_headline = (
            self.headline >= 0
            and self._container[self.headline] == focus_node.parent > 0
        )
        is_sectioned = (
            focus_node.tag == "section" or focus_node.label or is_below_headline
        )
        return (
            {i for i, node in enumerate(self._nodes) if node == focus_node}
            if is_sectioned
            else {focus}
        )


def extract_node_features(
    nodes: Sequence[Node], use_markup: bool = True
) -> list[dict[str, float]]:
    """Return each node's features, keyed as in `PRIOR_WEIGHTS`. `use_markup=False` ignores tag and name markers."""
    is_boilerplate = furniture(nodes) if use_markup else [False] * len(nodes)
    prose_chars = [
        0 if is_excluded else len(node.text) - node.link_chars
        for node, is_excluded in zip(nodes, is_boilerplate)
    ]
    is_eligible = [
        use_markup and n_chars > 0 for n_chars in _sum_subtrees(nodes, prose_chars)
    ]
    in_main = _propagate_to_descendants(
        nodes,
        [
            is_eligible[i] and _has_marker(node, _MAIN_MARKERS)
            for i, node in enumerate(nodes)
        ],
    )
    focus = _FocusRegion(nodes, prose_chars, in_main)
    has_main = any(in_main)
    is_focus = [i in focus.containers or i == focus.headline for i in range(len(nodes))]
    in_focus = _propagate_to_descendants(nodes, is_focus)
    # Teasers and comments may also be marked as articles. The main article is the one containing the focus region.
    focus_counts = zip(nodes, _sum_subtrees(nodes, is_focus))
    in_article = _propagate_to_descendants(
        nodes,
        [
            use_markup and n > 0 and _has_marker(node, _ARTICLE_MARKERS)
            for node, n in focus_counts
        ],
    )

    def extract_text_features(i: int, node: Node) -> dict[str, float]:
        tag = nodes[node.parent].tag
        is_loose = tag not in _BODY_TEXT_TAGS
        return {
            "text": 1,
            "furniture": is_boilerplate[i],
            "in_article": in_article[i],
            "beside_main": has_main and not in_main[i] and i != focus.headline,
            "in_focus": in_focus[i],
            "beside_focus": not in_focus[i] and not in_article[i],
            "headline": i == focus.headline,
            "before_headline": i < focus.headline,
            "link_share": (node.link_chars / len(node.text)) ** 2,
            "length": min(math.log10(len(node.text) / 80), 1.0),
            "in_prose": tag in _PROSE_TAGS or is_loose and focus.is_loose,
            "in_heading": tag in HEADING_TAGS,
            "in_item": tag in _ITEM_TAGS,
            "loose": is_loose and not focus.is_loose,
            "sentence": node.text[-1] in ".!?。",
            "notice": len(node.text) <= _MAX_NOTICE_CHARS
            and bool(_NOTICE_PATTERN.search(node.text)),
            "copyright": is_loose
            and len(node.text) <= _MAX_NOTICE_CHARS
            and bool(_COPYRIGHT_PATTERN.search(node.text)),
        }

    return [
        extract_text_features(i, node) if node.text else {}
        for i, node in enumerate(nodes)
    ]
