"""Parse HTML into a tree of block elements and text blocks, tolerating malformed markup."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Block tags start a new block, void tags have no content, and the text of non-content tags is ignored.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _tag_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _tag_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)

# Map each start tag to the open elements it implicitly closes and the scope boundaries that prevent this.
_CELL_TAGS = _tag_set("td th")
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _tag_set("menu ol ul")),
    "dd": (_tag_set("dd dt"), _tag_set("dl")),
    "dt": (_tag_set("dd dt"), _tag_set("dl")),
    "td": (_CELL_TAGS, _tag_set("table tr")),
    "th": (_CELL_TAGS, _tag_set("table tr")),
    "tr": (_tag_set("tr"), _tag_set("table")),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,}")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LABEL_ATTRIBUTES = ("class", "id", "role", "itemprop")

# Modifier classes such as `has-sidebar` or `tag-social` do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)


@dataclass(slots=True)
class Node:
    """An element, or a run of inline text if `tag` is `TEXT`.

    `label` holds the element's raw class, id, role and itemprop values, and `names` holds their word tokens.
    """

    parent: int
    tag: str
    label: str = ""
    names: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0
    is_title: bool = False


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_link: bool
    is_silent: bool


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _names(label: str) -> frozenset[str]:
    # Skip names with digits before a letter: they are auto-generated and carry no meaning.
    readable_names = (
        name
        for name in re.split(r"[\W_]+", _MODIFIER_CLASS_PATTERN.sub("", label))
        if name.rstrip("0123456789").isalpha()
    )
    return frozenset(
        word.lower()
        for name in readable_names
        for word in _NAME_TOKEN_PATTERN.findall(name)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("body", 0, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._is_after_break = False
        self._title = ""

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth > 0:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].is_silent:
                self.end_text()
            self._depths[self._open.pop().tag].pop()

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = Node(
                self._open[-1].node,
                TEXT,
                text=text,
                link_chars=min(self._link_chars, len(text)),
            )
            node.is_title = 2 * len(text) > len(self._title) and text in self._title
            self.nodes.append(node)
        self._pieces, self._link_chars, self._is_after_break = [], 0, False

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as the end of a block."""
        if self._is_after_break:
            self.end_text()
        self._pieces.append(" ")
        self._is_after_break = True

    def _end_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_from(self._innermost(("p",)))
        if tag == "p" or tag in HEADING_TAGS:
            self._close_from(self._innermost(HEADING_TAGS))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if not self._open[-1].is_silent or self._innermost(_NON_CONTENT_TAGS) == 0:
            self._end_implied(tag)
        parent, attributes = self._open[-1], dict(attrs)
        is_ignored = (
            parent.is_silent or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        node_idx = parent.node
        if tag in _BLOCK_TAGS and not is_ignored:
            self.end_text()
            node_idx = len(self.nodes)
            label = " ".join(filter(None, map(attributes.get, _LABEL_ATTRIBUTES)))
            self.nodes.append(
                Node(parent.node, tag, label, _names(label) if label else frozenset())
            )
        if tag == "br" and not is_ignored:
            self._break_line()
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                _OpenElement(
                    tag,
                    node_idx,
                    parent.is_link or tag == "a" and "href" in attributes,
                    is_ignored,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        self._close_from(
            self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].is_link
            self._is_after_break &= data.isspace()
        elif self._open[-1].tag == "title" and not self._title:
            self._title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the standard library parser may fail on it."""
        return self.parse_bogus_comment(i, report)


def parse_html(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order, with parents before children. Node 0 is the body.

    Text nodes are never empty, and have character references decoded and whitespace collapsed to single spaces.
    Scripts, styles, form controls and hidden elements produce no text nodes.
    """
    builder = _TreeBuilder()
    # The parser rejects overlong numeric character references. Replace them with `&#0`, which is equally invalid.
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("&#0", html or ""))
    builder.close()
    builder.end_text()
    return builder.nodes
