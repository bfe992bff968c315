"""Parse HTML into a tree of block elements whose leaves are the visible text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

from tillhouse.llm.shapes import TreeShape

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block. All others, such as links and emphasis, add their text to the current block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each element with an optional end tag to (open tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# As in browsers, elements nested deeper than this are flattened into their parent; their text is kept.
_MAX_DEPTH = 100
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node:
    """A block element with its normalised class, id and role values as ``names``, or a ``text`` block."""

    def __init__(
        self, tag: str, names: tuple[str, ...] = (), text: str = "", linked: int = 0
    ):
        self.tag, self.names, self.text = tag, names, text
        self.label = " ".join((tag, *names)) if names else tag
        self.linked = min(linked, len(text))
        self.children: list[Node] = []
        self.shape: TreeShape | None = None

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def blocks(self) -> list[Node]:
        return [node for node in self.walk() if node.text]


def parse_html(html: str | None, skipped_names: frozenset[str] = frozenset()) -> Node:
    """Parse arbitrary markup into a tree, dropping hidden elements and inline elements matching ``skipped_names``."""
    builder = _TreeBuilder(skipped_names)
    # Browsers treat marked sections as comments, whereas the standard library parser may reject them.
    builder.feed(
        re.sub(r"&#0*(\d{8})\d+", r"&#\1", (html or "").replace("<![", "<!-["))
    )
    builder.close()
    builder.end_block()
    return builder.open[0]


def _extract_names(attributes: dict[str, str | None]) -> tuple[str, ...]:
    """Normalise class, id and role values to kebab-case, dropping digits because they vary between pages."""
    values = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    return tuple(
        sorted(
            {"-".join(_NAME_PART_PATTERN.findall(value)).lower() for value in values}
            - {""}
        )
    )


class _TreeBuilder(HTMLParser):
    def __init__(self, skipped_names: frozenset[str]):
        super().__init__()
        self.open = [Node("body")]
        self._unread_names = skipped_names
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._unread_tag, self._unread_depth = "", 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.open[-1].children.append(
                    Node(TEXT, text=text, linked=self._linked)
                )
            self._pieces, self._linked = [], 0

    def handle_data(self, data: str) -> None:
        if not self._unread_depth:
            self._pieces.append(data)
            self._linked += self._in_link * len(data)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unread_depth and self._still_unread(tag, +1):
            return
        attributes = dict(attrs)
        names = _extract_names(attributes) if attributes else ()
        is_hidden = bool(attributes) and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if tag in _BLOCK_TAGS:
            self._open_block(Node(tag, names), is_hidden)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _VOID_TAGS or tag in ("html", "body"):
            pass
        elif (
            tag in _SKIPPED_TAGS
            or is_hidden
            or not self._unread_names.isdisjoint(names)
        ):
            self._unread_tag, self._unread_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._unread_depth and self._still_unread(tag, -1):
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        if tag in _BLOCK_TAGS or tag == "a":
            self._in_link = False

    def _still_unread(self, tag: str, depth_delta: int) -> bool:
        """Update the skip depth and return whether this tag is inside the element being skipped.

        An unclosed inline element ends at the next block boundary.
        """
        if tag in _BLOCK_TAGS and self._unread_tag not in _SKIPPED_TAGS:
            self._unread_depth = 0
            return False
        self._unread_depth += depth_delta * (tag == self._unread_tag)
        return True

    def _open_block(self, node: Node, is_hidden: bool) -> None:
        self.end_block()
        if self.open[-1].tag == "p" or self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        if node.tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[node.tag])
        if len(self.open) <= _MAX_DEPTH:
            if not is_hidden:
                self.open[-1].children.append(node)
            self.open.append(node)

    def _close(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in boundary_tags:
                return
