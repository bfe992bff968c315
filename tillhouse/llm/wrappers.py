"""Wrapper induction: align the pages of a site into a single tree to separate template from content."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from tillhouse.llm.dom import Node, parse_html
from tillhouse.llm.shapes import TreeShape, match_siblings

# Words in classes, ids and roles that identify the boilerplate around an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer "
    "gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# A class with one of these prefixes describes a state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has is no tag with without".split())
_CONTAINER_TAGS = frozenset("center div form section table tbody td tr".split())

# A slot's text is constant if it recurs on at least this fraction of the pages that populate the slot.
CONSTANT_TEXT_THRESHOLD = 0.6
# Fraction of its parent's varying text a slot needs to count as the article; the lower applies if it has the headline.
ARTICLE_SHARE, HEADLINED_SHARE = 0.7, 0.25
# A text or slot is a link list if its link density exceeds this threshold.
LINK_DENSITY_THRESHOLD = 0.7
# A slot is part of the template if more than this fraction of its text is constant.
TEMPLATE_THRESHOLD = 0.9
# A page with less than this fraction of previously unseen text is a near duplicate, excluded from slot statistics.
MIN_NEW_CONTENT_RATIO = 0.2
_MIN_PAGES_FOR_PROSE = 4


def extract_main_texts(htmls: list[str | None]) -> list[str]:
    """Induce a wrapper from pages of the same site and use it to extract the main text of each."""
    pages = [parse_page(html) for html in htmls]
    wrapper, slot_by_node = Slot(pages[0]), {}
    for page in pages:
        wrapper.absorb([page], slot_by_node)
    for page in _deduplicate_pages(pages):
        _update_slot_stats(page, slot_by_node)
    wrapper.judge()
    return [extract_main_text(page, slot_by_node) for page in pages]


def parse_page(html: str | None) -> Node:
    """Parse a page into a DOM tree and remove the elements that its markup identifies as boilerplate."""
    page = parse_html(html, BOILERPLATE_WORDS)
    _remove_boilerplate(page)
    return page


def extract_main_text(page: Node, slot_by_node: dict) -> str:
    """Extract the main text of a page, given the classified slot of each of its nodes."""
    return "\n\n".join(_extract_content(page, slot_by_node))


class Slot:
    """A node in the wrapper tree, representing a run of similar siblings such as an article's paragraphs."""

    def __init__(self, prototype: Node):
        self.tag = prototype.tag
        self.label = prototype.label
        self.began_as_link = _is_link(prototype)
        self.children: list[Slot] = []
        self.shape: TreeShape | None = None
        self.texts: Counter[str] = Counter()
        self.pages = self.chars = self.linked = self.varying_chars = 0
        self.is_template = self.is_links = self.has_headline = False

    def absorb(
        self, run: list[Node | Slot], slot_by_node: dict[Node | Slot, Slot]
    ) -> None:
        """Merge the nodes into this slot by aligning their children with its own, adding slots for unmatched ones."""
        for node in run:
            slot_by_node[node] = self
            if not node.children:
                continue
            runs = _group_similar_children(node)
            for slot, child_run in zip(self._align(runs), runs):
                slot.absorb(child_run, slot_by_node)
        self.shape = None

    def _align(self, runs: list[list[Node]]) -> list[Slot]:
        if not self.children:
            self.children = [Slot(run[0]) for run in runs]
            return self.children
        labels = [run[0].label for run in runs]
        if [slot.label for slot in self.children] == labels and len(set(labels)) == len(
            labels
        ):
            return self.children
        _, matches = match_trees(self.children, [run[0] for run in runs])
        slots, merged, cursor = [], [], 0
        for index, run in enumerate(runs):
            if index in matches:
                merged += self.children[cursor : matches[index] + 1]
                cursor = matches[index] + 1
            else:
                merged.append(Slot(run[0]))
            slots.append(merged[-1])
        self.children = merged + self.children[cursor:]
        return slots

    def judge(self) -> None:
        """Classify slots as template or content from the page statistics, and total the varying text per subtree."""
        min_pages = max(2, CONSTANT_TEXT_THRESHOLD * self.pages)
        constant_chars = sum(
            len(text) * count
            for text, count in self.texts.items()
            if count >= min_pages
        )
        self.is_template = constant_chars > TEMPLATE_THRESHOLD * sum(
            len(text) * count for text, count in self.texts.items()
        )
        self.is_links = self.linked > LINK_DENSITY_THRESHOLD * self.chars
        self.varying_chars = (
            0 if self.is_template else max(self.chars - self.linked - constant_chars, 0)
        )
        for child in self.children:
            child.judge()
            self.varying_chars += child.varying_chars
            self.has_headline |= (
                child.has_headline or self.tag == "h1" and not child.is_template
            )

    def is_constant(self, text: str) -> bool:
        return self.texts[text] >= max(2, CONSTANT_TEXT_THRESHOLD * self.pages)


def match_trees(
    slots: list[Slot], nodes: list[Node | Slot]
) -> tuple[int, dict[int, int]]:
    """Align two lists of siblings using simple tree matching (Yang, 1991).

    Returns the size of the maximum matching that preserves order and ancestry, and a mapping from the index of each
    matched item in ``nodes`` to the index of its match in ``slots``.
    """
    return match_siblings(
        [_shape(slot) for slot in slots], [_shape(node) for node in nodes]
    )


def _shape(tree: Node | Slot) -> TreeShape:
    if tree.shape is None:
        tree.shape = TreeShape(
            tree.label,
            _is_link(tree),
            [_shape(run[0]) for run in _group_similar_children(tree)],
        )
    return tree.shape


def _is_link(tree: Node | Slot) -> bool:
    return (
        tree.began_as_link
        if isinstance(tree, Slot)
        else tree.linked > LINK_DENSITY_THRESHOLD * len(tree.text)
    )


def _group_similar_children(tree: Node | Slot) -> list[list]:
    """Group adjacent similar children into runs. Each child of a slot already represents a run."""
    runs: list[list] = []
    for child in tree.children:
        if runs and isinstance(child, Node) and _is_repeat(runs[-1][0], child):
            runs[-1].append(child)
        else:
            runs.append([child])
    return runs


def _is_repeat(first: Node, node: Node) -> bool:
    """Check if ``node`` repeats ``first``. Unnamed layout containers only do if both wrap one text in the same way."""
    if first.label not in _CONTAINER_TAGS:
        return first.label == node.label
    while first.label == node.label and len(first.children) == len(node.children) == 1:
        first, node = first.children[0], node.children[0]
    return bool(first.text and node.text) and _is_link(first) == _is_link(node)


def _is_article(node: Node) -> bool:
    return node.tag == "article"


def _is_main(node: Node) -> bool:
    return node.tag == "main"


def _remove_boilerplate(node: Node, in_article: bool = False) -> None:
    """Remove elements marked up as menus, adverts, comments and so on. They vary across pages but are not content."""
    in_article = in_article or _is_article(node) or _is_main(node)
    node.children = [
        child
        for child in node.children
        if child.text or not _is_boilerplate(child, in_article)
    ]
    for child in node.children:
        if child.children:
            _remove_boilerplate(child, in_article)


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    words = {
        word
        for name in node.names
        if name.partition("-")[0] not in _QUALIFIERS
        for word in name.split("-")
    }
    if (
        node.tag in _BOILERPLATE_TAGS
        and node.tag != "form"
        or node.tag == "header"
        and not in_article
    ):
        return True
    if node.tag != "form" and words.isdisjoint(BOILERPLATE_WORDS):
        return not in_article and not {"header", "site-header"}.isdisjoint(node.names)
    # A form or layout container may enclose the article itself.
    return not any(
        _is_main(descendant) or _is_article_with_headline(descendant)
        for descendant in node.walk()
    )


def _is_article_with_headline(node: Node) -> bool:
    return _is_article(node) and any(
        descendant.tag == "h1" for descendant in node.walk()
    )


def _deduplicate_pages(pages: list[Node]) -> Iterator[Node]:
    """Yield the pages, skipping near duplicates of earlier ones, which would make their article text look constant."""
    seen: set[str] = set()
    for page in pages:
        page_texts = {block.text for block in page.blocks()}
        if sum(map(len, page_texts - seen)) >= MIN_NEW_CONTENT_RATIO * sum(
            map(len, page_texts)
        ):
            seen |= page_texts
            yield page


def _update_slot_stats(page: Node, slot_by_node: dict[Node, Slot]) -> None:
    texts_by_slot: dict[Slot, set[str]] = {}
    for block in page.blocks():
        slot = slot_by_node[block]
        texts_by_slot.setdefault(slot, set()).add(block.text)
        slot.chars += len(block.text)
        slot.linked += block.linked
    for slot, texts in texts_by_slot.items():
        slot.pages += 1
        slot.texts.update(texts)


def _extract_content(page: Node, slot_by_node: dict[Node, Slot]) -> list[str]:
    """Return the non-template texts of the longest article element, falling back to the detected content region."""
    scope = next(filter(_is_main, page.walk()), page)
    articles = [
        list(_content_blocks(article, slot_by_node, is_prose=True))
        for article in _outermost_articles(scope)
    ]
    longest = max(articles, key=lambda texts: sum(map(len, texts)), default=[])
    return longest or list(
        _content_blocks(
            _find_content_region(scope, slot_by_node), slot_by_node, is_prose=False
        )
    )


def _outermost_articles(node: Node) -> list[Node]:
    """Return the article elements not nested in another, keeping only those with a headline if there are any."""
    if _is_article(node):
        return [node]
    articles = [
        article
        for child in node.children
        if child.children
        for article in _outermost_articles(child)
    ]
    return (
        articles
        if len(articles) < 2
        else list(filter(_is_article_with_headline, articles)) or articles
    )


def _find_content_region(node: Node, slot_by_node: dict[Node, Slot]) -> Node:
    """Find the innermost container with the headline and enough varying text, or most of it if there is no headline."""
    parent_slot = slot_by_node[node]
    for run in _group_similar_children(node):
        slot = slot_by_node[run[0]]
        share = slot.varying_chars / max(parent_slot.varying_chars, 1)
        min_share = HEADLINED_SHARE if slot.has_headline else ARTICLE_SHARE
        contains_article = (
            slot.has_headline == parent_slot.has_headline and share >= min_share
        )
        if (
            contains_article
            and len(run) == 1
            and run[0].tag in _CONTAINER_TAGS
            and len(run[0].blocks()) > 1
        ):
            return _find_content_region(run[0], slot_by_node)
    return node


def _content_blocks(
    node: Node, slot_by_node: dict[Node, Slot], is_prose: bool
) -> Iterator[str]:
    """Yield the text blocks under ``node`` that are neither template text nor link lists.

    In prose (the unnamed paragraphs of an article element), a text may recur because it is quoted. It is treated as
    template only if its slot is constant across several pages.
    """
    for child in node.children:
        slot = slot_by_node[child]
        if not child.text:
            yield from _content_blocks(
                child, slot_by_node, is_prose and not child.names
            )
        elif is_prose:
            is_template_slot = (
                slot.is_template
                and slot.pages >= _MIN_PAGES_FOR_PROSE
                and node.tag != "h1"
            )
            if not (is_template_slot and slot.is_constant(child.text)):
                yield child.text
        elif not slot.is_constant(child.text) and (
            node.tag == "h1" or not slot.is_links
        ):
            yield child.text
