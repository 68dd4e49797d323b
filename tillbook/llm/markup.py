"""Lenient HTML parser that builds a tree of block elements and text.

Any input is accepted: unclosed tags are closed as a browser would, and unmatched end tags are
ignored. Inline tags are stripped, keeping their text. Scripts, styles, comments and form controls
are dropped, as is boilerplate identified by the markup, such as menus, headers and notices.

Boilerplate is detected at any depth, before very deep trees are flattened. Beyond ``MAX_DEPTH``
levels, an element is replaced by its children if it is inside a chain of same-tag wrappers or has
more than ``MAX_DEPTH`` levels below it. Flattening preserves all text and its order.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from tillbook.llm.furniture import (
    ADVERT_LABEL_PATTERN,
    ADVERT_WORDS,
    ARTICLE_WORDS,
    COMMENTS_HEADING_PATTERN,
    BOILERPLATE_WORDS,
    HEADER_WORDS,
    SIDEBAR_WORDS,
    is_boilerplate,
    extract_attribute_words,
)

TEXT, LINK = "#text", "#link"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Void tags, and structural tags that are implied even when the page omits them.
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, besides <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

MAX_DEPTH = 48
LINK_DENSITY_THRESHOLD = 0.7

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
TOKEN_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    r"|<(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>])"
    rf"{ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTE_LIST_PATTERN})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{64,};?")


@dataclass(eq=False)
class HtmlNode:
    """An element with its children, or a text block tagged ``TEXT`` or ``LINK``.

    ``label`` combines the tag with the first class, the id or the width. Character counts include
    all descendants.
    """

    tag: str
    label: str
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    children: list[HtmlNode] = field(default_factory=list)
    in_article: bool = False
    is_article: bool = False
    is_sidebar: bool = False
    suspect: bool = False
    is_header: bool = False
    has_headline: bool = False
    holds_article: bool = False
    # The number of levels below this node.
    height: int = 0


def parse_page(page: str) -> HtmlNode:
    """Parse a page into a tree, dropping boilerplate and elements without text."""
    builder, offset = _TreeBuilder(), 0
    for token in TOKEN_PATTERN.finditer(page):
        if token.start() > offset:
            builder.add_text(page[offset : token.start()])
        offset = token.end()
        _, closing, tag, raw_attributes = token.groups()
        if tag and (tag := tag.lower()) not in IGNORED_TAGS:
            builder.add_tag(tag, bool(closing), raw_attributes)
    builder.add_text(page[offset:])
    return builder.finish()


def iter_text_blocks(node: HtmlNode) -> Iterator[str]:
    """Yield all text blocks in document order."""
    if node.text:
        yield node.text
    for child in node.children:
        yield from iter_text_blocks(child)


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): "".join(values)
        for name, *values in ATTRIBUTE_PATTERN.findall(source)
    }


class _TreeBuilder:
    def __init__(self):
        self.root = HtmlNode("html", "html")
        self.open: list[tuple[str, HtmlNode]] = [("html", self.root)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.begun = self.in_link = self.in_text = self.after_break = False
        # The inline tag whose text is being skipped, repeated once per nesting level.
        self.muted: list[str] = []

    def add_text(self, source: str) -> None:
        if self.muted:
            return
        text = (
            html.unescape(OVERLONG_CHARREF_PATTERN.sub("\ufffd", source))
            if "&" in source
            else source
        )
        self.pieces.append(text)
        if not text.isspace():
            self.in_text, self.after_break = True, False
        if self.in_link:
            # Also count the separator that follows a link in a menu.
            self.link_chars += len(text.strip()) + 3

    def add_tag(self, tag: str, closing: bool, raw_attributes: str) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row end the text block.
            self.pieces.append(" ")
            if self.after_break:
                self._end_block()
            self.after_break = True
        elif tag not in BLOCK_TAGS and not self._is_custom_block(tag, closing):
            self._add_inline(tag, closing, raw_attributes)
        else:
            self._end_block()
            self.muted.clear()
            if closing:
                self.in_link = False
                self._close(tag)
            elif tag != "hr":
                self._open(tag, parse_attributes(raw_attributes))

    def finish(self) -> HtmlNode:
        self._end_block()
        _aggregate_and_prune(self.root, None)
        _aggregate_and_prune(self.root, self.root.chars)
        _flatten(self.root, 0, frozenset())
        return self.root

    def _is_custom_block(self, tag: str, closing: bool) -> bool:
        """Return whether the tag belongs to a custom element opened outside running text."""
        if "-" not in tag:
            return False
        if closing:
            return self.open_tags[tag] > 0
        current_tag = self.open[-1][0]
        return (
            current_tag != "p" and current_tag not in HEADING_TAGS and not self.in_text
        )

    def _add_inline(self, tag: str, closing: bool, raw_attributes: str) -> None:
        if self.muted:
            if tag == self.muted[0]:
                self.muted = self.muted[1:] if closing else [tag, *self.muted]
            return
        attributes = parse_attributes(raw_attributes)
        if not closing and (
            is_boilerplate(tag, attributes)
            or extract_attribute_words(attributes) & ADVERT_WORDS
        ):
            self.muted = [tag]
        elif tag == "a":
            self.in_link = "href" in attributes

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            (current_tag := self.open[-1][0]) == "p"
            or current_tag in tags_to_close
            or current_tag in HEADING_TAGS
        ):
            self._close(current_tag)
        parent = self.open[-1][1]
        node = HtmlNode(
            tag, tag, in_article=parent.in_article or tag in ("article", "main")
        )
        if tag in HEADING_TAGS:
            # A heading's id is derived from its text, so it says nothing about its role.
            attributes.pop("id", None)
        words = extract_attribute_words(attributes)
        if names := " ".join(
            attributes.get(name, "") for name in ("class", "id", "width")
        ).split():
            node.label = f"{tag}.{SERIAL_NUMBER_PATTERN.sub('', names[0])[:64]}"
        node.in_article |= bool(words & ARTICLE_WORDS)
        if not (
            self.open_tags["article"] or self.open_tags["main"] or tag in HEADING_TAGS
        ):
            node.is_header = tag == "header" or bool(words & HEADER_WORDS)
        # A nested <article> is a user comment, and some sites wrap the whole page in a <form>.
        node.suspect = bool(words & BOILERPLATE_WORDS) and tag != "h1"
        node.suspect |= tag == "article" and self.open_tags[tag] > 0
        node.suspect |= tag == "form" and self.begun
        node.is_article = tag in ("article", "main") and not self.open_tags["article"]
        node.is_sidebar = bool(words & SIDEBAR_WORDS)
        self.begun = True

        # Leave boilerplate nodes detached, so the text they collect never reaches the tree.
        if not (
            is_boilerplate(tag, attributes) or node.is_header and not node.in_article
        ):
            parent.children.append(node)
        self.open.append((tag, node))
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            self.open_tags[self.open.pop()[0]] -= 1

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            link_chars = min(self.link_chars, len(text))
            tag = LINK if link_chars >= LINK_DENSITY_THRESHOLD * len(text) else TEXT
            self.open[-1][1].children.append(
                HtmlNode(tag, tag, text, len(text), link_chars)
            )
        self.pieces, self.link_chars, self.in_text, self.after_break = (
            [],
            0,
            False,
            False,
        )


def _aggregate_and_prune(root: HtmlNode, page_chars: int | None) -> None:
    """Compute node statistics and prune empty elements, plus boilerplate if given ``page_chars``."""
    nodes = [root]
    for node in nodes:
        retained = []
        for child in node.children:
            is_prune_candidate = page_chars and (child.suspect or child.is_header)
            if not is_prune_candidate or _should_keep_element(child, page_chars):
                retained.append(child)
                if child.children:
                    nodes.append(child)
        node.children = retained
    for node in reversed(nodes):
        _aggregate_children(node, page_chars)


def _aggregate_children(node: HtmlNode, page_chars: int | None) -> None:
    """Filter a node's children and roll up their statistics, which must already be computed."""
    retained = []
    for child in node.children:
        if child.chars and not (page_chars and _is_labelled_advert(child, page_chars)):
            retained.append(child)
    node.children = _truncate_at_comments_heading(retained) if page_chars else retained
    node.chars, node.link_chars, node.has_headline = 0, 0, node.tag == "h1"
    node.holds_article, node.height = node.is_article, 0
    for child in node.children:
        node.chars += child.chars
        node.link_chars += child.link_chars
        node.has_headline |= child.has_headline
        node.holds_article |= child.holds_article
        if child.height >= node.height:
            node.height = child.height + 1
    node.holds_article &= node.has_headline


def _flatten(node: HtmlNode, depth: int, article_tags: frozenset[str]) -> None:
    """Flatten a very deep tree by replacing intermediate wrapper elements with their children.

    The outermost article element of each tag is kept. ``article_tags`` holds those already seen on
    the path from the root.
    """
    if depth + node.height <= MAX_DEPTH:
        return
    if depth >= MAX_DEPTH:
        stack = [(node, child) for child in reversed(node.children)]
        retained = []
        while stack:
            parent, child = stack.pop()
            # Collapse same-tag wrapper chains entirely, so pages of different depths still align.
            in_chain = len(parent.children) == len(child.children) == 1
            is_wrapper = (
                in_chain
                and child.children[0].tag == child.tag
                or child.height > MAX_DEPTH
            )
            if not is_wrapper or child.is_article and child.tag not in article_tags:
                retained.append(child)
            else:
                stack += [
                    (child, grandchild) for grandchild in reversed(child.children)
                ]
        node.children = retained
    for child in node.children:
        _flatten(
            child,
            depth + 1,
            article_tags | {child.tag} if child.is_article else article_tags,
        )


def _should_keep_element(node: HtmlNode, page_chars: int) -> bool:
    """Return whether a header contains the headline, or suspected boilerplate wraps the article.

    A wrapper contains either an article with its headline, or most of the page's text along with
    the headline or the sidebar that the wrapper is named after.
    """
    if not node.suspect:
        return node.has_headline
    is_large = 2 * node.chars > page_chars
    if node.has_headline:
        return is_large or node.holds_article
    return (
        is_large
        and node.is_sidebar
        and any(child.is_sidebar for child in node.children)
    )


def _is_labelled_advert(node: HtmlNode, page_chars: int) -> bool:
    """Return whether a small element is a label such as "Advertisement" followed by its content."""
    if len(node.children) != 2 or node.has_headline or 2 * node.chars > page_chars:
        return False
    return bool(
        ADVERT_LABEL_PATTERN.fullmatch(_single_child_chain(node.children[0])[-1].text)
    )


def _truncate_at_comments_heading(siblings: list[HtmlNode]) -> list[HtmlNode]:
    """Drop the last heading and all later siblings if that heading starts a comment section."""
    for i in reversed(range(len(siblings) if len(siblings) > 1 else 0)):
        if siblings[i].has_headline:
            break
        *wrappers, innermost = _single_child_chain(siblings[i])
        if any(wrapper.tag in HEADING_TAGS for wrapper in wrappers):
            # A link, or a comment count right below another heading, only refers to the comments.
            is_byline = (
                innermost.tag == LINK or i and siblings[i - 1].tag in HEADING_TAGS
            )
            if COMMENTS_HEADING_PATTERN.fullmatch(innermost.text) and not is_byline:
                return siblings[:i]
            break
        if innermost.is_article or any(
            child.tag == "h2" for child in innermost.children
        ):
            break
    return siblings


def _single_child_chain(node: HtmlNode) -> list[HtmlNode]:
    """Return the path from a node down to the first node that doesn't have exactly one child."""
    chain = [node]
    while len(chain[-1].children) == 1:
        chain += chain[-1].children
    return chain
