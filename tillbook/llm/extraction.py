"""Extract article text from web pages using per-host wrapper induction.

The wrapper identifies the site template's boilerplate text and the element whose slots contain the
most text across the site. That element is selected as the article even on pages where a sidebar or
the comments are longer. For a single-page host, the wrapper is inferred from that page alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tillbook.llm.batches import ColumnArrays, map_batches, make_text_udf, sanitize_text
from tillbook.llm.furniture import ATTRIBUTION_PATTERN
from tillbook.llm.markup import (
    HEADING_TAGS,
    LINK_DENSITY_THRESHOLD,
    TEXT,
    HtmlNode,
    parse_page,
    iter_text_blocks,
)
from tillbook.llm.urls import extract_host
from tillbook.llm.wrappers import (
    PARAGRAPH_TAGS,
    MIN_TEMPLATE_PAGES,
    Term,
    from_json,
    generalise,
    is_constant,
    compute_text_mass,
    match,
    to_json,
    prune_wrapper,
    build_wrapper,
)

# Number of buckets per host at each level of the tree aggregation that merges wrappers.
MERGE_LEVELS = (1024, 32, 1)

# Elements that can be part of an article but never the whole article.
CONTENT_TAGS = PARAGRAPH_TAGS | set(
    "blockquote dd dl figure li ol section table tbody tr ul".split()
)
# Elements treated as menus when their link density is high.
MENU_CONTAINER_TAGS = frozenset("center div dl ol section table ul".split())

# Maximum mean length for a repeated record's leading text to be treated as an author name.
MAX_AUTHOR_NAME_LENGTH = 40

# Score multiplier for a candidate element that is marked up as an article or that has the
# headline.
HINT_WEIGHT = 4


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON-encoded ``wrapper`` per ``host`` from all of its pages (url, html).

    Duplicate pages count once. Tasks hold one wrapper at a time, large hosts are spread across many
    tasks, and the alignment order is determined by page content.
    """

    def build_page_wrappers(html_docs: pa.Array) -> ColumnArrays:
        trees = map(parse_page, html_docs.to_pylist())
        return {"wrapper": [to_json(build_wrapper(tree)) for tree in trees]}

    page_wrapper = make_text_udf(build_page_wrappers, "wrapper string")("html").wrapper
    wrappers = pages.select(
        extract_host("url").alias("host"), page_wrapper.alias("wrapper")
    ).distinct()
    wrappers = wrappers.withColumn("lot", xxhash64("wrapper"))
    for num_buckets in MERGE_LEVELS:
        partitioned = wrappers.withColumn(
            "lot", pmod("lot", lit(num_buckets))
        ).repartition("host", "lot")
        sorted_wrappers = partitioned.sortWithinPartitions("host", "lot", "wrapper")
        wrappers = map_batches(
            sorted_wrappers,
            _merge_wrapper_groups,
            "host string, lot long, wrapper string",
        )
    return wrappers.drop("lot")


def with_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add or replace ``text`` with each page's article blocks, joined by blank lines.

    HTML entities are decoded and whitespace within a block is collapsed. All rows are preserved;
    pages with null HTML or no article get an empty string. URLs that are null or have no host are
    treated as a single host. Ties between candidate elements go to the first one.
    """

    def extract(html_docs: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(maxsize=64)(
            lambda wrapper_json: wrapper_json and from_json(wrapper_json)
        )
        pairs = zip(html_docs, wrapper_jsons)
        return pa.array(
            [
                extract_main_text(html.as_py(), load_wrapper(wrapper.as_py()))
                for html, wrapper in pairs
            ],
            pa.string(),
        )

    join_condition = extract_host("url") == col("wrappers.host")
    joined = (
        pages.drop("text")
        .alias("pages")
        .join(wrappers.alias("wrappers"), join_condition, "left")
    )
    text = arrow_udf(extract, "string")(sanitize_text("html"), "wrappers.wrapper")
    return joined.select("pages.*", text.alias("text"))


def extract_main_text(html: str, wrapper: Term | None) -> str:
    """Extract the article text from a single page."""
    page = parse_page(html)
    terms = dict(match(build_wrapper(page), wrapper))
    _, path = max(
        _candidates([page], terms, {}, False), key=lambda candidate: candidate[0]
    )
    body = terms[path[-1]]
    # If the article itself is identical on every page, repetition does not indicate boilerplate.
    min_template_pages = (
        max(MIN_TEMPLATE_PAGES, body.count / 2) if _has_slot(body) else float("inf")
    )

    def iter_blocks(node: HtmlNode, in_heading: bool) -> Iterator[str]:
        if node.text:
            if in_heading or not is_constant(terms.get(node), min_template_pages):
                yield node.text
        elif node in path or node.has_headline or not _is_menu_or_form(node):
            for child in _strip_trailing_comments(node, path, terms):
                yield from iter_blocks(child, node.tag in HEADING_TAGS)

    return "\n\n".join(
        block
        for node in _expand_to_article(path, terms)
        for block in iter_blocks(node, False)
    )


def _merge_wrapper_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    output_rows = []
    for (host, bucket), group in groupby(rows, lambda row: (row["host"], row["lot"])):
        wrappers = (from_json(row["wrapper"]) for row in group)
        merged = next(wrappers)
        for wrapper in wrappers:
            merged = prune_wrapper(generalise(merged, wrapper))
        output_rows.append((host, bucket, to_json(merged)))
        if len(output_rows) == 256:
            yield dict(zip(("host", "lot", "wrapper"), zip(*output_rows)))
            output_rows = []
    if output_rows:
        yield dict(zip(("host", "lot", "wrapper"), zip(*output_rows)))


def _candidates(
    path: list[HtmlNode],
    terms: dict[HtmlNode, Term],
    mass_cache: dict[Term, float],
    after_headline: bool,
) -> Iterator[tuple[float, list[HtmlNode]]]:
    """Yield the score and the path from the root for each candidate article body."""
    node = path[-1]
    if node not in terms:
        # The node's mapping was lost when the page's repeated elements were collapsed.
        terms.update(match(build_wrapper(node), None))
    term = terms[node]
    has_headline_hint = after_headline or any(
        child.tag == "h1" for child in node.children
    )
    yield compute_text_mass(term, mass_cache) / term.count * HINT_WEIGHT ** (
        node.in_article + has_headline_hint
    ), path
    after_headline = False
    for child in node.children:
        if child.children and child.tag not in PARAGRAPH_TAGS:
            yield from _candidates([*path, child], terms, mass_cache, after_headline)
        after_headline |= child.tag == "h1"


def _expand_to_article(
    path: list[HtmlNode], terms: Mapping[HtmlNode, Term]
) -> list[HtmlNode]:
    """Expand the body element to the full article, including any preceding headline."""
    if path[-1].link_chars == path[-1].chars and not path[-1].has_headline:
        return []
    depth = next((i for i, node in enumerate(path) if node.tag == "article"), None)
    if depth is None:
        depth = len(path) - 1
        while (
            depth
            and not path[depth].has_headline
            and _is_content_element(path[depth], terms)
        ):
            depth -= 1
    if not path[depth].has_headline:
        for parent, child in reversed(list(zip(path, path[1 : depth + 1]))):
            preceding = parent.children[: parent.children.index(child)]
            for i, node in reversed(list(enumerate(preceding))):
                if node.has_headline and not _is_site_name(node, terms):
                    lead_nodes = [
                        sibling for sibling in preceding[i + 1 :] if _is_lead(sibling)
                    ]
                    return [node, *lead_nodes, path[depth]]
            if (
                preceding
                and preceding[-1].tag in HEADING_TAGS
                and not _is_site_name(preceding[-1], terms)
            ):
                return [preceding[-1], path[depth]]
    return [path[depth]]


def _strip_trailing_comments(
    node: HtmlNode, path: list[HtmlNode], terms: Mapping[HtmlNode, Term]
) -> list[HtmlNode]:
    """Return the node's children, excluding user comments after the article's last paragraph."""
    if node not in path:
        return node.children
    path_terms = {terms.get(path_node) for path_node in path}
    is_body = [
        child.tag in ("p", TEXT) or terms.get(child) in path_terms
        for child in node.children
    ]
    body_end = (
        len(is_body) - is_body[::-1].index(True) if any(is_body) else len(is_body)
    )
    trailing = [
        child
        for child in node.children[body_end:]
        if not _is_comment_thread(terms.get(child))
    ]
    return node.children[:body_end] + [
        child for child in trailing if not _has_author_attribution(child)
    ]


def _has_author_attribution(node: HtmlNode) -> bool:
    """Return whether a non-quotation element starts with an attribution such as "Kim wrote:"."""
    is_paragraph_or_quote = node.tag in PARAGRAPH_TAGS or node.tag == "blockquote"
    return not is_paragraph_or_quote and bool(
        ATTRIBUTION_PATTERN.match(next(iter_text_blocks(node)))
    )


def _is_lead(node: HtmlNode) -> bool:
    """Return whether an element between the headline and the body belongs to the article."""
    return node.tag in CONTENT_TAGS or {child.tag for child in node.children} == {"p"}


def _is_comment_thread(term: Term | None) -> bool:
    """Return whether a term, ignoring headings, has only records that start with a short name."""
    if term is None or term.is_text:
        return False
    if term.repeated and term.tag == "div" and len(term.children) > 1:
        author = term.children[0]
        while author.children and author.tag not in HEADING_TAGS:
            author = author.children[0]
        return author.is_text and author.chars <= MAX_AUTHOR_NAME_LENGTH * author.count
    content = [
        child
        for child in term.children
        if child.tag not in HEADING_TAGS and _has_slot(child)
    ]
    return bool(content) and all(map(_is_comment_thread, content))


def _is_content_element(node: HtmlNode, terms: Mapping[HtmlNode, Term]) -> bool:
    return node.tag in CONTENT_TAGS or node in terms and terms[node].repeated


def _is_site_name(node: HtmlNode, terms: Mapping[HtmlNode, Term]) -> bool:
    while node.tag not in HEADING_TAGS:
        node = next(child for child in node.children if child.has_headline)
    is_boilerplate = (
        is_constant(terms.get(node.children[0]), 2) or node.link_chars == node.chars
    )
    return is_boilerplate and not node.in_article


def _is_menu_or_form(node: HtmlNode) -> bool:
    is_link_dense = node.link_chars >= LINK_DENSITY_THRESHOLD * node.chars
    return node.tag == "form" or node.tag in MENU_CONTAINER_TAGS and is_link_dense


def _has_slot(term: Term) -> bool:
    return term.constant is None if term.is_text else any(map(_has_slot, term.children))
