"""Tests for wrapper inference and main text extraction on synthetic sites with known articles."""

import random
import re
from functools import reduce

import pytest

from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import (
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm import queries
from tillbook.llm.extraction import infer_wrappers, extract_main_text, with_main_text
from tillbook.llm.markup import parse_page, iter_text_blocks
from tillbook.llm.wrappers import (
    MAX_TERMS,
    from_json,
    generalise,
    to_json,
    prune_wrapper,
    build_wrapper,
)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{side}</aside><footer>{side}</footer></article>
        <section id="comments">{comments}</section></main><footer>{side}</footer>""",
    "named": """<div class="page has-sidebar"><div id="header"><h1>Site</h1></div>
        <div class="cookieBar">{side}</div><div class="post post-{number}"><h1>{title}</h1>
        <div class="entry-content">{body}<div class="ad-slot">{side}</div></div></div>
        <div class="sidebar"><p>{side}</p></div><div class="comment-list">{comments}</div></div>""",
    "nameless": """<div class="a">{menu}</div><div class="b"><div class="c"><h1>{title}</h1>{body}
        <div class="d">All rights are reserved.</div><ul>{menu}</ul></div>
        <div class="e">{comments}</div></div><div class="f"><p>{side}</p></div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1><div>{body}</div></div>
        <div>{comments}</div><div>{side}</div>""",
    "tables": """<form><table><tr><td colspan=3>Site<tr><td>{menu}<td><h1>{title}</h1>{lines}
        <td><h3>More</h3>{menu}</table></form><p>Printed from this site.""",
    "sections": """<div><h1><a href="/">Site</a></h1></div><div class="x"><h1>{title}</h1>{sections}
        </div><div class="y">{side}</div>""",
    "blog": """<div class="site-content"><header><p>{side}</p></header>
        <article class="tag-social comments-open"><h2>{title}</h2>{body}</p><ins class="ad">{side}
        </ins><section class="z"><h3>Your say</h3>{comments}</section></article></div>""",
    "framed": """<form><div class="main-header">{side}</div><div class="k with-sidebar">
        <h2>{title}</h2><div class="m">{body}</div></div><div class="r"><p>{side}</div></form>""",
}

# Layouts with misleading class names, or with boilerplate identifiable only by its headings.
ARTICLE_TEMPLATE = "<h1>{title}</h1>{body}"
LAYOUTS |= {
    "titled-list": f"<div>{ARTICLE_TEMPLATE}<h3>Comments (3)</h3><ol><li>{{side}}<li>{{side}}</ol></div>",
    "titled-box": f"<div>{ARTICLE_TEMPLATE}<div><div><h3>2 Kommentare</h3></div><p>{{side}}</div></div>",
    "signed": f"<article>{ARTICLE_TEMPLATE}<div><p><b>user{{number}}</b> wrote: {{side}}</div></article>",
    "labelled": f"<article>{ARTICLE_TEMPLATE}<div><small>Advertisement</small><p>{{number}}</div></article>",
    "attributes": f"""<article>{ARTICLE_TEMPLATE}<div aria-label=Advertisement>{{side}}</div>
        <div data-ad-slot=3>{{side}}</div><div itemprop=comment>{{side}}</div></article>""",
    "compounds": f"""<article>{ARTICLE_TEMPLATE}<div id=ad1>{{side}}</div><div class=topnav>{{side}}</div>
        <ol class=commentlist><li>{{side}}</ol><div id=respond>{{side}}</div></article>""",
    "generated": "<article><h1>{title}</h1><div class=css-9ad3f>{body}</div></article>",
    "sidebar-frame": """<div class="layout sidebar-right"><div><h2>{title}</h2>{body}</div>
        <div class=sidebar>{side}</div></div><div>All rights are reserved.</div>""",
    "title-first": "<div><h3>Comments</h3></div><div class=b><h2>{title}</h2>{body}</div>",
    "small-frame": f"""<div class=content-sidebar-wrap><article>{ARTICLE_TEMPLATE}</article></div>
        <div id=comments>{{side}}{{comments}}{{comments}}{{comments}}</div>""",
}


def make_synthetic_page(layout: str, page_number: int) -> tuple[str, str]:
    rng = random.Random(page_number)

    def make_text(num_words: int) -> str:
        return " ".join(generate_text(rng.randrange(10**9), num_words).split())

    # Every fourth article is shorter than the surrounding boilerplate.
    blocks = (
        [make_text(70) for _ in range(rng.randint(3, 6))]
        if page_number % 4
        else [make_text(3), make_text(4)]
    )
    title = make_text(5)
    comments = range(rng.randrange(4) if page_number % 4 else 0)
    page = LAYOUTS[layout].format(
        number=page_number,
        title=title,
        body="".join(f"<p>{block}" for block in blocks),
        lines="<br> <br>".join(blocks),
        sections="".join(f"<section><p>{block}</p></section>" for block in blocks),
        menu="".join(
            f"<li><a href='/x'>{make_text(1)}</a>" for _ in range(rng.randint(2, 5))
        ),
        side=make_text(25),
        comments="".join(
            f"<div><b>{make_text(1)}</b><p>{make_text(90)}</p></div>" for _ in comments
        ),
    )
    return f"<html><title>Site</title><body>{page}", "\n\n".join([title, *blocks])


def make_page_with_unique_ids(
    page_number: int, num_paragraphs: int = 6, extra: str = ""
) -> tuple[str, str]:
    """Return the HTML and article text of a synthetic page with globally unique paragraph IDs."""
    rng = random.Random(page_number)
    blocks = [
        f"Paragraph {i} of story {page_number}{' goes on' * 20}"
        for i in range(num_paragraphs)
    ]
    body = "".join(
        f"<p id={''.join(rng.choices('jkqvwxz', k=12))}>{block}" for block in blocks
    )
    teaser = f"<div class=b><p>Teaser {page_number}{' goes on' * 25}</div>"
    return f"<div class=a>{body}</div>{teaser}{extra}", "\n\n".join(blocks)


def inferred(*pages: str):
    return reduce(generalise, [build_wrapper(parse_page(page)) for page in pages])


def test_mismatches_generalise_to_slots_optionals_and_repeated_groups():
    wrapper = inferred(
        "<h1>Shop</h1><dl><dt>a<dd>1</dl><p>x",
        "<h1>Shop</h1><h2>Sale</h2><dl><dt>b<dd>2<dt>c<dd>3</dl><p>y<p>z",
    )
    expected = "<h1>#constant</>(<h2>#constant</>)?<dl>(<dt>#slot</><dd>#slot</>)+</>(<p>#slot</>)+"
    assert str(wrapper) == str(from_json(to_json(wrapper))) == f"<html>{expected}</>"


@pytest.mark.parametrize("seed", range(20))
def test_wrapper_matches_all_source_pages(seed):
    rng = random.Random(seed)

    def make_markup(depth: int) -> str:
        tags = rng.choices(["div", "section", "figure"], k=rng.randint(1, 5))
        return "".join(
            f"<{tag}>{make_markup(depth - 1) if depth else 'x'}</{tag}>" for tag in tags
        )

    pages = [make_markup(rng.randrange(2)) for _ in range(6)]
    pattern = re.sub("#slot|#constant", "x", str(inferred(*pages)))
    for page in pages:
        assert re.fullmatch(pattern, re.sub(r"</\w+>", "</>", f"<html>{page}</html>"))


def test_wrapper_size_is_bounded_for_dissimilar_pages():
    pages = [
        "".join(f"<div class=p{n}x{k}><p>a{n}</div>" for k in range(90))
        for n in range(20)
    ]
    wrapper = prune_wrapper(
        inferred(*[f"<article class=c{n}>{page}" for n, page in enumerate(pages)])
    )
    assert str(wrapper).count("</>") <= MAX_TERMS
    assert (
        extract_main_text(f"<article class=c19>{pages[19]}", wrapper).split()
        == ["a19"] * 90
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a <b>b</b>c\n&amp;&#x41;&nbsp; d<br>e<P>&lt;p&gt; 1 < 2",
            "a bc &A d e\n\n<p> 1 < 2",
        ),
        ("<script>x='</p>'</script><p title='>'>a<!-- <p>b --><style>p{}</style>", "a"),
        (
            "<p>a<button><i>b</i></button> c</p><p hidden>d</p><form><p>e</p></form>",
            "a c",
        ),
        (
            "<h1>t</h1><ul><li>a<li><a href=x>b</a><li>long item</ul>",
            "t\n\na\n\nb\n\nlong item",
        ),
        ("<article><p>a</p><article><p>a comment</p></article></article>", "a"),
        (
            "<nav>a</nav><div><a href=x>b</a> | <a href=y>c</a></div><footer>d</footer>",
            "",
        ),
        ("<div>" * 5_000 + "deep" + "<p>a<a href='", "deep\n\na"),
        ("just text &#" + "9" * 5_000, "just text �"),
    ],
    ids=[
        "spaces",
        "code",
        "controls",
        "list",
        "comment",
        "no article",
        "deep",
        "no tags",
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert (
        extract_main_text(markup, None)
        == extract_main_text(markup, inferred(markup))
        == expected
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a <x-term>b</x-term> c</p><x-box>d</x-box>e", "a b c|d|e"),
        ("<p>a<h2 id=side-effects>Side effects</h2><p>b", "a|Side effects|b"),
        (
            "<div class=u><p>lead</div><div class=v><p>" + "long" * 99,
            "lead|" + "long" * 99,
        ),
        ("<p>a<h2>Comments</h2><p>b<h2>Strings</h2><p>c", "a|Comments|b|Strings|c"),
        ("<h4>3 comments</h4><p>a", "3 comments|a"),
        ("<p>a<blockquote>Kim wrote: b</blockquote>", "a|Kim wrote: b"),
    ],
    ids=[
        "custom element",
        "anchor",
        "lead",
        "chapter on comments",
        "byline",
        "quotation",
    ],
)
def test_keeps_content_that_resembles_boilerplate(markup, expected):
    assert extract_main_text(f"<div><h1>t</h1>{markup}", None).split("\n\n") == [
        "t",
        *expected.split("|"),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    pages, articles = zip(
        *[make_synthetic_page(layout, page_number) for page_number in range(12)]
    )
    wrapper = inferred(*pages)
    assert tuple(extract_main_text(page, wrapper) for page in pages) == articles


@pytest.mark.parametrize("depth", [0, 47, 50, 100, 5_000])
@pytest.mark.parametrize(
    "opening", ["<div>", "<main>", "<div class=content-sidebar-wrap>"]
)
def test_removes_boilerplate_at_any_nesting_depth(opening, depth):
    page = f"""{opening * depth}<article><h1>Title</h1><p>First.<div class=ad>Buy</div><p>Second.
        <div><small>Advertisement</small><p>Buy more</div><article>A reply</article></article>
        <div class=sidebar>Aside</div><div id=comments>{"<div>" * depth}A comment"""
    expected = ["Title", "First.", "Second."]
    assert list(iter_text_blocks(parse_page(page))) == expected
    assert (
        extract_main_text(page, from_json(to_json(inferred(page)))).split("\n\n")
        == expected
    )


@pytest.mark.parametrize("depth", [50, 91, 300])
@pytest.mark.parametrize(
    "layout", ["named", "nameless", "bare", "titled-box", "small-frame"]
)
def test_extracts_articles_despite_unclosed_tags(layout, depth):
    pages, articles = zip(
        *[make_synthetic_page(layout, page_number) for page_number in range(12)]
    )
    pages = ["<div>" * depth + page for page in pages]
    wrapper = inferred(*pages)
    assert tuple(extract_main_text(page, wrapper) for page in pages) == articles


def test_keeps_article_text_at_every_nesting_depth():
    blocks = [f"level {depth}" for depth in range(2_000)]
    body = "".join(f"<div><p>{block}<div class=ad>Buy</div>" for block in blocks)
    page = f"{'<div>' * 60}<article>{body}"
    assert extract_main_text(page, inferred(page)).split("\n\n") == blocks


def test_malformed_html_yields_subsequence_of_source_blocks():
    rng = random.Random(3)
    tags = (
        "div p h1 h2 article main form ul li td tr section header a br button".split()
    )
    fragments = [
        f"<{tag}{attrs}>"
        for tag in tags
        for attrs in ("", " class=post", " id=ad href=x")
    ]
    fragments += [f"</{tag}>" for tag in tags * 3] + ["same", "{}", "{} "] * 20
    for _ in range(150):
        templates = (
            "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(4)
        )
        pages = [
            template.format(*rng.sample(range(10**6), 90)) for template in templates
        ]
        wrapper = inferred(*pages)
        for page in pages:
            source_blocks = iter_text_blocks(parse_page(page))
            blocks = filter(None, extract_main_text(page, wrapper).split("\n\n"))
            assert all(block in source_blocks for block in blocks), page


def test_query_extracts_exact_articles_across_layouts(spark, tmp_path):
    page_specs = [
        (layout, layout, page_number) for layout in LAYOUTS for page_number in range(12)
    ]
    page_specs += [
        ("mixed", layout, page_number)
        for layout in LAYOUTS
        for page_number in range(21, 24)
    ]
    pages = [
        (f"http://{host}.example/", *make_synthetic_page(*page_args))
        for host, *page_args in page_specs
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(n, *page[:2]) for n, page in enumerate(pages)]
    )
    expected = [(n, url, text, len(text)) for n, (url, _, text) in enumerate(pages)]
    assert_rows_equal(queries.main_texts(spark, data_dir), expected)


def test_wrapper_corrects_single_page_heuristic():
    pages = [
        f"<div class=a><p>{generate_text(n, 90)}</div><div class=b><p>other {n}"
        for n in range(5)
    ]
    short_page = "<div class=a><p>Brief.</div><div class=b><p>a longer aside</div>"
    assert extract_main_text(short_page, None) == "a longer aside"
    assert extract_main_text(short_page, inferred(*pages, short_page)) == "Brief."


def test_extraction_is_independent_of_host_page_count(spark, tmp_path):
    # Every tenth article is shorter than its teaser, so only the host's wrapper can identify it.
    pages = [
        (
            f"http://of{num_pages}.example/",
            *make_page_with_unique_ids(page_number, 6 if page_number % 10 else 1),
        )
        for num_pages in (12, 2_000)
        for page_number in range(num_pages)
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(n, *page[:2]) for n, page in enumerate(pages)]
    )
    expected = [(n, url, text, len(text)) for n, (url, _, text) in enumerate(pages)]
    assert_rows_equal(queries.main_texts(spark, data_dir), expected)


def test_wrapper_pruning_preserves_article_selection():
    paragraphs = "".join(f"<p class=r{i}x>fixed" for i in range(50))
    boilerplate = "".join(f"<div class=t{i}x>{paragraphs}</div>" for i in range(12))
    pages, articles = zip(
        *[
            make_page_with_unique_ids(page_number, extra=boilerplate)
            for page_number in range(12)
        ]
    )
    wrapper = from_json(to_json(prune_wrapper(inferred(*pages))))
    assert tuple(extract_main_text(page, wrapper) for page in pages) == articles


def test_large_template_is_not_misclassified_as_article():
    clauses = "".join(
        f"<p id=c{chr(97 + i // 99)}{i % 99}>Clause {i}." for i in range(700)
    )
    extras = [
        f"<div class=c><p id=d{page_number}x>Day {page_number}{clauses}"
        for page_number in range(12)
    ]
    pages, articles = zip(
        *[make_page_with_unique_ids(n, extra=extra) for n, extra in enumerate(extras)]
    )
    wrapper = reduce(lambda a, b: prune_wrapper(generalise(a, b)), map(inferred, pages))
    assert tuple(extract_main_text(page, wrapper) for page in pages) == articles


def test_handles_edge_case_rows(spark):
    (page, article), long_page = make_synthetic_page("semantic", 1), "<p>word " * 20_000
    records = [
        (1, None, None),
        (2, "x", ""),
        *[(None, "http://copies.example", page)] * 4,
    ]
    pages = table(spark, "pages", [*records, (3, "http://long.example", long_page)])
    pages = with_conflicting_columns(pages, "host wrapper lot text")
    wrappers = infer_wrappers(pages)
    texts = ["", "", *[article] * 4, "\n\n".join(["word"] * 20_000)]
    expected = [(*row, text) for row, text in zip(rows(pages.drop("text")), texts)]
    assert_rows_equal(with_main_text(pages, wrappers), expected)
    assert (
        with_main_text(pages.limit(0), infer_wrappers(pages.limit(0))).collect() == []
    )
