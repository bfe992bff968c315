"""Tests for HTML main-text extraction. All pages built here are synthetic."""

import html
import random
import re

import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_random_words, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm.dom import parse_html
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.queries import html_extraction
from tillhouse.llm.wrappers import Slot, extract_main_texts, match_trees
from tillhouse.operators.frames import literal_rows

SCHEMA = "page_id long, url string, html string"
DISCLAIMER_TEXT = (
    "Nothing on this site is advice of any kind, and we answer for none of it. " * 4
)
# The first two layouts have no tag or attribute marking the article, so it can only be found by comparing pages.
LAYOUTS = [
    "<div><a href=/>Home</a> <a href=/x>{other}</a></div><div><div><h1>{title}</h1>{body}"
    f"<p>Tell a friend about us.</p></div><div><p>{{other}}</p></div></div><div>{DISCLAIMER_TEXT}</div>",
    "<h1>The Daily Example</h1><table><tr><td><a href=/y>{other}</a><td><h2>{title}</h2>"
    f"<div class=q7>Reading is free this week.</div>{{body}}<tr><td>{DISCLAIMER_TEXT}</table>",
    "<form><div class='page has-sidebar'><header><h1>Site</h1></header><div id=cookieBar>{other}</div><main><article "
    "class='post tag-social'><header><h1>{title}</h1></header><ins class=adsbygoogle>{other}</ins>"
    "<div class=entry>{body}</div><aside>{other}</aside><section id=comments><article><p>{other}</p></article>"
    "</section><footer>{other}</footer></article></main></div></form>",
]


def page(layout, seed):
    """Generate a page with the given layout and return its HTML and expected article text."""
    rng = random.Random(seed)
    title, boilerplate, *paragraphs = (
        " ".join(generate_random_words(rng, size))
        for size in [4, 6] + [30] * rng.randint(1, 6)
    )
    markup = layout.format(
        title=title,
        other=boilerplate,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
    )
    return markup, "\n\n".join([title, *paragraphs])


def make_long_page(paragraph_template, count, seed):
    """Return (HTML, article text) for a page with a random menu, a title, `count` unlabelled blocks and a footer."""
    rng = random.Random(seed)
    menu, title, *texts = (
        " ".join(generate_random_words(rng, 8))
        for _ in range(2 + count * paragraph_template.count("{}"))
    )
    body = (paragraph_template * count).format(*texts)
    return (
        f"<div><a href=/>{menu}</a></div><h1>{title}</h1>{body}<div>Ours.</div>",
        "\n\n".join([title, *texts]),
    )


def extract_single_host_texts(spark, markups, **options):
    rows = [
        (page_id, f"https://site.example/{page_id}", markup)
        for page_id, markup in enumerate(markups)
    ]
    extracted_df = extract_main_text(spark.createDataFrame(rows, SCHEMA), **options)
    return [
        text for _, text in sorted(extracted_df.select("page_id", "text").collect())
    ]


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for row in pyarrow.parquet.read_table(
        data_dir / "sf0.1" / "pages.parquet"
    ).to_pylist():
        parts = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(
                html.unescape(re.sub(r"</?b>", "", part).replace("<br>", " ")).split()
            )
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert (
        collect_sorted_rows(html_extraction(spark, str(data_dir / "sf0.1"))) == expected
    )


def test_learns_wrapper_per_host_and_handles_edge_cases(as_if_large):
    cases = [
        (f"https://user@Site{i}.example:80/{seed}", *page(layout, seed))
        for i, layout in enumerate(LAYOUTS)
        for seed in range(200 if i == 0 else 5)
    ]
    cases += [
        (None, "<p>é😀</p>", "é😀"),
        ("", None, ""),
        ("http://site0.example/", "", ""),
        ("no url", "text", "text"),
    ]
    cases = [(page_id, *case) for page_id, case in enumerate(cases)]
    cases += [cases[201]] * 9 + [(None, *cases[0][1:])]
    pages_df = with_conflicting_columns(
        literal_rows(as_if_large, [case[:3] for case in cases], SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df).collect(), expected)


@pytest.mark.parametrize("menu", ["Home", "Home {}"], ids=["exact", "near"])
def test_heavily_duplicated_page_does_not_affect_extraction(spark, menu):
    pages = [page(LAYOUTS[0], seed) for seed in range(200)]
    markup, article = pages[0]
    pages += [(markup.replace("Home", menu.format(i)), article) for i in range(10_000)]
    assert extract_single_host_texts(spark, [markup for markup, _ in pages]) == [
        article for _, article in pages
    ]


def test_boilerplate_is_counted_per_host_regardless_of_group_size(spark):
    paragraph_template = "<div><h2>{}</h2><p>{}</p></div>"
    pages = [
        make_long_page(paragraph_template, count, count)
        for count in [*range(1, 11), 200]
    ]
    pages.append(
        make_long_page(paragraph_template.replace("<h2>", "<h2 id=only-here>"), 3, 0)
    )
    markups, articles = map(list, zip(*pages))
    assert (
        extract_single_host_texts(spark, markups, pages_per_group=1)
        == extract_main_texts(markups)
        == articles
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_repeated_on_most_pages_is_not_treated_as_boilerplate(layout):
    markup, article = page(layout, 0)
    pages = [(f"{markup}<!-- {i} -->", article) for i in range(20)]
    pages += [page(layout, seed) for seed in (1, 2, 3)]
    assert extract_main_texts([markup for markup, _ in pages]) == [
        article for _, article in pages
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a &amp;lt; b&nbsp;&#x41;&#66;&euro;\n c<br>d</p>", "a &lt; b AB€ c d"),
        (
            "<p>in<b>li</b>ne<p>next<ul><li>one<li>two</ul>tail",
            "inline\n\nnext\n\none\n\ntwo\n\ntail",
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>no --><P title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<p>seen<span hidden>not</span></p><div style='display: none'><p>not</div><form>Name <input></form>",
            "seen",
        ),
        ("<article><p><a href=/>all link</a></p></article>", "all link"),
        ("<div>" * 5000 + "deep" + "</span>" * 9, "deep"),
        ("<h2>a</h2><p>b</p>" * 5000, "\n\n".join("ab" * 5000)),
        ("<![bogus[ x ]]><p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(8),
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_main_texts([markup]) == [text]


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    *"<div> </div> <p> </p> <h1> <td> <li> <article> <main> <nav> <svg/> <select> <a <!-- <? <! & > x y".split(),
                    "<div class=ad>",
                    "<a href=/>",
                    " ",
                ]
            )
        ).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(database=None, deadline=None)
def test_handles_malformed_html(pages):
    assert all(text == text.strip() for text in extract_main_texts(pages))


def test_tree_matching_aligns_siblings_by_subtree():
    first_tree = parse_html("<div><ul><li>a</ul></div><div><h1>b</h1><p>c</div>")
    second_tree = parse_html("<div><h1>d</h1><p>e</div>")
    wrapper = Slot(first_tree)
    wrapper.absorb([first_tree], {})
    assert match_trees(wrapper.children, second_tree.children) == (5, {0: 1})


@pytest.mark.parametrize(
    "paragraph", ["<div>{}</div>", "<div><h2>{}</h2><p>{}</p></div>"]
)
@pytest.mark.parametrize(
    "counts",
    [[10] * 5, [200] * 5, [10, 200, 48, 49, 1, 3000]],
    ids=["10", "200", "mixed"],
)
def test_strips_menu_and_footer_at_any_article_length(paragraph, counts):
    pages = [
        make_long_page(paragraph, count, seed) for seed, count in enumerate(counts)
    ]
    assert extract_main_texts([markup for markup, _ in pages]) == [
        article for _, article in pages
    ]


def test_paragraphs_are_not_aligned_to_missing_menu_slot():
    menus = [
        "<div><a href=/>menu one</a></div>",
        "<div><a href=/>menu two</a></div>",
        "",
    ]
    pages = [f"{menu}<div>a{i}</div><div>b{i}</div>" for i, menu in enumerate(menus)]
    assert extract_main_texts(pages) == [f"a{i}\n\nb{i}" for i in range(3)]


@pytest.mark.parametrize("width", [3, 20, 120])
def test_tree_matching_is_optimal_at_any_width(width):
    def count_max_matches(left, right):
        dp = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                match_score = (
                    dp[i][j] + 1 + count_max_matches(a.children, b.children)
                    if a.label == b.label
                    else 0
                )
                dp[i + 1][j + 1] = max(dp[i][j + 1], dp[i + 1][j], match_score)
        return dp[-1][-1]

    rng = random.Random(width)
    fragments = [
        "<div></div>",
        "<div><h2>a</h2><p>b</div>",
        "<div><p>a</p>b</div>",
        "<section>a<p>b</section>",
    ]
    for _ in range(10):
        first_tree, second_tree = (
            parse_html(f"<div>{''.join(rng.choices(fragments, k=width + extra))}</div>")
            for extra in (0, 2)
        )
        wrapper = Slot(first_tree)
        wrapper.absorb([first_tree], {})
        assert match_trees(wrapper.children, second_tree.children)[
            0
        ] == count_max_matches(first_tree.children, second_tree.children)


def test_empty_input(spark):
    assert extract_main_text(literal_rows(spark, [], SCHEMA)).collect() == []
