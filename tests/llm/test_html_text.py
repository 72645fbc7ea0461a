"""Tests for HTML main text extraction. All pages and reader comments here are synthetic."""

import html
import math
import re

import numpy as np
import pytest

from patronkit.llm import html_text, queries
from patronkit.llm.html_text import dense_lines, extract_main_text, main_text
from patronkit.runtime import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

BLOCKS = [
    "The title",
    generate_text(1, 27),
    "Short.",
    generate_text(2, 27),
    generate_text(3, 27),
    "The end.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
ASIDE_HTML = f"<p>{generate_text(4, 27)}</p>"
LONG_PARAGRAPHS = [generate_text(seed, 27) for seed in range(10, 24)]


def extract_marked_article(page):
    """Extract the expected text from a sample page's explicit <article> element."""
    body = re.search(r"<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
    blocks = (re.sub("<[^>]*>", "", block) for block in re.split("</?p>|</?h1>", body))
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_articles_from_sample_pages(spark, untidy_dir):
    actual = collect_by_id(queries.page_main_text(spark, untidy_dir), "page_id")
    for page in read_sample_rows(untidy_dir, "pages"):
        text = extract_marked_article(page["html"]) if page["html"] else ""
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{ASIDE_HTML}</header><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{ASIDE_HTML}</footer>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<span>© Someone</span></div>",
        f'<div class="cookie-notice">{ASIDE_HTML}</div><div>{ARTICLE_HTML}</div><div id="sideBar">{MENU_HTML}</div>',
        f'<article>{ARTICLE_HTML}<section id="comments"><h2>Replies</h2>{ASIDE_HTML * 9}</section></article>',
        f'<article>{ARTICLE_HTML}<div class="ad">{ASIDE_HTML}</div><form>{ASIDE_HTML}<input></form></article>',
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table>",
        f'<head><title>No</title><script>"</p>"</script><style>p{{}}</style><!-- no -->{ARTICLE_HTML}',
        f'<div class="has-sidebar">{ARTICLE_HTML}<p hidden>{generate_text(5, 27)}</p></div>',
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('</p>', '')}<a href='cut off",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{MENU_HTML}</div>",
        f"<div>{ASIDE_HTML}</div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Reader</b>{ASIDE_HTML}</div>' * 9}</div>",
        f'<div class="sidebar-left"><article>{ARTICLE_HTML}</article><div>{ASIDE_HTML}</div></div><p>© Us</p>',
        f'<article class="comments-open">{ARTICLE_HTML}<div class="comments">{ASIDE_HTML * 9}</div></article>',
        f"<div>{ARTICLE_HTML}</div><aside><article><h1>A teaser</h1>{ASIDE_HTML}</article></aside>",
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert main_text(page) == "\n".join(BLOCKS)


def format_paragraphs(texts, template="<p>{}</p>"):
    return "".join(map(template.format, texts))


@pytest.mark.parametrize(
    "rest",
    [
        '<div class="ad">Buy</div><div>{}</div>',
        '<div class="part"><div class="two">{}</div></div>',
    ],
)
def test_keeps_short_article_continuation(rest):
    page = f"<div><h1>Title</h1>{format_paragraphs(LONG_PARAGRAPHS[:10])}</div>{rest.format(format_paragraphs(LONG_PARAGRAPHS[10:]))}"
    assert main_text(page).split("\n") == ["Title", *LONG_PARAGRAPHS]


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div><p>{}</p></div>",
        '<div class="block"><div class="in"><p>{}</p></div></div>',
    ],
)
def test_keeps_all_wrapped_paragraphs(wrapper):
    texts = [" ".join(LONG_PARAGRAPHS[:6]), *LONG_PARAGRAPHS[6:9], "The end."]
    page = f"<div><h1>Title</h1>{format_paragraphs(texts, wrapper)}</div><div><p>© Us</p></div>"
    assert main_text(page).split("\n") == ["Title", *texts]


def test_detects_comments_by_structure_regardless_of_length():
    comments_html = format_paragraphs(
        [LONG_PARAGRAPHS[0], " ".join(LONG_PARAGRAPHS), LONG_PARAGRAPHS[1]],
        "<div><b>Reader</b><p>{}</p></div>",
    )
    page = f"<div><h1>Title</h1>{format_paragraphs(LONG_PARAGRAPHS)}</div><div>{comments_html}</div>"
    assert main_text(page).split("\n") == ["Title", *LONG_PARAGRAPHS]


def test_labelled_sections_after_intro_are_not_treated_as_comments():
    sections_html = format_paragraphs(
        [
            format_paragraphs(LONG_PARAGRAPHS[1:9]),
            format_paragraphs(LONG_PARAGRAPHS[9:]),
        ],
        "<div><b>Part</b>{}</div>",
    )
    page = f"<div><h1>Title</h1><p>{LONG_PARAGRAPHS[0]}</p></div><div>{sections_html}</div>"
    assert main_text(page).split("\n") == [
        "Title",
        LONG_PARAGRAPHS[0],
        "Part",
        *LONG_PARAGRAPHS[1:9],
        "Part",
        *LONG_PARAGRAPHS[9:],
    ]


@pytest.mark.parametrize("layout", ["{story}{teaser}", "{teaser}{story}"])
def test_prefers_unmarked_main_text_over_teaser_in_article_tag(layout):
    story_html = f"<div><h1>Title</h1>{format_paragraphs(LONG_PARAGRAPHS)}</div>"
    teaser_html = (
        f'<div class="more"><article><h2>Next</h2>{ASIDE_HTML}</article></div>'
    )
    assert main_text(layout.format(story=story_html, teaser=teaser_html)).split(
        "\n"
    ) == ["Title", *LONG_PARAGRAPHS]


def test_keeps_body_when_article_tag_contains_only_intro():
    intro_html = f"<article><h1>Title</h1><p>{LONG_PARAGRAPHS[0]}</p></article>"
    assert main_text(
        f"{intro_html}<div>{format_paragraphs(LONG_PARAGRAPHS[1:])}</div>"
    ).split("\n") == ["Title", *LONG_PARAGRAPHS]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_text_to_tag_ratios_filter_regions_within_article(tag):
    counters_html = "<p><i></i><span>12</span> <span>views</span></p>" * 4
    page = f'<{tag}>{ARTICLE_HTML}<div class="counters">{counters_html}</div></{tag}><div>{ASIDE_HTML}</div>'
    assert main_text(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize("title", ["<h1>Title</h1>", "<h2>Title</h2>"])
@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap">{title}{story}<div class="sidebar">{aside}</div></div>',
        '<div class="page sidebar-left">{title}{story}</div><div><p>© Us</p></div>',
        "<form><div>{menu}</div><div>{title}{story}</div><footer>{aside}</footer></form>",
        '<article>{title}<div class="text-widget">{story}</div></article>',
        '<div>{title}{story}</div><div class="widget">{aside}</div>',
        '<div>{title}{story}</div><div class="comment-body">{story}{story}</div>',
    ],
)
def test_boilerplate_tag_and_class_names_do_not_exclude_main_text(layout, title):
    page = layout.format(
        title=title,
        story=format_paragraphs(LONG_PARAGRAPHS[:4]),
        aside=ASIDE_HTML,
        menu=MENU_HTML,
    )
    assert main_text(page).split("\n") == ["Title", *LONG_PARAGRAPHS[:4]]


@pytest.mark.parametrize(
    "closing",
    [
        f'<section id="social-history"><h2>Then</h2>{format_paragraphs(LONG_PARAGRAPHS[5:7])}</section>',
        f'<h2 id="related-work">Related work</h2><p>{LONG_PARAGRAPHS[5]}</p>',
        '<pre><code>x = 1 <span class="hljs-comment"># the longer part</span></code></pre>',
        f"<div>{format_paragraphs(LONG_PARAGRAPHS[5:8], '<div><b>Step</b><p>{}</p></div>')}</div>",
    ],
    ids=["section", "heading", "code", "steps"],
)
def test_keeps_article_content_that_resembles_boilerplate(closing):
    page = f"<article><h1>Title</h1>{format_paragraphs(LONG_PARAGRAPHS[:5])}{closing}</article>"
    assert main_text(page).split() == re.sub("<[^>]*>", " ", page).split()


def test_removes_single_unmarked_comment():
    page = f"<div>{ARTICLE_HTML}</div><div><b>Reader</b>{ASIDE_HTML}</div>"
    assert main_text(page) == "\n".join(BLOCKS)


def reference_high_cluster(ratios):
    sqrt_ratios = [math.sqrt(ratio) for ratio in ratios]
    gaussian_kernel = {
        offset: math.exp(-offset * offset / 2) for offset in range(-3, 4)
    }
    scores = [
        min(
            sqrt_ratio,
            sum(r * gaussian_kernel.get(j - i, 0) for j, r in enumerate(sqrt_ratios))
            / sum(gaussian_kernel.values()),
        )
        for i, sqrt_ratio in enumerate(sqrt_ratios)
    ]
    dense_indices = list(range(len(scores)))
    for _ in scores:
        dense_indices = [
            i
            for i in dense_indices
            if scores[i] >= np.mean([scores[j] for j in dense_indices]) / 2
        ]
    return dense_indices


@pytest.mark.parametrize("story_place", range(4))
def test_text_to_tag_ratios_find_main_text_without_semantic_markup(
    story_place, monkeypatch
):
    regions = [[f"<p><b>Item</b> <i>{n}</i></p>"] * (n + 2) for n in range(3)]
    regions.insert(
        story_place,
        [
            f"<p>{text}</p>"
            for text in [*LONG_PARAGRAPHS[:3], "Yes.", LONG_PARAGRAPHS[3], "End"]
        ],
    )
    page = "".join(f"<div>{''.join(region)}</div>" for region in regions)

    lines = [
        (region_index, line)
        for region_index, region in enumerate(regions)
        for line in region
    ]
    texts = [re.sub("<[^>]*>", "", line) for _, line in lines]
    ratios = [len(text) / line.count("<") for text, (_, line) in zip(texts, lines)]
    dense_indices = reference_high_cluster(ratios)
    assert np.flatnonzero(dense_lines(np.array(ratios))).tolist() == dense_indices
    assert {lines[i][0] for i in dense_indices} == {story_place}
    expected = [
        text
        for text, (region_index, _) in zip(texts, lines)
        if region_index == story_place
    ]
    assert main_text(page).split("\n") == expected

    monkeypatch.setattr(html_text, "dense_lines", lambda ratios: ratios > 0)
    assert main_text(page).split("\n") == texts


def test_decodes_entities_normalizes_whitespace_and_strips_inline_markup():
    page = (
        '<p> Fish &amp;\n chips,\t<b>bo</b>ld <a href="/">link</a> &#233;&lt;p&gt; </p>'
    )
    assert main_text(page) == "Fish & chips, bold link é<p>"


def test_smoothing_keeps_consecutive_dense_lines_and_drops_isolated_line():
    ratios = np.array([1, 1, 1, 30, 1, 1, 1, 90, 30, 90, 80, 1, 1])
    assert np.flatnonzero(dense_lines(ratios)).tolist() == [7, 8, 9, 10]


def test_handles_null_duplicate_malformed_and_large_pages(spark):
    lines = generate_text(6, 100_000).split("\n")
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "no markup": "no markup",
        "</p></div><![bad]><p>still read<": "still read<",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        "".join(f"<p>{line}" for line in lines): "\n".join(lines),
    }
    pages_df = with_conflicting_columns(
        create_small_df(spark, [(page,) for page in expected], "html string"), "text"
    )
    rows = extract_main_text(pages_df.union(pages_df)).collect()
    assert len(rows) == 2 * len(expected) and dict(rows) == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_keeps_all_equally_dense_regions():
    region = "".join(f"<p>{block}</p>" for block in LONG_PARAGRAPHS[:4])
    page = f'{MENU_HTML}<div class="a">{region}</div>{MENU_HTML}<div class="b">{region}</div>{MENU_HTML}'
    assert main_text(page) == "\n".join(LONG_PARAGRAPHS[:4] * 2)
