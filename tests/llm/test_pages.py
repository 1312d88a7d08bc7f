"""Article extraction tests. All pages, including comments, ads and malformed HTML, are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.pages.blocks import parse_blocks
from tallyhouse.llm.pages.extraction import train_page_model
from tallyhouse.llm.pages.tree_model import PRIOR, Forest
from tallyhouse.llm.tables import PAGES
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, read_sorted_rows
from tests.llm.sites import HINTS, generate_page

LAYOUTS = {
    "tags": "<header>{menu}</header><main><article><h1>{title}</h1>{body}</article>"
    "<aside>{other}</aside></main><footer>{other}</footer>",
    "names": '<div id="top-nav">{menu}</div><div class="cookie-bar">{other}</div><div class="post">'
    '<h1>{title}</h1><div class="post-text">{body}</div></div><div id="comments">{other}{other}'
    "{other}{other}</div>",
    "furniture_inside": "<nav>{menu}</nav><article><header><h1>{title}</h1></header>"
    '<div class="ad">{other}</div>{body}<form><label>Your address</label></form>'
    '<section class="comments"><article>{other}</article></section></article>',
    "no_hints": "<div>{menu}</div><div><div><h1>{title}</h1>{body}</div><div>{menu}{other}</div>"
    "</div><div>{other}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}<tr><td>{other}</table>",
    "heading_apart": "<div>{menu}</div><h1>{title}</h1><div>{body}</div><div>{other}</div>",
    "all_in_a_form": "<form><nav>{menu}</nav><article><h3>{title}</h3>{body}</article></form>",
    "wrapper_named_for_its_sidebar": '<div class="layout sidebar-right"><article><h3>{title}</h3>'
    "{body}</article><aside>{other}</aside></div>",
    "state_in_a_name": '<article class="post comments-open"><h3>{title}</h3>{body}</article>',
    "second_level_headline": "<header><h1>Site</h1></header><nav>{menu}</nav><article><header>"
    "<h2>{title}</h2></header>{body}</article>",
    "inline_adverts": '<article><h1>{title}</h1><ins class="adsbygoogle">Buy boots now</ins>{body}'
    '<p> <span class="ad"><span>Paid</span> message</span> </p></article>',
    "custom_tags": "<article><h1>{title}</h1><cookie-note>{other}</cookie-note>{body}</article>",
    "linked_teasers": '<article><h1>{title}</h1>{body}<div><a href="/1"><h3>Next</h3>{other}</a>'
    '<a href="/2"><h3>More</h3>{other}</a></div></article>',
    "camel_case": '<div class="articleBody"><h1>{title}</h1>{body}<div class="adContainer">{other}'
    '</div><div class="userComments">{other}{other}</div></div>',
    "header_in_main": "<header>{menu}</header><main><header><h1>{title}</h1></header>{body}</main>",
    "roles_in_attributes": '<article><h1>{title}</h1><div data-ad-slot="1">{other}</div>{body}'
    '<section aria-label="Comments">{other}{other}</section></article>',
    "captioned_boxes": "<article><h1>{title}</h1><p>Advertisement</p>{body}<div><h3>Related stories"
    "</h3>{other}</div><section><h2>2 Comments</h2>{other}{other}</section></article>",
    "paywalled": '<article><h1>{title}</h1><div class="paywall">{body}</div></article>',
    "widgets_in_the_article": '<article><div class="widget"><h1>{title}</h1></div>'
    '<div class="widget">{body}</div></article><div class="widget">{other}</div>',
    "article_in_a_widget": '<div class="header"><h1>Site</h1></div><div class="widget"><div '
    'class="post"><h3>{title}</h3>{body}</div></div><div class="widget">{other}</div>',
    "long_widget_after_the_text": '<article><h1>{title}</h1>{body}<div class="widget">'
    + "{other}" * 9,
}


def make_page(layout, seed):
    """Render a layout and return the page HTML and its expected article text."""
    title = generate_text(seed, 5)
    paragraphs = [f"{generate_text((seed, n), 15 + 12 * n)}." for n in range(4)]
    markup = layout.format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        menu="<ul>"
        + f'<li><a href="/">{generate_text((seed, "menu"), 1)}</a>' * 5
        + "</ul>",
        other=f"<p>{generate_text((seed, 'other'), 30)}.</p>",
    )
    return markup, "\n".join([title, *paragraphs])


def extract_articles(spark, model, html_pages):
    pages_df = make_df(
        spark, PAGES, [(n, None, markup) for n, markup in enumerate(html_pages)]
    )
    return [row.text for row in model.extract(pages_df).orderBy("page_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    html_pages = [
        make_page(LAYOUTS[name], seed)[0]
        for name in ("tags", "names")
        for seed in range(10)
    ]
    return train_page_model(
        make_df(spark, PAGES, [(0, None, markup) for markup in [*html_pages, None, ""]])
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a <b>bo</b>ld\n\t word<p>next", ["a bold word", "next"]),
        (
            "&lt;b&gt; &amp;amp; &#233;&#x41; &copy &nosuch;",
            ["<b> &amp; éA © &nosuch;"],
        ),
        (
            '<script>let a = "</p><p>x";</script><style>p{}</style>text<!-- <p>x -->',
            ["text"],
        ),
        ('<p title="a > b">one<br>two<br> <br>three</p>', ["one two", "three"]),
        (
            "<ul><li>one<ul><li>two</ul>three<li>four</ul>",
            ["one", "two", "three", "four"],
        ),
        ("</div></p>1 < 2 <span hidden>unseen</span><DIV>x<p", ["1 < 2", "x"]),
        ("a<svg><svg/><svg><text>x</text></svg><text>y</text></svg>b<svg />c", ["abc"]),
        ("a<template><template>x</template>y</template><canvas>z</canvas>b", ["ab"]),
        ('a<script src=/js/>x</script>b<script src="/js/"/>c', ["abc"]),
        (
            "a<span hidden><span>x</span>y</span>b <local-time>c</local-time> d",
            ["ab c d"],
        ),
        (f"a&#{'9' * 5000};b<script>never closed", ["a�b"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [node.text for node in parse_blocks(markup) if node.text] == blocks


def test_block_inherits_inline_class_only_when_fully_wrapped():
    markup = '<p><i class="ad">a</i><p><i class="ad">b</i> c<p>d <i class="ad">e</i>'
    assert [node.names for node in parse_blocks(markup) if node.text] == ["ad", "", ""]


def test_only_closed_links_span_multiple_blocks():
    markup = 'a<a href="/"><p>b</p><p>c</p></a><p>d</p><a href="/"><p>e</p><p>f</p>'
    assert [node.link_chars for node in parse_blocks(markup) if node.text] == [
        0,
        1,
        1,
        0,
        1,
        0,
    ]


def test_message_passing_marginals_match_brute_force():
    forest = Forest(
        [parse_blocks("<nav>a</nav><div><p>b<p>c</div>"), parse_blocks("<p>d")]
    )
    weights = np.random.default_rng(0).normal(size=len(PRIOR))
    unary, start, stop = forest.potentials(weights)
    labellings = np.array(list(product([False, True], repeat=len(unary))))
    parent_labels = labellings[:, forest.parents] & (forest.parents >= 0)
    events = labellings, labellings & ~parent_labels, ~labellings & parent_labels
    unnormalized_probs = np.exp(
        events[0] @ unary + events[1] @ start + events[2] @ stop
    )
    expected = [
        unnormalized_probs @ event / unnormalized_probs.sum() for event in events
    ]
    assert np.allclose(forest.marginals(weights), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_seen_and_unseen_layouts(spark, model, layout):
    html_pages, expected = zip(
        *(make_page(LAYOUTS[layout], seed) for seed in range(100, 105))
    )
    assert extract_articles(spark, model, html_pages) == list(expected)


@pytest.mark.parametrize(
    "section, heading",
    [
        ('<section id="social-effects"><h2>{}</h2>{}</section>', "Social effects"),
        ('<h2 id="search-and-rescue-1">{}</h2>{}', "2. Search and rescue"),
        ('<h2><span class="title" id="Side_effects">{}</span></h2>{}', "Side effects"),
    ],
)
def test_anchor_keywords_do_not_mark_section_as_boilerplate(
    spark, model, section, heading
):
    text = f"{generate_text('section', 30)}."
    boilerplate = (
        '<section id="related-posts"><h2>Related posts</h2>{other}</section>'
        '<div id="social-issues" class="ad"><h2>Social issues</h2>{other}</div>'
        '<section id="reader-comments"><h2>Reader comments</h2>{other}</section>'
    )
    extra_html = section.format(heading, f"<p>{text}</p>") + boilerplate
    markup, article = make_page(
        f"<article><h1>{{title}}</h1>{{body}}{extra_html}</article>", 0
    )
    assert extract_articles(spark, model, [markup]) == [f"{article}\n{heading}\n{text}"]


@pytest.mark.parametrize("labels", ["article", None])
def test_exact_match_accuracy_on_held_out_pages(spark, labels):
    training_rows = [
        generate_page(seed, hints) for seed in range(60) for hints in HINTS
    ]
    trained_model = train_page_model(
        make_df(spark, "html string, article string", training_rows), labels
    )
    for hints, min_accuracy in zip(HINTS, [1, 1, 0.95]):
        html_pages, expected = zip(
            *(generate_page(seed, hints) for seed in range(1000, 1200))
        )
        actual = extract_articles(spark, trained_model, html_pages)
        assert (
            np.mean([text == article for text, article in zip(actual, expected)])
            >= min_accuracy
        )


def test_handles_empty_deeply_nested_and_very_long_pages(spark, model):
    lines = [generate_text(n, 12) for n in range(8000)]
    long_page = f"<article>{''.join(f'<p>{line}' for line in lines)}</article>"
    nested_page = f"{'<div>' * 3000}<article class={'a_' * 50_000}><p>{lines[0]}"
    html_pages = [None, "", '<nav><a href="/">home</a></nav>', nested_page, long_page]
    assert extract_articles(spark, model, html_pages) == [
        "",
        "",
        "",
        lines[0],
        "\n".join(lines),
    ]


def test_labelled_pages_override_prior(spark):
    layout = "<nav>{menu}</nav><article><h1>{title}</h1>{body}<aside>{other}</aside></article>"
    pages = [make_page(layout, seed) for seed in range(30)]
    labelled_rows = [
        (p[0], f"{p[1]}\n{generate_text((seed, 'other'), 30)}.")
        for seed, p in enumerate(pages)
    ]
    trained_model = train_page_model(
        make_df(spark, "html string, article string", labelled_rows[1:]), "article"
    )
    assert extract_articles(spark, trained_model, [labelled_rows[0][0]]) == [
        labelled_rows[0][1]
    ]


def test_extracts_article_element_text_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_sorted_rows(sample_dir, PAGES):
        inner_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = [
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", inner_html)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(queries.page_articles(spark, sample_dir), expected)
