"""Tests for main content extraction across HTML page layouts. All pages are synthetic."""

import random

import pytest

from tests.builders import collect_rows
from voltledger.llm.extraction import extract_main_text, extract_main_blocks

FIRST_PARAGRAPH = "The river rose overnight, and by morning the town stood under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers expect the level to fall by Friday, although more rain is forecast, they said."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Outlook</h2><ul><li>Dry<li>Wet</ul><p>{SECOND_PARAGRAPH}<p>Ends."
ARTICLE_BLOCKS = [FIRST_PARAGRAPH, "Outlook", "Dry", "Wet", SECOND_PARAGRAPH, "Ends."]
LINKS = "".join(
    f'<li><a href="/{n}">Section number {n}, with news.</a></li>' for n in range(20)
)
COMMENT_HTML = (
    "<p>"
    + "Well, I for one do not believe a word of this, and never did. " * 20
    + "</p>"
)

PAGES = {
    "semantic": f"<header>Daily.</header><nav>{LINKS}</nav><article>{BODY}<aside>{COMMENT_HTML}</aside>"
    f'<div class="adBox">Buy, buy!</div></article><section>{COMMENT_HTML}</section><footer>{COMMENT_HTML}',
    "classes": f'<body class="has-sidebar"><div id="cookie-bar">{COMMENT_HTML}</div><div class="post">'
    f'{BODY}</div><div id="comments">{COMMENT_HTML * 3}</div><form><p>Sign up, now.</p></form>',
    "nameless": f'<body><div class="a"><ul>{LINKS}</ul></div><div class="b">Welcome, guest.</div>'
    f'<div class="c">{BODY}</div><div class="d"><p>All rights reserved.</p></div>',
    "table": f'<table><tr><td class="l">{LINKS}<p>Call us.<td class="m">{BODY}</table>',
    "wrapped": f'<form><div class="with-sidebar"><main>{BODY}</main><div>{COMMENT_HTML}</div></div></form>',
    "state in a class": f'<body><div class="content has-sidebar comments-open">{BODY}</div>',
    "topics in a class": f'<article class="post tag-social category-search">{BODY}</article>',
    "layout": f'<div class="sidebar-layout"><div>{BODY}</div><div class="sidebar">{COMMENT_HTML}</div>',
    "site name": f'<body><div id="header"><h1>Daily</h1><p>{FIRST_PARAGRAPH}</div><div>{BODY}</div>',
    "inner articles": f"<article>{BODY}<section><article>{COMMENT_HTML}</article></section></article>",
    "beside the article": f"<main><article>{BODY}</article><section>{COMMENT_HTML}</section></main>",
    "hidden and unclosed": f"<article><p hidden>No.{BODY}<ul><li hidden>No.<li></ul></article>",
    "teaser": f'<article>{BODY}</p><a href="/"><h3>More</h3><div>{FIRST_PARAGRAPH}</div></a></article>',
    "inline advert": f'<article>{BODY} <span class="advert">Buy!</span></article>',
}

LONG_PARAGRAPH = " ".join([FIRST_PARAGRAPH] * 8)
MULTI_SECTION_PAGES = {
    "in an article": f'<article><div><h1>Flood</h1><div class="a"><p>{LONG_PARAGRAPH}</div>'
    '<div class="b"><h2>Outlook</h2><p>Ends.</div></div></article>',
    "in sections": f"<main><h1>Flood</h1><section><p>{LONG_PARAGRAPH}</section>"
    '<section class="b"><h2>Outlook</h2><p>Ends.</section></main>',
    "below its title": f'<body><div><h1>Flood</h1><div class="a"><p>{LONG_PARAGRAPH}<h2>Outlook</h2>'
    '<p>Ends.</div></div><div class="b">Welcome.</div>',
    "without paragraphs": f"<body><div><h1>Flood</h1><div>{LONG_PARAGRAPH}</div><h2>Outlook</h2><div>Ends.",
}


@pytest.mark.parametrize("make", PAGES)
def test_extracts_article_without_boilerplate(make):
    assert extract_main_blocks(PAGES[make], 0.35) == ARTICLE_BLOCKS


@pytest.mark.parametrize("make", MULTI_SECTION_PAGES)
def test_multi_section_article_keeps_headings_and_short_blocks(make):
    assert extract_main_blocks(MULTI_SECTION_PAGES[make], 0.35) == [
        "Flood",
        LONG_PARAGRAPH,
        "Outlook",
        "Ends.",
    ]


def test_custom_element_does_not_split_paragraph():
    assert extract_main_blocks("<p>One, <x-term>two</x-term>, three.", 0.35) == [
        "One, two, three."
    ]


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    html = (
        '<head><title>No.</title><style>p{}</style><script>a="</p><p>No, no."</script></head>'
        "<article><h1>Fish &amp; chips</h1><p><b>One,\n\t two<br>th<i>ree</i>. <!-- no --><p>"
        ' &lt;b&gt; &#233;&#xE8; <a href="/">linked</a><span hidden>no</span> words here, too. </p>'
    )
    expected = ["Fish & chips", "One, two three.", "<b> éè linked words here, too."]
    assert extract_main_blocks(html, 0.35) == expected


def test_malformed_html_yields_trimmed_blocks_in_document_order():
    tags = "a article body div form h1 h2 header li main nav p section span svg td x-y".split()
    attrs = ["", "", " hidden", ' class="ad"', ' id="header"', ' href="/"']
    fragments = [f"<{tag}{attr}>" for tag in tags for attr in attrs] + 4 * [
        f"</{t}>" for t in tags
    ]
    rng = random.Random(0)
    for _ in range(2000):
        html = "".join(
            f" {n} {fragment}"
            for n, fragment in enumerate(rng.choices(fragments, k=20))
        )
        blocks = extract_main_blocks(html, 0.35)
        positions = [int(word) for block in blocks for word in block.split(" ")]
        assert positions == sorted(set(positions))


def test_edge_case_pages(frames, with_clashes):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>Menu</nav><ul>{LINKS}</ul>", ""),
        ("bare text", "bare text"),
        ("bare text", "bare text"),
        ("</div><![odd]><p>a < b</i></p></p>", "a < b"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>{FIRST_PARAGRAPH}" * 30_000, "\n\n".join([FIRST_PARAGRAPH] * 30_000)),
    ]
    pages_df = with_clashes(frames.of("html string, text string", cases))
    assert collect_rows(extract_main_text(pages_df), "html", "text") == cases
    assert extract_main_text(pages_df.limit(0)).collect() == []
