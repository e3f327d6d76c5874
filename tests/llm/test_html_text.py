import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairfold.llm.html_text import ScoredPage, extract_main_text, main_text
from pairfold.llm.html_tree import Outline
from pairfold.llm.queries import page_texts
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    generate_text,
)
from tests.support import to_multiset, connect_duckdb, frame

A, B, C, D, NOISE = (" ".join(generate_text(70, seed).split()) for seed in range(5))
LINKS = "".join(
    f'<li><a href="/{i}">Another story, number {i}, here</a></li>' for i in range(30)
)
BOILERPLATE = f"""
    <header><h1>The Daily Site</h1><p>All the news, every day, for everybody.</p></header>
    <nav><ul>{LINKS}</ul></nav><div class="cookie-banner"><p>{NOISE}</p></div>
    <aside><p>{NOISE}</p></aside><script>var s = "<p>{NOISE}</p>";</script>
    <form><p>{NOISE}</p><input name="q"></form><footer><p>{NOISE}</p></footer>
    <section id="readerComments"><article><p>{NOISE}</p><p>{NOISE}</p></article></section>"""
LAYOUTS = {
    "semantic": (
        f"<main><article><header><h1>Title</h1></header><p>{A}</p><div class='ad'>Buy now</div>"
        f"<p>{B}</p><p>Short.</p><footer>Filed under things</footer></article></main>",
        ["Title", A, B, "Short."],
    ),
    "nameless divs": (
        f"<div><div><ul>{LINKS}</ul></div><div><h2>Title</h2><p>{A}<p>{B}</div>"
        "<div>All rights reserved</div></div>",
        ["Title", A, B],
    ),
    "table": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}<br>\n<br>{C}<td>Weather</table>",
        [A, B, C],
    ),
    "siblings": (
        f"<div><h1>Title</h1><p>{A}</p><div class='x'><p>{B}</p><p>{C}</p><p>{A}</p></div>"
        f"<div class='promo'><p>{NOISE}</p></div><div class='y'><p>{D}</p></div></div>",
        ["Title", A, B, C, A, D],
    ),
    "cousins": (
        "<div>"
        + "".join(
            f"<div><div class='part'><p>{text}</p></div></div>" for text in (A, B, C)
        )
        + "</div>",
        [A, B, C],
    ),
    "lists and quotes": (
        f"<div class='post'><p>Steps:</p><ol><li>{A}<li>{B}</ol><blockquote><p>{C}</p></blockquote>"
        f"<p><a href='/'>A linked line</a></p><ul>{LINKS[:295]}</ul><p hidden>{NOISE}</p></div>",
        ["Steps:", A, B, C, "A linked line"],
    ),
    "sections": (
        f"<article><h1>Title</h1><section><h2>One</h2>{f'<p>{A}</p>' * 12}</section>"
        "<section><h2>Two</h2><p>Brief</p></section><p>The end</p></article>",
        ["Title", "One", *[A] * 12, "Two", "Brief", "The end"],
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    body, expected_blocks = LAYOUTS[layout]
    page = f"<html><head><title>Site</title></head><body class='has-sidebar'>{BOILERPLATE}{body}"
    assert main_text(page + BOILERPLATE).split("\n") == expected_blocks


def comments(template, n=20):
    return "".join(
        template.format(i=i, text=" ".join(generate_text(60, 50 + i).split()))
        for i in range(n)
    )


POST = "The bridge will be closed on Monday, the council has said."
BOILERPLATE_LIKE_NAME_CASES = {
    "sections": (
        f"<article><h1>Title</h1><section id='binary-search'><h2>One</h2><p>{A}</p></section>"
        f"<section id='cookies'><h2>Two</h2><p>{B}</p></section>"
        f"<section id='related-work'><p>{C}</p></section>"
        f"<section id='comments'><h2>Comments</h2><p>{NOISE}</p></section></article>",
        ["Title", "One", A, "Two", B, C],
    ),
    "inline text": (
        f"<article><p>{A}</p><p>The <a class='share-price'>share price</a> rose by "
        "<span class='social'>ten</span> percent.</p>"
        "<pre><span class='comment'># why</span></pre></article>",
        [A, "The share price rose by ten percent.", "# why"],
    ),
    "a heading": (
        f"<div><p>{A}</p><h2><span id='Social_life'>Social life</span></h2><p>{B}</p></div>",
        [A, "Social life", B],
    ),
    "a post's category": (
        f"<div class='post category-social-media'><h2>Title</h2><p>{A}</p></div>",
        ["Title", A],
    ),
    "a layout": (
        f"<div class='sidebar-right'><div class='post'><h2>Title</h2><p>{A}</p></div></div>",
        ["Title", A],
    ),
    "linked steps": (
        f"<article><h1>Title</h1><p>{A}</p><ol><li><a>Step one</a><li><a>Step two</a></ol>"
        "<ul><li><a>Last step</a></ul><div><a>Print</a> <a>Mail</a></div></article>",
        ["Title", A, "Step one", "Step two", "Last step"],
    ),
}


@pytest.mark.parametrize("case", BOILERPLATE_LIKE_NAME_CASES)
@pytest.mark.parametrize("around", ["", BOILERPLATE], ids=["alone", "among furniture"])
def test_keeps_article_content_with_boilerplate_like_class_or_id(case, around):
    body, expected_blocks = BOILERPLATE_LIKE_NAME_CASES[case]
    assert main_text(f"<body>{around}{body}{around}").split("\n") == expected_blocks


@pytest.mark.parametrize("post", ["div", "div class='post'", "article"])
@pytest.mark.parametrize(
    "thread, entry",
    [
        ("div id='discussion'", "<p>{text}</p>"),
        ("div id='discussion'", "<div><p>{text}</p></div>"),
        ("div", "<div><p>{text}</p></div>"),
        (
            "section",
            "<div class='c c{i}'><div>reader{i} wrote</div><p>{text}</p></div>",
        ),
        ("ol", "<li><b>reader{i}</b>: {text}</li>"),
        (
            "div",
            "<article><h4>reader{i}</h4><div class='text'><p>{text}</p></div></article>",
        ),
    ],
)
def test_prefers_short_post_over_adjacent_comments(post, thread, entry):
    page = f"<{post}><h1>Title</h1><p>{POST}</p></{post.split()[0]}><{thread}>{comments(entry)}"
    assert main_text(page).split("\n") == ["Title", POST]


def test_keeps_repeated_article_sections_and_drops_timestamped_comments():
    steps = "".join(f"<div><h3>Step</h3><p>{text}</p></div>" for text in (A, B, C))
    terms = "".join(f"<li><b>Term</b> {text}</li>" for text in (A, B, C))
    dated_comments = comments(
        "<div><p>reader{i} <time>today</time></p><p>{text}</p></div>"
    )
    page = f"<article><h1>Title</h1><p>{POST}</p><div>{steps}</div><ul>{terms}</ul><div>{dated_comments}"
    expected = [
        "Title",
        POST,
        "Step",
        A,
        "Step",
        B,
        "Step",
        C,
        *(f"Term {t}" for t in (A, B, C)),
    ]
    assert main_text(page).split("\n") == expected


TERMS = f"<li><b>x</b> {B}" * 3
STEPS = f"<li>{B}" * 5
ANONYMOUS_COMMENTS = comments("<div class='x'><p>{text}</p></div>")
ATTRIBUTED_COMMENTS = comments("<div><span>reader{i}</span><p>{text}</p></div>", 8)
AMBIGUOUS_LAYOUTS = {
    "a titled thread after an untitled post": (
        f"<div><p>{A}</p></div><div id='discussion'><h2>20 replies</h2>{ANONYMOUS_COMMENTS}</div>",
        [A],
    ),
    "a nameless thread after a flat post": (
        f"<h1>T</h1><p>{A}</p><div>{ATTRIBUTED_COMMENTS}</div>",
        ["T", A],
    ),
    "entries without a box": (
        f"<div class='post'><h1>T</h1><p>{A}</p></div>{ATTRIBUTED_COMMENTS}",
        ["T", A],
    ),
    "a thread that its heading announces": (
        f"<article><h1>T</h1><p>{A}</p><section><h2>3 Comments</h2>{ANONYMOUS_COMMENTS}</section></article>",
        ["T", A],
    ),
    "the discussion of a paper": (
        f"<article><p>{A}</p><section id='discussion'><h2>Discussion</h2><p>{B}<p>{C}<p>{D}",
        [A, "Discussion", B, C, D],
    ),
    "a list of terms": (
        f"<section><h1>T</h1><p>{A}</p></section><section><h2>S</h2><ul>{TERMS}</ul></section>",
        ["T", A, "S", *[f"x {B}"] * 3],
    ),
    "a list of steps": (
        f"<main><div><h1>T</h1><p>{A}</p></div><div><h2>S</h2><ol>{STEPS}</ol></div></main>",
        ["T", A, "S", *[B] * 5],
    ),
    "boxed paragraphs": (
        f"<div><h1>T</h1><p>{A}</p></div><div class='story'>{f'<div><p>{B}</p></div>' * 5}</div>",
        ["T", A, *[B] * 5],
    ),
    "a table": (
        f"<div class='post'><p>{A}</p><table><tr class='header'><th>k<td class='comment'>fine",
        [A, "k", "fine"],
    ),
    "ids about other things": (
        f"<article><p id='ad-hoc-networks'>{A}</p><div id='cookies'><h2>Cookies</h2><p>{B}</p>",
        [A, "Cookies", B],
    ),
    "a site's name": (
        f"<div class='masthead'><h1>Site</h1><p>{POST}</p></div><div><h2>T</h2><p>{A}</p></div>",
        ["T", A],
    ),
    "a story's name": (
        f"<div class='social-story'><h2>T</h2><p>{A}</p></div>",
        ["T", A],
    ),
}


@pytest.mark.parametrize("case", AMBIGUOUS_LAYOUTS)
def test_distinguishes_boilerplate_from_content_in_ambiguous_layouts(case):
    body, expected_blocks = AMBIGUOUS_LAYOUTS[case]
    assert main_text(f"<body>{body}").split("\n") == expected_blocks


PARAGRAPH_BOUNDARY_CASES = {
    "<div>one.</p>two.</div>": ["one.", "two."],
    "<p>one</br>two<br/>three.</p>": ["one two three."],
    "<b><p>one</b> two.</p>": ["one two."],
    "<a href='/'><p>one <a href='/'>two</a> three.</p>": ["one two three."],
    "</font>": [],
    "</body></html>": [],
    "<h2>Part</h3>Its text.": ["Part", "Its text."],
    "<table><tr><td>one</article><td>two</table>": ["one", "two"],
    "<span><aside>Buy</span> this now.</aside>": [],
    "<span hidden><p>Unseen</span>": [],
    "<div><button>Yes<button>No</button>The text.</div>": ["The text."],
    "<div hidden='until-found'>Folded.</div>": ["Folded."],
    "<noframes>No frames.</noframes><datalist><option>One<option>Two</datalist>": [],
    "<ins class='adsbygoogle'> <b>Advertisement</b> </ins> ": [],
    "<a class='sponsored' href='/'>Buy shoes</a>": [],
    "<span class='ad'><p>Buy shoes</span>": [],
    "<site-note class='cookie-consent'><p>We use cookies.</p></site-note>": [],
    "<div><span class='ad'>Ad</span> sales rose.</div>": ["Ad sales rose."],
    "<div>Sales rose for the <span class='ad'>ad</span></div>": [
        "Sales rose for the ad"
    ],
    "<h2><span class='cookies'>Cookies</span></h2>": ["Cookies"],
    "<div><span class='comment'># why</span></div>": ["# why"],
}


@pytest.mark.parametrize("markup", PARAGRAPH_BOUNDARY_CASES)
def test_keeps_text_in_misnested_tags_and_drops_standalone_inline_ads(markup):
    page = f"<html><body><font><article><h1>Title</h1><p>{A}</p>{markup}<p>{B}</p></article>"
    assert main_text(page + BOILERPLATE).split("\n") == [
        "Title",
        A,
        *PARAGRAPH_BOUNDARY_CASES[markup],
        B,
    ]


@pytest.mark.parametrize("opening", ["<a name='top'><div>", "<a href='/'><div></a>"])
def test_article_after_named_anchor_or_misnested_link_is_not_link_text(opening):
    page = f"<body>{opening}<h1>Title</h1><p>{A}</p><p>{B}</p></div><ul>{LINKS}</ul>"
    assert main_text(page).split("\n") == ["Title", A, B]


def test_selects_first_container_when_scores_tie():
    first = "Monday was warm"
    second = "Friday was cold"
    assert (
        main_text(f"<div>{first}</div><div><a>{NOISE}</a></div><div>{second}</div>")
        == first
    )


TREES = st.recursive(
    st.tuples(st.text("ab,", min_size=1, max_size=60), st.text("c", max_size=20)),
    lambda children: st.lists(children, min_size=1, max_size=4),
    max_leaves=25,
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TREES, min_size=1, max_size=4))
def test_scores_match_recursive_reference(tree):
    """In `tree`, a list represents a <div> and a (plain text, link text) tuple represents a <p>."""

    def render_html(node):
        if isinstance(node, tuple):
            return "<p>{}<a>{}</a></p>".format(*node)
        return f"<div>{''.join(map(render_html, node))}</div>"

    def collect_paragraphs(node, depth=-1):
        if isinstance(node, tuple):
            return [(depth, "".join(node), len(node[1]))]
        return [
            paragraph
            for child in node
            for paragraph in collect_paragraphs(child, depth + 1)
        ]

    def reference_scores(node):
        if isinstance(node, list):
            score, paragraphs = 0, collect_paragraphs(node)
            for depth, text, link_length in paragraphs:
                base_score = len(text) / 100 + (1 + text.count(",")) * (len(text) >= 25)
                depth_weight = [1, 1 / 2, 1 / 6, 1 / 9, 1 / 12, 0][min(depth, 5)]
                score += base_score * (1 - link_length / len(text)) * depth_weight
            yield score * (
                1 - sum(p[2] for p in paragraphs) / sum(len(p[1]) for p in paragraphs)
            )
            for child in node:
                yield from reference_scores(child)

    outline = Outline(render_html(tree))
    actual = map(
        ScoredPage(outline).score, (e for e in outline.elements if e.tag == "div")
    )
    assert list(actual) == pytest.approx(list(reference_scores(tree)))


@pytest.mark.parametrize("stand_in", [r"<\1div>", ""])
def test_sample_page_text_is_unchanged_without_article_tags_classes_or_ids(
    medium_data, stand_in
):
    for (page,) in connect_duckdb(medium_data).sql("SELECT html FROM pages").fetchall():
        stripped_page = re.sub(
            r' (?:class|id)="[^"]*"', "", re.sub("<(/?)article>", stand_in, page)
        )
        assert main_text(stripped_page) == main_text(page)


def test_commas_increase_score_and_links_decrease_it():
    plain, with_commas = "word " * 8, "word, " * 30
    assert (
        main_text(f"<div>{plain}</div><div>{with_commas}</div>") == with_commas.strip()
    )
    assert (
        main_text(f"<div>{plain}</div><div><a>{with_commas}</a></div>") == plain.strip()
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> A &amp;amp; <b>chi</b>p,\n\t&eacute;&#x1F642;&#65; <i>a</i><br>b &lt;p&gt; <p>next"
    assert main_text(page) == "A &amp; chip, é🙂A a b <p>\nnext"


def test_extracts_article_wrapped_in_form():
    assert main_text(f"<form><nav>Menu</nav><article><p>{A}</p></article></form>") == A


@pytest.mark.parametrize(
    "wrapped",
    [
        "<form id='page'>{furniture}<div>{story}</div></form>",
        "<div class='content-sidebar-wrap'><main>{story}</main>{furniture}</div>",
        "<div class='layout sidebar-right'><div class='post'>{story}</div>{furniture}</div>",
        "<main><article class='post tag-social comments-open'>{story}</article>{furniture}</main>",
    ],
)
def test_extracts_only_article_from_boilerplate_like_wrapper(wrapped):
    article = f"<h1>Title</h1><p>{A}</p><div class='ad'>{NOISE}</div><p>{B}</p>"
    page = "<a href='#top'>Skip to content</a>" + wrapped.format(
        story=article, furniture=BOILERPLATE
    )
    assert main_text(page).split("\n") == ["Title", A, B]


def test_prefers_wrapped_main_element_over_surrounding_text():
    page = f"<div class='nav-open'><main><p>{A}</p><p>{B}</p></main></div><div>{NOISE}</div>"
    assert main_text(page).split("\n") == [A, B]


@pytest.mark.parametrize(
    "page",
    [
        BOILERPLATE,
        f"<article></article>{BOILERPLATE}",
        f"<article></article><div class='related'><article><p>{NOISE}</p></article></div>",
        "<div class='masthead'><h1>The Daily Site</h1></div>",
    ],
    ids=["no article", "empty article", "teasers", "site name"],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert main_text(page) == ""


def test_deeply_nested_and_malformed_html_takes_linear_time():
    assert main_text("<div class='menu'><h1></h1>" * 30_000 + A) == A
    assert main_text("<div><span>" * 30_000 + A + "</b>" * 30_000) == A
    assert main_text(f"<![bogus]><p>&#{'9' * 5_000};{A}</p><a href='") == f"�{A}"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <nav> </nav> <article> <h1> <br> <form> "
            "<!-- --> < & text, <script> <svg/> </body>".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalised_blocks(parts):
    text = main_text(" ".join(parts))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Menu</nav>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases.append((long_page, LONG_TEXT))
    pages_df = frame(
        spark, [(None, page) for page, _ in cases], "page_id bigint, html string"
    )
    extracted_df = extract_main_text(add_conflicting_columns(pages_df, "text"))
    assert to_multiset(extracted_df.select("html", "text")) == to_multiset(cases)
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_returns_article_text_for_each_sample_page(spark, medium_data):
    expected = []
    for page_id, url, page in connect_duckdb(medium_data).sql("FROM pages").fetchall():
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, text_blocks))
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, medium_data)) == to_multiset(expected)
