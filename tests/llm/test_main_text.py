import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodmark.llm.main_text import extract_main_text, main_text, smooth, threshold
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import final_plan, frame, tuples


def line(seed, num_words):
    return " ".join(prose(seed, num_words).split())


BLOCKS = [
    "A short title",
    line(1, 70),
    "Yes.",
    "A heading",
    line(2, 50),
    "one item",
    "another",
    "The end.",
]
TITLE = "<h1>A short title</h1>"
BODY = (
    f"<p>{BLOCKS[1]}</p>\n<p>Yes.<h2>A <i>head</i>ing</h2><p>{BLOCKS[4]}</p>"
    "<ul><li>one item<li>another</ul><p>The\n\t end. </p>"
)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)
HEAD = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head>'
READER_COMMENTS = "".join(
    f'<div class="x7"><b>Reader</b><p>{line(seed, 45)}</p></div>'
    for seed in range(10, 16)
)
ADVERT_BREAK = f'</div><div class="advert"><p>{line(6, 30)}</p></div><div class="t">'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><div class="ad">{line(3, 20)}</div><!-- note -->
        <main><article><header>{TITLE}</header>{BODY}<aside>{line(4, 40)}</aside><div class="share-bar">Pass it on</div>
        </article><section id="comments">{READER_COMMENTS}</section></main><footer>{line(5, 90)}</footer>""",
    "named": f"""<div id="cookieNotice"><p>{line(3, 60)}</p></div><div class="wrap has-sidebar"><div class="post">
        {TITLE}<div class="post-body">{BODY}<form><label>Mail</label><p>Join us</p></form></div></div>
        <div class="sidebar"><p>{line(4, 200)}</p><p>More</p></div></div><p hidden>{line(5, 300)}</p>""",
    "nameless": f"""<div class="a1">{MENU}</div><div class="a2">{line(3, 12)}</div><div class="a3">{TITLE}{BODY}</div>
        <div class="a4">{READER_COMMENTS}</div><div class="a5">{MENU}<p>{line(4, 15)}</p></div>""",
    "remarks inside": f"<article>{TITLE}{BODY}<div><h3>Six remarks</h3>{READER_COMMENTS}</div></article>",
    "long plain remarks": f"<div>{TITLE}{BODY}</div><div>{''.join(f'<p>{line(n, 60)}</p>' for n in range(6))}</div>",
    "split by an advert": f"""{MENU}<div>{TITLE}<div class="t">{BODY.replace("<h2>", ADVERT_BREAK + "<h2>")}</div></div>
        <div>{READER_COMMENTS}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{line(3, 9)}<br>{MENU}</tr><tr><td>{line(4, 8)}</table>",
    "flat": f"{MENU}{TITLE}{BODY}{MENU}<div>{line(3, 6)}</div>",
    "wrapped in a form": f"<form>{MENU}<div>{TITLE}{BODY}{MENU}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"{HEAD}<body>{LAYOUTS[layout]}</body></html>").split("\n") == BLOCKS
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("just text", "just text"),
        ("<p>&lt;a&gt; &amp;amp; &#233;&#x20AC;&nbsp;&copy;</p>", "<a> &amp; é€ ©"),
        (
            "<article><h1>Hi</h1><p><b>Open<br><p>tags</article><footer>A much longer footer</footer>",
            "Hi\nOpen\ntags",
        ),
        (
            '<p>See <a href="/x">this page</a> for all the rest.</p>',
            "See this page for all the rest.",
        ),
        ('<p>Cut off</p><![odd]></b></div><a href="', "Cut off"),
        (f"<nav>{MENU}</nav><script>only()</script>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
    ],
    ids=[
        "plain",
        "references",
        "unclosed",
        "link",
        "broken",
        "furniture",
        "deep",
        "endless reference",
    ],
)
def test_handles_minimal_and_malformed_html(html, text):
    assert main_text(html) == text


def test_unlabelled_sections_are_grouped_by_headings():
    sections = "".join(
        f"<div><h2>Part {n}</h2><p>{line(n, 20 + 30 * n)}</p></div>" for n in range(3)
    )
    expected = [
        "A short title",
        *(text for n in range(3) for text in (f"Part {n}", line(n, 20 + 30 * n))),
    ]
    assert (
        main_text(
            f"{MENU}<div>{TITLE}{sections}<div>{MENU}<p>{line(9, 9)}</p></div></div>"
        ).split("\n")
        == expected
    )


FRAGMENTS = "<p> </p> <div> </div> <a> <li> <td> <article> </article> <nav> <h1> <br/> <script> <!-- <![ & text".split()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_smoothing_raises_sparse_line_in_dense_region_above_threshold():
    ratios = smooth(np.array([0, 0, 0, 2, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0]))
    assert np.flatnonzero(ratios >= threshold(ratios)).tolist() == [7, 8, 9, 10, 11]


def test_extracts_full_text_of_every_row_without_shuffle(spark):
    schema = "page_id long, html string, text string"
    paragraphs = [line(seed, 30) for seed in range(5000)]
    rows = [
        (None, "<p>😀</p>", "x"),
        *[(1, None, "x")] * 2,
        (2, "<article><p>" + "<p>".join(paragraphs), "x"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(frame(spark, schema, *rows))
    )
    long_text = "\n".join(paragraphs)
    assert tuples(extracted_df, "page_id", "text", "n_chars") == [
        (None, "😀", 1),
        *[(1, "", 0)] * 2,
        (2, long_text, len(long_text)),
    ]
    assert "Exchange" not in final_plan(extracted_df)
    assert not tuples(extract_main_text(frame(spark, schema)))
