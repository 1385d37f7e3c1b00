"""Tests for boilerplate removal based on markup and per-host repetition, using synthetic pages."""

import pytest

from courtledger.llm.html_blocks import UNIQUE, find_article_blocks, parse_page
from courtledger.llm.html_extraction import RepetitionThresholds, extract_main_text
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text

BODY = (
    "<h1>Title</h1><p>The first paragraph of the story.</p><p>And the second one.</p>"
)
TEXT = "Title The first paragraph of the story. And the second one."
READER_COMMENT = (
    "<p>A reader has a great deal more to say about all this than its author had.</p>"
)


def generate_line(seed, n_words=14):
    return " ".join(generate_text(seed, n_words).split())


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a&amp;b\n&#x41;&eacute;&lt;p&gt; un<b>split</b>", "a&b Aé<p> unsplit"),
        ("<p>w<br>x<p>y<li>z<a href='cut", "w x y z"),
        (
            '<title>T</title><p>a<script>s="</p>"</script>b<style>p{}</style><!-- <p>c -->',
            "ab",
        ),
        (
            f"<nav>Menu</nav><article>{BODY}<aside>Side</aside></article><footer>End</footer>",
            TEXT,
        ),
        (
            f"<div class='cookie-bar'>{READER_COMMENT}</div><div>{BODY}<form>Sign up</form></div>",
            TEXT,
        ),
        (
            f"<main>{BODY}</main><ul id=userComments><article>{READER_COMMENT}</article></ul>",
            TEXT,
        ),
        (
            f"<div class='page has-sidebar'>{BODY}<p hidden>No</p><p><a href=/>Home</a></div>",
            TEXT,
        ),
        (
            f"<form><div class=sidebar-layout><article>{BODY}</article></div>{READER_COMMENT}</form>",
            TEXT,
        ),
        (
            f"<div>{BODY.replace('</h1>', '</h1><div>')}</div></div><div><p>Else</p></div>",
            TEXT,
        ),
        (
            "<article><p>See<p><a href=/x>this</a><ul><li>1<li>2</ul></article>",
            "See this 1 2",
        ),
        (f"<div class=x>{BODY}</div><div class=y>{READER_COMMENT}</div>", TEXT),
        (
            "<table><tr><td>Side<td>First line<br>Second line<td>More",
            "First line Second line",
        ),
        (
            "<div><p>So</p><ul><li>one point<li>another</ul></div>Bye",
            "So one point another",
        ),
        ("<nav><a href=/>Home</a></nav><article></article><div class=ad>Buy</div>", ""),
    ],
)
def test_extracts_article_using_markup_only(markup, text):
    page = parse_page(markup)
    article_blocks = find_article_blocks(page, [UNIQUE] * len(page.texts))
    assert " ".join(page.texts[block] for block in article_blocks) == text


@pytest.mark.parametrize(
    "group_bytes", [10**7, 20_000], ids=["whole hosts", "hosts in parts"]
)
def test_removes_repeated_host_boilerplate_without_markup_hints(spark, group_bytes):
    notice = generate_line("notice", 60)
    quote = generate_line("quote", 30)
    pages = []
    expected = []
    for page_id in range(600):
        # Each story appears on two pages, a third of the pages share a quote, and the ads rotate.
        story = [
            generate_line((page_id // 2, 1)),
            quote if page_id < 200 else generate_line((page_id // 2, 2)),
        ]
        blocks = [
            "Welcome",
            story[0],
            f"{notice} Visitor {page_id}.",
            story[1],
            "Share this",
        ]
        markup = "".join(f"<p>{block}</p>" for block in blocks)
        markup += f"<div>{generate_line(('advert', page_id % 20))}</div>"
        pages.append(
            (page_id, f"https://{'www.' * (page_id % 2)}Big.test:80/{page_id}", markup)
        )
        expected.append((page_id, " ".join(story), 4 + (page_id < 200)))
    pages.append((600, "https://small.test/", f"<p>{notice}</p><p>Share this</p>"))
    expected.append((600, f"{notice} Share this", 0))

    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    actual_df = extract_main_text(
        pages_df, RepetitionThresholds(group_bytes=group_bytes)
    )
    assert_same_rows(actual_df.select("page_id", "text", "n_repeated_blocks"), expected)
