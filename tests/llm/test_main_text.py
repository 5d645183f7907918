"""Tests for main text extraction. All pages and hosts are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm.html_lines import extract_content_lines
from lanewise.llm.main_text import longest_common_subsequence, extract_main_text
from lanewise.llm.queries import page_texts
from tests.comparison import sorted_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section, *paragraphs):
    """Build a page whose markup does not distinguish boilerplate from main text."""
    lines = [
        "Example Times",
        f"{section} desk",
        *paragraphs,
        f"Write to {section}",
        "© Example",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_page_texts(spark, pages):
    return dict(
        sorted_rows(extract_main_text(table(spark, pages, SCHEMA)), "page_id", "text")
    )


def test_page_diff_removes_section_specific_boilerplate(spark, several_slices):
    articles = {
        n: [generate_text((n, part), 20) for part in range(3)] for n in range(45)
    }
    sections = {n: ["news", "sport", "arts"][n % 3] for n in articles}
    pages = [
        (
            n,
            f"https://Example.org:{n}/{sections[n]}/{n}?ref=x",
            make_non_semantic_page(sections[n], *articles[n]),
        )
        for n in articles
    ]

    assert extract_page_texts(spark, pages) == {
        n: "\n\n".join(paragraphs) for n, paragraphs in articles.items()
    }


def test_pages_are_not_diffed_against_duplicates_or_other_hosts(spark):
    story = generate_text("story")
    other_story = generate_text("other")
    pages = [
        (1, "http://a.example/news/1", make_non_semantic_page("news", story)),
        (2, "https://a.example/news/1/#top", make_non_semantic_page("news", story)),
        (3, "http://a.example/news/1.html", make_non_semantic_page("news", story)),
        (4, "http://a.example/news/0", make_non_semantic_page("news", other_story)),
        (5, "http://a.example/news/2", make_non_semantic_page("news", other_story)),
        (6, "http://b.example/news/1", make_non_semantic_page("news", story)),
    ]

    texts = extract_page_texts(spark, pages)

    assert [texts[n] for n in range(1, 6)] == [
        story,
        story,
        story,
        other_story,
        other_story,
    ]
    assert texts[6].split("\n\n")[1:3] == ["news desk", story]


def test_keeps_shared_prose_and_removes_shared_boilerplate(spark):
    def make_page(n):
        html = f"<article><h1>Title {n}</h1><div>Print this</div><p>A common saying.</p></article>"
        return n, f"http://a.example/{n}", html

    texts = extract_page_texts(spark, [make_page(1), make_page(2)])

    assert texts == {n: f"Title {n}\n\nA common saying." for n in (1, 2)}


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;amp; b &lt;i&gt; &#233;&#xE9;&eacute;&nbsp;c",
            ["a &amp; b <i> ééé c"],
        ),
        (
            "<p> one\n\ttwo<b>fold</b><br>three </p><p></p>four",
            ["one twofold three", "four"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->text',
            ["text"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text<aside>a</aside><form>f</form>",
            ["text"],
        ),
        (
            '<div class="x cookie-notice">c</div><div id="topAd">a</div><p class="lead">t',
            ["t"],
        ),
        (
            '<div class="has-sidebar"><p>text</p><div class="sidebar">s</div></div>',
            ["text"],
        ),
        (
            "<div>promo</div><article><header><h1>T</h1></header><p>x<footer>f",
            ["T", "x"],
        ),
        (
            '<main><p>x</p><div id="comments"><article>c</article></div></main><p>y',
            ["x"],
        ),
        (
            '<ul><li class="ad">a<li>one<li>two</ul><p><a>Home</a> | <a>Top</a>',
            ["one", "two"],
        ),
        (
            '<p hidden>h</p><p style="display: none">h</p></div></b>see <a>this</a>',
            ["see this"],
        ),
        ("<![odd]><p>1 < 2<p><b>unclosed<p>end", ["1 < 2", "unclosed", "end"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=range(13),
)
def test_extracts_content_lines(html, expected):
    assert [line.text for line in extract_content_lines(html)] == expected


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_item in enumerate(right):
            lengths.append(
                max(
                    lengths[-1],
                    prev_lengths[i + 1],
                    prev_lengths[i] + (left_item == right_item),
                )
            )

    indices = longest_common_subsequence(left, right)

    remaining = iter(right)
    assert indices == sorted(set(indices))
    assert all(left[i] in remaining for i in indices)
    assert len(indices) == lengths[-1]


def test_handles_edge_case_rows(spark, tmp_path):
    long_page_lines = [f"line {n} 🙂" for n in range(20_000)]
    pages = [
        (1, None, "<p>no address"),
        (2, "http://a.example/2", None),
        (3, "::not a url", ""),
        (4, "http://a.example/4", "<p>".join(long_page_lines)),
        (None, "http://a.example", "<p>twice"),
        (None, "http://a.example", "<p>twice"),
    ]
    add_conflicting_columns(table(spark, pages, SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    actual = sorted_rows(page_texts(spark, str(tmp_path)), "page_id", "text", "n_chars")

    expected_texts = [
        (None, "twice"),
        (None, "twice"),
        (1, "no address"),
        (2, ""),
        (3, ""),
    ]
    assert actual == [
        (n, text, len(text))
        for n, text in [*expected_texts, (4, "\n\n".join(long_page_lines))]
    ]


def test_empty_table(spark):
    assert extract_page_texts(spark, []) == {}
