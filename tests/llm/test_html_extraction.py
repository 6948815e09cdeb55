"""Tests for main-text extraction on synthetic sites and the sample pages."""

import html
import re

import pytest

from junctionflow.llm import joins
from junctionflow.llm.html_extraction import extract_main_text
from junctionflow.llm.html_outline import Outline
from junctionflow.llm.queries import main_texts, read_table
from tests.llm.corpora import with_conflicting_columns, prose, table
from tests.support import collect_dicts, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c&amp;d&nbsp;\n e<P>&#233;&lt;p&gt;", ["a bc&d e", "é<p>"]),
        (
            '<script>x="</p>"</script><style>p{}</style><title>t</title><!-- <p>c -->a',
            ["a"],
        ),
        ('<div title="a > b">1 < 2<br>3</div>4<hr>5</i></div>', ["1 < 2 3", "4", "5"]),
        (
            "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span> e<svg/><button>f</button> g",
            ["a e g"],
        ),
        ('<div style="display: none"><p>a</div>b<p class="never closed', ["b"]),
        ("a<select><option>b", ["a"]),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000 + ";", ["deep \ufffd"]),
    ],
    ids=range(8),
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Outline(markup).blocks] == blocks


def make_article(seed: int) -> list[str]:
    return [prose(100 * seed + n, 5 if n == 0 else 30) for n in range(3 + seed % 3)]


def body(seed: int) -> str:
    title, *paragraphs = make_article(seed)
    return f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)


def make_unlabelled_page(seed: int) -> str:
    """Build a page with boilerplate longer than the article and detectable only by repetition."""
    return (
        f"<div><p>{prose(1, 400)}</p></div><div>{body(seed)}<div>Read {seed} times</div></div>"
        f"<p>{prose(2, 20)}</p>"
    )


def make_labelled_page(seed: int) -> str:
    """Build a page with unique boilerplate, detectable only by its markup."""
    text = [prose(7000 + 10 * seed + n, 50) for n in range(8)]
    return (
        f'<body class="with-sidebar"><header><p>{text[0]}</header><nav><a>{text[1]}</a></nav>'
        f'<div class="page has-sidebar"><article>{body(seed)}<div class="ad-slot">{text[2]}</div>'
        f'</article><section id="comments"><article><p>{text[3] * 9}</p></article></section>'
        f"<div>{text[4]}</div><aside>{text[5]}</aside></div><form>{text[6]}</form>"
        f"<footer>{text[7]}</footer>"
    )


SITES = [
    *[
        (n, f"https://A.example:80/{n}", make_unlabelled_page(n), make_article(n))
        for n in range(10, 16)
    ],
    (16, "http://a.example/16", make_unlabelled_page(16), make_article(16)),
    *[
        (n, f"https://b.example/{n}", make_labelled_page(n), make_article(n))
        for n in range(20, 24)
    ],
    (30, "https://alone.example/", make_labelled_page(30), make_article(30)),
    (31, "https://other.example/", f"<p>{prose(2, 20)}</p>", [prose(2, 20)]),
    (
        32,
        "https://wrapped.example/",
        f"<form><nav>Home</nav><div>{body(32)}</form>",
        make_article(32),
    ),
    (33, "https://bare.example/", "<nav>Home</nav><footer>Small print</footer>", []),
    (
        34,
        "https://blog.example/",
        f'<article class="tag-social">{body(34)}</article>',
        make_article(34),
    ),
    (
        35,
        "https://m.example/",
        "<header>A</header><main><header><h1>B</header><p>C",
        ["B", "C"],
    ),
    *[(40, "https://copies.example/", make_labelled_page(40), make_article(40))] * 3,
    (50, None, None, []),
    (None, "", "", []),
    (51, "https://long.example/", f"<p>{prose(5, 200_000)}", [prose(5, 200_000)]),
]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_removes_boilerplate_from_each_page(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    actual = collect_tuples(
        extract_main_text(with_conflicting_columns(table(spark, SITES, PAGES_SCHEMA)))
    )
    expected = [(page_id, url, "\n".join(blocks)) for page_id, url, _, blocks in SITES]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_extracts_full_article_from_unevenly_sized_sections(spark):
    layouts = [
        "<main><section><p>{}</p></section><section><p>{}</p><p>{}</p></section></main>",
        "<div><p>{}</p></div><div><div><p>{}</p></div><div><p>{}</p></div></div>",
        "<article><p>{}</p></article><article><p>{}</p><p>{}</p></article>",
    ]
    pages, expected = [], {}
    for n in range(12):
        parts = [
            prose(10 * n + i, num_words) for i, num_words in enumerate((100, 900, 40))
        ]
        boilerplate = (
            f"<div><p>{prose(999, 60)}</p></div><aside>{prose(1000 + n, 50)}</aside>"
        )
        pages.append(
            (
                n,
                f"https://s{n % 3}.example/{n}",
                layouts[n % 3].format(*parts) + boilerplate,
            )
        )
        expected[n] = "\n".join(parts)
    actual = collect_dicts(extract_main_text(table(spark, pages, PAGES_SCHEMA)))
    assert {row["page_id"]: row["text"] for row in actual} == expected


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(markup: str) -> str:
        content = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", content)
        ]
        return "\n".join(filter(None, blocks))

    pages = collect_dicts(read_table(spark, sample_dir, "pages"))
    texts = {page["page_id"]: extract_article(page["html"]) for page in pages}
    expected = [
        (p["page_id"], p["url"], t, len(t)) for p, t in zip(pages, texts.values())
    ]
    assert sorted(collect_tuples(main_texts(spark, sample_dir))) == sorted(expected)
