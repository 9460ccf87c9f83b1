import html
import re

import pytest

from incident_streams.llm.html_text import extract_pages, main_text, page_texts

PARAGRAPH = "A paragraph with enough words to look like the text of an article, and some more of them."
CASES = {
    "menus, notices and comments": (
        f"<body><header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a><li><a>News</a></ul></nav>"
        f"<div class='cookie-notice'>We use cookies</div><article><h1>Title</h1><p>{PARAGRAPH}<p>Er.<div class=ad>Buy</div>"
        f"<form><input><p>Mail</p></form><p>{PARAGRAPH}</p></article><aside>More</aside>"
        f"<section id='comments'><p>{PARAGRAPH}</p></section><footer>&copy; me</footer>",
        f"Title\n{PARAGRAPH}\nEr.\n{PARAGRAPH}"),
    "no article element": (
        f"<html><body><div><a>One</a> <a>Two</a> <a>Three</a></div><div id=x><h2>Head</h2><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></body></html>",
        f"Head\n{PARAGRAPH}\n{PARAGRAPH}"),
    "references and white space": ("<article>a&amp;b &lt;i&gt;\n\t c&#233;<br>d<script>if (a<b) x('<p>')</script></article>", "a&b <i> cé d"),
    "unclosed markup": ("<article><p><b>One<br><p>Two <i>three</p>four", "One\nTwo three\nfour"),
    "lone signs": ("<p>1 < 2 and 3 > 2 &am", "1 < 2 and 3 > 2 &am"),
    "lists and tables": ("<main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main>", "a\nb\nc\nd"),
    "no text": ("<nav>menu</nav><script>x</script>", ""),
    "an open comment": ("<p>text<!-- never ended <p>more", "text"),
}


@pytest.mark.parametrize("name", CASES)
def test_pages(name):
    page, text = CASES[name]
    assert main_text(page) == text


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>x"), (None, "u", "<p>x"), (5, "u", "<p>" + "long " * 100000),
            (6, "u", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text) for r in extract_pages(pages).collect()]
    assert got == [(1, ""), (2, ""), (None, "x"), (None, "x"), (5, ("long " * 100000).strip()), (6, "deep")]
    assert extract_pages(pages.limit(0)).count() == 0


def test_shared_tables(spark, sf001):
    for r in page_texts(spark, sf001).join(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html"), "page_id").collect():
        inner = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [html.unescape(re.sub(r"<[^>]*>", "", b)) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert r.text == "\n".join(t for t in (" ".join(b.split()) for b in blocks) if t)
        assert r.n_chars == len(r.text)


def test_names_of_wrappers_and_headings_do_not_remove_the_article():
    text = "A long paragraph, with commas, about the history of the harbour and the town around it. " * 5
    part = (f"<h2 id='related-work'>Earlier work</h2><p>{text}</p>"
            f"<section id='social-history'><h3 id='social'>People</h3><p>{text}</p></section>")
    menu = "<nav><a href='/'>Home</a></nav><div class='sidebar'>Buy now</div>"
    for page in (f"<body><div class='page has-sidebar'>{menu}{part}</div></body>", f"<body><form>{menu}{part}</form></body>",
                 f"<body>{menu}<article>{part}</article></body>", f"<body><div class='page sidebar'>{menu}{part}</div></body>"):
        assert main_text(page).split("\n") == ["Earlier work", text.strip(), "People", text.strip()]


def test_comments_and_adverts_go_however_long():
    article = f"<h1>Title</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>"
    thread = "".join(f"<article class='comment-body'><p>{PARAGRAPH} {i}</p></article>" for i in range(30))
    want = f"Title\n{PARAGRAPH}\n{PARAGRAPH}"
    for name in ("comments", "comments-area", "ad-slot", "cookie-banner"):
        other = thread if "comment" in name else f"<p>{PARAGRAPH}</p>" * 30
        assert main_text(f"<body><article>{article}</article><div class='{name}'>{other}</div></body>") == want
        assert main_text(f"<body><div class='post'>{article}</div><div class='{name}'>{other}</div></body>") == want


def test_code_and_formulas_stay():
    assert main_text("<article><pre>x = 1 <span class='token comment'># one</span></pre><p>So <math><mi>x</mi>=<mn>1</mn>"
                     "<annotation>x=1</annotation></math>.</p></article>") == "x = 1 # one\nSo x=1."
