"""Main text of web pages. All pages but those of the test tables are made up here."""

import html
import random
import re

import pytest

from conftest import data_dir
from feedlens.llm import jobs, main_text
from feedlens.workspace import run_folder

SCHEMA = "page_id long, url string, html string, text string, node string"


def texts(spark, pages):
    df = spark.createDataFrame([(i, url, page, "clash", "clash") for i, (url, page) in enumerate(pages)], SCHEMA)
    got = main_text.main_text(df.repartition(3), run_folder(spark, "t"))
    assert got.columns == ["page_id", "url", "text"]
    return {r["page_id"]: r["text"] for r in got.collect()}


def kept(page):
    """The blocks that marks alone leave of a page."""
    found = main_text.Page(page).blocks
    best = max((p for p, *_ in found), default=0)
    return [t for p, _, t in found if p == best]


@pytest.mark.parametrize("page, want", [
    ("<article><h1>A &amp;amp; B</h1><p>one\n  two<br>three<p>four<ul><li>x<li>y</ul></article>tail",
     ["A &amp; B", "one two three", "four", "x", "y"]),
    ("<body><p>no <b>marks</b> here</p><footer>f</footer><div class='cookie-notice'>n</div>", ["no marks here"]),
    ("<main><nav>n</nav><p>text</p><aside>a</aside><form>f<input></form></main><p>out</p>", ["text"]),
    ("<article><header><h1>Title</h1></header><p>a</p><section id=comments><p>c</p></section><footer>f</footer></article>",
     ["Title", "a"]),
    ("<article>first<article>a reader's answer</article></article>", ["first"]),
    ("<body class='has-sidebar'><div class=sidebar>s</div><p>a<span class=ad>buy</span>b</p>", ["a", "b"]),
    ("<article><p>a</p><script>var t='</p><p>x';</script><style>p{}</style><!-- <p>c</p> --><p>&lt;b&gt; &copy</p></article>",
     ["a", "<b> ©"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>", ["1 2", "3"]),
    ("<p>open <b>and <i>never closed", ["open and never closed"]),
    ("</div></p>stray ends<article>", ["stray ends"]),
    ("plain text & more < less", ["plain text & more < less"]),
    ("", []), ("<article></article>", []), ("<br><hr>", []),
])
def test_marks(page, want):
    assert kept(page) == want


def test_a_long_and_a_deep_page():
    assert kept("<article>" + "<p>word</p>" * 50_000 + "</article>") == ["word"] * 50_000
    assert kept("<div>" * 3000 + "deep") == ["deep"]


def test_what_a_site_repeats_is_removed(spark):
    """Pages without any marks: only what their site's pages have in common tells their menus and ends."""
    rnd = random.Random(1)
    bodies = [[" ".join(rnd.choices("abcdefgh", k=9)) for _ in range(rnd.randint(1, 4))] for _ in range(40)]
    pages = [("http://one.example/" + str(i), "<div class=x1><a>Home</a> <a>News</a></div><div class=x2>" + "".join(
        f"<p>{t}</p>" for t in b) + f"</div><div class=x3>All rights, one.example {i % 3}</div>") for i, b in enumerate(bodies)]
    pages += [("http://two.example/", "<div class=x1>Only page</div><div class=x2>of its site</div>"), (None, None),
              ("no url", ""), (None, "<div>x</div>")]
    got = texts(spark, pages)
    assert [got[i] for i in range(40)] == ["\n\n".join(b) for b in bodies]
    assert [got[i] for i in range(40, 44)] == ["Only page\n\nof its site", "", "", "x"]


def test_an_article_loses_only_its_template(spark):
    """Twenty different articles end alike; a hundred copies of one article don't make it a template."""
    end = "<div class=end>Thank you for reading</div></article>"
    pages = [("http://one.example/", f"<article><p>Text {i}</p><p>A passage in all</p>{end}") for i in range(20)]
    pages += [("http://copies.example/", f"<article><p>The same text</p>{end}")] * 100
    got = texts(spark, pages)
    assert [got[i] for i in range(20)] == [f"Text {i}\n\nA passage in all" for i in range(20)]
    assert {got[i] for i in range(20, 120)} == {"The same text\n\nThank you for reading"}


def test_importance(spark):
    rows = [(1, 0, i) for i in range(8)] + [(2, 0, 5)] * 8 + [(3, 0, i % 2) for i in range(4)] + [(4, 0, 0)]
    tree = main_text.site_tree(spark.createDataFrame(rows, "branch long, style long, content long"))
    assert {r["branch"]: round(r["importance"], 6) for r in tree.collect()} == {1: 1.0, 2: 0.0, 3: 0.5, 4: 1.0}


def test_no_pages(spark):
    assert main_text.main_text(spark.createDataFrame([], SCHEMA), run_folder(spark, "t")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_finds_every_article(spark, scale):
    root = data_dir(scale)
    want = []
    for r in spark.read.parquet(f"{root}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", r["html"] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        text = "\n\n".join(b for b in blocks if b)
        want.append((r["page_id"], r["url"], text, len(text)))
    assert sorted(map(tuple, jobs.page_texts(spark, root).collect()), key=repr) == sorted(want, key=repr)
