"""The main text of web pages, by the marks that HTML has for it and a style tree of each site.

The element trees of a host's pages are merged into one: elements of equal name
and class under equal parents are one node. A node counts for much if its pages
differ there, in how it is built (presentation) or in what it says (content), measured
by entropy; what a template repeats counts for little, and such branches are
removed from each page. Pages of one host never need to be in one task: the tree
is a table of counts.

Marks settle what a tree can't: comments and forms are no main text though they
change from page to page. In what a page marks as its article only plain template
parts are removed, such as a line that nearly all articles of the site end with.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from feedlens.llm.words import slices
from feedlens.sources.lake import save_table

#: Branches of lower importance are removed from pages that don't mark their article.
LEAST_IMPORTANCE = 0.6
#: Within a marked article they must be of lower importance than this, and stand in so many different ones.
TEMPLATE_IMPORTANCE, TEMPLATE_PAGES = 0.1, 20
#: How much a node's content says about it beside its presentation, for each way of building it that was seen.
CONTENT_SHARE = 0.9

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody
    tfoot thead tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never read on the page as such.
SILENT = frozenset("""audio button canvas datalist iframe math noscript object option script select style svg template
    textarea title video""".split())
#: Elements beside the main text.
ASIDE = frozenset("aside dialog footer form header menu nav search".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words of class and id names that stand for something beside the main text.
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices overlay
    pager pagination popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget widgets""".split())
#: What an article may call its own heading.
HEADING = frozenset("banner header masthead".split())
#: An element that ends when one of these begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
#: Elements that an end tag inside them does not reach out of.
CLOSED = frozenset("html table td th".split())

_WORDS = re.compile("[a-z]+")
_NUMBER = re.compile("[0-9]{2,}")  # as in post-1234: names that pages don't share
_STATE = re.compile("(?:has|is|no|with|without)[-_]")

PLAIN, MAIN, ARTICLE = range(3)
PARSED = ("page_id long, url string, marked boolean, whole long, blocks array<struct<node:long,text:string>>, "
          "nodes array<struct<node:long,style:long,content:long>>")


def _hash(text: str, seed: int = 0) -> int:
    import xxhash
    return xxhash.xxh64_intdigest(text, seed & 0xFFFFFFFFFFFFFFFF) - (1 << 63)


class _Element:
    __slots__ = ("tag", "part", "aside", "node", "style", "last", "content")

    def __init__(self, tag, part, aside, node):
        self.tag, self.part, self.aside, self.node = tag, part, aside, node
        self.style = self.last = self.content = 0


class Page(HTMLParser):
    """A page's blocks of text as ``(part, node, text)``, and ``nodes``: how each is built and what it says.

    Blocks beside the main text are left out; nodes include them. A node's number follows from the names and
    classes of an element and of all around it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("", PLAIN, False, 0)]
        self.blocks: list[tuple[int, int, str]] = []
        self.nodes: dict[int, tuple[int, int]] = {}
        self.words: list[str] = []
        self.silent = 0
        self.feed(html)
        self.close()
        while len(self.stack) > 1:
            self.leave()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            here = self.stack[-1]
            here.content = _hash(text, here.content)
            if not here.aside:
                self.blocks.append((here.part, here.node, text))

    def leave(self) -> None:
        if self.stack[-1].tag in BLOCKS or self.stack[-1].aside != self.stack[-2].aside:
            self.end_block()
        done = self.stack.pop()
        if done.tag in SILENT:
            self.silent -= 1
        around = self.stack[-1]
        if done.content:
            around.content = _hash("", around.content ^ done.content)
        if done.node != around.node:
            style, content = self.nodes.get(done.node, (0, 0))
            self.nodes[done.node] = (_hash("", style ^ done.style), _hash("", content ^ done.content))

    def is_aside(self, tag: str, names: str, role: str, part: int) -> bool:
        if tag in ("html", "body", "main"):
            return False
        inside = part == ARTICLE
        if tag == "article":
            return inside  # an article in an article is a reader's comment
        if tag in ASIDE and not (inside and tag == "header") or role in ASIDE_ROLES:
            return True
        words = {w for name in names.split() if not _STATE.match(name) for w in _WORDS.findall(name)} & ASIDE_WORDS
        return bool(words - HEADING if inside else words)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while tag in ENDED_BY.get(self.open_block(), ()):
            self.handle_endtag(self.open_block())
        if tag in VOID:
            self.words.append(" ")
            if tag == "hr":
                self.end_block()
            return
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
        around = self.stack[-1]
        aside = around.aside or self.is_aside(tag, names, (given.get("role") or "").lower(), around.part)
        if tag in BLOCKS or aside != around.aside:
            self.end_block()
        elif tag in ("td", "th"):
            self.words.append(" ")
        part = max(around.part, {"main": MAIN, "article": ARTICLE}.get(tag, PLAIN))
        node = around.node
        if tag in BLOCKS:
            key = f"{tag} {_NUMBER.sub('', names)}"
            node = _hash(key, node)
            if node != around.last:  # a row of equal elements counts once, however long
                around.style, around.last = _hash(key, around.style), node
        self.stack.append(_Element(tag, part, aside, node))
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends no element in HTML

    def open_block(self) -> str:
        """The innermost element that another one's beginning may end, past inline elements."""
        for element in reversed(self.stack):
            if element.tag in ENDED_BY or element.tag in BLOCKS:
                return element.tag
        return ""

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                while len(self.stack) > depth:
                    self.leave()
                return
            if self.stack[depth].tag in CLOSED:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.words.append(data)


def parsed(pages: DataFrame) -> DataFrame:
    """Each page's blocks that its marks leave, ``whole``, which is equal if these are, and the nodes that hold them.

    On a ``marked`` page the blocks are those of its ``article`` elements, or else of ``main``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.list_(pa.struct([("node", pa.int64()), ("text", pa.string())])),
                 pa.list_(pa.struct([(c, pa.int64()) for c in ("node", "style", "content")]))]
        for batch in (part for whole in batches for part in slices(whole, "html")):
            rows = []
            for page_id, url, html in zip(*(batch[c] for c in ("page_id", "url", "html"))):
                page = Page(html.as_py() or "")
                best = max((part for part, *_ in page.blocks), default=PLAIN)
                blocks = [{"node": n, "text": t} for part, n, t in page.blocks if part == best]
                rows.append((page_id.as_py(), url.as_py(), best > PLAIN, _hash("\n".join(b["text"] for b in blocks)), blocks,
                             [{"node": n, "style": page.nodes[n][0], "content": page.nodes[n][1]}
                              for n in {b["node"] for b in blocks} & page.nodes.keys()]))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["page_id", "url", "marked", "whole", "blocks", "nodes"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(read, PARSED)


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty for NULL and for text that is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://(?:[^/?#@]*@)?([^/?#]*)", 1)), F.lit(""))


def site_tree(nodes: DataFrame) -> DataFrame:
    """``(branch, pages, importance)`` from ``(branch, style, content)``, one row for each page and branch of a site.

    Entropies are to the base of the node's number of pages: 0 if all agree, 1 if no two do. A node seen on a
    single page has importance 1. Presentation counts for more the fewer ways of building a node there are.
    """
    def entropy(kind: str) -> DataFrame:
        shares = nodes.groupBy("branch", kind).agg(F.count(F.lit(1)).alias("n"))
        all_, log = F.sum("n"), F.sum(F.col("n") * F.log("n"))
        return shares.groupBy("branch").agg(
            all_.alias("pages"), F.count(F.lit(1)).alias("ways"),
            F.when(all_ > 1, 1 - log / (all_ * F.log(all_))).otherwise(1.0).alias(kind))

    style = entropy("style").drop("pages")
    weight = F.pow(F.lit(CONTENT_SHARE), F.col("ways"))
    # With one way of building it, what a node says is all there is to tell.
    said = F.when(F.col("ways") == 1, F.col("content")).otherwise((1 - weight) * F.col("style") + weight * F.col("content"))
    return entropy("content").drop("ways").join(style, "branch") \
        .select("branch", "pages", said.alias("importance"))


def main_text(pages: DataFrame, stage: str, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """``(page_id, url, text)``: the main text of each page of ``page_id``, ``url`` and ``html``.

    Blocks stand in page order with an empty line between; white space in a
    block is one blank, and character references are decoded. A page with an
    ``article`` or else a ``main`` element has its text from there alone, without
    what the articles of its host repeat in one place as a template does. Other
    pages lose the branches whose importance on their host is below ``least``.
    Pages of equal text count once for that, so copies don't make a text a template.

    NULL and empty pages, and pages without main text, have an empty text.
    Repeated rows count each. Pages without a URL form one site.
    """
    read = save_table(parsed(pages).withColumn("row", F.monotonically_increasing_id())
                      .withColumn("host", host(F.col("url"))), f"{stage}/parsed")
    branch = F.xxhash64("host", "node").alias("branch")
    seen = read.select("host", "whole", F.explode("nodes").alias("n")).select("host", "whole", "n.*") \
        .select(branch, "style", "content", "whole").distinct()
    template = (F.col("importance") < TEMPLATE_IMPORTANCE) & (F.col("pages") >= TEMPLATE_PAGES)
    # A host may hold any share of the pages: the rows of its branches are dealt out.
    salts = 16
    poor = site_tree(seen).where((F.col("importance") < least) | template).select(
        "branch", template.alias("template"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<long>")).alias("salt"))
    held = read.select("row", "host", "marked", F.explode("nodes.node").alias("node")) \
        .select("row", "marked", branch, "node", F.pmod("row", F.lit(salts)).alias("salt"))
    # Stored, so that Spark knows its size before it would shuffle all texts to join it.
    removed = save_table(held.join(poor, ["branch", "salt"]).where(F.col("template") | ~F.col("marked"))
                         .groupBy("row").agg(F.collect_set("node").alias("removed")), f"{stage}/removed")
    left = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("removed", b["node"]), F.lit(False)))
    return read.join(removed, "row", "left").select("page_id", "url", F.array_join(left["text"], "\n\n").alias("text"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
