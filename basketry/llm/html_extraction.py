"""The main text of web pages, found by wrapper induction.

Pages of one host are made from the same template.  Their document trees are
aligned from the root down, by the tags and classes of the elements.  Elements
that say the same on most pages of the host are part of the template; what
varies are slots.  Siblings of the same kind are told apart by their text, so
a notice between the paragraphs of an article is found as well.  A page's text
is what stands in its slots, except those for navigation, advertising and the
like, which their tags and names give away.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from basketry.llm.url_rules import host
from basketry.session import cut_lineage
from basketry.sources.tables import table_path

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr img".split()
)
#: Elements whose content is never part of the text.
UNREAD = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video nav footer aside form button"
    " select textarea input option dialog menu".split()
)
#: Words in an element's class, id or role that mark it as surroundings.
SURROUNDINGS = frozenset(
    "ad ads adbox advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner"
    " cookie cookies consent gdpr notice notices notification alert popup modal overlay nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination pager sidebar aside complementary footer contentinfo masthead toolbar search"
    " comment comments disqus respond replies share sharing social related recommended newsletter subscribe signup"
    " login widget copyright".split()
)
#: An opening tag ends these open elements, unless one of the others stands between.
ENDS = {
    **dict.fromkeys(
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre"
        " section table ul".split(),
        (("p",), ("td", "th", "li", "div", "article", "section", "blockquote", "button", "table", "dd")),
    ),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table", "thead", "tbody", "tfoot")),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
#: Parts of a row of data.
CELLS = frozenset("td th dt dd".split())
#: Different pages that must agree before a text counts as part of the template,
MIN_PAGES = 10
#: and the share of the host's different pages that they must exceed.
MIN_SHARE = 0.5


class Node:
    """An element: its label for matching, and strings and nodes in order."""

    __slots__ = ("tag", "label", "surrounding", "content")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]] = ()):
        named = {k: (v or "") for k, v in attributes if k in ("class", "id", "role", "hidden", "aria-hidden")}
        words = set(re.findall("[a-z]+", " ".join((*named.values(),)).lower())) if named else set()
        self.tag = tag
        self.label = f"{tag} {named.get('class', '')}".strip()
        self.surrounding = (
            tag in UNREAD or bool(words & SURROUNDINGS) or "hidden" in named or named.get("aria-hidden") == "true"
        ) and tag not in ("html", "body")
        self.content: list[str | Node] = []


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("page")]

    def handle_starttag(self, tag, attrs):
        if tag in ENDS:
            closed, barriers = ENDS[tag]
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in closed:
                    del self.open[i:]
                    break
                if self.open[i].tag in barriers:
                    break
        node = Node(tag, attrs)
        self.open[-1].content.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        self.open[-1].content.append(data)


def parse(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def text_of(node: Node, template: set[int] = frozenset()) -> str:
    """The blocks under a node, one per line, without surroundings and
    template nodes.  An article's own header stays, a page's does not."""
    blocks: list[list[str]] = [[]]
    todo: list[tuple[Node | str | None, bool]] = [(node, node.tag == "article")]
    while todo:
        item, in_article = todo.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.tag == "br":
            blocks[-1].append(" ")
        elif not (item.surrounding or id(item) in template or item.tag == "header" and not in_article):
            inside = in_article or item.tag == "article"
            edge = [] if item.tag in INLINE else [(None, inside)]
            todo += edge + [(x, inside) for x in reversed(item.content)] + edge
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def main_nodes(page: Node) -> list[Node]:
    """The outermost articles, else the main element, else the whole page."""
    for wanted in ("article", "main"):
        found, todo = [], [page]
        while todo:
            node = todo.pop()
            if node.tag == wanted and not node.surrounding:
                found.append(node)
            elif not node.surrounding:
                todo += [x for x in reversed(node.content) if isinstance(x, Node)]
        if found:
            return found
    return [page]


def stands_alone(parent: Node) -> dict[str, bool]:
    """Whether inline elements and cells in ``parent`` may be template by
    themselves: not if they are words of a sentence or values of a row."""
    below = [x for x in parent.content if isinstance(x, Node)]
    in_sentence = any(isinstance(x, str) and x.strip() for x in parent.content)
    layout = any(isinstance(y, Node) and y.tag not in INLINE for x in below if x.tag in CELLS for y in x.content)
    return {**dict.fromkeys(INLINE, not in_sentence), **dict.fromkeys(CELLS, layout)}


def elements(page: Node) -> list[tuple[Node, int]]:
    """The elements that may be template, each with a hash of its place (the
    labels from the root down) and of all text in it."""
    found = [(page, 0, False)]
    for node, place, _ in found:  # grows on the way, parents before their children
        alone = stands_alone(node)
        for child in node.content:
            if isinstance(child, Node) and not child.surrounding:
                below = xxh64_intdigest(child.label.encode("utf-8", "replace"), place)
                found.append((child, below, alone.get(child.tag, True)))
    said: dict[int, bytes] = {}
    marked = []
    for node, place, alone in reversed(found):
        parts = (
            said.get(id(x), b"") if isinstance(x, Node) else " ".join(x.split()).encode("utf-8", "replace")
            for x in node.content
        )
        if text := b" ".join(filter(None, parts)):
            said[id(node)] = xxh64_digest(text)
            if alone:
                marked.append((node, xxh64_intdigest(text, place) - (1 << 63)))
    return marked


def page_text(page: Node, template: set[int] = frozenset()) -> str:
    return "\n".join(filter(None, (text_of(node, template) for node in main_nodes(page))))


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """``template`` has the hashes of the elements to leave out."""
    page = parse(html)
    return page_text(page, {id(node) for node, mark in elements(page) if mark in template} if template else set())


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) from (host, html): the hashes of the elements that say
    the same in the same place on most pages of the host.

    Pages with the same main text count as one, so that a page with many
    addresses does not pass for a template."""

    @F.pandas_udf("content long, marks array<long>")
    def read(htmls: pd.Series) -> pd.DataFrame:
        found = []
        for page in map(parse, htmls):
            content = xxh64_intdigest(page_text(page).encode("utf-8", "replace")) - (1 << 63)
            found.append((content, sorted({mark for _, mark in elements(page)})))
        return pd.DataFrame(found, columns=["content", "marks"])

    distinct = pages.select("host", read("html").alias("page")).groupBy("host", "page.content")
    marks = distinct.agg(F.min("page.marks").alias("marks")).select("host", F.explode(F.array_append("marks", None)).alias("mark"))
    # the mark null stands for the page itself
    counts = cut_lineage(marks.groupBy("host", "mark").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES))
    hosts = counts.where("mark IS NULL").select("host", F.col("pages").alias("all_pages"))
    shared = counts.where("mark IS NOT NULL").join(hosts, "host").where(F.col("pages") > MIN_SHARE * F.col("all_pages"))
    return shared.groupBy("host").agg(F.collect_list("mark").alias("template"))


def extract_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row (id, url, text, n_chars) per page: its main text, a line per
    block, and the text's length in code points.

    Null and empty pages have an empty text.  Pages without a host share one
    template.  Broken markup is read as far as it can be; repeated rows get a
    row each; other columns are ignored."""
    pages = pages.select(F.col(id_col), "url", "html", host(F.col("url")).alias("host"))
    templates = host_templates(pages.select("host", "html"))

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        known = (frozenset() if t is None else frozenset(t.tolist()) for t in template)
        return pd.Series(list(map(main_text, html, known)), dtype=object)

    return (
        pages.join(templates, "host", "left")
        .select(id_col, "url", text("html", "template").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does every page say?"""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages")))
