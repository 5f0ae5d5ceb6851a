"""The main text of web pages, by wrapper induction.

Pages of one host share templates.  The blocks of text of all its pages are aligned by their
paths, the names of the elements around them: a text that most pages with such a path repeat
there belongs to a template, text that varies is content.  What a page marks as something else
than its article, such as menus, adverts, forms and comments, is left out whether it varies or
not.  An article element that has most of the varying text is the content; smaller ones, such
as teasers, do not replace the text around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reclaim.llm.text import SPACES
from reclaim.sources.stages import Stages

#: Different pages of a host that must repeat a text before it can belong to a template.
PAGES = 3
#: Elements nested deeper than this lie side by side in the tree, as parts of what holds them.
DEPTH = 100

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
#: Elements that end an open paragraph.
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
                    "nav ol p pre section table ul".split())
_OTHER = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
#: Words in a class, id or role that name something else than the article.
_OTHER_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
                         "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo "
                         "related respond share sharing sidebar social sponsored subscribe widget".split())
#: Parts of hyphenated names that say as much, as in ``cookie-banner``; page builders call all of their elements widgets.
_OTHER_PARTS = _OTHER_NAMES - {"widget", "related", "social"}
#: Parts that turn a name around, as in ``no-sidebar`` and ``ad-free``.
_TURNS = frozenset("free has hide no non not with without".split())
_ARTICLE = frozenset(("article", "main"))


def _names_other(name: str) -> bool:
    parts = set(re.split(r"[-_]+", name))
    return name in _OTHER_NAMES or not parts.isdisjoint(_OTHER_PARTS) and parts.isdisjoint(_TURNS)


class Node:
    """An element with its children; a text is a node without a tag.

    ``label`` is what pages of one template share: the tag and its classes, without those that
    hold a number, which often is the page's own.  ``other`` says that a name tells something else than the article.
    """

    __slots__ = ("tag", "label", "other", "text", "children")

    def __init__(self, tag: str, label: str = "", other: bool = False, text: str = ""):
        self.tag, self.label, self.other, self.text, self.children = tag, label, other, text, []


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", "html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closed = {"p"} if tag in _ENDS_P else _CLOSES.get(tag, ())
        if closed and any(node.tag in closed for node in self.open):
            while self.open[-1].tag not in _ARTICLE | {"html", "div", "section", "table", "ul", "ol", "dl"} and len(self.open) > 1:
                if self.open.pop().tag in closed:
                    break
        named = {key: (value or "").lower() for key, value in attrs if key in ("class", "id", "role")}
        classes = [c for c in named.get("class", "").split() if not any(map(str.isdigit, c))]
        node = Node(tag, " ".join([tag, *classes]), any(map(_names_other, " ".join(named.values()).split())))
        if len(self.open) > DEPTH:
            around = self.open[-1]
            node.tag, node.other = around.tag if around.tag in _OTHER else tag, node.other or around.other
        self.open[:DEPTH][-1].children.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].label.split(" ", 1)[0] == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if len(self.open) > DEPTH and self.open[DEPTH - 1].children[-1] is not node:
            # Text behind a deeper element comes after it.
            node = self.open[-1] = Node(node.tag, node.label, node.other)
            self.open[DEPTH - 1].children.append(node)
        node.children.append(Node("", text=data))


def parse(html: str | None) -> Node:
    """The tree of a page, however broken its markup."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.root


def _holds_article(node: Node) -> bool:
    return node.tag in _ARTICLE or any(map(_holds_article, node.children))


def _other(node: Node, inside: bool) -> bool:
    """Whether an element is something else than the article; a header inside the article is part of it.

    A name never counts for the page or what holds its article.
    """
    if node.tag in _OTHER or node.tag == "header" and not inside:
        return True
    return node.other and node.tag not in ("html", "body") and not _holds_article(node)


def blocks(root: Node) -> list[tuple[str, str, bool]]:
    """(path, text, in the article) of each block of text that is not marked as something else."""
    out: list[tuple[str, str, bool]] = []
    held: list[str] = []

    def end(path: str, inside: bool) -> None:
        if text := " ".join(re.split(r"[\x20\x09-\x0D]+", "".join(held).strip(SPACES))):
            out.append((path, text, inside))
        held.clear()

    def walk(node: Node, path: str, inside: bool) -> None:
        for child in node.children:
            if not child.tag:
                held.append(child.text)
            elif child.tag == "br":
                held.append("\n")
            elif not _other(child, inside):
                within = inside or child.tag in _ARTICLE
                if child.tag in _INLINE:
                    walk(child, path, within)
                else:
                    end(path, inside)
                    walk(child, f"{path}/{child.label}", within)
                    end(f"{path}/{child.label}", within)
            elif child.tag not in ("script", "style"):
                end(path, inside)

    walk(root, "", False)
    end("", False)
    return out


def _mark(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}".encode()) - (1 << 63)


def templates(rows: DataFrame, stages: Stages) -> DataFrame:
    """(host, marks): the blocks of text that the pages of each host repeat, from (host, html).

    A text counts among the pages that have its path, so pages without text or with another
    layout do not matter.  Pages with the same blocks count once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.int64()), ("mark", pa.int64())]))
        for batch in batches:
            found = [sorted({(_mark(path, ""), _mark(path, text)) for path, text, _ in blocks(parse(h.as_py()))}) for h in batch["html"]]
            page = pa.array([_mark("", repr(some)) for some in found], pa.int64())
            marks = pa.array([[{"path": p, "mark": m} for p, m in some] for some in found], kind)
            yield pa.RecordBatch.from_arrays([batch["host"], page, marks], ["host", "page", "marks"])

    seen = rows.select("host", "html").mapInArrow(run, "host string, page bigint, marks array<struct<path: bigint, mark: bigint>>")
    seen = stages.keep(seen.dropDuplicates(["host", "page"]), "blocks")
    paths = seen.select("host", F.explode(F.array_distinct("marks.path")).alias("path")).groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"))
    texts = seen.select("host", F.inline("marks")).groupBy("host", "path", "mark").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= PAGES)
    return texts.join(paths, ["host", "path"]).where("2 * n > pages").groupBy("host").agg(F.collect_list("mark").alias("marks"))


def main_text(html: str | None, marks: frozenset[int] = frozenset()) -> str:
    """The text of a page outside its template, its blocks joined by one space.

    Where article elements have at least half of it, only theirs.
    """
    varying = [(text, within) for path, text, within in blocks(parse(html)) if _mark(path, text) not in marks]
    inside = " ".join(text for text, within in varying if within)
    return inside if 2 * len(inside) >= sum(len(text) for text, _ in varying) else " ".join(text for text, _ in varying)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def extract(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """(``key``, ``url``, text) for every page; the text is empty where there is none.

    Templates are learned from all pages of a host.
    """
    stages = Stages(pages.sparkSession, "html-text")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host(F.col(url)).alias("host"))
    joined = rows.join(stages.keep(templates(rows, stages), "templates"), "host", "left").select("key", "url", "html", "marks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(h.as_py(), frozenset(m.as_py() or ())) for h, m in zip(batch["html"], batch["marks"])]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["url"], pa.array(text, pa.string())], ["key", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return joined.mapInArrow(run, f"key {kinds['key']}, url {kinds['url']}, text string").select(
        F.col("key").alias(key), F.col("url").alias(url), "text")
