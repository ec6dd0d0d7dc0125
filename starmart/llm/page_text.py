"""Main text of web pages, without the parts that a site repeats on many of its pages.

Every element that holds no marked article is hashed with all it contains.  Spark counts on how
many pages of a host each hash occurs; elements on a fair share of them are the site's template
and are deleted with all their content.  Inside an article only short elements can be template,
and only if most pages of the host have them.

Elements whose tag, class, id or role names a menu, notice, advert, form or comment section go
in any case; but class, id and role do not count on the page's own elements (html, body, main,
article) and on those that hold an article.  Inside an article only whole names count, so that
an element called related-work or share-price stays.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from starmart.llm.storage import saved

RECURRING_PAGES = 5
RECURRING_PERCENT = 10
RECURRING_PERCENT_INSIDE = 50
SHORT = 400
_SILENT = frozenset("head script style noscript template iframe object svg canvas button select textarea form "
                    "nav aside footer menu dialog".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr "
                   "ul".split())
_ARTICLE = frozenset(("article", "main"))
# Words in class, id or role that mark a part as no text of the page itself.
_ASIDE = frozenset("ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal "
                   "sidebar menu nav navigation navbar breadcrumb breadcrumbs comment comments disqus share social "
                   "related newsletter subscribe footer complementary contentinfo".split())
_OWN = frozenset(("html", "body", *_ARTICLE))
_CLOSED_BY_SAME = frozenset(("li", "dt", "dd", "tr", "option"))


class _Element:
    __slots__ = ("tag", "parts", "silent", "asides", "article", "around", "hash", "parent", "size")

    def __init__(self, tag, parent, silent, article, aside=False):
        self.tag, self.parent, self.silent, self.article = tag, parent, silent, article
        above = parent.asides if parent else ()
        self.asides = (*above, self) if aside else above
        self.parts, self.hash, self.around, self.size = [tag], None, False, 0

    def seen(self) -> bool:
        """Whether text here counts; known only once the page is read to its end."""
        return not self.silent and all(aside.around for aside in self.asides)


class Page(HTMLParser):
    """Blocks of text of one page, each with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, False, False)]
        self.blocks: list[tuple[str, _Element]] = []
        self.hashes: set[int] = set()
        self.text: list[tuple[str, _Element | None]] = []
        self.runs: list[list[tuple[str, _Element | None]]] = []
        self.feed(html)
        self.close()
        while self.open:
            self._leave()
        for run in self.runs:
            self._add_block(run)

    def _flush(self):
        if self.text:
            self.runs.append(self.text)
            self.text = []

    def _add_block(self, run):
        holder, parts = None, []
        for data, element in run:
            if element is None or element.seen():
                parts.append(data)
                holder = holder or element
            elif element.tag in ("td", "th"):
                parts.append(" ")
        text = " ".join("".join(parts).split())
        if text:
            self.blocks.append((text, holder))

    def _leave(self):
        element = self.open.pop()
        if element.tag in _BLOCK or not self.open:
            self._flush()
        # The lowest bit tells elements inside an article from others.
        element.hash = xxhash.xxh64_intdigest("\x1f".join(element.parts)) >> 2 << 1 | element.article
        if self.open:
            above = self.open[-1]
            above.parts.append(str(element.hash))
            above.size += element.size
            short = above.article and element.size <= SHORT
            if element.tag in _BLOCK and not element.around and (short or not element.article):
                self.hashes.add(element.hash)

    def _close(self, tags, until=()):
        """Leave elements up to the innermost open one of ``tags``, unless one of ``until`` encloses it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self._leave()
                return
            if self.open[depth].tag in until:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK:
            self._close(("p",), until=_ARTICLE)
            self._flush()
        if tag in _CLOSED_BY_SAME:
            self._close((tag,), until=("ul", "ol", "dl", "table", "select"))
        if tag in _VOID:
            self.text.append((" ", None))
            return
        above = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        silent = above.silent or tag in _SILENT or (tag == "header" and not above.article)
        aside = bool(names) and tag not in _OWN and not _ASIDE.isdisjoint(
            names.split() if above.article else re.split(r"[^a-z]+", names))
        self.open.append(_Element(tag, above, silent, above.article or tag in _ARTICLE, aside))
        if tag in _ARTICLE:
            while above is not None and not above.around:
                above.around, above = True, above.parent

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close((tag,), until=() if tag in _ARTICLE or tag in ("body", "html") else _ARTICLE)

    def handle_data(self, data):
        element = self.open[-1]
        element.parts.append(data)
        element.size += len(data)
        if not element.silent or element.tag in ("td", "th"):
            self.text.append((data, element))

    def main_text(self, templates: frozenset[int] | set[int]) -> str:
        """Blocks that stand in no template, joined by an empty line; only articles, if the page has any."""
        kept = []
        for text, element in self.blocks:
            above = element
            while above is not None and above.hash not in templates:
                above = above.parent
            if above is None:
                kept.append((text, element.article))
        marked = any(article for _, article in kept)
        return "\n\n".join(text for text, article in kept if article or not marked)


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _elements(pages: DataFrame) -> DataFrame:
    """(host, page_id, element, whole) for each distinct element subtree of a page that can be template.

    One more row per page, marked ``whole``, has the hash of all its text.
    """
    def hashed(batches):
        for batch in batches:
            read = [Page(html or "") for html in batch.column("html").to_pylist()]
            found = [[xxhash.xxh64_intdigest(page.main_text(frozenset())) >> 1, *sorted(page.hashes)] for page in read]
            counts = [len(f) for f in found]
            rows = np.repeat(np.arange(len(found)), counts)
            yield pa.record_batch({"host": batch.column("host").take(pa.array(rows)),
                                   "page_id": batch.column("page_id").take(pa.array(rows)),
                                   "element": pa.array([h for f in found for h in f], pa.int64()),
                                   "whole": pa.array([n == 0 for f in found for n in range(len(f))], pa.bool_())})

    return saved(pages.mapInArrow(hashed, "host string, page_id long, element long, whole boolean"), "page-elements")


def _templates(elements: DataFrame, pages: int, percent: int, percent_inside: int) -> DataFrame:
    """(host, element) of subtrees that recur; pages of a host with equal text count as one."""
    texts = elements.where("whole").select("host", "element", "page_id")
    distinct = texts.groupBy("host", "element").agg(F.min("page_id").alias("page_id"))
    copies = saved(texts.join(distinct, ["host", "element", "page_id"], "left_anti").select("page_id"), "page-copies")
    sizes = distinct.groupBy("host").agg(F.count("*").alias("pages"))
    counted = elements.where("NOT whole").join(copies, "page_id", "left_anti").groupBy("host", "element").agg(
        F.count("*").alias("n")).where(F.col("n") >= pages)
    least = F.when(F.col("element") % 2 == 1, percent_inside).otherwise(percent)
    return counted.join(sizes, "host").where(F.col("n") * 100 >= F.col("pages") * least).select("host", "element")


@F.arrow_udf(StringType())
def _main_text(html: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([Page(page or "").main_text(frozenset(hashes or ()))
                     for page, hashes in zip(html.to_pylist(), templates.to_pylist())], pa.string())


def page_texts(pages: DataFrame, recurring_pages: int = RECURRING_PAGES,
               recurring_percent: int = RECURRING_PERCENT,
               recurring_percent_inside: int = RECURRING_PERCENT_INSIDE) -> DataFrame:
    """Return page_id, url and the main text of every page (page_id, url, html).

    An element subtree is template if it stands on ``recurring_pages`` or more pages of one host
    and on ``recurring_percent`` or more of every 100, pages of equal text counted once.  Inside
    a marked article that holds for elements of up to SHORT characters and with
    ``recurring_percent_inside``; an article itself is never template, so repeated ones keep
    their text.  Character
    references are decoded, white space in a block becomes one space, and blocks are joined
    in page order by an empty line.  Null, empty and textless pages give an empty text; pages
    with a null or odd url share one nameless host.  Page ids are unique; other columns are
    not read.
    """
    placed = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    elements = _elements(placed.select("host", "page_id", "html"))
    templates = _templates(elements, recurring_pages, recurring_percent, recurring_percent_inside)
    own = elements.where("NOT whole").join(templates, ["host", "element"]).groupBy("page_id").agg(
        F.collect_list("element").alias("templates"))
    return placed.join(own, "page_id", "left").select("page_id", "url", _main_text("html", "templates").alias("text"))
