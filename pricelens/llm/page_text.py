"""Extract the main text of web pages, without what a site repeats on its pages.

Every element subtree is hashed.  Spark counts around how many different articles of a host each one
stands, and those found around many are the site's template and are removed, together with
parts whose tags or class names mark them as menus, adverts, forms and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.storage import ensure_checkpoint_dir

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                     # A quote inside an unquoted value, as in title=it's, opens no string.
                     r"|<(/?)([a-zA-Z][\w:-]*)((?:[\s/=]|[^\s/>=]++(?:\s*+=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+))?)*+)>"
                     r"|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
             "time tt u var".split())
NOT_TEXT = set("nav header footer aside form button select dialog menu head".split())
NOT_TEXT_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                     "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination "
                     "popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# What follows one of these in a name says how the part looks, not what it is: with-sidebar, page-no-footer.
LAYOUT_WORDS = set("no not has with without".split())
# The header of one of these holds its headline: entry-header.
HEADLINE_OF = set("article content entry page post section story table".split())
CLOSED_BY = {"p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                      "section table ul".split()), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}


class Element:
    __slots__ = ("tag", "skip", "parts", "key")

    def __init__(self, tag: str, skip: bool = False):
        self.tag, self.skip, self.parts, self.key = tag, skip, [], b""


def marked(attributes: str) -> bool:
    """Whether a class, id or role names a part that is not main text."""
    for values in _NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            before = ""
            for part in re.split(r"[-_]+", name):
                if part in LAYOUT_WORDS:
                    break
                if part in NOT_TEXT_NAMES and not (part == "header" and before in HEADLINE_OF):
                    return True
                before = part
    return False


def parse(html: str) -> Element:
    """The page as a tree; open ends are closed where browsers would close them."""
    root = Element("body")
    stack, at = [root], 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            stack[-1].parts.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        while tag in CLOSED_BY.get(stack[-1].tag, ()):
            stack.pop()
        element = Element(tag, tag in NOT_TEXT or marked(m[4]))
        stack[-1].parts.append(element)
        if tag not in VOID:
            stack.append(element)
    if at < len(html):
        stack[-1].parts.append(html[at:])
    return root


def sign(root: Element) -> set[int]:
    """Hash every subtree, tags and text, into its ``key``; the keys of the blocks among them."""
    keys, order = set(), [root]
    for element in order:  # grows while it is read: parents come before their children
        order += [p for p in element.parts if isinstance(p, Element)]
    for element in reversed(order):
        digest = blake2b(element.tag.encode(), digest_size=8)
        for part in element.parts:
            digest.update(b"\0" + (part.key if isinstance(part, Element) else " ".join(part.split()).encode("utf-8", "replace")))
        element.key = digest.digest()
        if element.tag not in INLINE and element.tag not in VOID:
            keys.add(int.from_bytes(element.key, "little", signed=True))
    return keys


def main_part(root: Element) -> Element:
    """The only article or main element of the page that is not skipped, else the page."""
    found, todo = [], [root]
    while todo:
        element = todo.pop()
        if element.tag in ("article", "main") and not element.skip:
            found.append(element)
        elif not element.skip:
            todo += [p for p in element.parts if isinstance(p, Element)]
    return found[0] if len(found) == 1 else root


def text_of(element: Element, template: set[bytes]) -> str:
    """All text that is left, blocks in page order, white space as single spaces."""
    out: list[str] = []
    todo: list[Element | str] = [element]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.skip and part.key not in template:
            edge = [] if part.tag in INLINE else [" "]
            todo += [*edge, *(p if isinstance(p, Element) else unescape(p) for p in reversed(part.parts)), *edge]
    return " ".join("".join(out).split())


def _hosts(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", "html", host.alias("host"))


def site_templates(pages: DataFrame, min_articles: int, percent: int) -> DataFrame:
    """``host, template``: hashes of the subtrees found around many different articles of a host."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, int, int], None] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                root = parse(html or "")
                found = sign(root)
                text = text_of(main_part(root), set()).encode("utf-8", "replace")
                article = int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True)
                seen.update(dict.fromkeys((host, key, article) for key in (0, *found)))  # 0 counts the articles themselves
            hosts, hashes, articles = zip(*seen) if seen else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(hashes, pa.int64()), pa.array(articles, pa.int64())],
                                             ["host", "key", "article"])

    seen = pages.select("host", "html").mapInArrow(keys, "host string, key long, article long").distinct()
    often = seen.groupBy("host", "key").agg(F.count("*").alias("n")).filter(F.col("n") >= min_articles).checkpoint()
    total = often.filter("key = 0").select("host", F.col("n").alias("articles"))
    return (often.filter("key != 0").join(total, "host").filter(F.col("n") * 100 >= F.col("articles") * percent)
            .groupBy("host").agg(F.collect_list("key").alias("template")))


def extract_main_text(pages: DataFrame, min_articles: int = 10, percent: int = 30) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    A subtree is site template when it stands around at least ``min_articles`` different articles and
    ``percent`` % of all articles of its host, so an article that many pages repeat is none.  NULL and empty
    pages give an empty text; pages without a host share one.  Other columns are ignored, whatever their names.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = _hosts(pages)
    templates = site_templates(pages, min_articles, percent).checkpoint()  # stored, so that a join with a large host can be split

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                root = parse(html or "")
                if template:
                    sign(root)
                texts.append(text_of(main_part(root), {k.to_bytes(8, "little", signed=True) for k in template or ()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(extract, "page_id long, url string, text string"))
