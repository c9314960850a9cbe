"""The main text of web pages, by what their site repeats.

The pages of a host are merged into one style tree: nodes are named by the tags and
classes that lead to them. A node matters as far as its pages differ in it: its content
counts for little if the same text stands on many pages, and its presentation if it
is always laid out the same. Branches below ``LEAST_IMPORTANCE`` are the site's own
furniture and are left out of every page, along with those whose tag or class says so:
menus, headers, footers, adverts, forms, notices and comments. Inside an article only names that say nothing else count. Such a mark does not count
on a branch that encloses the article or most of the page's text, like a form or a
``has-sidebar`` around the whole page.

The branch that holds a page's article is never left out for being repeated, so copied
articles stay whole. White space inside a block becomes one space, and blocks are joined
by line breaks. A null page is empty; pages without a host are one host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlink.llm.tables import map_in_arrow
from memberlink.session import cut_lineage

LEAST_IMPORTANCE = 0.2
#: Pages that must have a node before its repetition means anything.
LEAST_PAGES = 5

# Elements by what they do to text: not shown, part of a line, without content.
_HIDDEN = {"script", "style", "head", "title", "template", "noscript", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Blocks whose end tag is often left out; they never contain one another's text.
_LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"}

# Elements, and words in classes, ids and roles, that mark what is not the article.
_FURNITURE = {"nav", "aside", "footer", "form", "button", "select", "textarea", "dialog", "menu"}
_FURNITURE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav",
                    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share",
                    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words among these that also have a plain meaning, and words that may stand beside any of them in a name like "share-buttons".
_AMBIGUOUS = {"ad", "ads", "banner", "modal", "notice", "promo", "related", "search", "share", "sharing", "social", "widget"}
_PARTS = {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "icons", "inner", "items", "left",
          "links", "list", "posts", "right", "section", "signup", "site", "slot", "top", "unit", "wrap", "wrapper"}
# Elements that may stand in a head; any other, and any text, begins the body.
_OF_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# What never encloses an article, whatever else is in it.
_NEVER_AROUND = _FURNITURE - {"form"} | {"header"}
_REPLY_WORDS = {"comment", "comments", "disqus", "replies"}
_ARTICLE = {"article", "main"}
_WORDS = re.compile(r"[a-z]+")


def _names_furniture(names: str, in_article: bool) -> bool:
    """Whether a class, id or role marks furniture.

    Inside the article, and for words with a plain meaning anywhere, the whole name must say so: ``related-posts`` does,
    ``related-work`` does not.
    """
    for name in names.split():
        words = set(_WORDS.findall(name))
        marks = words & _FURNITURE_WORDS
        if marks and (words <= _FURNITURE_WORDS | _PARTS or not in_article and not marks <= _AMBIGUOUS):
            return True
    return False


class _PageBlocks(HTMLParser):
    """Splits a page into text blocks: ``(node path, furniture marks, is in the article, text)``.

    A mark is the number of a node around the block and whether that node may enclose an article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[tuple[int, bool], ...], bool, str]] = []
        self._open = [("", "", (), False)]  # tag, path, furniture marks, article
        self._n_marks = 0
        self._hidden, self._of_head, self._line = "", "", []

    def _end_block(self) -> None:
        text = " ".join("".join(self._line).split())
        if text:
            self.blocks.append((*self._open[-1][1:], text))
        self._line = []

    def handle_starttag(self, tag, attrs):
        if self._hidden == "head" and not self._of_head and tag in _OF_HEAD:
            self._of_head = "" if tag in _EMPTY else tag
            return
        if self._hidden != "head" and self._hidden or self._of_head:
            return
        self._hidden = ""
        if tag in _HIDDEN:
            self._hidden = tag
        elif tag == "br":
            self._line.append(" ")
        elif tag not in _EMPTY:
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
            furnished = tag in _FURNITURE or bool(named) and _names_furniture(named, self._open[-1][3])
            if tag in _INLINE and not furnished:
                return
            self._end_block()
            if tag in _LOOSE:
                while self._open[-1][0] in _LOOSE:
                    self._open.pop()
            _, path, marks, article = self._open[-1]
            article = article or tag in _ARTICLE
            furnished = furnished or not article and (tag == "header" or "header" in named)
            if furnished:
                is_page = tag in ("html", "body", *_ARTICLE)
                may_enclose = tag not in _NEVER_AROUND and (is_page or _REPLY_WORDS.isdisjoint(_WORDS.findall(named)))
                self._n_marks += 1
                marks = (*marks, (self._n_marks, may_enclose))
            self._open.append((tag, f"{path}/{tag}.{named}" if named else f"{path}/{tag}", marks, article))

    def handle_startendtag(self, tag, attrs):
        if tag in _EMPTY or tag in _HIDDEN:
            self._line.append(" " if tag == "br" else "")
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self._of_head:
            self._of_head = "" if tag in (self._of_head, "head") else self._of_head
            self._hidden = "" if tag == "head" else self._hidden
        elif self._hidden:
            self._hidden = "" if tag == self._hidden else self._hidden
        elif any(tag == open_tag for open_tag, *_ in self._open):
            self._end_block()
            while self._open.pop()[0] != tag:
                pass
        elif tag not in _INLINE:
            self._end_block()

    def handle_data(self, data):
        if self._hidden == "head" and not self._of_head and data.strip():
            self._hidden = ""
        if not self._hidden:
            self._line.append(data)

    def close(self):
        super().close()
        self._end_block()


def _without_enclosing_marks(blocks: list[tuple]) -> list[tuple]:
    """Drop the outermost marks that enclose the article or most of the text, while no article is free of marks."""
    whole = sum(len(text) for *_, text in blocks)
    while not any(article and not marks for _, marks, article, _ in blocks):
        held, with_article = Counter(), set()
        for _, marks, article, text in blocks:
            outermost = marks[0] if marks else None
            held[outermost] += len(text)
            if article:
                with_article.add(outermost)
        enclosing = {mark for mark, length in held.items() if mark and mark[1] and (
            2 * length > whole or mark in with_article and length > held[None])}
        if not enclosing:
            break
        widest = max(enclosing, key=held.get)
        blocks = [(path, marks[1:] if marks and marks[0] == widest else marks, article, text) for path, marks, article, text in blocks]
    return blocks


def page_blocks(html: str | None) -> list[tuple[str, bool, bool, str]]:
    """The blocks of a page in order: ``(node path, is furniture, is in the article, text)``.

    Without an ``article``, the node with most text among the rest is it.
    """
    parser = _PageBlocks()
    parser.feed(html or "")
    parser.close()
    blocks = [(path, bool(marks), article, text) for path, marks, article, text in _without_enclosing_marks(parser.blocks)]
    if not any(article and not furniture for _, furniture, article, _ in blocks):
        lengths = Counter()
        for path, furniture, _, text in blocks:
            lengths[_parent(path)] += 0 if furniture else len(text)
        main = max(lengths, key=lengths.get, default="")
        blocks = [(path, furniture, _parent(path) == main, text) for path, furniture, _, text in blocks]
    return blocks


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def style_tree(blocks: DataFrame) -> DataFrame:
    """``host, path, importance`` of each node that enough pages of a host have.

    ``blocks`` has ``host, path, page, text`` (hashes) and ``layout``, the node's
    number of blocks on the page.
    """
    node = ["host", "path"]
    pages = blocks.select(*node, "page", "layout").distinct()
    layouts = pages.groupBy(*node, "layout").agg(F.count(F.lit(1)).alias("n"))
    whole = F.sum("n").over(Window.partitionBy(*node))
    share = F.col("n") / F.col("whole")
    # Entropy in units of its largest value: 1 where every page differs, 0 where all agree.
    presentation = (layouts.withColumn("whole", whole).groupBy(*node)
                    .agg(F.max("whole").alias("n_pages"), F.sum(-share * F.log(share)).alias("entropy")))
    texts = blocks.groupBy(*node, "text").agg(F.count(F.lit(1)).alias("n"))
    content = texts.groupBy(*node).agg((F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("spread"))
    at_most = F.log("n_pages")
    return (presentation.filter(F.col("n_pages") >= LEAST_PAGES).join(content, node)
            .select(*node, F.greatest(F.col("entropy") / at_most, 1 - F.col("spread") / at_most).alias("importance")))


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Each page's id, url and main ``text``, empty where there is none."""
    host = F.coalesce(F.regexp_extract(url_column, r"^[^/?#]*//([^/?#]*)", 1), F.lit(""))
    source = pages.select(id_column, url_column, F.lower(host).alias("host"), html_column)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                blocks = [(path, text) for path, furniture, _, text in page_blocks(html) if not furniture]
                layouts = Counter(path for path, _ in blocks)
                rows += [(host, path, page, text, layouts[path]) for path, text in blocks]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)] if rows else
                                             [pa.array([], t) for t in (pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64())],
                                             names=["host", "path", "page", "text", "layout"])

    numbered = source.select("host", F.xxhash64(id_column, url_column).alias("page"), html_column)
    blocks = map_in_arrow(numbered, describe, "host string, path string, page long, text string, layout long")
    blocks = cut_lineage(blocks.withColumn("text", F.xxhash64("text")))
    repeated = cut_lineage(style_tree(blocks).filter(F.col("importance") < LEAST_IMPORTANCE)
                           .groupBy("host").agg(F.collect_set("path").alias("repeated")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(text for path, furniture, article, text in page_blocks(html)
                               if not furniture and (article or path not in (repeated or ())))
                     for html, repeated in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=[id_column, url_column, "text"])

    schema = source.select(id_column, url_column).schema.add("text", "string")
    return map_in_arrow(source.join(repeated, "host", "left").select(id_column, url_column, html_column, "repeated"), extract, schema)
