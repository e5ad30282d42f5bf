"""Main text of web pages by a site style tree.

The pages of a host share their layout. Their element trees are merged into
one tree per host, whose nodes are elements with the same tag and class names
on the way down from the body. A node's importance is the entropy of what it
shows on the host's pages - its texts (content) and the elements inside it
(presentation) - relative to the highest entropy that so many pages allow: a
notice that reads the same on every page scores 0, a text that differs from
page to page scores 1. Branches of low importance are removed from each page,
inside articles and outside. Elements of the same name share a node, so a
single text that most pages repeat among others of its node is removed too.

Names settle the clear cases before the entropy is asked: what is marked as a
menu, footer, advert, form or the like is removed on every host, but not an
article that such a name merely wraps. A compound such as ``article-header`` or
``has-sidebar`` settles nothing: its branch stays if the tree finds it clearly
important. Pages that read the same count as one, so that an article published
many times is not mistaken for a notice. Hosts with few pages have no entropy
to speak of and rely on clear names alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.llm.host_trust import url_host
from railbird.llm.tables import in_small_batches, stored

MIN_IMPORTANCE = 0.3
# Branches with a doubtful name need this many times the importance of others.
DOUBT = 2
MIN_PAGES = 20
# A single text is a notice if this share of the pages that have its node show it.
NOTICE_SHARE = 0.5
ROWS_PER_OUTPUT = 256

# Elements that hold no text of the page.
HIDDEN_TAGS = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
# Elements that are page furniture by definition.
NOISE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "fieldset", "datalist"}
# Class, id and role names that mark page furniture, as do compounds of nothing but such words.
NOISE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "header", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup",
    "promo", "promoted", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "skip", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Names that mark the top of a page, but inside an article its title.
TOP_NAMES = {"banner", "header", "masthead"}
MAIN_TAGS = {"article", "main"}
# Their ids are anchors of sections, not names of page furniture.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements nested deeper than this belong to the node above them.
DEEPEST_NODE = 64
INLINE_TAGS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A start tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# An element of these kinds shields what is outside it from such ends.
SCOPES = {"ul", "ol", "dl", "table", "select", "body"}


class _Element:
    __slots__ = ("tag", "path", "state")

    def __init__(self, tag: str, path: str, state: str):
        self.tag, self.path, self.state = tag, path, state


class PageBlocks(HTMLParser):
    """Splits a page into blocks of text: ``blocks`` has (path, state, text) in page order.

    State is ``main`` inside an article, ``noise`` inside page furniture,
    ``named`` where only a name or a form outside any article says so, ``hidden`` where
    nothing is shown, and ``open`` elsewhere. The step of an element with a
    doubtful name ends in a question mark.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("body", "", "open")]
        self.blocks: list[tuple[str, str, str]] = []
        self.pending: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>``, which means nothing in a page, whatever it holds."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def end_block(self) -> None:
        text = " ".join("".join(self.pending).split())
        self.pending = []
        if text:
            self.blocks.append((self.stack[-1].path, self.stack[-1].state, text))

    def pop_to(self, depth: int) -> None:
        del self.stack[max(depth, 1):]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "wbr"):
            self.pending.append(" " if tag == "br" else "")
            return
        if tag in ("html", "body"):
            return
        naming = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        compounds = [re.findall(r"[a-z0-9]+", name) for key, value in attrs if key in naming and value
                     for name in value.lower().split()]
        names = {word for words in compounds for word in words}
        inline = tag in INLINE_TAGS
        above = self.stack[-1]
        noise_names = NOISE_NAMES - TOP_NAMES if above.state == "main" else NOISE_NAMES
        by_name = any(words and noise_names.issuperset(words) for words in compounds)
        by_tag = tag in NOISE_TAGS or tag == "header" and above.state != "main"
        doubt = "" if noise_names.isdisjoint(names) else "?"
        if not inline or by_tag or doubt:
            self.end_block()
        if not inline:
            if tag in ENDS:
                for depth in range(len(self.stack) - 1, 0, -1):
                    if self.stack[depth].tag in ENDS[tag]:
                        self.pop_to(depth)
                        break
                    if self.stack[depth].tag in SCOPES:
                        break
            else:
                for depth in range(len(self.stack) - 1, 0, -1):
                    if self.stack[depth].tag == "p":
                        self.pop_to(depth)
                        break
                    if self.stack[depth].tag not in INLINE_TAGS:
                        break
            above = self.stack[-1]
        if tag in VOID_TAGS:
            return
        if above.state in ("hidden", "noise"):
            state = above.state
        elif tag in HIDDEN_TAGS or any(k == "hidden" for k, _ in attrs):
            state = "hidden"
        elif above.state != "main" and (tag == "form" or by_name and not by_tag):
            state = "named"  # may wrap the whole page, so an article inside counts
        elif by_tag or by_name:
            state = "noise"
        else:
            state = "main" if tag in MAIN_TAGS else above.state
        label = above.path if inline and not doubt or len(self.stack) > DEEPEST_NODE else f"{above.path}/{'.'.join([tag, *sorted(names)])}{doubt}"
        self.stack.append(_Element(tag, label, state))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                if tag not in INLINE_TAGS or self.stack[depth].path != self.stack[depth - 1].path:
                    self.end_block()
                self.pop_to(depth)
                return
            if tag in INLINE_TAGS and self.stack[depth].tag not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if self.stack[-1].state != "hidden":
            self.pending.append(data)


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def branches(path: str) -> list[str]:
    """The nodes on the way down to ``path``, itself included."""
    steps = path.split("/")
    return ["/".join(steps[:depth]) for depth in range(2, len(steps) + 1)]


def shown_blocks(html: str | None) -> list[tuple[str, str]]:
    """Path and text of the blocks outside page furniture."""
    return [(path, text) for path, state, text in PageBlocks(html or "").blocks if state in ("main", "open")]


def main_text(html: str | None, removed: frozenset[str], notices: frozenset[int] = frozenset()) -> str:
    """What a page shows outside furniture and ``removed`` branches, without ``notices`` (digests of path and text)."""
    return " ".join(text for path, text in shown_blocks(html)
                    if removed.isdisjoint(branches(path)) and not (notices and digest(f"{path} {text}") in notices))


def tree_nodes(html: str | None) -> tuple[int, set[tuple[str, str, int]]]:
    """A digest of what a page shows, and (path, side, digest) of what each of its nodes does.

    Sides are the node's whole ``content``, its ``presentation`` (the kinds of
    blocks below it) and each single ``text`` right inside it.
    """
    blocks = shown_blocks(html)
    found: dict[str, tuple[list[str], list[str]]] = {}
    seen = set()
    for path, text in blocks:
        for branch in branches(path):
            texts, kinds = found.setdefault(branch, ([], []))
            texts.append(text)
            kinds.append(path[len(branch) + 1:])
        seen.add((path, "text", digest(f"{path} {text}")))
    for path, (texts, kinds) in found.items():
        seen |= {(path, "content", digest(" ".join(texts))), (path, "presentation", digest(" ".join(kinds)))}
    return digest(" ".join(text for _, text in blocks)), seen


def repeated_parts(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host``, ``removed`` (paths of low importance) and ``notices`` (digests of repeated texts) of each style tree.

    Only nodes that at least ``min_pages`` different pages show are judged.
    Equal contents are counted before they meet, so a host with a third of
    all pages is summed up where its pages are read.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_OUTPUT):
                batch = whole.slice(start, ROWS_PER_OUTPUT)
                rows = []
                for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    page, seen = tree_nodes(html)
                    rows += [(host, page, *node) for node in seen]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)],
                                                 names=["host", "page", "path", "side", "value"])

    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    nodes = in_small_batches(pages.select("host", "html")).mapInArrow(
        parse, "host string, page long, path string, side string, value long")
    least = max(2, min_pages)
    single = F.col("side") == "text"
    counts = (nodes.distinct().groupBy("host", "path", "side", "value").agg(F.count("*").alias("n"))
              .where(~single | (F.col("n") >= least * NOTICE_SHARE)))
    # With N pages, -sum(n/N log n/N) = log N - sum(n log n)/N.
    sums = stored(counts.groupBy("host", "path", "side", F.when(single, F.col("value")).alias("text"))
                  .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats"))
                  .where(single | (F.col("pages") >= least)), "style-tree")
    judged = (sums.where(~single).groupBy("host", "path")
              .agg(F.max("pages").alias("of"), F.max(1 - F.col("repeats") / F.col("pages") / F.log("pages")).alias("importance")))
    needed = F.when(F.col("path").endswith("?"), DOUBT * min_importance).otherwise(min_importance)
    low = judged.where(F.col("importance") < needed).select("host", "path", F.lit(None).cast("long").alias("text"))
    notices = (sums.where(single).join(judged, ["host", "path"]).where(F.col("pages") >= F.col("of") * NOTICE_SHARE)
               .select("host", F.lit(None).cast("string").alias("path"), "text"))
    return low.union(notices).groupBy("host").agg(F.collect_list("path").alias("removed"), F.collect_list("text").alias("notices"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The id, url and main ``text`` of every page; empty where there is none or the html is null.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. Repeated rows
    are extracted each on their own, other columns are ignored, and an empty
    table gives an empty result.
    """
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"),
                       F.col(html_col).alias("html"))
    repeated = stored(repeated_parts(own, min_importance, min_pages), "removed-branches")
    rows = own.join(repeated, "host", "left").select("id", "url", "html", "removed", "notices")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_OUTPUT):
                batch = whole.slice(start, ROWS_PER_OUTPUT)
                texts = [main_text(html, frozenset(removed or ()), frozenset(notices or ()))
                         for html, removed, notices in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                                 names=["id", "url", "text"])

    id_type = own.schema["id"].dataType.simpleString()
    found = in_small_batches(rows).mapInArrow(extract, f"id {id_type}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
