"""Main text of web pages by removing what a site repeats.

Every element's subtree is hashed.  Spark counts on how many pages of a host each hash occurs, and
subtrees that recur there (menus, banners, footers) are deleted before the text is read.  Elements
whose name or class says that they are no content go as well, which covers hosts with few pages.
Pages with the same text count once, so copies do not make an article a template.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import map_texts, with_text_columns
from quarry.llm.exchange import stored
from quarry.session import table_path

MIN_PAGES = 3
#: The share of a host's different pages that hold a template.
MIN_SHARE = 0.1
#: Templates of all hosts that are sent to every task; with more of them, each page is joined with its own.
MOST_SHARED = 500_000
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)", re.S)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
MAIN = {"article", "main"}
#: Elements that hold no article text.
ASIDE = RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: The same inside an article, where a header holds its headline.
ASIDE_IN_MAIN = ASIDE - {"header"}
#: Words in a class, id or role that mark such an element.
ASIDE_LABELS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Opening one of these ends an open paragraph; the others end an open element of their own kind.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}
ENDS_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}


@dataclass
class Element:
    """An element, its children (texts and elements) and, once closed, the hash of its subtree."""

    name: str
    labels: set[str] = field(default_factory=set)
    children: list = field(default_factory=list)
    holds_main: bool = False
    digest: int = 0

    def close(self) -> None:
        own = xxhash.xxh64(self.name)
        for child in self.children:
            if isinstance(child, str):
                own.update(" ".join(child.split()))
            else:
                own.update(child.digest.to_bytes(8, "little"))
                self.holds_main |= child.holds_main
        self.holds_main |= self.name in MAIN
        self.digest = own.intdigest()


def parse(html: str) -> Element:
    """The element tree of a page, with unclosed and misnested elements closed where browsers would."""
    stack, at = [Element("")], 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            stack[-1].close()
            stack[-2].children.append(stack.pop())

    def innermost(names: set[str], within: set[str]) -> int:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in names:
                return depth
            if stack[depth].name in within:
                break
        return 0

    while found := TOKEN.search(html, at):
        if found.start() > at:
            stack[-1].children.append(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            if depth := innermost({name}, set() if name not in INLINE else ENDS_PARAGRAPH):
                close(depth)
        elif name in VOID:
            stack[-1].children.append(" ") if name != "wbr" else None
        else:
            if name in ENDS_PARAGRAPH and (depth := innermost({"p"}, ENDS_PARAGRAPH - {"p"} | {"td", "li", "button"})):
                close(depth)
            elif name in ENDS_SAME and (depth := innermost({name}, {"ul", "ol", "dl", "table", "select"})):
                close(depth)
            labels = {x for found_label in LABELS.findall(found[3]) for x in re.split(r"[\s_-]+", "".join(found_label).lower())}
            stack.append(Element(name, labels))
            if name in RAW:
                end = re.compile(rf"</{name}\s*>|\Z", re.I).search(html, at)
                stack[-1].children.append(html[at : end.start()])
                at = end.end()
                close(len(stack) - 1)
    stack[-1].children.append(html[at:])
    close(1)
    stack[0].close()
    return stack[0]


def subtrees(root: Element) -> set[int]:
    """The hashes of all blocks with children that do not hold an article."""
    found, open_elements = set(), [root]
    while open_elements:
        element = open_elements.pop()
        if not element.holds_main and element.children and element.name not in INLINE | {""}:
            found.add(element.digest - (1 << 63))
        open_elements += [x for x in element.children if isinstance(x, Element)]
    return found


def main_text(root: Element, templates: set[int]) -> str:
    """The blocks of text outside templates, notices and the like, joined by empty lines.

    If the page has an article or main element with text, only what lies in one counts.  Templates
    in it go too, unless they are most of it: then other pages have a version of the same article.
    """
    text, has_main = read_blocks(root, templates, False)
    if has_main and templates:
        own, has_main = read_blocks(root, templates, True)
        if has_main and 2 * len(own) >= len(text):
            return own
    return text


def read_blocks(root: Element, templates: set[int], inside: bool) -> tuple[str, bool]:
    """The text of a page, and whether it is that of an article; `inside` removes templates there as well."""
    blocks: list[tuple[bool, str]] = []
    parts: list[str] = []
    todo: list = [(root, False)]

    def end_block(in_main: bool) -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append((in_main, text))
        parts.clear()

    while todo:
        item, in_main = todo.pop()
        if item is None:
            end_block(in_main)
        elif isinstance(item, str):
            parts.append(item)
        elif (item.name in (ASIDE_IN_MAIN if in_main else ASIDE) or item.labels & ASIDE_LABELS and not item.holds_main
              or (inside or not in_main) and not item.holds_main and item.digest - (1 << 63) in templates):
            parts.append(" ")
        else:
            inner = in_main or item.name in MAIN
            if item.name not in INLINE:
                end_block(in_main)
                todo.append((None, inner))
            todo += [(x, inner) for x in reversed(item.children)]
    only_main = any(in_main for in_main, _ in blocks)
    return "\n\n".join(text for in_main, text in blocks if in_main or not only_main), only_main


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = MIN_PAGES,
                 min_share: float = MIN_SHARE) -> DataFrame:
    """pages with main_text: the article of each whole page, empty if there is none.

    A subtree is a template where at least min_pages pages of its host hold it, and at least
    min_share of them; pages with the same text count once.  Pages without a url form one host.  Null html counts as empty.  A column main_text of pages is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url], r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    keyed = pages.drop("main_text").withColumn("__page", F.xxhash64(pages[url], pages[html])).withColumn("__host", host)

    def hashes(parts):
        for batch, texts in parts:
            roots = [parse(x.decode("utf-8", "replace")) for x in texts]
            found = [sorted(subtrees(x)) for x in roots]
            contents = [xxhash.xxh64_intdigest(main_text(x, set())) - (1 << 63) for x in roots]
            n = [len(x) for x in found]
            keys, hosts = (batch.column(x).to_pylist() for x in ("__page", "__host"))
            yield ([k for k, times in zip(keys, n, strict=True) for _ in range(times)],
                   [h for h, times in zip(hosts, n, strict=True) for _ in range(times)],
                   [c for c, times in zip(contents, n, strict=True) for _ in range(times)], [x for own in found for x in own])

    seen = stored(map_texts(keyed.select("__page", "__host", F.col(html).alias("html")), "html",
                            "page bigint, host string, content bigint, subtree bigint", hashes), "subtrees")
    contents = F.count_distinct("content")
    large = seen.groupBy("host").agg((contents * min_share).alias("least")).where(F.col("least") > min_pages)
    shared = (seen.groupBy("host", "subtree").agg(contents.alias("n")).where(F.col("n") >= min_pages).join(large, "host", "left")
              .where(F.col("least").isNull() | (F.col("n") >= F.col("least"))).select("host", "subtree"))
    shared = stored(shared, "templates")
    extract = lambda x, known: main_text(parse(x.decode("utf-8", "replace")), known)
    if shared.count() <= MOST_SHARED:
        # Pages stay where they are, and the templates come to them.
        by_host: dict[str, set[int]] = {}
        for r in shared.collect():
            by_host.setdefault(r.host, set()).add(r.subtree)
        everywhere = pages.sparkSession.sparkContext.broadcast(by_host)
        beside = "__host"
        compute = lambda texts, hosts: [[extract(x, everywhere.value.get(h, set())) for x, h in zip(texts, hosts, strict=True)]]
    else:
        templates = (seen.join(shared, ["host", "subtree"]).groupBy(F.col("page").alias("__page"))
                     .agg(F.collect_set("subtree").alias("__templates")))
        keyed, beside = keyed.join(templates, "__page", "left"), "__templates"
        compute = lambda texts, known: [[extract(x, set(t or ())) for x, t in zip(texts, known, strict=True)]]
    return with_text_columns(keyed, html, "main_text string", lambda: compute, beside).drop("__page", "__host", "__templates")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(sf_dir, "pages"))
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                      F.length("main_text").cast("long").alias("n_chars"))
