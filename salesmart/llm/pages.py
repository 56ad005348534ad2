"""Main text of web pages, by the template that the pages of a host share.

Elements and fixed texts are tokens.  Tokens that occur equally often in every
page of a host form a class; the class that occurs once in each page is the
host's template, and fixed texts that always come with their element belong to
the classes nested in it.  What is left are slots, and the slot that holds most
of the text is the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import scratch

#: A text is part of the template only if it stands in so many pages.
FIXED_PAGES = 10
#: Templates of all hosts up to this size are sent to every executor.
BROADCAST_BYTES = 32 << 20
#: The article holds at least this share of a host's text.
ARTICLE_SHARE = 0.5

#: A comment, an element whose content is no markup, or a tag.  One without an
#: end goes on to the end of the page, as in a browser.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(["article", "main"])
CONTAINERS = ARTICLES | frozenset("html body div section center table tbody tr td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "legend li menu nav ol p pre summary tfoot th thead ul".split()
)
#: Elements that a new one ends, and those that keep it from doing so.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements, roles and words of a class or id that mark what is not the article.
ASIDE_ELEMENTS = frozenset("nav footer aside form button select dialog menu object".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer cookie cookies consent gdpr notice popup modal newsletter subscribe signup login search comment comments respond disqus "
    "share sharing social related recommended complementary contentinfo alert dialog toolbar widget".split()
)
#: These mark the head of a page, but the title of an article inside one.
HEADER_WORDS = frozenset(["header", "masthead"])


class Kind(NamedTuple):
    """What a tag says about its element, wherever it stands."""

    label: str
    aside: bool
    header: bool


@lru_cache(maxsize=1 << 14)
def _kind(name: str, attributes: str) -> Kind:
    named = ["".join(found[1:]) for found in ATTRIBUTE.findall(attributes)]
    words = {w.lower() for value in named for w in WORD.findall(value)}
    # Numbers in names tell apart the pages, not the parts of a template.
    label = " ".join([name, *(re.sub(r"\d+", "", value) for value in named)])
    return Kind(label, name in ASIDE_ELEMENTS or not words.isdisjoint(ASIDE_WORDS), name == "header" or not words.isdisjoint(HEADER_WORDS))


@lru_cache(maxsize=1 << 16)
def _below(path: int, label: str) -> int:
    """The path of an element: a checksum of all labels that lead to it."""
    return xxhash.xxh64_intdigest(f"{path} {label}") >> 1


@dataclass
class Element:
    """All elements of a page with one path."""

    parent: int
    name: str
    depth: int
    times: int = 0
    letters: int = 0


class Open(NamedTuple):
    """An element that has not ended."""

    name: str
    path: int
    aside: bool
    article: bool
    link: bool


def read_page(source: str) -> tuple[dict[int, Element], list[tuple[int, str]]]:
    """The elements of a page by path, and its blocks of text that do not
    stand aside, each with its path.  Elements without an end tag end where
    the next one of their kind or their parent does."""
    elements = {0: Element(0, "", 0, 1)}
    blocks: list[tuple[int, str]] = []
    stack, held, free = [Open("", 0, False, False, False)], [], 0
    open_names: dict[str, int] = {}

    def flush() -> None:
        nonlocal free
        if held and (text := " ".join("".join(held).split())):
            path = stack[-1].path
            blocks.append((path, text))
            elements[path].letters += free
        held.clear()
        free = 0

    def say(text: str) -> None:
        nonlocal free
        if text and not stack[-1].aside:
            text = html.unescape(text)
            held.append(text)
            if not stack[-1].link:
                free += len(text)

    def end(names: set[str], within: set[str] = frozenset()) -> None:
        if not any(open_names.get(n) for n in names):
            return
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].name in names:
                for ended in stack[at:]:
                    open_names[ended.name] -= 1
                del stack[at:]
                return
            if stack[at].name in within:
                return

    at = 0
    for tag in MARKUP.finditer(source):
        say(source[at : tag.start()])
        at = tag.end()
        name = tag["name"]
        if not name:
            continue
        name = name.lower()
        block = name in BLOCKS
        if block:
            flush()
        elif name == "br":
            held.append(" ")
        if tag["end"]:
            end({name})
            continue
        if block:
            end({"p"}, {"td", "th", "table"})
        if name in ENDS:
            end(*ENDS[name])
        if name in VOID:
            continue
        over, kind = stack[-1], _kind(name, tag["attributes"])
        aside = over.aside or kind.aside or (kind.header and not over.article)
        path = over.path
        if block:
            path = _below(path, kind.label)
            if path not in elements:
                elements[path] = Element(over.path, name, elements[over.path].depth + 1)
            elements[path].times += 1
        stack.append(Open(name, path, aside, over.article or name in ARTICLES, over.link or name == "a"))
        open_names[name] = open_names.get(name, 0) + 1
    say(source[at:])
    flush()
    return elements, blocks


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements and texts of the pages, added up by host.  An occurrence vector
    is held as two sums of a checksum of each page and count in it."""
    names = ["host", "path", "text", "v", "w", "pages", "letters", "article", "container", "depth"]
    for batch in batches:
        sums: dict[tuple, list[int]] = {}

        def add(key: tuple, page: int, times: int, letters: int, sums: dict = sums) -> None:
            mark = xxhash.xxh64_intdigest(f"{page} {times}")
            total = sums.setdefault(key, [0, 0, 0, 0])
            for i, value in enumerate((mark >> 32, mark & 0xFFFFFFFF, 1, letters)):
                total[i] += value

        for host, page, source in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
            elements, blocks = read_page(source)
            for path, element in reversed(elements.items()):
                if path:
                    elements[element.parent].letters += element.letters
                add((host, path, None, element.name in ARTICLES, element.name in CONTAINERS, element.depth), page, element.times, element.letters)
            texts: dict[tuple[int, int], int] = {}
            for path, text in blocks:
                key = path, xxhash.xxh64_intdigest(text) >> 1
                texts[key] = texts.get(key, 0) + 1
            for (path, text), times in texts.items():
                add((host, path, text, False, False, 0), page, times, 0)
        if sums:
            rows = [(h, p, t, *total, a, c, d) for (h, p, t, a, c, d), total in sums.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "text" else None) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names=names)


def host_templates(pages: DataFrame, fixed_pages: int = FIXED_PAGES, share: float = ARTICLE_SHARE) -> DataFrame:
    """For each ``host`` the path of its ``article`` and its ``fixed`` texts.

    The article is an element that stands once in every page: one marked as
    such, else the innermost that holds ``share`` of the text.  It is null if
    there is none.
    """
    tokens = pages.mapInArrow(
        _tokens, "host string, path long, text long, v long, w long, pages long, letters long, article boolean, container boolean, depth long"
    )
    total = tokens.groupBy("host", "path", "text").agg(
        *(F.sum(c).alias(c) for c in ("v", "w", "pages", "letters")), F.max("article").alias("article"), F.max("container").alias("container"),
        F.max("depth").alias("depth"),
    ).where(F.col("text").isNull() | (F.col("pages") >= fixed_pages))
    with scratch(pages.sparkSession, "page-tokens") as work:
        total = work.keep(total)
        elements = total.where("text is null").drop("text")
        every = elements.where("path = 0").select("host", "v", "w", F.col("letters").alias("all"))
        marked = F.col("article") | (F.col("letters") >= share * F.col("all"))
        rank = F.struct("article", F.when(F.col("article"), -F.col("depth")).otherwise(F.col("depth")), "path")
        articles = (
            elements.join(every, ["host", "v", "w"]).where((F.col("path") != 0) & F.col("container") & marked)
            .groupBy("host").agg(F.max_by("path", rank).alias("article"))
        )
        texts = total.where("text is not null").select("host", "path", "v", "w", "text")
        fixed = texts.join(elements.select("host", "path", "v", "w"), ["host", "path", "v", "w"]).groupBy("host").agg(
            F.collect_list(F.struct("path", "text")).alias("fixed")
        )
        return every.select("host").join(articles, "host", "left").join(fixed, "host", "left").checkpoint()


def page_text(source: str, article: int | None, fixed: frozenset[tuple[int, int]]) -> str:
    """The blocks inside the article that are not fixed.  A page without the
    host's article has its own, or is one as a whole."""
    elements, blocks = read_page(source)
    if article not in elements:
        article = next((path for path, e in elements.items() if e.name in ARTICLES), 0)
    inside = {0: article == 0}
    for path, element in elements.items():
        inside[path] = path == article or inside[element.parent] if path else inside[0]
    return "\n\n".join(text for path, text in blocks if inside[path] and not (fixed and (path, xxhash.xxh64_intdigest(text) >> 1) in fixed))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, known = [], {}
        for host, source, article, fixed in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "article", "fixed")), strict=True):
            if host not in known:
                known[host] = frozenset((f["path"], f["text"]) for f in fixed or ())
            found.append(page_text(source, article, known[host]))
        columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])


def page_texts(pages: DataFrame, fixed_pages: int = FIXED_PAGES, share: float = ARTICLE_SHARE) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    The text is that of the article in ``html`` without menus, headers,
    footers, asides, notices, adverts, forms, scripts and comments.  References
    are decoded, white space in a block is one space, and two line feeds part
    the blocks.  A null or empty page, or one without an article, has an empty
    text.  Pages without a readable host share one template; repeated rows
    each have theirs.  Other columns are not read.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = host_templates(source.select("host", F.xxhash64("page_id", "url", "html").alias("page"), "html"), fixed_pages, share)
    # Small templates go to the pages.  Others meet them by host, where Spark splits a host with very many pages.
    texts = F.coalesce(F.size("fixed"), F.lit(0))
    held = templates.agg(F.sum(F.octet_length("host") + 64 + 32 * F.greatest(texts, F.lit(0)))).first()[0]
    if (held or 0) <= BROADCAST_BYTES:
        templates = F.broadcast(templates)
    found = source.join(templates, "host", "left").mapInArrow(_texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
