"""Main text of web pages by a consensus of each host's pages.

Each page votes for the generalised path (tags and classes, digits as ``#``) of its article
element or, without one, of the lowest container that holds nearly all its text.  The path with most votes on a host is
where all its pages are read; a page without that path is read at its own best one."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import slices
from marquee.llm.urls import host_of
from marquee.session import ship_package

# The last choice is a tag that never ends: it and all behind it is text, which keeps the search linear.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>|<[!?/][^>]*+>|(<[a-zA-Z!?/].*)""", re.S)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLASSES = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

RAW = {"script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes"}
NOT_TEXT = {"nav", "header", "footer", "aside", "form", "noscript", "template", "svg", "math", "button", "select", "dialog",
            "menu", "object", "canvas", "audio", "video", "head"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "ul", "ol", "dl", "blockquote", "figure", "fieldset",
              "details", "center"}
# Parts of an article, never all of it.
PARTS = {"table", "ul", "ol", "dl", "blockquote", "figure", "details"}
NEARLY_ALL = 0.95
# Containers nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 256
BLOCKS = CONTAINERS | NOT_TEXT - {"svg", "math", "button", "canvas"} | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "pre", "hr", "address", "figcaption",
    "summary", "thead", "tbody", "tfoot", "legend", "option"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in a class, id or role that mark what is not the article.
UNWANTED = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "promo", "sponsor", "sponsored", "cookie",
            "cookies", "consent", "gdpr", "notice", "notices", "alert", "comment", "comments", "respond", "disqus", "sidebar", "menu",
            "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "masthead", "share", "sharing", "social",
            "related", "recommended", "teaser", "newsletter", "subscribe", "signup", "login", "popup", "modal", "overlay", "widget",
            "pagination", "pager", "contentinfo", "complementary", "search", "copyright", "toolbar"}


def _unwanted(attributes: str) -> bool:
    return any(w in UNWANTED for m in MARKS.finditer(attributes) for w in re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(filter(None, m.groups()))).lower()))


def _step(tag: str, attributes: str) -> str:
    classes = sorted({re.sub(r"\d+", "#", c) for m in CLASSES.finditer(attributes) for c in "".join(filter(None, m.groups())).split()})
    return ".".join([tag, *classes])


def read_blocks(html: str) -> list[tuple[str, str, int]]:
    """The text blocks of a page outside menus, notices and the like: the generalised path
    of the block's container, its text, and how many of its characters are links."""
    blocks: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, left out
    parts: list[str] = []
    linked = link = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((stack[-1][1], text, linked))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            parts.append(unescape(text) if "&" in text else text)
            linked += link and len(text)

    while m := TAG.search(html, at):
        add(html[at:m.start()])
        at = m.end()
        if m[4]:
            add(m[4])
        if not m[2]:
            continue
        tag, attributes = m[2].lower(), m[3]
        if tag in BLOCKS:
            close()
        if m[1]:
            if tag == "a":
                link = 0
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                close()
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            add(" ")
        if tag in VOID:
            continue
        if tag == "a":
            link = 1
        if stack[-1][0] == "p" and tag in BLOCKS or stack[-1][0] == tag == "li":
            stack.pop()
        if tag == "body" and stack[-1][0] == "head":
            stack.pop()
        drop = tag in NOT_TEXT or bool(attributes) and tag not in ("html", "body", "main", "article") and _unwanted(attributes) \
            or tag == "article" and "comment" in attributes.lower()
        if (drop or tag in CONTAINERS) and len(stack) <= DEEPEST:
            close()
            stack.append((tag, f"{stack[-1][1]}>{_step(tag, attributes)}", drop or stack[-1][2]))
    add(html[at:])
    close()
    return blocks


def home(path: str) -> str | None:
    """The outermost article (else main element) on a path, if any."""
    steps = path.split(">")
    for wanted in ("article", "main"):
        for k, step in enumerate(steps):
            if step.split(".")[0] == wanted:
                return ">".join(steps[:k + 1])
    return None


def best_container(blocks: list[tuple[str, str, int]]) -> str | None:
    """The path of the article or main element with over half of the page's unlinked text;
    else of the lowest container with nearly all of it, lists, tables and the like apart."""
    if not blocks:
        return None
    homes: dict[str, int] = defaultdict(int)
    held: dict[str, int] = defaultdict(int)
    sizes: dict[str, int] = defaultdict(int)
    for path, text, linked in blocks:
        sizes[path] += max(len(text) - linked, 0)
    total = sum(sizes.values())
    for path, n in sizes.items():
        if (own := home(path)) is not None:
            homes[own] += n
        steps = path.split(">")
        for k, step in enumerate(steps):
            if step.split(".")[0] in PARTS:
                break
            held[">".join(steps[:k + 1])] += n
    if homes and 2 * max(homes.values()) > total:
        return max(homes, key=homes.__getitem__)
    return max((p for p, n in held.items() if n >= NEARLY_ALL * total), key=lambda p: (p.count(">"), held[p], p))


def text_at(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """The blocks in the containers with this path, or else in the page's best one."""
    inside = [t for p, t, _ in blocks if path is not None and (p == path or p.startswith(f"{path}>"))]
    if not inside and (own := best_container(blocks)) is not None:
        inside = [t for p, t, _ in blocks if p == own or p.startswith(f"{own}>")]
    return "\n".join(inside)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    votes: dict[tuple[str, str], int] = defaultdict(int)
    for part in slices(batches, "html"):
        for host, html in zip(part["host"].to_pylist(), part["html"].to_pylist()):
            if (path := best_container(read_blocks(html or ""))) is not None:
                votes[host, path] += 1
    yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                                      pa.array(votes.values(), pa.int64())], ["host", "path", "n"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html"):
        texts = [text_at(read_blocks(h or ""), p) for h, p in zip(part["html"].to_pylist(), part["content_path"].to_pylist())]
        yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], part["content_path"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "content_path", "text"])


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of every host (``host``, ``content_path``)."""
    ship_package(pages.sparkSession)
    votes = pages.select(host_of(pages["url"]).alias("host"), "html").mapInArrow(_vote, "host string, path string, n long")
    return votes.groupBy("host", "path").agg(F.sum("n").alias("n")).groupBy("host").agg(
        F.max_by("path", F.struct("n", "path")).alias("content_path"))


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of each page: ``page_id``, ``url``, ``content_path`` (its host's) and ``text``.

    Character references are decoded, white space in a block becomes one space, and blocks
    are joined by a line feed in page order.  A null or empty page, or one without text,
    gives an empty text; a null URL belongs to the host ``""``; repeated rows are each
    answered.  A host's pages are not gathered in one task."""
    ship_package(pages.sparkSession)
    named = pages.select("page_id", "url", "html", host_of(pages["url"]).alias("host"))
    return named.join(host_paths(pages), "host", "left").select("page_id", "url", "html", "content_path").mapInArrow(
        _read, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, content_path string, text string")
