"""Extract the main text of web pages with a style tree of each site.

The pages of a host are merged into one tree: an element's node is its path of tag names and classes.
A node's presentation is the sequence of its child elements. Its content is one feature for each run of text and
each child element in it, so that a menu is known by its links even if no two pages show the same choice of them.
A feature on few of the node's pages has low entropy and makes the node important; what the site repeats does not.
Pages of the same text, such as mirrors and repeated crawls, count once, so that copies of an article do not pass
for boilerplate. Nodes of low importance are cut from every page, together with what HTML itself marks as
navigation, forms and the like. The rest is the page's text, block by block.

A class, id or role marks boilerplate only if all its telling words do: ``sidebar`` and ``comments-area`` do, but
``content-sidebar-wrap`` is left to the style tree. An element around an article or main element is never cut as a whole.

The tree is counted with Spark: tasks send a small row for each distinct (host, page text, node, feature), so a
host that holds a third of all pages is summed like any other. Only nodes to cut are joined back to
the pages.

Defined results: a null or empty page gives the empty text; a page without a host shares a tree with
the others like it. Every node is judged as if ``UNSEEN_PAGES`` further pages had it and shared nothing, so a host
of few pages has to repeat more before a node is cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.session import scratch_path, ship_library

UNSEEN_PAGES = 8
MIN_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.9
SALTS = 32
MAX_BROADCAST_NODES = 1_000_000  # 8 bytes each, and a host name for at least one

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's text.
OUTSIDE = frozenset("nav header footer aside form script style noscript template iframe svg canvas button select textarea dialog menu head object video audio".split())
# Words in classes, ids and roles of boilerplate.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that only tell where an element stands or that it holds others.
NEUTRAL_WORDS = frozenset("area bar bottom box container inner left list outer right section site top wrap wrapper".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote b i em strong a span code br".split())
CLOSES_P = BLOCKS - {"body", "html", "caption", "td", "th", "tr", "tbody", "thead", "tfoot"}
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

ATTRIBUTES = r"""((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)"""  # a quote counts only after an equals sign
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*){ATTRIBUTES}>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
NAMING = frozenset(("class", "id", "role"))
ABOUT_OTHERS = re.compile("(?:no|has|with|without)[_-]")  # such classes tell what stands beside an element
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


class Node(NamedTuple):
    path: int  # a hash of the tag names and classes from the root down
    outside: bool  # marked as boilerplate, or in such an element
    parent: int
    tag: str
    article: bool  # in the page's article or main element


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def parse(html: str) -> tuple[list[Node], list[tuple[int, str | None]]]:
    """The page's elements and its texts in page order, each with its element; None ends a block."""
    nodes = [Node(0, False, -1, "", False)]
    stack, out, at = [0], [], 0

    def close(tags: tuple[str, ...] | frozenset[str], within: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
                out.append((stack[-1], None))
                return
            if tag in within:
                return

    for m in MARKUP.finditer(html):
        if m.start() > at:
            out.append((stack[-1], html[at : m.start()]))
        at = m.end()
        if not m[4]:
            continue
        tag = m[4].lower()
        if m[3]:
            known = any(nodes[k].tag == tag for k in stack)
            while known and nodes[stack.pop()].tag != tag:
                pass
            if tag == "p" or known and tag in BLOCKS:
                out.append((stack[-1], None))
            continue
        if tag in CLOSES_P:
            close(("p",), BLOCKS - {"p"})
        if tag in SIBLINGS:
            close(SIBLINGS[tag], frozenset(("ul", "ol", "dl", "table")))
        parent = nodes[stack[-1]]
        given = " ".join("".join(v) for name, *v in ATTRIBUTE.findall(m[5]) if name.lower() in NAMING).lower().split() if "=" in m[5] else []
        names = [re.split("[_-]+", name) for name in given if not ABOUT_OTHERS.match(name)]
        label = ".".join([tag, *sorted(set(re.sub(r"\d+", "", x) for name in names for x in name) - {""})])
        own = {"header"} if parent.article else set()  # an article's header holds its headline
        marked = any(words and words <= OUTSIDE_WORDS - own for words in ({x for x in name if x and not x.isdigit()} - NEUTRAL_WORDS for name in names))
        outside = tag in OUTSIDE - own or tag not in ("html", "body", "article", "main") and marked
        if tag in BLOCKS:
            out.append((stack[-1], None))
        if tag == "br":
            out.append((stack[-1], " "))
        if tag in VOID:
            continue
        nodes.append(Node(_hash(f"{parent.path}/{label}"), outside, stack[-1], tag, parent.article or tag in ("article", "main")))
        stack.append(len(nodes) - 1)
    if at < len(html):
        out.append((stack[-1], html[at:]))
    around = _around_articles(nodes)
    for k, node in enumerate(nodes[1:], 1):
        outside = nodes[node.parent].outside or node.outside and k not in around
        if outside != node.outside:
            nodes[k] = node._replace(outside=outside)
    return nodes, out


def _around_articles(nodes: list[Node]) -> set[int]:
    """The elements that contain an article or main element."""
    around: set[int] = set()
    for node in nodes:
        if node.tag in ("article", "main"):
            k = node.parent
            while k >= 0 and k not in around:
                around.add(k)
                k = nodes[k].parent
    return around


def page_text(html: str | None, cut: frozenset[int] = frozenset()) -> str:
    """The text outside boilerplate elements and nodes in ``cut``."""
    nodes, texts = parse(html or "")
    around = _around_articles(nodes) if cut else set()
    gone = [False] * len(nodes)
    for k, node in enumerate(nodes):
        gone[k] = node.outside or k > 0 and gone[node.parent] or node.path in cut and k not in around
    blocks, block = [], []
    for k, text in [*texts, (0, None)]:
        if text is None:
            blocks.append(" ".join(unescape("".join(block)).split()))
            block = []
        elif not gone[k]:
            block.append(text)
    return "\n".join(b for b in blocks if b)


def page_features(html: str) -> tuple[int, set[tuple[int, bool, int]]]:
    """A hash of the text outside marked boilerplate, and (path, is_layout, feature) of the nodes that markup does not settle.

    A node's features are hashes of its sequence of child elements, of each run of text in it and of each child's text.
    """
    nodes, texts = parse(html)
    shown = " ".join(" ".join(text for k, text in texts if text and not nodes[k].outside).split())
    inside: list[list[int]] = [[] for _ in nodes]
    children: list[list[str]] = [[] for _ in nodes]
    for k, text in texts:
        if text and not text.isspace():
            inside[k].append(_hash(" ".join(text.split())))
    layouts: dict[int, list[str]] = {}
    found = set()
    for k in range(len(nodes) - 1, 0, -1):
        node = nodes[k]
        if node.outside:
            continue
        children[node.parent].append(node.tag)
        if inside[k]:
            inside[node.parent].append(_hash(str(inside[k])) if len(inside[k]) > 1 else inside[k][0])
        if node.tag not in ("html", "body", "article", "main") and not (node.article and node.tag in PROSE):
            layouts.setdefault(node.path, []).extend([*children[k], ";"])
            found.update((node.path, False, feature) for feature in inside[k])
    return _hash(shown), found | {(path, True, _hash(",".join(layout))) for path, layout in layouts.items()}


def low_importance_nodes(pages: DataFrame, unseen_pages: int = UNSEEN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """(host, cut): the paths of each host's nodes whose layout and content its pages repeat.

    Pages of equal text count as one. A feature that n of a node's m pages share has log(n) / log(m + unseen_pages) of the
    highest entropy. A node's importance is one less the mean of that over its features on all pages; content counts for
    ``CONTENT_WEIGHT`` of it, layout for the rest. An article's own prose is never cut.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {(host.as_py(), page, *feature) for host, html in zip(batch.column(0), batch.column(1)) for page, found in [page_features(html.as_py() or "")] for feature in found}
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            columns = list(zip(*seen)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["host", "page", "path", "is_layout", "feature"])

    features = pages.select("host", "html").mapInArrow(count, "host string, page long, path long, is_layout boolean, feature long")
    counted = features.distinct().groupBy("host", "path", "is_layout", "feature").agg(F.count("*").alias("n"))
    layout, n = F.col("is_layout"), F.col("n")
    nodes = counted.groupBy("host", "path").agg(
        F.sum(F.when(layout, n)).alias("m"), F.sum(F.when(layout, n * F.log("n"))).alias("layout"),
        F.sum(F.when(~layout, n)).alias("runs"), F.sum(F.when(~layout, n * F.log("n"))).alias("content"),
    ).filter("runs > 0")
    shared = CONTENT_WEIGHT * F.col("content") / F.col("runs") + (1 - CONTENT_WEIGHT) * F.col("layout") / F.col("m")
    return nodes.filter(1 - shared / F.log(F.col("m") + unseen_pages) < min_importance).groupBy("host").agg(F.collect_set("path").alias("cut"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    ship_library(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", F.lower(F.coalesce(F.regexp_extract("url", HOST, 1), F.lit(""))).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(html.as_py(), frozenset(cut.as_py() or ())) for html, cut in zip(batch.column(2), batch.column(3))]
            sizes = np.array([len(t) for t in texts], dtype=np.int64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(sizes)], names=["page_id", "url", "text", "n_chars"])

    path = scratch_path(pages.sparkSession, "style_nodes")
    low_importance_nodes(hosted).write.parquet(path)
    cut = pages.sparkSession.read.parquet(path)
    if (cut.agg(F.sum(F.size("cut"))).first()[0] or 0) <= MAX_BROADCAST_NODES:
        joined = hosted.join(F.broadcast(cut), "host", "left")
    else:  # a host's pages meet its nodes in SALTS tasks, however many pages it has
        salted = hosted.withColumn("salt", F.pmod(F.hash("url", "html"), F.lit(SALTS)))
        joined = salted.join(cut.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["host", "salt"], "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "cut").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
