"""Extracts a page's main text with a graphical model over its DOM tree.

Every element and every run of text is a node that is content or not.  What a
node looks like (tag, class names, length, links) and whether its parent is
content both say something about it.  Both are learned as frequencies from
labelled pages; one sum-product pass up the tree and one down give each node's
exact marginal probability given the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.session import table_path

TRAIN_PAGES = 3000  # expected number of labelled pages learned from

# Elements whose text never shows, or isn't text.
HIDDEN = frozenset("head iframe noscript script select style svg template textarea title".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# An opening tag also ends these open elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}} | {
    tag: {"p"} for tag in BLOCKS - {"li", "dt", "dd", "tr", "html", "body"}
}
HOLDS_ITEMS = frozenset("ul ol dl table".split())
SPACED = frozenset("br td th img input button option".split())  # inline, but they part words

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[a-z]+")


class Node:
    """An element, or a run of text if ``text`` isn't None; ``looks`` are its features."""

    __slots__ = ("looks", "parent", "tag", "text")

    def __init__(self, parent: int, tag: str, looks: list[str], text: str | None = None):
        self.parent, self.tag, self.looks, self.text = parent, tag, looks, text


def parse(html: str) -> list[Node]:
    """The page's nodes, parents first, texts in page order.  Never fails; unclosed tags end where HTML ends them."""
    nodes, open_ = [Node(-1, "page", [])], [0]
    texts: list[str] = []
    linked = in_link = 0
    at = 0
    inside: Counter[str] = Counter()  # open elements by tag, so a stray closing tag is told at once

    def leave(i: int) -> None:
        inside.subtract(nodes[j].tag for j in open_[i:])
        del open_[i:]

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text:
            words = text.count(" ") + 1
            looks = [f"words {words.bit_length()}", f"linked {3 * min(linked, len(text)) // len(text)}",
                     f"stop {text[-1] in '.!?:;'}", f"in {nodes[open_[-1]].tag}"]
            nodes.append(Node(open_[-1], "text", looks, text))
        texts.clear()
        linked = 0

    while found := TAG.search(html, at):
        text = html[at:found.start()]
        at = found.end()
        texts.append(text)
        if in_link:
            linked += len(text)
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDDEN and not closing:
            if tag != "head" and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not closing
        elif tag in SPACED:
            texts.append(" ")
        elif tag in BLOCKS:
            flush()
            if closing:
                for i in range(len(open_) - 1, 0, -1) if inside[tag] else ():
                    if nodes[open_[i]].tag == tag:
                        leave(i)
                        break
            else:
                for i in range(len(open_) - 1, 0, -1):
                    if nodes[open_[i]].tag in ENDS.get(tag, ()):
                        leave(i)
                        break
                    if nodes[open_[i]].tag in HOLDS_ITEMS or (tag not in ("li", "dt", "dd", "tr")):
                        break
                names = {w for m in NAMES.finditer(attributes) for w in WORD.findall(m[1].lower())}
                nodes.append(Node(open_[-1], tag, [f"tag {tag}", *(f"name {n}" for n in sorted(names))]))
                if tag != "hr":
                    open_.append(len(nodes) - 1)
                    inside[tag] += 1
    texts.append(html[at:])
    flush()
    return nodes


# Labels of pages that mark their own article: text in these elements is content ...
ARTICLE = frozenset("article main".split())
# ... unless an element in between has one of these tags or names.
APART = frozenset("aside footer form nav".split())
APART_NAMES = frozenset(
    "ad ads advert advertisement banner comment comments cookie form menu nav newsletter notice promo related share "
    "sidebar social sponsored subscribe".split()
)


def marked_article(nodes: list[Node]) -> list[bool] | None:
    """Each node's label from the page's own markup; None if it has no article element."""
    labels = []
    for node in nodes:
        inside = node.parent >= 0 and labels[node.parent]
        apart = node.tag in APART or any(x[5:] in APART_NAMES for x in node.looks if x.startswith("name "))
        labels.append((inside or node.tag in ARTICLE) and not apart)
    return labels if any(labels) else None


def likely_article(nodes: list[Node]) -> list[bool] | None:
    """Labels for pages that mark no article: unlinked sentences of ten words or more outside menus and the like.

    An element is content if most words in it are.
    """
    apart, words, content = [], [0] * len(nodes), [0] * len(nodes)
    for i, node in enumerate(nodes):
        names = (x[5:] for x in node.looks if x.startswith("name "))
        apart.append((node.parent >= 0 and apart[node.parent]) or node.tag in APART or any(n in APART_NAMES for n in names))
        if node.text:
            words[i] = node.text.count(" ") + 1
            if words[i] >= 10 and not apart[i] and {"linked 0", "stop True"} <= set(node.looks):
                content[i] = words[i]
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        words[nodes[i].parent] += words[i]
        content[nodes[i].parent] += content[i]
    return [2 * c > w for c, w in zip(content, words, strict=True)] if any(content) else None


class PageModel:
    """Log odds of content by feature, and the chance of content under a parent that is or isn't."""

    def __init__(self, counts: Mapping[tuple[str, bool], int]):
        """``counts``: labelled nodes by (feature, label); ``under 0`` and ``under 1`` count children by parent's label."""
        kinds = Counter()
        for (look, label), n in counts.items():
            kinds[look.split(" ")[0], label] += n
        self.odds = {
            look: log((counts.get((look, True), 0) + 0.5) / (kinds[look.split(" ")[0], True] + 1))
            - log((counts.get((look, False), 0) + 0.5) / (kinds[look.split(" ")[0], False] + 1))
            for look, _ in counts if not look.startswith("under")
        }
        self.under = [
            (counts.get((f"under {p}", True), 0) + 0.5)
            / (counts.get((f"under {p}", True), 0) + counts.get((f"under {p}", False), 0) + 1) for p in (0, 1)
        ]

    def log_odds(self, nodes: list[Node]) -> list[float]:
        """Each node's marginal log odds of being content, given the whole page."""
        a, b = self.under  # content under a parent that isn't, and one that is
        own = [sum(self.odds.get(x, 0.0) for x in n.looks) for n in nodes]
        sent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # upward: children come after their parents
            e = exp(max(-60.0, min(60.0, own[i])))
            sent[i] = log((b * e + 1 - b) / (a * e + 1 - a))
            own[nodes[i].parent] += sent[i]
        own[0] -= 10.0  # the page as a whole isn't its article
        for i in range(1, len(nodes)):  # downward
            e = exp(max(-60.0, min(60.0, own[nodes[i].parent] - sent[i])))
            own[i] += log((b * e + a) / ((1 - b) * e + 1 - a))
        return own

    def extract(self, html: str) -> str:
        """The content blocks in page order, parted by an empty line."""
        nodes = parse(html)
        return "\n\n".join(n.text for n, odds in zip(nodes, self.log_odds(nodes), strict=True) if n.text and odds > 0)


def train(pages: DataFrame, label: Callable[[list[Node]], list[bool] | None] = marked_article,
          train_pages: int = TRAIN_PAGES, id_col: str = "page_id", html_col: str = "html") -> PageModel:
    """Learns from about ``train_pages`` whole pages, chosen by hashed identifier, that ``label`` can label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                nodes = parse(html or "")
                labels = label(nodes)
                for node, content in zip(nodes[1:], (labels or [])[1:], strict=False):
                    counts.update((x, content) for x in (*node.looks, f"under {int(labels[node.parent])}"))
        yield pa.RecordBatch.from_pydict({
            "look": pa.array([k[0] for k in counts], pa.string()), "content": pa.array([k[1] for k in counts], pa.bool_()),
            "n": pa.array(counts.values(), pa.int64()),
        })

    rate = train_pages / max(pages.count(), 1)
    chosen = pages.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < rate * 1_000_003)
    found = chosen.select(html_col).mapInArrow(count, "look string, content boolean, n long")
    return PageModel({(r.look, r.content): r.n for r in found.groupBy("look", "content").agg(F.sum("n").alias("n")).collect()})


def extract(pages: DataFrame, model: PageModel, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in its place.

    Null and empty pages, and pages without content, give an empty text.  All
    rows stay, repeated ones alike; other columns are unchanged.
    """
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == html_col else f.dataType) for f in pages.schema])
    at = pages.columns.index(html_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.extract(h or "") for h in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], names=schema.names)

    return pages.mapInArrow(read, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length, by a model trained on pages that mark their article."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    model = train(pages)
    if not model.odds:  # no page marks its article
        model = train(pages, likely_article)
    texts = extract(pages.select("page_id", "url", "html"), model)
    return texts.select("page_id", "url", F.col("html").alias("text"), F.length("html").cast("long").alias("n_chars"))
