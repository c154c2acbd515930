"""Main text of web pages by the style trees of their sites.

The pages of one host are laid over each other: elements with the same path of
tags and classes are one node of the host's tree. A node whose texts recur
from page to page, and whose inner structure never changes, matters little;
text that is new on every page matters most. Both are measured by entropy, and
branches of low importance are taken out of every page. What an element says
about itself (navigation, footer, form, comments) settles the cases that the
few pages of a small host cannot.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Set
from html import unescape
from math import inf
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.tables import saved
from storylens.llm.words import slices

LEAST_IMPORTANCE = 0.5
LEAST_PAGES = 5                  # pages of a host from which its tree says something
LEAST_WRAPPED = 200              # characters from which a marked branch can be the only text of a page
CONTENT_SHARE = 0.9              # of content in a node's importance; the rest is presentation
#: Most unimportant nodes that are sent to every task (about 50 MB); more are joined by shuffle.
BROADCAST_NODES = 5_000_000

HIDDEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "math", "audio", "video"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "input", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Words in class, id and role that mark what is not the article.
LABELS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promos?|banner|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|"
    r"sidebar|widget|footer|masthead|contentinfo|complementary|comments?|replies|disqus|respond|cookies?|consent|notices?|alert|disclaimer|"
    r"popup|modal|overlay|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|trending|toolbar)"
    r"(?:$|[\s_-])", re.I)
HEADER = re.compile(r"(?:^|[\s_-])(?:header|topbar)(?:$|[\s_-])", re.I)

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.S)
MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Page:
    """The text blocks of a page and the tree of nodes that they lie in.

    ``blocks`` has (text, node, aside, article) in page order: ``node`` is the
    id of the innermost node around the text (0 outside of all elements);
    ``aside`` counts the enclosing ones that say they are not part of the
    article (infinite where none can hold it, as in navigation), and
    ``article`` is the count around the article or main element that they lie
    in, if any. ``parents`` has the node around each node, ``shapes`` the tags
    inside it. A tag costs the same however many elements are open.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int, float, float | None]] = []
        self.parents: dict[int, int] = {}
        self.shapes: dict[int, int] = {}
        self.text: list[str] = []
        #: (tag, node, aside, article)
        self.open: list[tuple[str, int, float, float | None]] = [("", 0, 0, None)]
        #: where in ``open`` the elements of each tag are
        self.places: dict[str, list[int]] = defaultdict(list)
        at = 0
        while match := TOKEN.search(html, at):
            self.text.append(html[at:match.start()])
            at = match.end()
            closing, tag, rest = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag not in INLINE:
                self.flush()
            elif tag == "br":
                self.text.append(" ")
            if closing:
                self.close({tag})
            elif tag in ("script", "style", "textarea", "title", "noscript", "iframe"):
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag not in VOID and (tag not in INLINE or MARKS.search(rest)):
                self.enter(tag, rest)
        self.text.append(html[at:])
        self.flush()

    def enter(self, tag: str, rest: str) -> None:
        if tag == "body":
            self.close({"head"})
        elif tag not in INLINE:
            self.close({"p"}, within={"button", "td", "th", "table", "caption"})
        if tag in CLOSES:
            self.close(CLOSES[tag], within={"ul", "ol", "dl", "table", "select"})
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(rest)) if rest else ""
        _, above, aside, article = self.open[-1]
        node = crc32(f"{above} {tag} {re.sub(r'[0-9]+', '0', marks)}".encode())
        self.parents[node] = above
        self.shapes[above] = crc32(tag.encode(), self.shapes.get(above, 0))
        labelled = bool(marks and LABELS.search(marks))
        if tag in HIDDEN or (tag in ASIDE and tag != "form") or (tag == "header" and article is None):
            aside = inf
        elif (tag == "form" or (labelled and tag not in ("html", "body", "article", "main"))
              or (article is None and marks and HEADER.search(marks)) or (tag == "article" and article is not None and labelled)):
            aside += 1
        # a layout element may be marked for what stands beside the article in it
        if tag in ("article", "main") and not (labelled and aside) and (
                article is None or (tag == "article" and not self.places["article"])):
            article = aside
        self.places[tag].append(len(self.open))
        self.open.append((tag, node, aside, article))

    def innermost(self, tags: Set[str]) -> int:
        """Place of the last opened element with one of the tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def close(self, tags: Set[str], within: Set[str] = frozenset()) -> None:
        """End the innermost such element, unless one of ``within`` is around the current place and inside it."""
        place = self.innermost(tags)
        if place > self.innermost(within):
            for tag, *_ in self.open[place:]:
                self.places[tag].pop()
            del self.open[place:]

    def flush(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        self.text.clear()
        if text:
            _, node, aside, article = self.open[-1]
            self.blocks.append((text, node, aside, article))


def site_nodes(pages: DataFrame) -> DataFrame:
    """``host, node, pages, importance`` of every node of every host's tree.

    A text that n of a host's m pages have directly in a node carries
    log n / log m of the greatest entropy; the node's content matters by what
    its texts lack of it on average. Presentation is the entropy of the tag
    sequences inside.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text="html"):
            rows: dict[tuple, int] = defaultdict(int)
            for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                page = Page(html or "")
                for node, text in {(node, crc32(text.encode())) for text, node, _, _ in page.blocks if node}:
                    rows[host, node, text, False] += 1
                for node, shape in page.shapes.items():
                    rows[host, node, shape, True] += 1
            if rows:
                hosts, ids, values, shapes = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hosts, pa.string()), pa.array(ids, pa.int64()), pa.array(values, pa.int64()),
                     pa.array(shapes), pa.array(rows.values(), pa.int64())], ["host", "node", "value", "is_shape", "n"])

    seen = (pages.mapInArrow(nodes, "host string, node long, value long, is_shape boolean, n long")
            .groupBy("host", "node", "value", "is_shape").agg(F.sum("n").alias("n")))
    # logarithms add up, so one more aggregate gives the entropies
    by_node = saved(seen.groupBy("host", "node").agg(*(
        F.coalesce(F.sum(F.when(F.col("is_shape") == shape, value)), F.lit(0)).alias(f"{name}_{kind}")
        for shape, kind in ((False, "text"), (True, "shape"))
        for name, value in (("n", F.col("n")), ("n_log_n", F.col("n") * F.log("n"))))), "site-tree")
    sizes = by_node.where("node = 0").select("host", F.col("n_shape").alias("pages"))       # every page with elements has this node
    most = F.log(F.greatest(F.col("pages"), F.lit(2)))
    content = 1 - F.col("n_log_n_text") / F.greatest("n_text", F.lit(1)) / most
    shape = F.log(F.greatest("n_shape", F.lit(1))) - F.col("n_log_n_shape") / F.greatest("n_shape", F.lit(1))
    return by_node.join(sizes, "host").select(
        "host", "node", "pages", (CONTENT_SHARE * content + (1 - CONTENT_SHARE) * shape / most).alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of every page.

    The text blocks of the article, in page order, joined by line breaks.
    Character references are decoded and white space in a block is one space.
    A page whose article is marked as such gives only what lies in it, without
    the parts that recur on other pages of the host. Null, empty and text-free
    pages have an empty text; pages without a host in their URL share one tree.
    Repeated rows are kept.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), F.col("html").cast("string"))
    low = (site_nodes(pages.select("host", "html")).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
           .groupBy("host").agg(F.sort_array(F.collect_set("node")).alias("low")))
    low = saved(low, "site-nodes")
    nodes = low.agg(F.sum(F.size("low"))).first()[0] or 0
    pages = pages.join(F.broadcast(low) if nodes <= BROADCAST_NODES else low, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text="html"):
            lows: dict[str, set[int]] = {}
            texts = []
            for i, (host, html) in enumerate(zip(part.column("host").to_pylist(), part.column("html").to_pylist())):
                if host not in lows:
                    lows[host] = set(part.column("low")[i].as_py() or ())
                texts.append(main_text(Page(html or ""), lows[host]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "host", "html", "low").mapInArrow(extract, "page_id long, url string, text string")


def main_text(page: Page, low: Set[int]) -> str:
    """The blocks that remain without the branches of low importance.

    A branch is of low importance when all nodes with text in it are. If most
    of an article is, its pages are copies of each other, and it stays whole.
    """
    matters = {0}
    for _, node, _, _ in page.blocks:
        if node not in low:
            while node not in matters:
                matters.add(node)
                node = page.parents[node]
    new = [block for block in page.blocks if block[1] in matters]

    def article_text(blocks: list[tuple]) -> str:
        return "\n".join(text for text, _, aside, article in blocks if aside == article == around)

    def level_text(level: float) -> str:
        return "\n".join(text for text, _, aside, _ in new if aside == level < inf)

    around = min((article for _, _, aside, article in page.blocks if aside == article), default=inf)
    marked, whole = (article_text(new), article_text(page.blocks)) if around < inf else ("", "")
    if 2 * len(marked) < len(whole):
        marked = whole
    if around == 0:
        return marked
    if found := max(level_text(0), marked, key=len):
        return found
    wrapped = level_text(min((aside for _, _, aside, _ in new), default=inf))
    return wrapped if len(wrapped) >= LEAST_WRAPPED else ""
