"""Main-text extraction from raw HTML.

The cascade: the first ``<article>`` element's text nodes joined by new
lines; else the first ``<main>``; else, when the page holds three or more
``<p>`` elements, each paragraph's text nodes joined with nothing and the
paragraphs joined by blank lines; else the empty string.

The page's tree is built as browsers build it: end tags that can be missing,
formatting that goes on in the next block, text that a table pushes out. Only
what decides about text nodes is kept: a stack of open elements and, for each
kind of element, where it is open. So every tag costs about the same, however
many elements are open. It runs on the executors in Arrow batches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment, a declaration, or a tag with its attributes; a quoted value may
# hold '>'. Every repetition is possessive, so nothing is read twice.
_MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|</>|<(?:[!?]|/[^a-zA-Z>])[^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?|[\"'])*+)(>|\Z)", re.S)

# Element classes of the HTML parsing rules.
_VOID = {"area", "base", "basefont", "bgsound", "br", "embed", "hr", "image", "img", "input", "keygen", "link", "meta", "param",
         "source", "track", "wbr"}
_FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SECTIONS = {"tbody", "tfoot", "thead"}
_TABLE_PARTS = _SECTIONS | {"caption", "col", "colgroup", "td", "th", "tr"}
_IN_TABLE = _SECTIONS | {"table", "tr"}                   # text directly in these moves in front of the table
_ENDS_P = _HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "header", "hgroup", "hr", "li", "listing", "main", "menu", "nav", "ol", "p", "plaintext", "pre", "search",
    "section", "summary", "table", "ul", "xmp"}
_MARKERS = {"applet", "caption", "marquee", "object", "td", "template", "th"}     # formatting ends with these
_SPECIAL = (_ENDS_P - {"dialog"}) | _TABLE_PARTS | _MARKERS | _VOID | {
    "button", "iframe", "noembed", "noframes", "noscript", "script", "select", "style", "textarea", "title"}
_SCOPE = _MARKERS | {"table"}
# What an end tag, or the start of a like element, cannot reach beyond.
_WALLS = {"scope": _SCOPE, "button": _SCOPE | {"button"}, "list": _SCOPE | {"ol", "ul"}, "table": {"table", "template"},
          "special": _SPECIAL, "item": _SPECIAL - {"address", "div", "p"}}
_IGNORED = {"body", "frame", "frameset", "head", "html"}
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.I)
        for name in ("iframe", "noembed", "noframes", "script", "style", "textarea", "title", "xmp")}


class _Page:
    """The open elements of a page and the text nodes read so far.

    Text nodes are kept in nested lists: articles, main elements and paragraphs
    have a list of their own within the list of what surrounds them.
    """

    def __init__(self, quirks: bool):
        self.quirks = quirks                              # without a doctype, tables stay inside paragraphs
        self.stack: list[list] = [["html", True]]         # name, and whether it is still open
        self.outs: list[list] = [[]]
        self.at: dict[str, list[int]] = defaultdict(list)
        self.walls = {kind: [0] for kind in _WALLS}
        self.formats: list[list | None] = []              # formatting to go on with; None: a marker
        self.pushed_out: dict[int, list] = {}             # per open table, what stands in front of it
        self.run: list[str] = []
        self.form = False
        self.first: dict[str, list] = {}
        self.paragraphs: list[list] = []

    # ------------------------------------------------------- the stack
    def reach(self, name: str, kind: str) -> int:
        """Place of the open element of that name, or 0 if there is none before a wall."""
        found = self.at[name]
        return found[-1] if found and found[-1] >= self.walls[kind][-1] else 0

    def finish_text(self) -> None:
        if self.run:
            text, self.run = "".join(self.run), []
            if self.stack[-1][0] in _IN_TABLE and text.strip():
                out = self.pushed_out[self.at["table"][-1]]
                if out and isinstance(out[-1], str):
                    text = out.pop() + text
                out.append(text)
            else:
                self.outs[-1].append(text)

    def push(self, name: str) -> list:
        before = bool(self.run)
        self.finish_text()
        out = self.outs[-1]
        if self.stack[-1][0] in _IN_TABLE and name not in _TABLE_PARTS:
            out = self.pushed_out[self.at["table"][-1]]
            out.append([])
        if name == "table":
            self.pushed_out[len(self.stack)] = front = [out.pop()] if before and out and isinstance(out[-1], str) else []
            out.append(front)
        elif name in ("p", "article", "main"):
            out.append([])
            out = out[-1]
            if name == "p":
                self.paragraphs.append(out)
            else:
                self.first.setdefault(name, out)
        place = len(self.stack)
        self.at[name].append(place)
        for kind, names in _WALLS.items():
            if name in names:
                self.walls[kind].append(place)
        if name in _MARKERS:
            self.formats.append(None)
        self.stack.append([name, True])
        self.outs.append(out)
        return self.stack[-1]

    def close(self, place: int) -> None:
        """Close the element at that place and all within it."""
        self.finish_text()
        while len(self.stack) > place:
            element = self.stack.pop()
            self.outs.pop()
            name, still_open = element
            if still_open:
                element[1] = False
                self.at[name].pop()
                for kind, names in _WALLS.items():
                    if name in names:
                        self.walls[kind].pop()
                if name in _MARKERS:
                    while self.formats and self.formats.pop() is not None:
                        pass

    def formatting(self, name: str) -> list[int]:
        """Places of that formatting in ``formats`` up to the last marker, latest first."""
        found, i = [], len(self.formats) - 1
        while i >= 0 and self.formats[i]:
            if self.formats[i][0] == name:
                found.append(i)
            i -= 1
        return found

    def go_on(self) -> None:
        """Open formatting again that ended with the block around it."""
        first = len(self.formats)
        while first and self.formats[first - 1] and not self.formats[first - 1][1]:
            first -= 1
        for i in range(first, len(self.formats)):
            self.formats[i] = self.push(self.formats[i][0])

    # -------------------------------------------------------- the input
    def text(self, text: str) -> None:
        if text:
            if self.formats:
                self.go_on()
            self.run.append(text)

    def start(self, name: str, empty: bool = False) -> None:
        if name in _IGNORED or name == "form" and self.form:
            return
        if name in _TABLE_PARTS:
            return self.start_part(name)
        if name == "li":
            self.close(self.reach("li", "item") or len(self.stack))
        elif name in ("dd", "dt"):
            self.close(max(self.reach("dd", "item"), self.reach("dt", "item")) or len(self.stack))
        elif name == "table" and self.stack[-1][0] in _IN_TABLE:
            self.close(self.at["table"][-1])
        elif name == "button" and self.reach("button", "scope"):
            self.close(self.at["button"][-1])
        elif name == "a" and self.formatting("a"):
            self.end("a")
        if name in _ENDS_P and not (name == "table" and self.quirks) and self.reach("p", "button"):
            self.close(self.at["p"][-1])
        if name in _HEADINGS and self.stack[-1][0] in _HEADINGS or name in ("option", "optgroup") and self.stack[-1][0] == "option":
            self.close(len(self.stack) - 1)
        if self.formats and name not in _ENDS_P:
            self.go_on()
        element = self.push(name)
        if name in _VOID or empty and (self.at["svg"] or self.at["math"]):
            self.close(len(self.stack) - 1)
        elif name in _FORMATTING:
            same = self.formatting(name)
            if len(same) >= 3:                            # no more than three of a kind go on
                del self.formats[same[-1]]
            self.formats.append(element)
        self.form |= name == "form"

    def start_part(self, name: str) -> None:
        """A part of a table ends the parts that cannot hold it and adds those that it needs."""
        table = self.reach("table", "table")
        if not table:
            return                                        # means nothing outside a table
        section = max(self.at[one][-1] if self.at[one] else 0 for one in _SECTIONS)
        row = self.at["tr"][-1] if self.at["tr"] else 0
        if name in ("td", "th") and row > table:
            self.close(row + 1)
        elif name in ("td", "th", "tr") and section > table:
            self.close(section + 1)
        else:
            self.close(table + 1)
        missing = {"td": ("tbody", "tr"), "th": ("tbody", "tr"), "tr": ("tbody",)}.get(name, ())
        for one in missing[{"table": 0, "tr": 2}.get(self.stack[-1][0], 1):]:
            self.push(one)
        self.push(name)
        if name == "col":
            self.close(len(self.stack) - 1)

    def end(self, name: str) -> None:
        if name == "p" and not self.reach("p", "button") or name == "br":
            self.start(name)                              # a stray end tag makes an empty element
        if name == "form":
            self.form = False
        if name in _HEADINGS:
            place = max(self.reach(one, "scope") for one in _HEADINGS)
        elif name in _FORMATTING and self.formatting(name):
            return self.end_formatting(name)
        else:
            kind = ("table" if name in _TABLE_PARTS or name == "table" else {"p": "button", "li": "list"}.get(name)
                    or ("scope" if name in _SPECIAL else "special"))
            place = self.reach(name, kind)
        if place:
            self.close(place)

    def end_formatting(self, name: str) -> None:
        last = self.formatting(name)[0]
        if not self.formats[last][1]:
            del self.formats[last]
        elif place := self.reach(name, "scope"):
            del self.formats[last]
            if self.walls["special"][-1] > place:         # the blocks inside stay open
                self.finish_text()
                self.at[name].pop()
                self.stack[place][1] = False
            else:
                self.close(place)


def _texts(nested: list) -> list[str]:
    """The text nodes of nested lists in order, stripped, without empty ones."""
    found, rest = [], [iter(nested)]
    while rest:
        for one in rest[-1]:
            if isinstance(one, list):
                rest.append(iter(one))
                break
            if one := one.strip():
                found.append(one)
        else:
            rest.pop()
    return found


def page_text(html: str) -> str:
    """Main text of one page by the article, main, paragraphs cascade."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", "")
    page, at = _Page(not re.match(r"\s*+(?:<!--.*?-->\s*+)*+<!doctype", html, re.I | re.S)), 0
    while match := _MARKUP.search(html, at):
        page.text(unescape(html[at:match.start()]))
        at = match.end()
        closing, name, attributes, complete = match.groups()
        if name is None:
            if not re.match("</>|<!doctype", match[0], re.I):
                page.finish_text()                        # a comment parts the text around it
        elif not complete:
            break
        elif closing:
            page.end(name.lower())
        else:
            name = name.lower()
            page.start(name, attributes.endswith("/"))
            if name in _RAW and not page.at["svg"]:
                end = _RAW[name].search(html, at)
                text = html[at:end.start() if end else len(html)]
                at = end.end() if end else len(html)
                if name not in ("script", "style"):
                    page.run.append(unescape(text) if name in ("textarea", "title") else text)
                page.close(len(page.stack) - 1)
            elif name == "plaintext":
                page.text(html[at:])
                at = len(html)
    else:
        page.text(unescape(html[at:]))
    page.close(1)
    for name in ("article", "main"):
        if texts := _texts(page.first.get(name, [])):
            return "\n".join(texts)
    if len(page.paragraphs) >= 3:
        return "\n\n".join("".join(_texts(paragraph)) for paragraph in page.paragraphs)
    return ""


def main_text(html: Column) -> Column:
    """Main text of a page column (null stays null)."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(page_text, na_action="ignore")

    return extract(html)
