"""An independent main-text extractor for checking the Spark one.

Builds an element tree with the standard library's HTML tokenizer (which
decodes character references as HTML5 does) and a small tree builder
that closes an open paragraph at block boundaries, then applies the
article, main, paragraphs cascade.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
CLOSES_P = {"p", "div", "article", "main", "section", "nav", "header", "footer", "aside",
            "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "form",
            "blockquote", "pre", "hr", "address", "fieldset", "figure", "figcaption", "details",
            "summary", "menu"}
HIDDEN = {"script", "style"}


class Node:
    def __init__(self, tag: str):
        self.tag = tag
        self.children: list = []


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.stack = [self.root]
        self.hidden = 0
        self.last_was_text = False

    def _open(self, tag):
        return any(n.tag == tag for n in self.stack[1:])

    def _pop_to(self, tag):
        while len(self.stack) > 1:
            n = self.stack.pop()
            if n.tag == tag:
                break

    def handle_starttag(self, tag, attrs):
        self.last_was_text = False
        if tag in HIDDEN:
            self.hidden += 1
            return
        if tag in CLOSES_P and self._open("p"):
            self._pop_to("p")
        node = Node(tag)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.last_was_text = False
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
            return
        if self._open(tag):
            self._pop_to(tag)
        elif tag == "p":
            self.stack[-1].children.append(Node("p"))

    def handle_comment(self, data):
        self.last_was_text = False

    def handle_data(self, data):
        if self.hidden:
            return
        top = self.stack[-1]
        if self.last_was_text and top.children and isinstance(top.children[-1], str):
            top.children[-1] += data
        else:
            top.children.append(data)
        self.last_was_text = True


def _iter(node):
    for c in node.children:
        if isinstance(c, str):
            yield c
        else:
            yield from _iter(c)


def _first(node, tag):
    for c in node.children:
        if isinstance(c, Node):
            if c.tag == tag:
                return c
            f = _first(c, tag)
            if f is not None:
                return f
    return None


def _all(node, tag, out):
    for c in node.children:
        if isinstance(c, Node):
            if c.tag == tag:
                out.append(c)
            _all(c, tag, out)
    return out


def main_text(html: str) -> str:
    b = TreeBuilder()
    b.feed(html.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", ""))
    b.close()
    for tag in ("article", "main"):
        el = _first(b.root, tag)
        if el is not None:
            text = "\n".join(t.strip() for t in _iter(el) if t.strip())
            if text:
                return text
    ps = _all(b.root, "p", [])
    if len(ps) >= 3:
        return "\n\n".join("".join(t.strip() for t in _iter(p)) for p in ps)
    return ""
