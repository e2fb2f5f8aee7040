"""Web pages as trees of block elements, with the numbers that tell content from the rest."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

# HTML elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split())
# Elements whose text is never shown as part of a page. The head isn't one: it may lack its end, and
# all that it holds is listed.
UNSEEN = frozenset("noscript object script select style svg template textarea title".split())
# A new one of these ends an open one.
ENDS_ITSELF = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
               "td": ("td", "th"), "th": ("td", "th")}
TOKEN = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?]")


class Node:
    """A block element. ``tokens`` are its tag and the words of its id, class and role."""

    __slots__ = ("tag", "tokens", "parent", "depth", "children", "texts", "links", "label")

    def __init__(self, tag: str, tokens: tuple[str, ...], parent: int, depth: int) -> None:
        self.tag, self.tokens, self.parent, self.depth = tag, tokens, parent, depth
        self.children: list[int] = []
        self.texts: list[int] = []
        self.links = 0
        self.label = None


class PageTree(HTMLParser):
    """``nodes`` in page order, parents first, and ``blocks``: ``(node, text)`` in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", ("page",), -1, 0)]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.unseen, self.in_link, self.pieces = [0], [], False, []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.nodes[self.open[-1]].texts.append(len(self.blocks))
            self.blocks.append((self.open[-1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.unseen.clear()
        if tag in UNSEEN:
            self.unseen.append(tag)
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "hr"):
            self.pieces.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        # Any block ends an open paragraph; items end their like within the same list.
        if self.nodes[self.open[-1]].tag == "p":
            self.open.pop()
        if self.nodes[self.open[-1]].tag in ENDS_ITSELF.get(tag, ()):
            self.open.pop()
        found = dict(attrs)
        words = TOKEN.findall(" ".join(found.get(k) or "" for k in ("id", "class", "role")).lower())
        node = Node(tag, (tag, *words), self.open[-1], len(self.open))
        node.label = found.get("data-label")
        self.nodes[node.parent].children.append(len(self.nodes))
        self.open.append(len(self.nodes))
        self.nodes.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """The slash ends a drawing, or an element within one, at once: nothing of it is open or
        shown. On HTML's own elements it means nothing."""
        if tag != "svg" and (tag in BLOCKS or "svg" not in self.unseen):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unseen:
            del self.unseen[self.unseen.index(tag):]
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            for at in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[at]].tag == tag:
                    del self.open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            if self.in_link:
                self.nodes[self.open[-1]].links += len(data)

    def features(self, token_score: dict[str, float]) -> np.ndarray:
        """A row for each node: depth, text and link density of its subtree, what its and its
        ancestors' tokens suggest, and how it compares with its siblings."""
        nodes, n = self.nodes, len(self.nodes)
        chars, links, size, marks, texts = ([0] * n for _ in range(5))
        before, seen = [0] * n, 0
        starts = {node: i for i, (node, _) in reversed(list(enumerate(self.blocks)))}
        upto = [0]
        for _, text in self.blocks:
            upto.append(upto[-1] + len(text))
        for i in range(n - 1, -1, -1):
            node = nodes[i]
            for b in node.texts:
                chars[i] += len(self.blocks[b][1])
                marks[i] += len(PUNCTUATION.findall(self.blocks[b][1]))
            links[i] += node.links
            size[i] += 1
            texts[i] += len(node.texts)
            if node.parent >= 0:
                for total in (chars, links, size, marks, texts):
                    total[node.parent] += total[i]
        alike = Counter((node.parent, node.tag) for node in nodes)
        rows, low, high = [], [0.0] * n, [0.0] * n
        for i, node in enumerate(nodes):
            seen = upto[starts[i]] if i in starts else seen
            before[i] = seen
            scores = [token_score.get(t, 0.0) for t in node.tokens]
            up = max(node.parent, 0)
            low[i], high[i] = min(low[up], *scores), max(high[up], *scores)
            siblings = nodes[up].children if node.parent >= 0 else [i]
            around = chars[up] / len(siblings) if siblings else 0
            rows.append((
                node.depth, math.log1p(chars[i]), chars[i] / (chars[0] or 1),
                chars[i] / size[i], links[i] / (chars[i] or 1), marks[i] / (chars[i] or 1),
                chars[i] / (texts[i] or 1), len(node.children), before[i] / (chars[0] or 1),
                min(scores), max(scores), low[i], high[i], len(siblings),
                alike[node.parent, node.tag] / len(siblings),
                math.log1p(around), chars[i] / (around or 1)))
        return np.array(rows)
