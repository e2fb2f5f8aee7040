"""The main text of web pages: boosted trees judge every block element, and the tree decides.

The trees are trained on layouts assembled from the texts of a sample of pages: articles between
menus, adverts, sidebars, forms, notices and comments, under the names that web pages give them.
A page is then decoded as a whole. An element can be kept only inside one that is kept, and of all
such choices the likeliest is taken, so no verdict contradicts one above or below it.
"""

from __future__ import annotations

import html
import random
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm import boosting
from tonecast.llm.page_tree import PageTree
from tonecast.llm.tables import map_texts

# Names that pages commonly give to their parts: tags, then classes.
CONTENT = (("article", "main", "div", "section", "div"),
           "content article post entry story body text main article-body post-content".split())
WRAPPERS = "wrapper container page site layout row column inner".split()
PARTS = {
    "menu": (("nav", "div", "ul"), "nav menu navbar navigation breadcrumb topnav".split()),
    "header": (("header", "div"), "header masthead banner site-header top".split()),
    "footer": (("footer", "div"), "footer site-footer bottom copyright legal".split()),
    "sidebar": (("aside", "div", "section"), "sidebar widget related popular aside more".split()),
    "advert": (("div", "aside"), "ad ads advert advertisement sponsor promo".split()),
    "notice": (("div", "section"), "cookie consent notice alert popup gdpr banner".split()),
    "form": (("form", "div"), "form newsletter subscribe login search signup".split()),
    "comments": (("section", "div", "ol"), "comments comment replies disqus responses".split()),
    "share": (("div", "ul"), "share social tags pagination toolbar".split()),
}


def layout(rng: random.Random, texts: list[str]) -> str:
    """A page with known parts: elements with ``data-label`` 1 are main text, with 0 are not."""
    def words(least: int, most: int) -> str:
        some = rng.choice(texts).split()
        start = rng.randrange(max(1, len(some) - most))
        return html.escape(" ".join(some[start:start + rng.randint(least, most)]))

    def element(tags: tuple[str, ...], names: list[str], label: int, inner: str) -> str:
        tag = rng.choice(tags)
        name = f' {rng.choice(("class", "id"))}="{rng.choice(names)}"'
        return f'<{tag}{name if tag in ("div", "section", "ul", "ol") or rng.random() < 0.5 else ""}' \
               f' data-label="{label}">{inner}</{tag}>'

    def part(kind: str) -> str:
        links = "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 9)))
        prose = "".join(f"<p>{words(3, 60)}</p>" for _ in range(rng.randint(1, 6)))
        inner = {"menu": f"<ul>{links}</ul>", "sidebar": f"<h3>{words(1, 4)}</h3><ul>{links}</ul>",
                 "share": links, "comments": prose, "form": f"<label>{words(1, 8)}</label><input>",
                 "header": f'<a href="/">{words(1, 4)}</a>{f"<ul>{links}</ul>" * rng.randint(0, 1)}'
                 }.get(kind, words(2, 30))
        return element(*PARTS[kind], 0, inner)

    body = [f"<h1>{words(3, 14)}</h1>"] * rng.randint(0, 1)
    for _ in range(max(1, int(rng.expovariate(0.15)))):
        kind = rng.random()
        body.append(f"<h2>{words(1, 8)}</h2>" if kind < 0.08 else
                    f"<ul>{''.join(f'<li>{words(2, 20)}</li>' for _ in range(4))}</ul>"
                    if kind < 0.12 else f"<blockquote>{words(5, 60)}</blockquote>"
                    if kind < 0.15 else f"<p>{words(1, 150)}</p>")
    for kind in ("advert", "share", "form", "sidebar", "comments"):
        if rng.random() < 0.12:
            body.insert(len(body) if kind == "comments" else rng.randint(1, len(body)), part(kind))
    main = element(*CONTENT, 1, "".join(body))
    top = [part(k) for k in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
    end = [part(k) for k in ("share", "advert", "comments", "sidebar", "notice", "footer")
           if rng.random() < 0.5]
    page = "".join((*top, main, *end))
    for _ in range(rng.randint(0, 2)):
        page = f'<div class="{rng.choice(WRAPPERS)}">{page}</div>'
    return f"<body>{page}</body>"


def labels(tree: PageTree) -> np.ndarray:
    """1 for main text and all that holds it; a part without a label has that of its parent."""
    own = [0] * len(tree.nodes)
    for i, node in enumerate(tree.nodes):
        own[i] = int(node.label) if node.label else own[node.parent] if node.parent >= 0 else 0
    for i in range(len(own) - 1, 0, -1):
        own[tree.nodes[i].parent] |= own[i]
    return np.array(own)


@dataclass(frozen=True)
class PageModel:
    """``token_score``: how much more often than not a tag or name stands for main text."""

    token_score: dict[str, float]
    booster: boosting.Booster

    def extract(self, pages: Iterable[str | None]) -> list[str]:
        """Each page's main text: its blocks in page order, parted by empty lines."""
        trees = [PageTree(page or "") for page in pages]
        odds = self.booster.log_odds(np.concatenate([t.features(self.token_score) for t in trees]))
        out, at = [], 0
        for tree in trees:
            kept = decoded(tree, odds[at:at + len(tree.nodes)])
            at += len(tree.nodes)
            out.append("\n\n".join(text for node, text in tree.blocks if kept[node]))
        return out


def decoded(tree: PageTree, odds: np.ndarray) -> list[bool]:
    """The likeliest set of kept elements in which every one's parent is kept. ``odds`` are log
    odds; an element is worth keeping if it and the best of what it holds have a positive sum."""
    gain = odds.tolist()
    for i in range(len(gain) - 1, 0, -1):
        gain[tree.nodes[i].parent] += max(0.0, gain[i])
    kept: list[bool] = []
    for node, value in zip(tree.nodes, gain):
        kept.append(value > 0 and (node.parent < 0 or kept[node.parent]))
    return kept


def fit(texts: list[str], layouts: int = 600, seed: int = 3) -> PageModel:
    """Train on layouts made of ``texts``; half of them give the tokens' scores."""
    rng = random.Random(seed)
    trees = [PageTree(layout(rng, texts or ["text"])) for _ in range(layouts)]
    truth = [labels(tree) for tree in trees]
    votes: dict[str, list[int]] = defaultdict(lambda: [1, 1])
    for tree, own in zip(trees[::2], truth[::2]):
        for node, label in zip(tree.nodes, own):
            for token in set(node.tokens):
                votes[token][label] += 1
    score = {token: float(np.log(yes / no)) for token, (no, yes) in votes.items()}
    return PageModel(score, boosting.fit(np.concatenate([t.features(score) for t in trees]),
                                         np.concatenate(truth)))


def train(pages: DataFrame, most_pages: int = 200) -> PageModel:
    """Fit a model with the texts of at most ``most_pages`` pages, up to 50,000 characters of
    each. Without pages the layouts hold a placeholder."""
    sample = pages.where("html is not null").select(F.substring("html", 1, 50_000)).limit(most_pages)
    texts = [text for (page,) in sample.collect() for _, text in PageTree(page).blocks
             if len(text) > 60]
    return fit(texts)


def extract_text(pages: DataFrame, model: PageModel) -> Column:
    """The main text of every whole page: a string column over ``pages.html``. White space within
    a block is one space. Null, empty and text-free pages give an empty string."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def rows(texts: pa.Array) -> list[tuple]:
        out: list[tuple] = []
        for at in range(0, len(texts), 256):
            out += [(text,) for text in shared.value.extract(texts[at:at + 256].to_pylist())]
        return out

    return map_texts(pages.sparkSession.sparkContext, rows, "text string", pages["html"])["text"]
