"""Main text of web pages by boosted trees over the nodes of the document tree.

Each block element gets features: words in its tag and attributes that hint at content or at
page furniture, depth, text and link density of its subtree, and its place among its siblings.
Boosted trees turn them into odds of being content.  A decoder then picks the likeliest set of
nodes in which nothing below a dropped node is kept.

Training needs no labelled pages.  Pages that name their parts (``article``, ``nav``, ``footer``,
a class ``ad``...) label themselves; each also serves with those names hidden, so that
pages that name nothing are judged by their shape.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from portolan.llm.boosting import BoostedTrees, fit_trees

SAMPLE_PAGES = 400  # pages that training uses

# Words in tag names, ids, classes and roles that name a part of a page.
FURNITURE = set("""ad ads advert advertisement alert aside banner breadcrumb breadcrumbs button comment comments consent
cookie cookies disqus dialog footer form header masthead menu modal nav navbar navigation newsletter notice pager
pagination popup promo promoted recommended related reply replies search share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget""".split())
CONTENT = set("article content entry main post story".split())

# Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
# Elements whose text is not shown as text.
UNSEEN = set("audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split())
_VERBATIM = {"script", "style", "textarea", "title", "noscript", "iframe"}
# What may stand in the head of a page; anything else begins its body, even if no tag says so.
_IN_HEAD = set("base basefont bgsound head link meta noscript script style template title".split())
# A name such as "with-sidebar" tells what stands beside the element, not what it is.
_BESIDE = set("has hide no show with without".split())
_ENDS_ITS_KIND = {"li", "td", "th", "tr", "dt", "dd", "p"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z""", re.S)
_NAMING = re.compile(r"""(?:^|\s)(?:id|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Block elements in page order (parents first) and the text blocks with their element."""

    tags: list[str] = field(default_factory=list)
    names: list[list[str]] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    texts: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def _hints(attributes: str) -> list[str]:
    """Words of the names that an element has, in lower case."""
    names = (name for m in _NAMING.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split())
    words = ([w.lower() for w in _WORD.findall(name)] for name in names)
    return [w for name in words if name and name[0] not in _BESIDE for w in name]


def parse(html: str) -> Page:
    """Read a page as browsers roughly do: tags may be missing, unclosed or badly nested."""
    page = Page(["html"], [[]], [-1], [])
    stack = [0]
    parts: list[str] = []
    linked, in_link, at, hidden, in_head = 0, False, 0, 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            page.texts.append((stack[-1], text, linked))
        parts.clear()
        linked = 0

    position = 0
    while (tag := _TAG.search(html, position)) is not None:
        if not (hidden or in_head) and tag.start() > at:
            parts.append(html[at: tag.start()])
            linked += (tag.start() - at) * in_link
        at = position = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        in_head = name in _IN_HEAD and (in_head or name == "head") and not (name == "head" and closing)
        if name in UNSEEN:
            if name in _VERBATIM and not closing:
                end = re.compile(rf"</{name}[^>]*>", re.I).search(html, at)
                at = position = end.end() if end else len(html)
                parts.append(" ")
            elif not tag[3].endswith("/"):
                hidden = max(0, hidden + (-1 if closing else 1))
        elif name == "body":
            hidden = 0
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS and not hidden and name != "html":
            flush()
            if closing:
                same = [k for k, node in enumerate(stack) if page.tags[node] == name and k]
                if same:
                    del stack[same[-1]:]
                continue
            if page.tags[stack[-1]] == "p" or name in _ENDS_ITS_KIND and page.tags[stack[-1]] == name:
                stack.pop()
            if name == "hr":
                continue
            hints = [name, *_hints(tag[3])]
            page.tags.append(name)
            page.names.append(hints)
            page.parents.append(stack[-1] if stack else 0)
            stack.append(len(page.tags) - 1)
    if not (hidden or in_head):
        parts.append(html[at:])
    flush()
    return page


def node_features(page: Page) -> np.ndarray:
    """One row for each element.  Hints are -1 throughout a page that names none of its parts."""
    n = len(page.tags)
    furniture = np.array([sum(w in FURNITURE for w in x) for x in page.names], float)
    content = np.array([sum(w in CONTENT for w in x) for x in page.names], float)
    if not furniture.any() and not content.any():
        furniture[:] = content[:] = -1
    for i in range(1, n):  # what names an element names all it holds
        if furniture[0] >= 0:
            furniture[i] += furniture[page.parents[i]]
            content[i] += content[page.parents[i]]
    size, links, blocks, below = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    for node, text, linked in page.texts:
        size[node] += len(text)
        links[node] += linked
        blocks[node] += 1
    depth, order, children = np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(1, n):
        p = page.parents[i]
        depth[i], order[i] = depth[p] + 1, children[p]
        children[p] += 1
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        size[p] += size[i]
        links[p] += links[i]
        blocks[p] += blocks[i]
        below[p] += below[i]
    parents = np.maximum(page.parents, 0)
    siblings = children[parents]
    return np.stack([furniture, content, depth, np.log1p(size), size / max(size[0], 1), size / np.maximum(size[parents], 1),
                     links / np.maximum(size, 1), size / below, size / np.maximum(blocks, 1), siblings,
                     order / np.maximum(siblings, 1), np.array([x == "p" or x[0] == "h" and x[1:].isdigit() for x in page.tags], float)], axis=1)


def own_labels(page: Page) -> np.ndarray | None:
    """1 for content and what leads to it, 0 for furniture; None if the page does not tell."""
    n = len(page.tags)
    label = np.zeros(n)
    for i in range(n):
        p = page.parents[i]
        if any(w in FURNITURE for w in page.names[i]) or p >= 0 and label[p] < 0:
            label[i] = -1
        elif any(w in CONTENT for w in page.names[i]) or p >= 0 and label[p] > 0:
            label[i] = 1
    if not (label > 0).any() or not (label < 0).any():
        return None
    for i in range(n - 1, 0, -1):
        if label[i] > 0 and label[page.parents[i]] == 0:
            label[page.parents[i]] = 1
    return (label > 0).astype(float)


def decode(page: Page, odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements such that the parent of a kept one is kept."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    for i in range(len(odds) - 1, 0, -1):
        keep[page.parents[i]] += max(keep[i], drop[i])
        drop[page.parents[i]] += drop[i]
    kept = np.ones(len(odds), dtype=bool)
    for i in range(1, len(odds)):
        kept[i] = kept[page.parents[i]] and keep[i] >= drop[i]
    return kept


def train(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE_PAGES) -> BoostedTrees | None:
    """Fit the trees on at most ``sample`` pages, chosen by a hash of their text; None if no page
    of them names its parts."""
    rows = (pages.select(F.col(html_col).alias("html")).filter("html is not null")
            .orderBy(F.xxhash64("html")).limit(sample).collect())
    x, y = [], []
    random = np.random.default_rng(0)
    for row in rows:
        page = parse(row.html)
        if (labels := own_labels(page)) is not None:
            seen = node_features(page)
            hidden = seen.copy()
            hidden[:, :2] = -1
            # A third copy with shapes dealt at random: where names tell, shapes must not matter.
            mixed = np.concatenate([seen[:, :2], random.permutation(seen[:, 2:])], axis=1)
            x += [seen, hidden, mixed]
            y += [labels, labels, labels]
    return fit_trees(np.concatenate(x), np.concatenate(y)) if x else None


def extract(html: str | Column, model: BoostedTrees | None) -> Column:
    """The main text: blocks in page order, one a line, with single spaces inside.

    Null and empty pages give an empty text.  Without a model all visible text is kept.
    """
    @F.arrow_udf(StringType())
    def text(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for start in range(0, len(column), 200):
            pages = [parse(h or "") for h in column.slice(start, 200).to_pylist()]
            odds = model.log_odds(np.concatenate([node_features(p) for p in pages])) if model else np.ones(sum(len(p.tags) for p in pages))
            for page, part in zip(pages, np.split(odds, np.cumsum([len(p.tags) for p in pages])[:-1])):
                kept = decode(page, part)
                out.append("\n".join(t for node, t, _ in page.texts if kept[node]))
        return pa.array(out, pa.string())

    return text(html)
