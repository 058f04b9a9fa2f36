"""Main text of web pages, found by the tag paths that carry it.

Every text node has a path of block elements from the root down.  Article text gathers on few
paths, in long and punctuated nodes; menus, teasers and notices are many short ones.  So text
length and punctuation are summed per path, smoothed over neighbouring nodes and fused into
one ratio; a page's content is what lies on paths above a threshold.  Within an article, names such as
"related" or "share" lower the ratio of a path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARKUP = re.compile(
    # Quotes only count where a value begins; within an unquoted one, or in a name, they are ordinary.
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
    r"((?:=\s*\"[^\"]*\"|=\s*'[^']*'|=\s*[^\s>\"'][^\s>]*|[^>])*+)>",
    re.DOTALL,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot",
    "thead", "tr", "ul", "caption",
}
#: Elements that never hold article text.
ASIDE = {
    "nav", "header", "footer", "aside", "form", "noscript", "template", "iframe", "object", "svg", "canvas", "button",
    "select", "head", "dialog", "menu", "audio", "video", "map",
}
#: Elements that end with their own tag if it closes with a slash.
FOREIGN = {"svg"}
ENDS_ITSELF = re.compile(r"(?:^|[\s\"'])/$|^[^=]*/$")
#: Words in a class, id or role that mark such parts.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|gdpr|header|legal|login|masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|replies|search|share|sharing|sidebars?|signup|skip|social|sponsor\w*|"
    r"subscribe|toolbar|widgets?)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: What each such word within an article or main element leaves of a path's ratio.
NAMED = 0.25
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Blocks of running text.  Their ids are anchors, named after what the text says.
FLOW = HEADINGS | {
    "blockquote", "caption", "dd", "dl", "dt", "figcaption", "figure", "li", "ol", "p", "pre", "table", "tbody", "tfoot",
    "thead", "tr", "ul",
}
#: Elements that a new one of the same kind closes.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
#: A path is content if its ratio is at least this part of the best path's.
THRESHOLD = 0.15


@dataclass
class Node:
    """Text of one block: its path, what it says, how much of that is links, and what names leave of its ratio."""

    path: tuple[str, ...]
    text: str
    linked: int
    weight: float = 1.0


def text_nodes(page: str) -> list[Node]:
    """Blocks of a page in order, without parts that are marked as no article text."""
    nodes: list[Node] = []
    stack: list[tuple[str, str, bool, float]] = []  # element, its name in paths, whether it or one above is left out, weight
    parts: list[str] = []
    links, linked = 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            nodes.append(Node(tuple(s[1] for s in stack), text, linked, stack[-1][3] if stack else 1.0))
        parts.clear()
        linked = 0

    def close(names: set[str], within: set[str] = frozenset()) -> None:
        for at in range(len(stack) - 1, -1, -1):
            if stack[at][0] in names:
                flush()
                del stack[at:]
                return
            if stack[at][0] in within:
                return

    at, end = 0, len(page)
    while at < end:
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else end]
        if text and not (stack and stack[-1][2]):
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name == "a":
                links = max(0, links - 1)
            elif name in BLOCKS or name in ASIDE:
                close({name})
            continue
        if name in FOREIGN and ENDS_ITSELF.search(tag[3]):
            continue
        if name in RAW:
            over = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = over.end() if over else end
        elif name == "a":
            links += 1
        elif name in ("br", "td", "th"):
            parts.append(" ")
        elif name in BLOCKS or name in ASIDE:
            if name in BLOCKS:
                close({"p"}, {"table", "button", "object"})
                flush()
            if name in CLOSES:
                close(CLOSES[name], {"ul", "ol", "dl", "table", "menu"})
            if name in EMPTY:
                continue
            found = [(kind.lower(), a or b or c) for kind, a, b, c in NAMES.findall(tag[3])]
            names = " ".join(value for _, value in found)
            aside, weight = name in ASIDE, stack[-1][3] if stack else 1.0
            if name not in ("html", "body", "main", "article"):
                if any(s[0] in ("main", "article") for s in stack):
                    telling = " ".join(value for kind, value in found if kind != "id" or name not in FLOW)
                    weight *= NAMED ** len(ASIDE_NAMES.findall(telling))
                else:
                    aside = aside or bool(ASIDE_NAMES.search(names))
            if name == "article" and re.search(r"(?:^|[\s_-])(?:comment|reply)", names, re.IGNORECASE):
                aside = True
            stack.append((name, f"{name}.{names}" if names else name, aside or bool(stack and stack[-1][2]), weight))
    flush()
    return nodes


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    """The part of a page that a path's headings, lists and paragraphs belong to."""
    end = len(path)
    while end and path[end - 1].split(".")[0] in FLOW:
        end -= 1
    return path[:end]


def content(nodes: list[Node]) -> list[Node]:
    """Nodes on the paths that carry a page's main text."""
    if not nodes:
        return []
    own = np.array([max(0, len(n.text) - 2 * n.linked) + 10 * len(PUNCTUATION.findall(n.text)) for n in nodes], float)
    kernel = np.array([1.0, 2.0, 4.0, 2.0, 1.0])
    around = np.convolve(np.pad(own, 2), kernel, "valid") / np.convolve(np.pad(np.ones_like(own), 2), kernel, "valid")
    # What is beside a part with a telling name says nothing about it.
    fused = np.where([n.weight < 1 for n in nodes], own, (own + around) / 2) * [n.weight for n in nodes]
    ratios: dict[tuple[str, ...], list[float]] = {}
    for node, value in zip(nodes, fused):
        ratios.setdefault(node.path, []).append(value)
    total = {path: sum(values) for path, values in ratios.items()}
    best = max(total, key=total.get)
    least = THRESHOLD * total[best] / len(ratios[best])
    rich = {path for path in total if total[path] / len(ratios[path]) >= least}
    marked = [i for i, name in enumerate(best) if name.split(".")[0] in ("article", "main")]
    if not marked:
        # Headings, lists and short paragraphs of the article lie beside its best path.
        holder = best[:-1]
        return [n for n in nodes if (len(holder) > 2 and n.path[: len(holder)] == holder) or n.path in rich]
    holder = best[: marked[-1] + 1]
    inside = [n for n in nodes if n.path[: len(holder)] == holder]
    # Headings, lists and short paragraphs count with the text in the same part of the page, headings also with what follows.
    parts = {_container(n.path) for n in inside if n.path in rich}
    kept, follows = [], False
    for node in reversed(inside):
        heading = node.path[-1].split(".")[0] in HEADINGS
        plain = heading or node.weight == 1
        follows = node.path in rich or (plain and _container(node.path) in parts) or (heading and follows)
        if follows:
            kept.append(node)
    return kept[::-1]


def main_text(page: str | None) -> str:
    """Blocks of the main text, each with single spaces, joined by line ends; empty if there are none."""
    return "\n".join(node.text for node in content(text_nodes(page or "")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of web pages: ``page_id``, ``url`` and ``text``, one row per row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments are left out.  Pages
    without text, empty or null, give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")
