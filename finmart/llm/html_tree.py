"""Web pages as small trees of containers and their blocks of text."""

from __future__ import annotations

import re
from html import unescape

# Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not text of the page.
HIDDEN = frozenset("head script style template noscript iframe object svg canvas select textarea button title".split())
# An opening tag of these ends an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z""", re.S
)
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "title", "textarea")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

Shape = list[tuple[int, str]]
"""The number of each node's parent and its label, parents first; the root's parent is -1.

Siblings with one label are one node: a place that a page fills any number of times.
"""


def read_page(html: str) -> tuple[Shape, list[str], list[int]]:
    """The page's shape, its blocks of text in page order with white space made single, and the node of each."""
    shape: Shape = [(-1, "page")]
    numbers: dict[tuple[int, str], int] = {}
    path, elements = [0], [""]  # the open nodes and their element names
    blocks: list[str] = []
    slots: list[int] = []
    pieces: list[str] = []
    hidden = 0

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text and not hidden:
            slots.append(path[-1])
            blocks.append(text)

    at = 0
    while at <= len(html):
        tag = _TAG.search(html, at)
        if not hidden:
            pieces.append(unescape(html[at : tag.start() if tag else len(html)]))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            continue
        end_block()
        if tag[1]:
            if name in elements:
                while True:
                    path.pop()
                    closed = elements.pop()
                    hidden -= closed in HIDDEN
                    if closed == name:
                        break
            continue
        if name in SELF_CLOSING and elements[-1] == name:
            path.pop()
            elements.pop()
        names = " ".join(m.strip("\"'") for m in _NAMES.findall(tag[3])).lower() if tag[3] else ""
        key = path[-1], ".".join([name, *re.sub(r"\d+", "#", names).split()])
        node = numbers.setdefault(key, len(shape))
        if node == len(shape):
            shape.append(key)
        if name in VOID or tag[3].endswith("/") and name not in _RAW_END:
            continue
        if name in _RAW_END:
            close = _RAW_END[name].search(html, at)
            at = close.end() if close else len(html)
            continue
        path.append(node)
        elements.append(name)
        hidden += name in HIDDEN
    end_block()
    return shape, blocks, slots


def align(a: Shape, b: Shape) -> list[int]:
    """Simple tree matching: for each node of `a` its match in `b` or -1, so that most nodes match in order.

    Siblings have different labels, so a node can only match the one with the same labels from the
    root down; what is left to choose is which siblings keep their order.
    """
    known = {key: k for k, key in enumerate(b)}
    twins: list[int] = []
    children: list[list[int]] = [[] for _ in a]
    for k, (parent, label) in enumerate(a):
        above = twins[parent] if parent >= 0 else -1
        twins.append(known.get((above, label), -1) if above >= 0 or parent < 0 else -1)
        if parent >= 0 and twins[k] >= 0:
            children[parent].append(k)
    matched = [1] * len(a)  # nodes that match at and below each node
    for k in range(len(a) - 1, -1, -1):
        children[k] = _in_order(children[k], twins, matched)
        matched[k] += sum(matched[c] for c in children[k])
    places = [-1] * len(a)
    places[0] = twins[0]
    for k, kept in enumerate(children):
        if places[k] >= 0:
            for child in kept:
                places[child] = twins[child]
    return places


def _in_order(nodes: list[int], twins: list[int], weights: list[int]) -> list[int]:
    """The heaviest of `nodes` whose twins come in the same order."""
    if all(twins[x] < twins[y] for x, y in zip(nodes, nodes[1:])):
        return nodes
    best: list[int] = []
    before: list[int] = []
    for i, node in enumerate(nodes):
        last = max((j for j in range(i) if twins[nodes[j]] < twins[node]), key=best.__getitem__, default=-1)
        best.append(weights[node] + (best[last] if last >= 0 else 0))
        before.append(last)
    at, kept = max(range(len(nodes)), key=best.__getitem__), []
    while at >= 0:
        kept.append(nodes[at])
        at = before[at]
    return kept[::-1]
