"""Cutting HTML pages into text blocks, each with the elements around it.

Pages are read as they come: elements may be left open, overlap or end in the middle. A
block ends where any element starts or ends that is not part of running text.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Elements inside running text; all others separate blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label map mark meter nobr "
    "output picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page, whatever it looks like.
SKIPPED = frozenset("script style title textarea noscript template iframe noembed noframes select svg math".split())
# An element of the first kind ends an open one of the others that stands directly around it.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)?|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I) for name in SKIPPED}


class Block(NamedTuple):
    """Text with white space turned into single spaces, the elements around it from the
    outermost in (names, and words of their class, id and role after a dot), and the number
    of characters that are links."""

    text: str
    path: str
    linked: int


def _label(name: str, attributes: str) -> str:
    words = [w for found in _NAMED.findall(attributes) for w in re.findall(r"[a-z]+", "".join(found).lower())] if "=" in attributes else []
    return " ".join([name, *[f".{w}" for w in words]])


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in order."""
    found: list[Block] = []
    names: list[str] = []
    labels: list[str] = []
    parts: list[str] = []
    link_from = -1
    linked = 0
    at = 0

    def finish() -> None:
        nonlocal linked, link_from
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                more = sum(map(len, parts[link_from:])) if link_from >= 0 else 0
                found.append(Block(text, " ".join(labels), linked + more))
            parts.clear()
        linked, link_from = 0, (0 if link_from >= 0 else -1)

    while at < len(page):
        tag = _TAG.search(page, at)
        if tag is None:
            parts.append(page[at:])
            break
        if tag.start() > at:
            parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                if link_from >= 0:
                    linked += sum(map(len, parts[link_from:]))
                link_from = -1 if tag[1] else len(parts)
            continue
        finish()
        if tag[1]:
            if name in names:
                while names.pop() != name:
                    labels.pop()
                labels.pop()
        elif name in SKIPPED:
            end = _ENDS[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            ended = CLOSES.get(name, ())
            while names and (names[-1] == "p" or names[-1] in ended):
                names.pop()
                labels.pop()
            names.append(name)
            labels.append(_label(name, tag[3]))
    finish()
    return found
