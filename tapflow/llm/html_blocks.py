"""Text blocks of an HTML page with the elements around them.

Reads real-world markup: unclosed and wrongly nested tags, any case, comments, scripts.
A block is the text between two tags of block-level elements; inline elements and line
breaks do not end it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
RAW = frozenset("script style noscript template svg math iframe object textarea select".split())
#: Those of them that end with their own tag if it closes with a slash; HTML ignores the slash in others.
SELF_CLOSING = frozenset(("svg", "math"))
#: Elements that do not start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Open elements that a new element closes; any other block-level element closes a paragraph.
CLOSED_BY_NEXT = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
}
#: Elements that those cannot reach across.
SCOPE = frozenset(
    "html body table ul ol dl div section article aside nav header footer main form fieldset figure details dialog"
    " td th blockquote".split()
)

_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+(?:>|$)", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")
_END = {name: re.compile(f"</{name}[^>]*>", re.I) for name in RAW}


def name_parts(attributes: str) -> tuple[str, ...]:
    """The words in an element's class, id and role: ``siteFooter-links`` gives site, footer, links."""
    if "=" not in attributes:
        return ()
    return tuple(p.lower() for found in _NAMES.findall(attributes) for p in _PART.findall("".join(found)))


def blocks(html: str | None) -> Iterator[tuple[tuple[tuple[str, ...], ...], str, float]]:
    """``(path, text, linked)`` of each block in page order.

    ``path`` has one entry for each element around the block, outermost first: its name and the
    parts of its class, id and role.  ``text`` has character references decoded and
    white space turned into single spaces.  ``linked`` is the share of it inside links.
    """
    html = html or ""
    open_names: list[str] = []
    path: list[tuple[str, ...]] = []
    text: list[str] = []
    linked = links = at = 0

    def block() -> Iterator[tuple]:
        joined = "".join(text)
        if words := (unescape(joined) if "&" in joined else joined).split():
            yield tuple(p for p, n in zip(path, open_names, strict=True) if n not in INLINE), " ".join(words), linked / len(joined)

    while tag := _TAG.search(html, at):
        if tag.start() > at:
            text.append(html[at : tag.start()])
            linked += (tag.start() - at) * (links > 0)
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            yield from block()
            text, linked = [], 0
        if tag[1]:
            if name in open_names:
                while open_names:
                    path.pop()
                    closed = open_names.pop()
                    links -= closed == "a"
                    if closed == name:
                        break
        elif name in RAW:
            if not (name in SELF_CLOSING and tag[3].endswith("/")):
                end = _END[name].search(html, at)
                at = end.end() if end else len(html)
        elif name not in VOID:
            closes = () if name in INLINE else CLOSED_BY_NEXT.get(name, ("p",))
            for i in range(len(open_names) - 1, -1, -1) if closes else ():
                if open_names[i] in closes:
                    links -= open_names[i:].count("a")
                    del open_names[i:], path[i:]
                    break
                if open_names[i] in SCOPE:
                    break
            open_names.append(name)
            path.append((name, *name_parts(tag[3])))
            links += name == "a"
    if at < len(html):
        text.append(html[at:])
        linked += (len(html) - at) * (links > 0)
    yield from block()
