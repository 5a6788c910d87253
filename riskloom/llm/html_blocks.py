"""Leaf blocks of an HTML page: the pieces of text that stand on lines of their own."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that run on within a line; all others separate blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = set("head iframe noscript script style svg template title textarea select option".split())
# Of these, the ones that only their own end tag closes: other tags inside are plain content.
OPAQUE = set("iframe noscript template textarea title".split())
# Elements that may stand in <head>; any other one, and any text, ends a head left open.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# A start tag of these ends an open one of the same kind, as authors may leave out its end tag.
SELF_CLOSING = set("dd dt li option p td th tr".split())
_NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    tag: str
    context: frozenset[str]  # tags and class or id words of the elements around the text
    link_chars: int


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag, context, and whether the element or one around it is hidden.
        self.open: list[tuple[str, frozenset[str], bool]] = [("html", frozenset(), False)]
        self.links = 0
        self.parts: list[str] = []
        self.link_chars = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, context = next((tag, context) for tag, context, hidden in reversed(self.open) if not hidden)
            self.blocks.append(Block(text, tag, context, self.link_chars))
        self.parts, self.link_chars = [], 0

    def close_element(self, tag: str, barriers: set[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` with all that was opened inside it, unless one of
        ``barriers`` is among that."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
            if self.open[depth][0] in barriers:
                break

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.close_element("head")
        if tag in HIDDEN:
            if tag in SELF_CLOSING and self.open[-1][0] == tag:
                self.open.pop()
            self.open.append((tag, self.open[-1][1], True))
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag not in INLINE:
            self.end_block()
            if tag in EMPTY:
                return
            if tag in SELF_CLOSING and self.open[-1][0] == tag:
                self.open.pop()
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
            own = {f"<{tag}>", *_NAME_PARTS.findall(names)}
            self.links = 0
            self.open.append((tag, self.open[-1][1] | own, self.open[-1][2]))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            self.close_element(tag, OPAQUE)
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag not in EMPTY:
            self.end_block()
            self.close_element(tag, OPAQUE)

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self.close_element("head")
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


def leaf_blocks(html: str | None) -> list[Block]:
    """Blocks in page order, with character references decoded and white space collapsed.

    Unclosed elements are tolerated, and a tag cut off by the end of the page is ignored.
    """
    if not html:
        return []
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<[A-Za-z/!?]", html[last : last + 2]):
        html = html[:last]
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
