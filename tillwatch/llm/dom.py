"""Parse HTML into a tree of block elements and their text, tolerating common malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Tag categories: blocks that structure prose, other block-level elements, and elements whose
# content is not rendered as readable text.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd "
    "table caption thead tbody tfoot tr th td figure figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "main article section div center header footer nav aside address menu "
    "form fieldset dialog details summary hgroup".split()
)
_IGNORED_TAGS = frozenset(
    "noscript template svg canvas iframe object button select".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Unterminated markup extends to the end of the page, as in a browser, so scanning is linear.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = b"0123456789"


def template_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that ignores digits, as dates and serial numbers vary in a template."""
    return xxh3_64_intdigest(text.encode().translate(None, _DIGITS), seed) >> 1


def _decode_entities(text: str) -> str:
    """Decode HTML character references, truncating decimal references to eight digits.

    Eight digits already exceed the Unicode range, and thousands of digits would raise an error.
    """
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


@lru_cache(maxsize=4096)
def _extract_element_names(attribute_text: str) -> str:
    attributes = {
        n.lower(): value.strip("\"'") for n, value in _ATTRIBUTE.findall(attribute_text)
    }
    names = [attributes.get(name) for name in ("id", "class", "role")]
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        names.append("hidden")
    return " ".join(filter(None, names))


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``node`` is a hash of its DOM path, stable across a site's pages.

    ``names`` holds its id, classes and role.
    """

    tag: str
    names: str
    node: int
    parent: "Element | None" = None
    children: list["Element"] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0

    @property
    def style(self) -> int:
        """Layout hash computed from the tags and names of the element's children."""
        return template_hash(
            "|".join(f"{child.tag} {child.names}" for child in self.children)
        )


class Page:
    """A parsed HTML page, with ``elements`` in pre-order and text ``blocks`` in document order.

    Within a block, character references are decoded and whitespace is collapsed. A line break
    starts a new block. Empty blocks are omitted.
    """

    def __init__(self, html: str, site: str):
        self.root = Element("body", "", xxh3_64_intdigest(site.encode()) >> 1)
        self.elements = [self.root]
        self.blocks: list[tuple[Element, str]] = []
        self._open = self.root
        self._open_tags = defaultdict(int)
        self._siblings = defaultdict(int)
        self._pieces: list[str] = []
        self._unseen: list[str] = []
        self._in_link = False
        parts = ["", "", "", *_MARKUP.split(html)]
        for tag, attribute_text, text in zip(parts[1::4], parts[2::4], parts[3::4]):
            if tag and tag[0] == "/":
                self._end_tag(tag[1:].lower())
            elif tag:
                self._start_tag(tag.lower(), attribute_text)
            if text and not self._unseen:
                self._pieces.append(_decode_entities(text) if "&" in text else text)
                if self._in_link:
                    self._open.link_chars += len(self._pieces[-1].strip())
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._open.texts.append(text)
            self.blocks.append((self._open, text))
        self._pieces.clear()

    def _end_element(self) -> str:
        self._end_block()
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _start_element(self, tag: str, names: str) -> None:
        while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_element()
        self._end_block()
        path_hash = template_hash(f"{tag} {names}", self._open.node)
        # Paragraph, list item and row counts vary by page, so matching siblings share a node ID.
        self._siblings[path_hash] += tag not in PROSE_TAGS or tag in ("table", "td")
        element = Element(tag, names, path_hash ^ self._siblings[path_hash], self._open)
        self._open.children.append(element)
        self.elements.append(element)
        self._open = element
        self._open_tags[tag] += 1

    def _start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in (self._unseen[:1] or _IGNORED_TAGS):
            if not attribute_text.endswith("/"):
                self._unseen.append(tag)
        elif self._unseen:
            return
        elif tag in _BLOCK_TAGS:
            self._start_element(tag, _extract_element_names(attribute_text))
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attribute_text.lower()

    def _end_tag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
        elif self._open_tags[tag]:
            while self._end_element() != tag:
                pass
            self._in_link = False
        elif tag == "a":
            self._in_link = False
