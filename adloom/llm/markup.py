"""Lenient HTML parser that splits a page into elements, text blocks and tokens."""

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Role (path hash) of the root element.
ROOT = 0

# CONTAINERS are tags that may contain other blocks. BLOCKS are all tags that start a new text block.
CONTAINERS = frozenset(
    "article aside center div footer form header main nav section table tbody td tr".split()
)
BLOCKS = CONTAINERS | frozenset(
    "address blockquote button caption dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 li menu ol p pre summary tfoot th thead ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |(?P<unseen>script|style|title|textarea|noscript|template|iframe|select|svg)(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>
           .*?(?:</(?P=unseen)\s*>|\Z)
          |(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)
          |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Modifier classes such as 'has-sidebar' describe an element's context, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_][\w-]*"
)
_HIDDEN_PATTERN = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none")


@dataclass(eq=False)
class Element:
    """A block element. `kind` is its tag plus class, id and role keywords; `role` is a hash of its full DOM path."""

    tag: str
    kind: str
    role: int
    parent: "Element | None"
    is_furniture: bool
    first_block: int
    end_block: int = 0
    children: list["Element"] = field(default_factory=list)
    kinds: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """Text between block tags. `weight` is its length excluding link text."""

    text: str
    token: int
    weight: int
    element: Element


class Page:
    """A parsed page: its `elements` and `blocks` in document order, and the `tokens` for both.

    An element emits its role as a start token and the role's bitwise complement as an end token. A block's
    token is a hash of its text and its element's role. Missing end tags are inferred, and unmatched end
    tags are ignored.
    """

    def __init__(self, source: str):
        self.elements = []
        self.blocks = []
        self.tokens = []
        self._open = []
        self._depths = {}
        self._text = []
        self._linked = 0
        self._push(Element("", "", ROOT, None, False, 0))
        position, in_link = 0, False
        for match in _MARKUP_PATTERN.finditer(source):
            if text := source[position : match.start()]:
                self._text.append(_unescape(text))
                self._linked += len(text) * in_link
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag in BLOCKS or tag == "hr":
                self._end_block()
                if match["end"]:
                    self._end(tag)
                    in_link = False
                elif tag != "hr":
                    self._start(tag, match["attributes"].lower())
            elif tag == "a":
                in_link = not match["end"] and "href" in match["attributes"].lower()
            elif tag == "br":
                self._text.append(" ")
        self._text.append(_unescape(source[position:]))
        self._end_block()
        self._end("")

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            element = self._open[-1]
            self.blocks.append(
                Block(
                    text,
                    _hash_token(text, element.role),
                    max(0, len(text) - self._linked),
                    element,
                )
            )
            self.tokens.append(self.blocks[-1].token)
        self._text, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        parent = self._open[-1]
        kind = tag
        is_boilerplate = tag in _BOILERPLATE_TAGS
        if attributes:
            names = re.findall(
                "[a-z][a-z0-9]*",
                _MODIFIER_CLASS_PATTERN.sub(
                    "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
                ),
            )
            is_boilerplate = (
                is_boilerplate
                or not _BOILERPLATE_NAMES.isdisjoint(names)
                or bool(_HIDDEN_PATTERN.search(attributes))
            )
            kind = ".".join([tag, *names])
        parent.kinds[kind] = parent.kinds.get(kind, 0) + 1
        path_hash = _hash_token(
            f"<{kind}#{parent.kinds[kind]}>" if tag in CONTAINERS else f"<{kind}>",
            parent.role,
        )
        parent.children.append(
            Element(tag, kind, path_hash, parent, is_boilerplate, len(self.blocks))
        )
        self._push(parent.children[-1])

    def _end(self, tag: str) -> None:
        if self._depths.get(tag):
            while self._pop().tag != tag:
                pass

    def _push(self, element: Element) -> None:
        self.elements.append(element)
        self.tokens.append(element.role)
        self._open.append(element)
        self._depths[element.tag] = self._depths.get(element.tag, 0) + 1

    def _pop(self) -> Element:
        element = self._open.pop()
        element.end_block = len(self.blocks)
        self.tokens.append(~element.role)
        self._depths[element.tag] -= 1
        return element


def _unescape(text: str) -> str:
    """Decode HTML character references. Very long numeric ones are replaced first to avoid Python's int parsing limit."""
    return (
        html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
        if "&" in text
        else text
    )


def _hash_token(text: str, path_hash: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), path_hash) >> 1
