"""Parse possibly malformed HTML into text blocks, each annotated with its tag path."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements by category. All others are inline: they don't end a block or extend a tag path.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup details summary".split()
)
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
CONTAINER_TAGS = frozenset(
    "div section article main center address fieldset form header".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
IGNORED_TAGS = frozenset(
    "button select label noscript template iframe object svg canvas audio video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("html head body".split())

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
AUTO_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root. ``names`` holds the last element's class, id and role tokens."""

    parent: TagPath | None
    tag: str
    names: frozenset[str]
    number: int
    elements: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict, repr=False)


class Block(NamedTuple):
    """The text between two block tags. ``linked`` is the number of characters inside links."""

    path: TagPath
    text: str
    linked: int


class Page(NamedTuple):
    """A parsed page: blocks in document order, and paths ordered by ``number`` (parents before children)."""

    blocks: list[Block]
    paths: list[TagPath]


class _ElementAttributes(NamedTuple):
    classes: str = ""
    id: str = ""
    names: frozenset[str] = frozenset()
    is_hidden: bool = False


@dataclass
class _Element:
    """An open element. ``path`` is the tag path of its direct text; ``branch`` is the parent path of nested blocks."""

    tag: str
    path: TagPath
    branch: TagPath
    is_read: bool = True
    is_link: bool = False
    boxes: int = 0


def parse_page(html: str, ignored_names: frozenset[str] = frozenset()) -> Page:
    """Extract visible text, skipping inline elements with a class, id or role token in ``ignored_names``."""
    parser, position = _PageParser(ignored_names), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.read(html[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.read(html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    """Tracks the stack of open elements and implicitly closes those with optional end tags."""

    def __init__(self, ignored_names: frozenset[str]) -> None:
        root = TagPath(None, "", frozenset(), 0)
        self.page = Page([], [root])
        self._unread_names = ignored_names
        self._stack = [_Element("", root, root)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0

    def read(self, source: str) -> None:
        if self._stack[-1].is_read:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", source))
                if "&" in source
                else source
            )
            self._parts.append(text)
            self._linked += (
                len(" ".join(text.split())) if self._stack[-1].is_link else 0
            )

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.page.blocks.append(Block(self._stack[-1].path, text, self._linked))
        self._parts, self._linked = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in AUTO_CLOSE_RULES:
            self._close(*AUTO_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS or tag == "hr":
            self._close(("p",), IGNORED_TAGS)
            if self._stack[-1].is_read:
                self.end_block()
        if tag == "br":
            self.read(" ")
        if (
            tag not in VOID_TAGS
            and tag not in IMPLIED_TAGS
            and not (tag in IGNORED_TAGS and raw_attrs.endswith("/"))
        ):
            self._open(tag, _label(raw_attrs))

    def end(self, tag: str) -> None:
        self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,))

    def _open(self, tag: str, attrs: _ElementAttributes) -> None:
        parent = self._stack[-1]
        path = parent.path
        branch = parent.branch
        is_hidden = attrs.is_hidden
        if tag in BLOCK_TAGS:
            # Table columns and anonymous layout divs can only be distinguished by position.
            is_anonymous = (
                tag == "div"
                and branch.tag in ("", "div")
                and not (attrs.names or branch.names)
            )
            parent.boxes += is_anonymous or tag == "td"
            discriminator = (
                parent.boxes
                if is_anonymous or tag == "td"
                else attrs.id if tag == "div" else ""
            )
            path = branch = self._step(parent.branch, tag, attrs, discriminator)
            if tag == "div" and discriminator:
                # Sibling divs of the same kind may act as paragraphs, so their direct text shares one path.
                path = self._step(parent.branch, tag, attrs, "")
        else:
            is_hidden = (
                is_hidden
                or tag in IGNORED_TAGS
                or bool(attrs.names & self._unread_names)
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _Element(
                tag,
                path,
                branch,
                parent.is_read and not is_hidden,
                parent.is_link or tag == "a",
            )
        )

    def _step(
        self,
        parent: TagPath,
        tag: str,
        attrs: _ElementAttributes,
        discriminator: int | str,
    ) -> TagPath:
        key = tag, attrs.classes, attrs.names, discriminator
        if (path := parent.children.get(key)) is None:
            path = parent.children[key] = TagPath(
                parent, tag, attrs.names, len(self.page.paths)
            )
            self.page.paths.append(path)
        path.elements += 1
        return path

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost of ``tags`` and its descendants, unless one of ``scope_tags`` is open inside it."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope_tags):
            return
        while len(self._stack) > depth:
            if self._stack[-1].tag in BLOCK_TAGS and self._stack[-1].is_read:
                self.end_block()
            self._depths[self._stack.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )


def _label(raw_attrs: str) -> _ElementAttributes:
    if not raw_attrs:
        return _ElementAttributes()
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    classes, element_id, role, style = (
        values.get(name, "") for name in ("class", "id", "role", "style")
    )
    names = frozenset(
        map(str.lower, _NAME_WORD.findall(f"{classes} {element_id} {role}"))
    )
    return _ElementAttributes(
        classes,
        element_id,
        names,
        "hidden" in values or _INVISIBLE_STYLE.search(style) is not None,
    )
