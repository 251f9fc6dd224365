"""A lenient HTML reader for stored advert pages, used inside ``mapInPandas``.

Only what the page jobs need: a tree built with the standard library's
``html.parser`` (entities decoded, comments dropped, script and style text
ignored, an unclosed element ending with its parent), element text with
white-space runs collapsed, and lookups by tag, class token, attribute,
ancestor and preceding sibling. Each lookup returns the first match in
document order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})
RAW_TEXT_TAGS = frozenset({"script", "style"})
#: White space in markup; a no-break space (U+00A0) is text.
SPACES = " \t\n\f\r"
WHITESPACE = re.compile(f"[{SPACES}]+")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def has(self, tag: str | None = None, classes: tuple[str, ...] = (), attr: str | None = None) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if classes and not set(classes) <= self.classes:
            return False
        return attr is None or attr in self.attrs

    def elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self) -> Iterator[Element]:
        """Descendants in document order (not including self)."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def find(self, tag: str | None = None, classes: tuple[str, ...] = (), attr: str | None = None) -> Element | None:
        return next((e for e in self.iter() if e.has(tag, classes, attr)), None)

    def find_all(self, tag: str | None = None, classes: tuple[str, ...] = (), attr: str | None = None) -> list[Element]:
        return [e for e in self.iter() if e.has(tag, classes, attr)]

    def previous_element(self) -> Element | None:
        if self.parent is None:
            return None
        prev = None
        for c in self.parent.elements():
            if c is self:
                return prev
            prev = c
        return None

    def raw_text(self) -> str:
        if self.tag in RAW_TEXT_TAGS:
            return ""
        parts: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def text(self) -> str:
        """Text content, tags removed, white-space runs collapsed to one space, trimmed."""
        return WHITESPACE.sub(" ", self.raw_text()).strip(SPACES)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        # Close the nearest open element of this tag, and any unclosed ones inside it.
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def release(root: Element) -> None:
    """Take a tree apart that is no longer needed.

    Parents and children refer to each other, so a tree left alone stays in
    memory until the garbage collector looks for cycles, by when many pages
    have piled up.
    """
    for el in list(root.iter()):
        el.parent = None


def first_within(root: Element, ancestor_classes: tuple[str, ...], tag: str | None = None,
                 attr: str | None = None) -> Element | None:
    """First ``tag[attr]`` in document order that has an ancestor with all ``ancestor_classes``."""
    for el in root.iter():
        if el.has(tag, (), attr):
            p = el.parent
            while p is not None:
                if set(ancestor_classes) <= p.classes and p.tag != "#document":
                    return el
                p = p.parent
    return None


def first_after(root: Element, tag: str, classes: tuple[str, ...], prev_tag: str,
                prev_classes: tuple[str, ...]) -> Element | None:
    """First ``tag.classes`` whose preceding element sibling is ``prev_tag.prev_classes``."""
    for el in root.iter():
        if el.has(tag, classes):
            prev = el.previous_element()
            if prev is not None and prev.has(prev_tag, prev_classes):
                return el
    return None


def definition_pairs(dl: Element) -> dict[str, str]:
    """``dt`` / ``dd`` children paired in order; a repeated key keeps its last value."""
    out: dict[str, str] = {}
    key: str | None = None
    for child in dl.elements():
        if child.tag == "dt":
            key = child.text()
        elif child.tag == "dd" and key is not None:
            out.pop(key, None)
            out[key] = child.text()
            key = None
    return out


def child_text(el: Element | None, index: int) -> str | None:
    if el is None:
        return None
    kids = el.elements()
    return kids[index].text() if len(kids) > index else None


def text_of(el: Element | None) -> str | None:
    return None if el is None else el.text()
