"""Browser-like HTML parsing into a small element tree, and well-formed XML output.

Captured shop pages are not well-formed: void and unclosed tags, stray end
tags, entities, scripts holding markup, valueless attributes.  This module
builds the element tree the way an HTML5 parser recovers from those errors
(void elements, implied end tags, ``<p>`` closed by blocks, one open ``<a>``,
stray end tags ignored, raw-text scripts) on top of the standard library's
tokenizer, and serialises any subtree as well-formed XML so Spark's
``xpath`` functions can read fields from it in the JVM.

It is the per-row helper of :func:`tessera.operators.html_fragments.html_fragments`;
everything else about pages happens in Spark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr "
                 "keygen basefont bgsound frame".split())
# Start tags that close an open paragraph.
CLOSES_P = frozenset("address article aside blockquote center details dialog dir div dl "
                     "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
                     "hr main menu nav ol p pre section summary table ul li dd dt listing "
                     "plaintext xmp search".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag is only honoured when the element is in scope, and
# which stop the search for a matching end tag of an ordinary element.
SPECIAL = frozenset("address applet area article aside base basefont bgsound blockquote body "
                    "br button caption center col colgroup dd details dir div dl dt embed "
                    "fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 "
                    "head header hgroup hr html iframe img input keygen li link listing main "
                    "marquee menu meta nav noembed noframes noscript object ol p param "
                    "plaintext pre script search section select source style summary table "
                    "tbody td template textarea tfoot th thead title tr track ul wbr xmp".split())
SCOPE = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE | {"button"}
LIST_SCOPE = SCOPE | {"ol", "ul"}
FOREIGN = frozenset({"svg", "math"})

_XML_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")
_BAD_XML_CHARS = re.compile("[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")
# Whatever must not stand in XML text as it is.
_SPECIAL_CHARS = re.compile("[&<>]|[^\t\n\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")

# Tags in their plainest spelling, as most are; the tokenizer takes the others.
_PLAIN_TAG = re.compile(r'<(?:([a-z][a-z0-9-]*)((?: [a-z][a-z0-9-]*(?:="[^"&<>]*")?)*)|/([a-z][a-z0-9-]*))>(?:([^<&]+)(?=<))?')
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9-]*)(?:="([^"]*)")?')
# Elements whose content the tokenizer may read in a way of its own.
_OWN_CONTENT = frozenset("script style title textarea iframe noembed noframes noscript xmp plaintext svg math".split())

# Elements whose end tag closes nothing, and start tags that may do more than open an element and close a paragraph.
_NEVER_CLOSED = frozenset({"html", "body"})
_CAREFUL_START = VOID | HEADINGS | _NEVER_CLOSED | FOREIGN | set("head a li dd dt td th tr option optgroup".split())

# Attribute that marks the matched element inside a fragment cut at an ancestor.
SELF_MARK = "data-self"
# Stands between the texts of a match's parts; page text loses this character and the next two.
TEXT_SEP = "\u001f"
# Stands for a part that is not there, and between texts that tags keep apart.
NO_PART = "\u001e"
NODE_SEP = "\u001d"


@dataclass(eq=False, slots=True)
class Element:
    """One element: tag, attributes (first occurrence wins) and ordered children."""

    tag: str
    attrs: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    parent: "Element | None" = None

    def text(self) -> str:
        """All descendant text, concatenated (the DOM's textContent)."""
        return _text_in_order(self)

    def iter(self):
        """Descendant elements in document order (self first)."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack.extend([c for c in reversed(node.children) if c.__class__ is Element])


def _text_in_order(node: Element) -> str:
    if len(node.children) == 1 and node.children[0].__class__ is str:
        return node.children[0]
    out: list[str] = []
    stack: list = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        else:
            stack.extend(reversed(item.children))
    return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document")
        # The open elements, and their tags.
        self.stack: list[Element] = [self.root]
        self.tags: list[str] = [self.root.tag]
        self.has_foreign = False

    def updatepos(self, i: int, j: int) -> int:
        """Nobody asks for line numbers, so they are not counted."""
        return j

    def parse_starttag(self, i: int) -> int:
        end = self._plain_tags(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        end = self._plain_tags(i) if self.cdata_elem is None else i
        return end if end > i else super().parse_endtag(i)

    def _plain_tags(self, i: int) -> int:
        """Take plain tags and the plain text after each, as many as follow each other; return where they end."""
        match, page, stack, tags = _PLAIN_TAG.match, self.rawdata, self.stack, self.tags
        while plain := match(page, i):
            start, attributes, end, text = plain.groups()
            if start is None:
                # Most end tags belong to the innermost element.
                if end == tags[-1] and end not in _NEVER_CLOSED:
                    stack.pop()
                    tags.pop()
                else:
                    self.handle_endtag(end)
            elif start in _OWN_CONTENT:
                break
            else:
                found = _PLAIN_ATTRIBUTE.findall(attributes) if attributes else ()
                if start in _CAREFUL_START or self.has_foreign or ("p" in tags and start in CLOSES_P):
                    self._start(start, found, False)
                else:
                    values = dict(found)
                    if len(values) < len(found):
                        # Of attributes with the same name, the first one counts.
                        values.update(reversed(found))
                    parent = stack[-1]
                    el = Element(start, values, [], parent)
                    parent.children.append(el)
                    stack.append(el)
                    tags.append(start)
            if text:
                stack[-1].children.append(text)
            i = plain.end()
        return i

    # -- helpers ---------------------------------------------------------
    @property
    def current(self) -> Element:
        return self.stack[-1]

    def _in_scope(self, tag: str, boundary: frozenset) -> bool:
        for node in reversed(self.stack):
            if node.tag == tag:
                return True
            if node.tag in boundary:
                return False
        return False

    def _pop_until(self, tag: str) -> None:
        while len(self.stack) > 1:
            self.stack.pop()
            if self.tags.pop() == tag:
                return

    def _close_implied(self, *tags: str, boundary: frozenset = BUTTON_SCOPE) -> None:
        for tag in tags:
            if tag in self.tags and self._in_scope(tag, boundary):
                self._pop_until(tag)

    def _foreign(self) -> bool:
        return self.has_foreign and any(n.tag in FOREIGN for n in self.stack[1:])

    def _insert(self, tag: str, attrs) -> Element:
        values: dict[str, str] = {}
        for name, value in attrs:
            if name not in values:
                values[name] = "" if value is None else value
        parent = self.stack[-1]
        el = Element(tag, values, [], parent)
        parent.children.append(el)
        self.has_foreign = self.has_foreign or tag in FOREIGN
        return el

    def _open(self, tag: str, attrs) -> None:
        self.stack.append(self._insert(tag, attrs))
        self.tags.append(tag)

    # -- tokens ----------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, self_closing=False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, self_closing=True)

    def _start(self, tag, attrs, self_closing):
        if tag in ("html", "body", "head"):
            for node in self.stack:
                if node.tag == tag:
                    for name, value in attrs:
                        node.attrs.setdefault(name, "" if value is None else value)
                    return
        if not self._foreign():
            if tag in CLOSES_P:
                self._close_implied("p")
            if tag == "li":
                self._close_implied("li", boundary=LIST_SCOPE)
            elif tag in ("dd", "dt"):
                self._close_implied("dd", "dt", boundary=SCOPE)
            elif tag in HEADINGS and self.tags[-1] in HEADINGS:
                self._pop_until(self.tags[-1])
            elif tag == "a":
                self._close_implied("a", boundary=SCOPE)
            elif tag in ("option", "optgroup"):
                if self.tags[-1] == "option":
                    self._pop_until("option")
                if tag == "optgroup" and self.tags[-1] == "optgroup":
                    self._pop_until("optgroup")
            elif tag in ("td", "th"):
                self._close_implied("td", "th", boundary=frozenset({"table", "html"}))
            elif tag == "tr":
                self._close_implied("td", "th", "tr", boundary=frozenset({"table", "html"}))
        if tag in VOID or (self_closing and self._foreign()):
            self._insert(tag, attrs)
        else:
            self._open(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self._insert("br", [])
            return
        if tag == "p":
            if self._in_scope("p", BUTTON_SCOPE):
                self._pop_until("p")
            else:
                self._insert("p", [])
            return
        if tag in ("html", "body"):
            return
        if tag in SPECIAL:
            boundary = LIST_SCOPE if tag == "li" else SCOPE
            if self._in_scope(tag, boundary):
                self._pop_until(tag)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            node = self.stack[i]
            if node.tag == tag:
                del self.stack[i:], self.tags[i:]
                return
            if node.tag in SPECIAL:
                return

    def handle_data(self, data):
        if data:
            self.current.children.append(data)


def parse_html(html: str) -> Element:
    """Parse an HTML document into an element tree under a ``#document`` root."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _escape_text(s: str) -> str:
    if not _SPECIAL_CHARS.search(s):
        return s
    s = _BAD_XML_CHARS.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\r", "&#13;")


def _escape_attr(s: str) -> str:
    return (_escape_text(s).replace('"', "&quot;").replace("\t", "&#9;")
            .replace("\n", "&#10;"))


def _xml_name(tag: str) -> str:
    return tag if _XML_NAME.match(tag) else "invalid"


class XmlText:
    """A tree as well-formed XML, from which any of its elements can be cut.

    The document root becomes ``<document>``; invalid tag names become
    ``<invalid>``; attributes whose names are not XML names are dropped.
    Every element is written once, however many cuts hold it.
    """

    def __init__(self, root: Element) -> None:
        self.parts: list[str] = []
        # Where each element begins and ends in ``parts``, in document order.
        self.begin: dict[Element, int] = {}
        self.end: dict[Element, int] = {}
        parts, begin, end = self.parts, self.begin, self.end
        stack: list = [root]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(_escape_text(item))
            elif isinstance(item, Element):
                name = "document" if item.tag == "#document" else _xml_name(item.tag)
                begin[item] = len(parts)
                parts.append(f"<{name}{self._attributes(item)}>" if item.attrs else f"<{name}>")
                stack.append((item, f"</{name}>"))
                stack.extend(reversed(item.children))
            else:
                parts.append(item[1])
                end[item[0]] = len(parts)

    @staticmethod
    def _attributes(element: Element) -> str:
        return "".join([f' {k}="{_escape_attr(v)}"' for k, v in element.attrs.items()
                        if _XML_NAME.match(k) and k != SELF_MARK])

    def cut(self, top: Element, mark: Element | None = None) -> str:
        """``top`` and its subtree; ``mark`` (if given) gets the :data:`SELF_MARK` attribute."""
        start = self.begin[top]
        parts = self.parts[start:self.end[top]]
        if mark is not None:
            at = self.begin[mark] - start
            parts[at] = f'{parts[at][:-1]} {SELF_MARK}="1">'
        return "".join(parts)


def to_xml(node: Element, mark: Element | None = None) -> str:
    """``node`` and its subtree as well-formed XML, see :class:`XmlText`."""
    return XmlText(node).cut(node, mark)


@dataclass(frozen=True)
class Selector:
    """Which elements of a page become fragments.

    ``tag`` ('*' for any) and ``attrs`` conditions ``(name, op, value)``, with
    op ``has`` (attribute present), ``eq`` (exact value), ``in`` (one of several), ``contains``
    (substring of the value) or ``word`` (one of the white-space separated
    tokens).  ``ancestor`` / ``parent`` constrain the enclosing elements;
    ``first`` keeps only the first match; ``climb`` cuts the fragment that
    many levels above the match (the match is marked with :data:`SELF_MARK`);
    ``within`` names another selector whose enclosing match number is
    reported as ``parent_pos``.  ``tag='#document'`` selects the whole page.
    With ``attr`` a match gives the value of that attribute, and nothing if it has none.
    With ``texts`` it gives plain text instead of XML: all of its text if
    no parts are named, else that of each part, joined by :data:`TEXT_SEP`.  A
    part is whatever it matches below the element, or with ``nth`` only the
    nth of the matching direct children.  A part with ``first`` is its first
    match, or :data:`NO_PART`; one of any tag must name an attribute; ``attr`` takes an attribute of that match in place
    of its text, and ``nodes`` keeps texts apart that tags part.  ``down`` goes on from
    that match, step by step, to the nth child of a tag.  Inside a part,
    :data:`TOP` is the element itself, and nothing above it counts; for a part with
    ``climb`` that is the element so many levels above.

    ``leading`` wants an element before all others of its tag in its parent.
    A ``strict`` climb may reach the whole page; a match with fewer levels above
    it gives nothing.
    """

    tag: "str | tuple[str, ...]" = "*"
    attrs: tuple = ()
    ancestor: "Selector | None" = None
    parent: "Selector | None" = None
    first: bool = False
    climb: int = 0
    within: str | None = None
    texts: "tuple[Selector, ...] | None" = None
    nth: int | None = None
    attr: str | None = None
    nodes: bool = False
    leading: bool = False
    strict: bool = False
    down: "tuple[tuple[str, int], ...]" = ()

    def matches(self, el: Element, top: Element | None = None) -> bool:
        if self.tag != "*" and el.tag != self.tag:
            if self.tag == "#top":
                return el is top
            if isinstance(self.tag, str) or el.tag not in self.tag:
                return False
        for name, op, value in self.attrs:
            got = el.attrs.get(name)
            if got is None:
                return False
            if op == "eq" and got != value:
                return False
            if op == "in" and got not in value:
                return False
            if op == "contains" and value not in got:
                return False
            if op == "word" and value not in got.split():
                return False
        if self.leading and next(c for c in el.parent.children if isinstance(c, Element) and c.tag == el.tag) is not el:
            return False
        if self.parent is not None and (el.parent is None or el is top or not self.parent.matches(el.parent, top)):
            return False
        if self.ancestor is not None:
            node = el
            while node is not None:
                node = node.parent if node is not top else None
                if node is not None and self.ancestor.matches(node, top):
                    return True
            return False
        return True


TOP = Selector("#top")


def _text_nodes(el: Element) -> list[str]:
    """The texts below ``el`` in order; texts with no tag between them are one."""
    nodes: list[list[str]] = [[]]
    stack: list = [el]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            nodes[-1].append(item)
            continue
        nodes.append([])
        if item is not None:
            stack.append(None)
            stack.extend(reversed(item.children))
    return [text for node in nodes if (text := _clean("".join(node)))]


def _clean(text: str) -> str:
    return _BAD_XML_CHARS.sub("", text) if _SPECIAL_CHARS.search(text) else text


def _by_tag(top: Element) -> dict[str, list[Element]]:
    """The elements below ``top`` by tag in document order, and those with attributes under '*'."""
    with_attrs: list[Element] = []
    below: dict[str, list[Element]] = {TOP.tag: [top], "*": with_attrs}
    stack = [c for c in reversed(top.children) if c.__class__ is Element]
    while stack:
        el = stack.pop()
        if el.tag in below:
            below[el.tag].append(el)
        else:
            below[el.tag] = [el]
        if el.attrs:
            with_attrs.append(el)
        if el.children:
            stack.extend([c for c in reversed(el.children) if c.__class__ is Element])
    return below


def _matching(sel: Selector, below: dict[str, list[Element]], top: Element | None = None) -> list[Element]:
    """What ``sel`` matches among the elements that :func:`_by_tag` found, at most one for ``first``."""
    found = below.get(sel.tag, ())
    if found and sel.attrs:
        # Most elements fail the first condition.
        name, op, value = sel.attrs[0]
        found = [el for el in found if el.attrs.get(name) == value] if op == "eq" else [el for el in found if name in el.attrs]
    if sel.first:
        return next(([el] for el in found if sel.matches(el, top)), [])
    return [el for el in found if sel.matches(el, top)]


def _part_text(top: Element, part: Selector, below: dict[str, list[Element]]) -> str:
    """Text of everything that ``part`` matches below ``top``, each text once."""
    matched = _matching(part, below, top)
    if part.first:
        el = matched[0] if matched else None
        for tag, n in part.down:
            el = el and _nth_child(el, tag, n)
        text = None if el is None else el.text() if part.attr is None else el.attrs.get(part.attr)
        return NO_PART if text is None else _clean(text)
    found: list[Element] = []
    for el in matched:
        if not (found and _inside(el, found[-1])):
            found.append(el)
    return NODE_SEP.join([text for el in found for text in _text_nodes(el)]) if part.nodes \
        else _clean("".join([el.text() for el in found]))


def _nth_child(el: Element, tag: str, n: int) -> Element | None:
    same = [c for c in el.children if c.__class__ is Element and c.tag == tag]
    return same[n - 1] if len(same) >= n else None


def _above(el: Element, levels: int, strict: bool = False) -> Element | None:
    """The element ``levels`` above, or the topmost of the page; if ``strict``, the page itself counts, and then None."""
    for _ in range(levels):
        if strict:
            el = el and el.parent
        elif el.parent is not None and el.parent.tag != "#document":
            el = el.parent
    return el


def _inside(el: Element, other: Element) -> bool:
    node = el.parent
    while node is not None and node is not other:
        node = node.parent
    return node is not None


def _texts(top: Element, parts: tuple[Selector, ...], page: dict[str, list[Element]]) -> str:
    if not parts:
        return _clean(top.text())
    # Where parts are looked for, by the levels above the match; ``page`` holds all elements of the page.
    bases = {0: (top, page)} if top.tag == "#document" else {}
    texts = []
    for part in parts:
        if part.nth:
            same = [c for c in top.children if c.__class__ is Element and part.matches(c)]
            texts.append(_clean("".join([c.text() for c in same[part.nth - 1:part.nth]])))
            continue
        if part.climb not in bases:
            base = _above(top, part.climb)
            bases[part.climb] = base, _by_tag(base)
        texts.append(_part_text(bases[part.climb][0], part, bases[part.climb][1]))
    return TEXT_SEP.join(texts)


def select(root: Element, selectors: dict[str, Selector]) -> list[tuple[str, int, int | None, str]]:
    """Match every selector in one pass; return ``(name, pos, parent_pos, xml)`` rows.

    ``xml`` holds plain text for selectors with ``texts``.

    ``pos`` is 1-based in document order per selector, counted within the
    enclosing ``within`` match when the selector names one.
    """
    # A page that is wanted whole is written once for all cuts.
    page = XmlText(root) if any(s.tag == "#document" and s.texts is None for s in selectors.values()) else None
    page_elements = {**_by_tag(root), "#document": [root]}
    matched = {name: _matching(sel, page_elements) for name, sel in selectors.items()}
    index = {name: {id(el): i for i, el in enumerate(matched[name], 1)}
             for name in {sel.within for sel in selectors.values()} if name is not None}
    rows: list[tuple[str, int, int | None, str]] = []
    for name, sel in selectors.items():
        counters: dict[int | None, int] = {}
        for el in matched[name]:
            parent_pos = None
            if sel.within is not None:
                owner = index[sel.within]
                node = el.parent
                while node is not None and id(node) not in owner:
                    node = node.parent
                parent_pos = owner.get(id(node)) if node is not None else None
            pos = counters[parent_pos] = counters.get(parent_pos, 0) + 1
            top = _above(el, sel.climb, sel.strict)
            if top is None:
                continue
            if sel.attr is not None:
                if sel.attr in el.attrs:
                    rows.append((name, pos, parent_pos, _clean(el.attrs[sel.attr])))
            elif sel.texts is not None:
                rows.append((name, pos, parent_pos, _texts(top, sel.texts, page_elements)))
            else:
                rows.append((name, pos, parent_pos, (page or XmlText(top)).cut(top, el if sel.climb else None)))
    return rows
