"""Parse HTML into a tree of visible content, tolerating malformed markup as browsers do."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from html import unescape
from itertools import count
from typing import NamedTuple

from halfstar.llm.html_styles import StyleSheet

# Tags grouped by their parsing and display behaviour in the HTML standard.
VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = set(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title "
    "video".split()
)
HIDDEN_SVG_TAGS = {"defs", "desc", "metadata", "symbol"}
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = (
    SPACED_BLOCK_TAGS
    | TABLE_PART_TAGS
    | set(
        "address article aside center dd details dialog div dt fieldset figcaption footer form "
        "header hgroup legend li main nav search section summary".split()
    )
)
# Scope boundaries: a tag inside one of these does not close elements outside it.
SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to (open tags it implicitly closes, boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, (SCOPE_TAGS | BLOCK_TAGS) - HEADING_TAGS)
    ),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (TABLE_PART_TAGS, {"table"})
    ),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | = )*+) (?:>|\Z)
          | !--(?: -?> | .*?(?:--!?>|\Z) )
          | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_EMPTY_STYLE_SHEET = StyleSheet()


class Element(NamedTuple):
    """A tree node. ``style`` holds declared CSS properties; ``children`` holds elements and text."""

    tag: str
    attributes: dict[str, str]
    style: dict[str, str]
    children: list
    serial: int = 0
    is_displayed: bool = True
    is_visible: bool = True


def build_tree(html: str) -> Element:
    """Parse a page into a tree of displayed elements and visible text. Accepts any string."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    root, css_sources = _parse(html, _EMPTY_STYLE_SHEET)
    # A style sheet also applies to the elements before it, so it requires a second pass.
    style_sheet = StyleSheet(css_sources)
    return _parse(html, style_sheet)[0] if style_sheet else root


def _parse(html: str, style_sheet: StyleSheet) -> tuple[Element, list[str]]:
    """Parse ``html`` with ``style_sheet`` applied, and return the root and the embedded CSS sources."""
    builder, offset = _TreeBuilder(style_sheet), 0
    while markup := _MARKUP.search(html, offset):
        if markup.start() > offset:
            builder.text(_unescape_entities(html[offset : markup.start()]))
        offset = markup.end()
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        raw_attributes = markup[3]
        if is_end_tag:
            builder.end(tag)
        elif tag and builder.start(tag, raw_attributes) and tag in RAW_TEXT_TAGS:
            end_tag_match = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                html, offset
            )
            raw_text = html[offset : end_tag_match.start()]
            offset = end_tag_match.start()
            builder.text(
                _unescape_entities(raw_text) if tag == "textarea" else raw_text
            )
    builder.text(_unescape_entities(html[offset:]))
    return builder.root, builder.sheet_sources


def _unescape_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Maintains the stack of open elements and inserts implied start and end tags."""

    def __init__(self, style_sheet: StyleSheet) -> None:
        self.root = Element("html", {}, {}, [])
        self.sheet_sources: list[str] = []
        self._sheet = style_sheet
        self._stack = [self.root]
        self._serials = count(1)
        # Serial numbers of open elements, indexed by tag to avoid linear scans of the stack.
        self._open: defaultdict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.tag == "style" and not self._open["template"]:
            is_unconditional = parent.attributes.get("media", "").strip().lower() in (
                "",
                "all",
                "screen",
            )
            self.sheet_sources.append(
                text if is_unconditional else f"@media {{{text}}}"
            )
        elif text and parent.is_displayed and parent.is_visible:
            self._append(text)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether the element remains open."""
        if tag in ("html", "head") or (tag == "body" and self._open["body"]):
            return False
        if tag in TABLE_PART_TAGS and not self._open["table"]:
            self.start("table")
        if tag in BLOCK_TAGS:
            self._close(("p",), SCOPE_TAGS)
        if tag in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[tag]):
                pass
        if tag in CELL_TAGS and not self._find(("tr",), {"table"}):
            self.start("tr")

        element = self._element(tag, raw_attributes)
        if element.is_displayed:
            self._append(element)
        is_foreign = tag in ("svg", "math") or self._open["svg"] or self._open["math"]
        if tag in VOID_TAGS or (is_foreign and raw_attributes.endswith("/")):
            return False
        self._stack.append(element)
        self._open[tag].append(element.serial)
        return True

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        if tag == "br":
            self.start(tag)
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close((tag,), {"table", "template"})
        elif tag in BLOCK_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        elif tag in HIDDEN_TAGS or tag in SCOPE_TAGS:
            self._close((tag,), ())
        elif tag != "body" and not self._close((tag,), BLOCK_TAGS):
            self._lift_out(tag)

    def _element(self, tag: str, raw_attributes: str) -> Element:
        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {
            name.lower(): _unescape_entities("".join(value)) for name, *value in matches
        }
        style = self._sheet.style(tag, attributes)
        parent = self._stack[-1]
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or style.get("display") == "none"
            or style.get("opacity") in ("0", "0.0", "0%")
            or (tag == "dialog" and "open" not in attributes)
            or (tag in HIDDEN_SVG_TAGS and self._open["svg"])
        )
        inherited_visibility = "visible" if parent.is_visible else "hidden"
        is_visible = style.get("visibility", inherited_visibility) not in (
            "hidden",
            "collapse",
        )
        is_displayed = parent.is_displayed and not is_hidden
        return Element(
            tag, attributes, style, [], next(self._serials), is_displayed, is_visible
        )

    def _append(self, child: Element | str) -> None:
        self._stack[-1].children.append(child)

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the stack depth of the innermost open element in ``tags``, or 0 if none is in scope.

        An element is out of scope if one of ``boundary_tags`` is open inside it.
        """
        if self._stack[-1].tag in tags:
            return len(self._stack) - 1
        serial = self._innermost(tags)
        if not serial or serial < self._innermost(boundary_tags):
            return 0
        return bisect_left(self._stack, serial, key=lambda element: element.serial)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [0, *[serials[-1] for serials in map(self._open.get, tags) if serials]]
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        depth = self._find(tags, boundary_tags)
        while 0 < depth < len(self._stack):
            self._open[self._stack.pop().tag].pop()
        return depth > 0

    def _lift_out(self, tag: str) -> None:
        """Close a misnested inline element without closing the blocks opened inside it."""
        if depth := self._find((tag,), SCOPE_TAGS):
            self._open[self._stack.pop(depth).tag].pop()
