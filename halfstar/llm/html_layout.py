"""Extract all visible text from web pages, laid out as a text browser would render it."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from halfstar.llm.columns import map_texts
from halfstar.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    build_tree,
)
from halfstar.llm.text_boxes import Box, Cell, render_box, layout_table

# Default CSS ``display`` value for each tag, used unless a style overrides it.
DEFAULT_DISPLAY_BY_TAG = {
    **dict.fromkeys([*BLOCK_TAGS, "option"], "block"),
    **dict.fromkeys(CELL_TAGS, "table-cell"),
    "tr": "table-row",
}
PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
INDENTED_TAGS = {"blockquote", "dd"}
NON_TEXT_INPUT_TYPES = set(
    "checkbox color file hidden image password radio range".split()
)
# Padding for indentation and alignment can grow quadratically with page size, so it is capped.
MAX_PADDING_PER_CHAR = 10
# Roman numerals and their values.
ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}
_REPEATED_SPACES = re.compile(r"  +")
_WHITESPACE_CHARS = "\t\n\f\r"


def extract_visible_text(html: Column | str) -> Column:
    """Extract a page's visible text, preserving paragraph breaks, lists and table alignment.

    Excludes scripts, styles, comments, the title, and elements hidden by an attribute, an inline
    style or a simple rule in the page's embedded style sheets. Everything else is kept, including
    navigation, buttons and collapsed details. Malformed markup is repaired rather than rejected,
    and there is no limit on length, depth or width. The widest gaps are narrowed only if padding
    would exceed ten times the length of the source. Null or empty HTML returns an empty string.
    Duplicate rows get the same result, other columns are ignored, and an empty DataFrame stays empty.
    """
    return map_texts(
        html, lambda pages: pa.array(map(render, pages.to_pylist())), "string"
    )


def render(html: str) -> str:
    """Render a single page as text. See ``extract_visible_text`` for the rules."""
    page_canvas = _Canvas()
    # Keep an explicit stack of generators, one per open element, to avoid the recursion limit.
    stack = [_render_element(build_tree(html), page_canvas, "normal")]
    while stack:
        for node, canvas, white_space in stack[-1]:
            if isinstance(node, Element):
                stack.append(_render_element(node, canvas, white_space))
                break
            canvas.write(node, white_space)
        else:
            stack.pop()
    return render_box(page_canvas.finished(), MAX_PADDING_PER_CHAR * len(html))


@dataclass
class _ListCounter:
    """Tracks the next number in an ordered list. ``kind`` is the list's ``type``: 1, a, A, i or I."""

    number: int
    step: int
    kind: str


class _Table(NamedTuple):
    """The accumulated rows of an open table, and the ``white-space`` value its cells inherit."""

    rows: list[list[Cell]]
    spacing: str


class _Canvas:
    """Layout state for a page or table cell, including the current line. Block margins collapse."""

    def __init__(self) -> None:
        self.indent = 0
        # Pending (column, marker) pairs for open list items that have not emitted a line yet.
        self.markers: list[tuple[int, str]] = []
        # One counter per open list; None for unordered lists.
        self.numbers: list[_ListCounter | None] = []
        self.tables: list[_Table] = []
        self._box = Box()
        self._line: list[str] = []
        self._implied_table: _Table | None = None
        self._n_blank_lines, self._wants_blank = 0, False

    def write(self, text: str, white_space: str) -> None:
        preserve_newlines = white_space.startswith(("pre", "break"))
        for index, segment in enumerate(
            text.split("\n") if preserve_newlines else [text]
        ):
            if index:
                self.break_line()
            if not preserve_newlines or white_space == "pre-line":
                segment = self._collapsed(segment)
            if segment:
                self._end_implied_table()
                self._line.append(segment)

    def break_line(self) -> None:
        self._end_implied_table()
        if text := "".join(self._line).replace("\xa0", " ").rstrip(" "):
            self._put(text)
        else:
            self._n_blank_lines += 1
        self._line = []

    def break_block(self, has_margin: bool = False) -> None:
        self._end_implied_table()
        if self._line:
            self.break_line()
        self._wants_blank |= has_margin

    def table(self, white_space: str) -> _Table:
        """Return the open table. Orphan rows and cells form an implied one until other content follows."""
        if not self.tables and not self._implied_table:
            self.break_block()
            self._implied_table = _Table([[]], white_space)
        return self._implied_table or self.tables[-1]

    def put_table(self, table: _Table) -> None:
        if (box := layout_table(table.rows)).height:
            self._put(box)

    def finished(self) -> Box:
        self.break_block()
        return self._box

    def _collapsed(self, text: str) -> str:
        for character in _WHITESPACE_CHARS:
            text = text.replace(character, " ")
        text = _REPEATED_SPACES.sub(" ", text) if "  " in text else text
        return (
            text
            if self._line and not self._line[-1].endswith(" ")
            else text.lstrip(" ")
        )

    def _end_implied_table(self) -> None:
        if self._implied_table:
            self.put_table(self._implied_table)
            self._implied_table = None

    def _put(self, content: str | Box) -> None:
        line_index = self._box.height and self._box.height + max(
            self._n_blank_lines, self._wants_blank
        )
        for column, fragment in (*self.markers, (self.indent, content)):
            self._box.put(line_index, column, fragment)
        self.markers, self._n_blank_lines, self._wants_blank = [], 0, False


# The child nodes to render next, each with its canvas and ``white-space`` value.
_RenderSteps = Iterator[tuple[Element | str, _Canvas, str]]


def _render_element(
    element: Element, canvas: _Canvas, white_space: str
) -> _RenderSteps:
    tag, style = element.tag, element.style
    display = (
        "table"
        if tag == "table"
        else style.get("display", DEFAULT_DISPLAY_BY_TAG.get(tag, "inline"))
    )
    if display == "table-cell":
        white_space = canvas.table(white_space).spacing
    white_space = style.get(
        "white-space", "pre" if tag in PREFORMATTED_TAGS else white_space
    )

    if tag == "br":
        canvas.break_line()
    elif display == "table-cell":
        yield from _render_cell(
            element, canvas.table(white_space).rows[-1], white_space
        )
    elif display == "table-row":
        canvas.table(white_space).rows.append([])
        yield from _render_children(element, canvas, white_space)
        canvas.write(" ", "normal")
    elif display.startswith(("inline", "contents")) and display != "inline-table":
        yield from _render_children(element, canvas, white_space)
    else:
        yield from _render_block(
            element, canvas, white_space, is_table=display.endswith("table")
        )


def _render_children(
    element: Element, canvas: _Canvas, white_space: str
) -> _RenderSteps:
    children = element.children
    if element.tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    elif element.tag == "input" and (label := _get_control_label(element)):
        children = [f" {label} "]
    return ((child, canvas, white_space) for child in children)


def _get_control_label(control: Element) -> str | None:
    """Return the value or placeholder displayed by a button or text field, if any."""
    attributes = control.attributes
    has_text = (
        control.is_visible
        and attributes.get("type", "").lower() not in NON_TEXT_INPUT_TYPES
    )
    return (
        attributes.get("value") or attributes.get("placeholder") if has_text else None
    )


def _render_block(
    element: Element, canvas: _Canvas, white_space: str, is_table: bool
) -> _RenderSteps:
    tag, parent_indent = element.tag, canvas.indent
    has_margin = tag in SPACED_BLOCK_TAGS and not (tag in LIST_TAGS and canvas.numbers)
    canvas.break_block(has_margin)
    if tag == "li":
        canvas.markers.append((parent_indent, _format_list_marker(element, canvas)))
    canvas.indent += (
        len(canvas.markers[-1][1]) if tag == "li" else 2 * (tag in INDENTED_TAGS)
    )
    if tag in LIST_TAGS:
        canvas.numbers.append(_create_list_counter(element) if tag == "ol" else None)

    if is_table:
        # The caption and any content outside the cells are rendered above the table.
        canvas.tables.append(_Table([[]], white_space))
        yield from _render_children(element, canvas, "normal")
        canvas.break_block()
        canvas.put_table(canvas.tables.pop())
    else:
        yield from _render_children(element, canvas, white_space)

    canvas.break_block(has_margin)
    canvas.indent = parent_indent
    if tag == "li":
        del canvas.markers[-1:]
    elif tag in LIST_TAGS:
        canvas.numbers.pop()


def _render_cell(cell: Element, row: list[Cell], white_space: str) -> _RenderSteps:
    canvas = _Canvas()
    yield from _render_children(cell, canvas, white_space)
    spans = (max(_number(cell, name, 1), 1) for name in ("colspan", "rowspan"))
    alignment = cell.style.get("text-align", cell.attributes.get("align", "")).lower()
    row.append(Cell(canvas.finished().measured(), *spans, alignment))


def _number(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _create_list_counter(list_element: Element) -> _ListCounter:
    list_type = list_element.attributes.get("type", "1")
    if "reversed" not in list_element.attributes:
        return _ListCounter(_number(list_element, "start", 1), 1, list_type)
    n_items = sum(
        isinstance(child, Element) and child.tag == "li"
        for child in list_element.children
    )
    return _ListCounter(_number(list_element, "start", n_items), -1, list_type)


def _format_list_marker(item: Element, canvas: _Canvas) -> str:
    counter = canvas.numbers[-1] if canvas.numbers else None
    if counter is None:
        return "* "
    number = _number(item, "value", counter.number)
    counter.number = number + counter.step
    return f"{_spelled(number, item.attributes.get('type', counter.kind))}. "


def _spelled(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per ``list_type``, falling back to digits."""
    label, remaining = "", number
    if list_type in ("a", "A"):
        while remaining > 0:
            remaining, letter_index = divmod(remaining - 1, len(ascii_lowercase))
            label = ascii_lowercase[letter_index] + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            count, remaining = divmod(remaining, value)
            label += numeral * count
    return (label.upper() if list_type.isupper() else label) or str(number)
