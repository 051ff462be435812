"""Layout and rendering of text lines and tables on a character grid.

Layout only computes sizes and relative positions, and the page is rendered once at the end. The
cost is therefore proportional to the text size, however deeply lists and tables are nested.
"""

import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

COLUMN_GAP = 2
# Left padding for each alignment, in halves of the cell's unused width.
_ALIGNMENT_HALF_STEPS = {"center": 1, "right": 2}


@dataclass(slots=True)
class Box:
    """A container of text lines and nested boxes, each with its starting line and column."""

    items: list[tuple[int, int, "str | Box"]] = field(default_factory=list)
    height: int = 0
    width: int = 0

    def put(self, line: int, column: int, content: "str | Box") -> None:
        """Add a line of text, or a box that has been measured."""
        self.items.append((line, column, content))
        self.height = max(
            self.height, line + (1 if isinstance(content, str) else content.height)
        )

    def measured(self) -> "Box":
        """Set ``width`` and return the box. The width is only needed to place content beside it."""
        self.width = max(
            [0, *(column + _width(content) for _, column, content in self.items)]
        )
        return self


class Cell(NamedTuple):
    """A table cell: a measured box with column and row spans. ``alignment`` may be center or right."""

    box: Box
    n_columns: int
    n_rows: int
    alignment: str


def layout_table(rows: list[list[Cell]]) -> Box:
    """Lay out cells in columns sized to their widest content. Empty rows take up no lines."""
    placements = list(_assign_grid_positions(rows))
    column_offsets = {0: 0}
    max_offset = 0
    for _, start, end, cell in sorted(placements, key=lambda placement: placement[2]):
        if cell.box.height:
            max_offset = max(
                max_offset, column_offsets[start] + cell.box.width + COLUMN_GAP
            )
        column_offsets[end] = max_offset

    table, row_offsets = Box(), {}
    for row, start, end, cell in placements:
        top = row_offsets.setdefault(row, table.height)
        cell_width, half_steps = column_offsets[end] - column_offsets[
            start
        ] - COLUMN_GAP, _ALIGNMENT_HALF_STEPS.get(cell.alignment, 0)
        # Align each line as a whole so that a list marker shifts together with its text.
        line_ends = {
            line: offset + _width(content)
            for line, offset, content in cell.box.items
            if half_steps
        }
        for line, column, content in cell.box.items:
            padding = half_steps and (cell_width - line_ends[line]) * half_steps // 2
            table.put(top + line, column_offsets[start] + padding + column, content)
    return table.measured()


def render_box(page: Box, max_padding: int) -> str:
    """Render a box as text, narrowing the widest gaps if total padding would exceed ``max_padding``."""
    fragments, stack = [], [(0, 0, page)]
    while stack:
        top, left, box = stack.pop()
        for line, column, content in box.items:
            item = top + line, left + column, content
            (fragments if isinstance(content, str) else stack).append(item)
    fragments.sort()

    line_breaks, gaps = [], []
    for (prev_line, prev_column, prev_text), (line, column, _) in pairwise(
        [(0, 0, ""), *fragments]
    ):
        line_breaks.append(line - prev_line)
        gaps.append(
            column if line > prev_line else column - prev_column - _width(prev_text)
        )
    max_gap = _max_gap_within_budget(gaps, max_padding)
    return "".join(
        "\n" * n_breaks + " " * min(gap, max_gap) + text
        for n_breaks, gap, (_, _, text) in zip(line_breaks, gaps, fragments)
    )


def _max_gap_within_budget(gaps: list[int], max_padding: int) -> int:
    def total_padding(max_gap: int) -> int:
        return sum(min(gap, max_gap) for gap in gaps)

    if sum(gaps) <= max_padding:
        return max_padding
    return (
        bisect_right(
            range(max(gaps)), max_padding, lo=COLUMN_GAP + 1, key=total_padding
        )
        - 1
    )


def _assign_grid_positions(
    rows: list[list[Cell]],
) -> Iterator[tuple[int, int, int, Cell]]:
    """Yield ``(row, start column, end column, cell)``, truncating colspans that overlap a rowspan."""
    # Sorted boundaries of the column ranges occupied by rowspans, and those that expire at each row.
    boundaries = []
    expiring_by_row = defaultdict(list)

    def toggle_boundary(boundary: int) -> None:
        i = bisect_left(boundaries, boundary)
        boundaries[i : i + 1] = (
            []
            if boundaries[i : i + 1] == [boundary]
            else [boundary, *boundaries[i : i + 1]]
        )

    for row_idx, row in enumerate(rows):
        for boundary in expiring_by_row.pop(row_idx, ()):
            toggle_boundary(boundary)
        end = 0
        for cell in row:
            i = bisect_right(boundaries, end)
            start, i = (boundaries[i], i + 1) if i % 2 else (end, i)
            end = min([start + cell.n_columns, *boundaries[i : i + 1]])
            yield row_idx, start, end, cell
            for boundary in (start, end) if cell.n_rows > 1 else ():
                toggle_boundary(boundary)
                expiring_by_row[row_idx + cell.n_rows].append(boundary)


def _width(content: str | Box) -> int:
    """Return the terminal display width: 2 per wide character, 0 per combining character."""
    if isinstance(content, Box):
        return content.width
    if content.isascii():
        return len(content)
    base_chars = (
        character for character in content if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in ("W", "F"))
        for character in base_chars
    )
