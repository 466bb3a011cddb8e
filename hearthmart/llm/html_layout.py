"""Render a box tree as lines of text, with block spacing, indented lists and aligned table columns."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

from hearthmart.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Box,
    PreformattedText,
)

# Blocks that browsers give a vertical margin, rendered here as a blank line.
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
_INDENTS = {"blockquote": "    ", "dd": "    "}
_COLUMN_GAP = 2

# Text beyond these widths overflows without truncation, so one long cell doesn't pad every row of its table.
_MAX_ALIGNED_CELL_WIDTH = 80
_MAX_ALIGNED_ROW_WIDTH = 1000

# Span limits defined by the HTML standard.
_MAX_COLSPAN, _MAX_ROWSPAN = 1000, 65534

_WHITE_SPACE = re.compile(r"[ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")


class _TextFlow:
    """Line buffer for one column of text. Adjacent margins collapse; leading and trailing margins are dropped."""

    def __init__(self, is_in_item: bool = False):
        self.lines: list[str] = []
        self.is_in_item = is_in_item
        self._pieces: list[str] = []
        self._wants_space = self._wants_margin = False

    def write(self, text: str) -> None:
        if isinstance(text, PreformattedText):
            *complete_lines, last_line = text.split("\n")
            for line in complete_lines:
                self._add(line)
                self.break_line()
            self._add(last_line)
            return
        if "  " in text or not text.isprintable():
            text = _WHITE_SPACE.sub(" ", text)
        self._wants_space |= text.startswith(" ")
        self._add(text.strip(" "))
        self._wants_space |= text.endswith(" ")

    def _add(self, text: str) -> None:
        if text:
            self._pieces.append(
                f" {text}" if self._wants_space and self._pieces else text
            )
            self._wants_space = False

    def break_line(self) -> None:
        self.add_lines(["".join(self._pieces).replace("\xa0", " ").rstrip(" ")])
        self._pieces = []

    def end_block(self, has_margin: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._wants_margin |= has_margin

    def add_lines(self, lines: list[str], first_prefix: str = "") -> None:
        if not lines or not (self.lines or any(lines)):
            return
        if self._wants_margin and self.lines and self.lines[-1] and lines[0]:
            self.lines.append("")
        self._wants_margin, indent = False, " " * len(first_prefix)
        self.lines.append(first_prefix + lines[0])
        self.lines += [line and indent + line for line in lines[1:]]

    def finished(self) -> list[str]:
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _get_int_attribute(box: Box, name: str, default: int) -> int:
    match = _NUMBER.match(box.attributes.get(name, ""))
    return int(match[1]) if match else default


class _ListMarkers:
    """Generates the bullets or numbers for a list's items."""

    def __init__(self, box: Box):
        self._step = 0 if box.tag != "ol" else -1 if "reversed" in box.attributes else 1
        start = (
            sum(isinstance(child, Box) and child.tag == "li" for child in box.children)
            if self._step < 0
            else 1
        )
        self._next = _get_int_attribute(box, "start", start)

    def of(self, item: Box) -> str:
        if not self._step:
            return "- "
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. "


def render_lines(box: Box, is_in_item: bool = False) -> list[str]:
    """Render the content of ``box`` as lines in a new text flow."""
    flow = _TextFlow(is_in_item)
    _lay_out(box, flow, _ListMarkers(box))
    return flow.finished()


def _lay_out(box: Box, flow: _TextFlow, markers: _ListMarkers) -> None:
    for child in box.children:
        if isinstance(child, str):
            flow.write(child)
            continue
        if child.tag == "br":
            flow.break_line()
            continue
        has_margin = child.tag in _MARGIN_TAGS and not (
            flow.is_in_item and child.tag in LIST_TAGS
        )
        flow.end_block(has_margin)
        if child.tag == "table":
            flow.add_lines(_render_table(child))
        elif child.tag == "li":
            flow.add_lines(render_lines(child, is_in_item=True), markers.of(child))
        elif child.tag in _INDENTS:
            flow.add_lines(render_lines(child), _INDENTS[child.tag])
        else:
            _lay_out(
                child, flow, _ListMarkers(child) if child.tag in LIST_TAGS else markers
            )
        flow.end_block(has_margin)


class _Cell(NamedTuple):
    first_column: int
    stop_column: int
    lines: list[str]


def _width(line: str) -> int:
    """Return the display width of ``line``, counting combining marks as 0 and wide characters as 2."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _extract_cells(box: Box, rows: list[list[Box]]) -> Box:
    """Collect the cells under ``box`` into ``rows`` and return the rest, which browsers render before the table."""
    remainder = Box("div")
    if box.tag == "tr":
        rows.append([])
    for child in sorted(
        box.children, key=lambda child: isinstance(child, Box) and child.tag == "tfoot"
    ):
        if isinstance(child, str) or child.tag in ("br", "caption", "table"):
            remainder.children.append(child)
        elif child.tag in CELL_TAGS and rows:
            rows[-1].append(child)
        else:
            remainder.children.append(_extract_cells(child, rows))
    return remainder


def _assign_columns(rows: list[list[Box]]) -> Iterator[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by a rowspan from an earlier row."""
    spanned_until: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for box in row:
            while spanned_until.get(column, 0) > row_index:
                column += 1
            stop = column + min(
                max(_get_int_attribute(box, "colspan", 1), 1), _MAX_COLSPAN
            )
            if (rowspan := _get_int_attribute(box, "rowspan", 1) or _MAX_ROWSPAN) > 1:
                spanned_until |= dict.fromkeys(
                    range(column, min(stop, _MAX_ALIGNED_ROW_WIDTH)),
                    row_index + rowspan,
                )
            if lines := render_lines(box):
                cells.append(_Cell(column, stop, lines))
            column = stop
        yield cells


def _column_starts(cells: list[_Cell]) -> dict[int, int]:
    """Compute each column's start offset so that every cell fits within the columns it spans."""
    cells_by_stop = {
        boundary: []
        for boundary in sorted({boundary for cell in cells for boundary in cell[:2]})
    }
    for cell in cells:
        cells_by_stop[cell.stop_column].append(cell)
    starts, position = {}, 0
    for boundary, ending_cells in cells_by_stop.items():
        for cell in ending_cells:
            width = min(
                max(_width(line[: 2 * _MAX_ALIGNED_CELL_WIDTH]) for line in cell.lines),
                _MAX_ALIGNED_CELL_WIDTH,
            )
            position = max(position, starts[cell.first_column] + width + _COLUMN_GAP)
        starts[boundary] = min(position, _MAX_ALIGNED_ROW_WIDTH)
    return starts


def _render_table(table: Box) -> list[str]:
    rows: list[list[Box]] = []
    lines = render_lines(_extract_cells(table, rows))
    grid = list(_assign_columns(rows))
    starts = _column_starts([cell for row in grid for cell in row])
    for row in grid:
        line_index = 0
        while row := [cell for cell in row if len(cell.lines) > line_index]:
            pieces, position = [], 0
            for cell in row:
                if text := cell.lines[line_index]:
                    position += _width(pieces[-1]) if pieces else 0
                    pieces.append(
                        " "
                        * max(
                            starts[cell.first_column] - position,
                            _COLUMN_GAP * bool(pieces),
                        )
                        + text
                    )
            lines.append("".join(pieces))
            line_index += 1
    return lines
