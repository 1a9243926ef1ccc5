"""Extract the visible text of web pages, laid out as in a text browser.

Paragraphs are separated by a blank line and other blocks by a line break. Lists get markers and hanging
indents, and table cells are padded into columns. All visible text is preserved, including boilerplate
such as menus and footers.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwatch.llm.arrays import split_batches
from cohortwatch.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
)

INDENT = "  "
COLUMN_GAP = 2
# Maximum colspan allowed by the HTML standard.
MAX_COLUMN_SPAN = 1000
SPACES = re.compile("  +")

# A layout task that yields subtasks to complete before it resumes. Tasks run on an explicit stack, so deeply nested
# pages need no recursion.
Work = Generator["Work", None, None]


@dataclass(frozen=True)
class PaddingLimits:
    """Limits on whitespace added by the layout. Text and markers are never truncated; `math.inf` disables a limit.

    Attributes:
        column_width: Maximum padded column width. Wider cells overflow instead of widening every other row.
        indent: Offset at which nested lists and block quotes stop adding indentation. Without this limit, output
            grows quadratically with page size when those elements are never closed.
    """

    column_width: float = 80
    indent: float = 200


def extract_text(
    pages_df: DataFrame, padding: PaddingLimits = PaddingLimits()
) -> DataFrame:
    """Render each page's `html` as text, returning `page_id`, `url`, `text` and `n_chars`.

    Malformed and deeply nested markup is accepted; a page needs about 50 times its size in memory. Null pages and
    pages with no visible content produce empty text. Embedded style sheets are evaluated for a desktop screen (see
    `html_style`); external resources are not fetched, and scripts are not run.
    Null and duplicate IDs are passed through, extra columns are ignored, and empty input produces empty output.
    """

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text = pa.array(
                [render(html, padding) for html in batch["html"].to_pylist()],
                pa.string(),
            )
            yield batch.select(["page_id", "url"]).append_column("text", text)

    typed_df = pages_df.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "CAST(url AS STRING) AS url",
        "coalesce(CAST(html AS STRING), '') AS html",
    )
    text_df = typed_df.mapInArrow(
        render_batches, "page_id long, url string, text string"
    )
    return text_df.selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars")


def render(html: str, padding: PaddingLimits = PaddingLimits()) -> str:
    """Return the visible text of a single page."""
    flow = _TextFlow(padding)
    stack = [_lay_out_box(build_tree(html), _InheritedStyle(), flow)]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    return "\n".join(flow.lines)


class _InheritedStyle(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False

    def within(self, element: Element) -> _InheritedStyle:
        if not element.style and element.tag not in PREFORMATTED_TAGS:
            return self
        visibility = element.style.get("visibility")
        white_space = element.style.get("white-space")
        return self._replace(
            visible=visibility == "visible"
            or (self.visible and visibility not in ("hidden", "collapse")),
            preformatted=(
                white_space.startswith("pre")
                if white_space
                else self.preformatted or element.tag in PREFORMATTED_TAGS
            ),
        )


class _TextFlow:
    """A buffer of rendered lines. Adjacent block margins collapse to the largest."""

    def __init__(self, padding: PaddingLimits):
        self.padding = padding
        self.lines: list[str] = []
        self._words: list[str] = []
        self._space = self._margin = False
        # Indent widths of the open boxes, and pending markers for those that have not emitted a line yet.
        self._indents, self._markers = [0], []

    @contextmanager
    def box(self, marker: str) -> Iterator[None]:
        """Open a box with a hanging indent after `marker`, trimming leading and trailing blank lines."""
        self.end_block()
        can_indent = self._indents[-1] < self.padding.indent
        self._indents.append(self._indents[-1] + len(marker) * can_indent)
        self._markers.append(marker if can_indent else marker.lstrip())
        yield
        self.end_block()
        self._indents.pop()
        if self._markers:
            self._markers.pop()
            return
        self._margin = False
        while not self.lines[-1]:
            self.lines.pop()

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_index, line in enumerate(text.split("\n")):
                if line_index:
                    self.break_line()
                self._append(line)
            return
        text = SPACES.sub(
            " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        )
        self._space |= text.startswith(" ")
        self._append(text.strip(" "))
        self._space |= text.endswith(" ")

    def break_line(self) -> None:
        line, self._words = "".join(self._words).replace("\xa0", " ").rstrip(" "), []
        self.add_lines([line])

    def end_block(self, has_margin: bool = False) -> None:
        if self._words:
            self.break_line()
        self._margin |= has_margin and not self._markers

    def add_lines(self, lines: list[str]) -> None:
        if not lines or (self._markers and not lines[0]):
            return
        if self._margin and self.lines[-1] and lines[0]:
            self.lines.append("")
        first_line_prefix = " " * self._indents[-1 - len(self._markers)] + "".join(
            self._markers
        )
        indent = " " * self._indents[-1]
        self.lines.append(lines[0] and first_line_prefix + lines[0])
        self.lines += (
            [line and indent + line for line in lines[1:]] if indent else lines[1:]
        )
        self._margin, self._markers = False, []

    def _append(self, text: str) -> None:
        if text:
            self._words.append(f" {text}" if self._space and self._words else text)
            self._space = False


def _lay_out_box(
    element: Element, inherited: _InheritedStyle, flow: _TextFlow, marker: str = ""
) -> Work:
    with flow.box(marker):
        yield _lay_out_children(element, inherited, flow)


def _lay_out_children(
    parent: Element, inherited: _InheritedStyle, flow: _TextFlow
) -> Work:
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = _get_child_elements(parent, {"summary"})[:1]
    step = -1 if "reversed" in parent.attributes else 1
    item_number = _parse_int_attribute(
        parent, "start", 1 if step > 0 else len(_get_child_elements(parent, {"li"}))
    )
    for child in children:
        if isinstance(child, str):
            flow.write(child if inherited.visible else " ", inherited.preformatted)
        elif child.tag == "br":
            flow.break_line()
        elif child.tag == "li":
            item_number = _parse_int_attribute(child, "value", item_number)
            marker = f"{item_number}. " if parent.tag == "ol" else "- "
            yield _lay_out_box(
                child, inherited.within(child)._replace(in_list=True), flow, marker
            )
            item_number += step
        else:
            yield (_lay_out_block if _is_block(child) else _lay_out_children)(
                child, inherited.within(child), flow
            )


def _is_block(element: Element) -> bool:
    tag = element.tag
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return tag == "table"
    return (
        tag in BLOCK_TAGS
        or tag in ("option", "tr", "td", "th")
        or display in ("block", "flex", "grid", "list-item")
    )


def _lay_out_block(
    element: Element, inherited: _InheritedStyle, flow: _TextFlow
) -> Work:
    has_margin = element.tag in PARAGRAPH_TAGS and not (
        element.tag in LIST_TAGS and inherited.in_list
    )
    flow.end_block(has_margin)
    if element.tag == "table":
        yield _lay_out_table(element, inherited, flow)
    elif element.tag in ("blockquote", "dd"):
        yield _lay_out_box(element, inherited, flow, INDENT)
    else:
        yield _lay_out_children(element, inherited, flow)
    flow.end_block(has_margin)


def _get_child_elements(parent: Element, tags: set[str]) -> list[Element]:
    return [child for child in parent.children if getattr(child, "tag", "") in tags]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r"\s*(-?[0-9]{1,9})", element.attributes[attribute]
    )
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a fixed-width font."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(char) else 1 + (east_asian_width(char) in "WF") for char in line
    )


class _Cell(NamedTuple):
    first: int
    past: int
    lines: list[str]
    align: str


def _lay_out_table(table: Element, inherited: _InheritedStyle, flow: _TextFlow) -> Work:
    """Lay out a table's captions, then its header, body and footer rows."""
    for caption in _get_child_elements(table, {"caption"}):
        yield _lay_out_box(caption, inherited.within(caption), flow)
    rows = []
    sections = _get_child_elements(table, ROW_GROUP_TAGS | {"tr"})
    for section in sorted(
        sections, key=lambda section: (section.tag != "thead", section.tag == "tfoot")
    ):
        section_style = inherited.within(section)
        rows += [
            (row, section_style.within(row))
            for row in (
                [section]
                if section.tag == "tr"
                else _get_child_elements(section, {"tr"})
            )
        ]

    grid = [[] for _ in rows]
    for row_index, cell, start_column, end_column in _iter_cell_positions(
        row for row, _ in rows
    ):
        cell_flow = _TextFlow(flow.padding)
        yield _lay_out_box(cell, rows[row_index][1].within(cell), cell_flow)
        if cell_flow.lines:
            align = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            grid[row_index].append(
                _Cell(start_column, end_column, cell_flow.lines, align)
            )
    flow.add_lines(_align_columns(grid, flow.padding.column_width))


def _align_columns(grid: list[list[_Cell]], max_column_width: float) -> list[str]:
    """Render rows as lines padded into columns. A spanning cell widens its last column if needed."""
    cells = [cell for row in grid for cell in row]
    if len(cells) == 1:
        return cells[0].lines
    cells_by_end = defaultdict(list)
    column_offsets = {}
    offset = 0
    for cell in cells:
        cells_by_end[cell.past].append(cell)
    for column in sorted({*cells_by_end, *(cell.first for cell in cells)}):
        for cell in cells_by_end[column]:
            offset = max(
                offset,
                column_offsets[cell.first]
                + int(min(max(map(_display_width, cell.lines)), max_column_width))
                + COLUMN_GAP,
            )
        column_offsets[column] = offset

    lines = []
    for row in grid:
        line_parts, line_widths = defaultdict(list), defaultdict(int)
        for cell in row:
            for line_index, line in enumerate(cell.lines):
                free_width = max(
                    0,
                    column_offsets[cell.past]
                    - column_offsets[cell.first]
                    - COLUMN_GAP
                    - _display_width(line),
                )
                start = column_offsets[cell.first] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(cell.align, 0)
                padding = max(
                    start - line_widths[line_index],
                    COLUMN_GAP if line_widths[line_index] else 0,
                )
                line_parts[line_index] += (" " * padding, line)
                line_widths[line_index] += padding + _display_width(line)
        lines += ["".join(line).rstrip(" ") for line in line_parts.values()]
    return lines


def _iter_cell_positions(
    rows: Iterable[Element],
) -> Iterator[tuple[int, Element, int, int]]:
    """Yield `(row_index, cell, start_column, end_column)` for each cell, with `end_column` exclusive.

    Cells skip columns occupied by a rowspan from an earlier row, and colspans are clipped to avoid them. Occupied
    ranges are stored as sorted boundaries, so a column is occupied if an odd number of boundaries are at or before it.
    """
    boundaries = []
    expiring_by_row = defaultdict(list)

    def toggle_boundaries(columns: Iterable[int]) -> None:
        for column in columns:
            index = bisect_left(boundaries, column)
            if boundaries[index : index + 1] == [column]:
                del boundaries[index]
            else:
                boundaries.insert(index, column)

    for row_index, row in enumerate(rows):
        toggle_boundaries(expiring_by_row.pop(row_index, ()))
        column = 0
        for cell in _get_child_elements(row, CELL_TAGS):
            index = bisect_right(boundaries, column)
            if index % 2:
                column, index = boundaries[index], index + 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            end_column = min([column + colspan, *boundaries[index : index + 1]])
            if (rowspan := _parse_int_attribute(cell, "rowspan", 1)) > 1:
                toggle_boundaries((column, end_column))
                expiring_by_row[row_index + rowspan] += (column, end_column)
            yield row_index, cell, column, end_column
            column = end_column
