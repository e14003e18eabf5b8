"""Visible text of web pages, laid out as a browser would show it.

Each page becomes a tree in which missing end tags are implied. Rendering walks
the tree once, skips what a browser hides, separates blocks by line breaks,
marks list items and aligns the cells of tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript head title meta link iframe object audio video canvas datalist".split())
# Parts of drawings and formulas that are described or defined there, but not drawn.
UNDRAWN = frozenset("annotation annotation-xml mphantom defs desc metadata symbol clippath mask pattern marker".split())
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCK = PARAGRAPH | frozenset("html body div article section nav header footer main aside address form fieldset li dt dd tr "
                              "caption thead tbody tfoot figcaption details summary hr".split())
# An opening tag ends the open elements named here, unless one of the second set lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "caption", "colgroup"}, {"tr", "table"}), "th": ({"td", "th", "caption", "colgroup"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "select": ({"select"}, {"table"}), "input": ({"select"}, {"table"}), "textarea": ({"select"}, {"table"}),
} | {tag: ({"p"}, {"td", "th", "li", "div", "table", "button"}) for tag in BLOCK - {"html", "body", "li", "dt", "dd", "tr", "thead", "tbody", "tfoot", "caption"}}
# Any other opening tag, or visible text, ends an open head.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
TABLE_PARTS = frozenset("caption colgroup thead tbody tfoot".split())
IMPLIED_END |= {tag: (TABLE_PARTS | {"tr", "td", "th"}, {"table"}) for tag in TABLE_PARTS}
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)
SPACES = re.compile(r"[ \t\n\f\r]+")


class Element:
    """A tag with its attributes and children, which are elements or strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []


class TreeBuilder(HTMLParser):
    """Builds the tree of one page, closing elements that the markup leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self._open = [self.root]

    def _close(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in within:
                return
            if self._open[depth].tag in tags:
                del self._open[depth:]
                if tags == {"p"}:
                    return

    def _end_head(self) -> None:
        if self._open[-1].tag == "head":
            self._open.pop()

    def _in_drawing(self) -> bool:
        """Whether the open element is, or belongs to, a drawing or formula rather than to a page part inside one."""
        for element in reversed(self._open):
            if element.tag in ("svg", "math"):
                return True
            if element.tag in BLOCK or element.tag == "foreignobject":
                return False
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        if tag in ("td", "th") and self._open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", [])
        element = Element(tag, dict(attrs))
        if tag in UNDRAWN and self._in_drawing():
            element.attributes["hidden"] = None
        elif tag in ("text", "mtd") and self._in_drawing():  # drawn apart from what comes before
            self._open[-1].children.append(" ")
        self._open[-1].children.append(element)
        if tag not in VOID:
            self._open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self._in_drawing():  # elsewhere the slash has no meaning
            self._open.pop()

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if SPACES.sub("", data):
            self._end_head()
        self._open[-1].children.append(data)


def is_visible(element: Element) -> bool:
    """Whether a browser shows the element, by its tag, attributes and inline style."""
    attributes = element.attributes
    return not (element.tag in HIDDEN or "hidden" in attributes or HIDING_STYLE.search(attributes.get("style") or "")
                or element.tag == "input" or element.tag == "dialog" and "open" not in attributes)


class Page:
    """Lines of text with pending spaces and line breaks, as blocks are laid out."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def break_lines(self, count: int) -> None:
        if count:
            self._breaks, self._space = max(self._breaks, count), False

    def write(self, text: str, keep_spaces: bool = False) -> None:
        if not keep_spaces:
            text = SPACES.sub(" ", text)
            self._space |= text.startswith(" ")
            core = text.strip(" ")
            if not core:
                return
        else:
            core = text
        if self._parts and self._breaks:
            self._parts.append("\n" * self._breaks)
        elif self._parts and self._space:
            self._parts.append(" ")
        self._parts.append(core)
        self._breaks, self._space = 0, not keep_spaces and text.endswith(" ")

    def text(self) -> str:
        return "".join(self._parts).strip("\n")


def _table_rows(table: Element) -> list[list[Element]]:
    """The visible rows of a table as lists of cells, not those of tables inside it."""
    rows, waiting = [], [table]
    while waiting:
        element = waiting.pop()
        parts = [c for c in element.children if isinstance(c, Element) and is_visible(c)]
        if element.tag == "tr":
            rows.append([c for c in parts if c.tag in ("td", "th")])
        else:
            waiting.extend(reversed([c for c in parts if c.tag in ("thead", "tbody", "tfoot", "tr")]))
    return rows


def _is_grid(table: Element) -> bool:
    """Whether a table holds nothing but rows of cells without tables inside, so that its columns can be aligned."""
    waiting, depth_tags = list(table.children), {"thead", "tbody", "tfoot", "tr", "colgroup", "col"}
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            if child.strip():
                return False
        elif child.tag in depth_tags:
            waiting.extend(child.children)
        elif child.tag in ("td", "th"):
            inner = list(child.children)
            while inner:
                part = inner.pop()
                if isinstance(part, Element):
                    if part.tag == "table":
                        return False
                    inner.extend(part.children)
        else:
            return False
    return True


def _shown_options(select: Element) -> list[Element]:
    """All options of a list box; of a menu the one chosen last, else the first that can be chosen."""
    options, waiting = [], [(select, False)]
    while waiting:
        element, disabled = waiting.pop()
        disabled |= element is not select and "disabled" in element.attributes
        if element.tag == "option":
            options.append((element, disabled))
        else:
            waiting.extend((c, disabled) for c in reversed(element.children) if isinstance(c, Element))
    size = re.match(r"\s*\+?(\d+)", select.attributes.get("size") or "")
    if "multiple" in select.attributes or size and int(size[1]) > 1:
        return [option for option, _ in options if is_visible(option)]
    chosen = [option for option, _ in options if "selected" in option.attributes]
    return chosen[-1:] or [option for option, disabled in options if not disabled][:1]


def render(root: Element) -> str:
    """The visible text under an element. The walk keeps its own stack, so nesting of any depth is safe."""
    page, steps, lists = Page(), [(root, False)], []
    while steps:
        node, leaving = steps.pop()
        if isinstance(node, str):
            page.write(node, keep_spaces=leaving)
            continue
        tag = node.tag
        lines = 2 if tag in PARAGRAPH and not (lists and tag in ("ul", "ol")) else 1 if tag in BLOCK else 0
        if leaving:
            if tag in ("ul", "ol"):
                lists.pop()
            page.break_lines(lines)
            continue
        if not is_visible(node):
            continue
        page.break_lines(lines)
        if tag == "br":
            page.break_lines(1)
        elif tag == "img":
            page.write(node.attributes.get("alt") or "")
        elif tag == "table" and _is_grid(node):
            cells = [[SPACES.sub(" ", render(_as_block(cell))) for cell in row] for row in _table_rows(node)]
            widths = [max(len(row[i]) for row in cells if i < len(row)) for i in range(max(map(len, cells), default=0))]
            for row in cells:
                page.break_lines(1)
                page.write(" | ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip(), keep_spaces=True)
            page.break_lines(2)
            continue
        elif tag == "select":
            for i, option in enumerate(_shown_options(node)):
                page.break_lines(min(i, 1))
                page.write(option.attributes.get("label") or render(_as_block(option)))
            continue
        elif tag in ("ul", "ol"):
            lists.append([tag, 0])
        elif tag == "li":
            if lists:
                lists[-1][1] += 1
            mark = f"{lists[-1][1]}. " if lists and lists[-1][0] == "ol" else "- "
            page.write("  " * max(0, len(lists) - 1) + mark, keep_spaces=True)
        elif tag in ("td", "th"):
            page.write(" ")
        steps.append((node, True))
        steps.extend((child, tag == "pre" if isinstance(child, str) else False) for child in reversed(node.children))
    return page.text()


def _as_block(cell: Element) -> Element:
    block = Element("div", {})
    block.children = cell.children
    return block


def page_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages have none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages``."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[page_text(html) for html in batch["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")
