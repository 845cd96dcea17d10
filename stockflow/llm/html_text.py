"""Visible text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import prepare_workers
from stockflow.llm.words import slices

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noembed", "iframe", "noframes", "xmp"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
UNSEEN = {"head", "script", "style", "template", "title", "noembed", "iframe", "noframes", "noscript", "datalist", "audio", "video",
          "canvas", "object", "input", "meta", "link", "base", "defs", "desc", "metadata", "symbol", "annotation", "annotation-xml"}
CLOSES_P = {"address", "article", "aside", "blockquote", "body", "center", "details", "dialog", "dd", "div", "dl", "dt", "fieldset",
            "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav",
            "ol", "p", "pre", "section", "summary", "table", "ul", "xmp"}
BLOCK = CLOSES_P | {"html", "caption", "legend", "option", "select", "text", "tr", "td", "th"}
#: Blocks with a blank line before and after.
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul", "menu"}
SECTIONS = {"thead", "tbody", "tfoot"}
CELLS = {"td", "th"}
#: Elements that a start tag ends if they are still open, looking no further out than the elements after them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
    "thead": (SECTIONS, {"table"}), "tbody": (SECTIONS, {"table"}), "tfoot": (SECTIONS, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
TABLE_PARTS = {"caption", "tr"} | SECTIONS | CELLS
SCOPE = {"table", "td", "th", "caption", "button", "template", "svg", "math"}
MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^a-zA-Z])[^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
TAG_END = re.compile(r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
SELECTOR = re.compile(r"[\w-]*(?:[.#][\w-]+)?")
SPACE = re.compile(r"[ \t\n\f]+")
#: Columns are aligned up to this one, and longer cells than this do not widen theirs, so padding stays in proportion to the page.
ALIGNED_COLUMNS, WIDEST_CELL = 64, 100


@dataclass
class Node:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)
    holds_table: bool = False


class Tree:
    """Builds the elements of a page in one pass.  Missing tags are implied, stray end tags are ignored."""

    def __init__(self, page: str):
        self.root = Node("html")
        self.open = [self.root]
        #: Depths at which elements of each name are open, so that none has to be searched for.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.styles: list[str] = []
        self.quotes = True
        self.build(page.replace("\r\n", "\n").replace("\r", "\n"))

    def innermost(self, tags: set[str]) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=0)

    def close(self, tags: set[str], within: set[str]) -> None:
        """Ends the innermost element with one of these names, unless one of ``within`` lies between."""
        depth = self.innermost(tags)
        if depth > self.innermost(within):
            while len(self.open) > depth:
                self.depths[self.open.pop().tag].pop()

    def push(self, node: Node) -> None:
        self.open[-1].children.append(node)
        if node.tag == "table" and self.depths["table"]:
            self.open[self.depths["table"][-1]].holds_table = True
        self.depths[node.tag].append(len(self.open))
        self.open.append(node)

    def text(self, text: str) -> None:
        if text:
            if self.open[-1].tag == "head" and not text.isspace():
                self.close({"head"}, set())
            self.open[-1].children.append(html.unescape(text))

    def tag_end(self, page: str, at: int) -> tuple[str, int]:
        """A tag's attributes and where it ends.  Once a quote stays open to the end of the page, tags end at the next ``>``."""
        if self.quotes and (found := TAG_END.match(page, at)):
            return found[1], found.end()
        self.quotes = False
        end = page.find(">", at)
        return (page[at:end], end + 1) if end >= 0 else ("", len(page))

    def build(self, page: str) -> None:
        at = 0
        while found := MARKUP.search(page, at):
            self.text(page[at:found.start()])
            at = found.end()
            if found[2]:
                written, at = self.tag_end(page, at)
                name = found[2].lower()
                if found[1]:
                    self.close({name}, set() if name == "table" else {"table"} if name in TABLE_PARTS else SCOPE - {name})
                elif name != "html":
                    at = self.start(name, written, page, at)
        self.text(page[at:])

    def start(self, name: str, written: str, page: str, at: int) -> int:
        """Takes in a start tag, and the text of elements that hold nothing else; returns where to go on."""
        if name not in IN_HEAD:
            self.close({"head"}, set())
        if name in CLOSES_P:
            self.close({"p"}, SCOPE)
        if name in ENDS:
            self.close(*ENDS[name])
        if name in CELLS and self.open[-1].tag in SECTIONS | {"table"}:
            self.push(Node("tr"))
        node = Node(name, {a[1].lower(): html.unescape(a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(written)})
        drawing = bool(self.depths["svg"] or self.depths["math"])
        if name in VOID or drawing and written.endswith("/"):
            self.open[-1].children.append(node)
        elif name in RAW and not (drawing and name == "title"):
            self.open[-1].children.append(node)
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(page, at)
            inner = page[at:end.start() if end else len(page)]
            node.children.append(html.unescape(inner.removeprefix("\n")) if name == "textarea" else inner)
            if name == "style" and node.attributes.get("media", "all").lower() in ("", "all", "screen"):
                self.styles.append(inner)
            return end.start() if end else len(page)
        else:
            self.push(node)
            return at + (name == "pre" and page.startswith("\n", at))
        return at


def declared(style: str) -> dict[str, str]:
    """What a list of declarations says about being seen."""
    pairs = (d.partition(":") for d in style.lower().split(";"))
    return {k.strip(): v.replace("!important", "").strip() for k, _, v in pairs if k.strip() in ("display", "visibility")}


def style_rules(styles: list[str]) -> dict[str, dict[str, str]]:
    """What style sheets say about being seen on any screen, by selector: a name, class or id, or a name with either."""
    rules: defaultdict[str, dict[str, str]] = defaultdict(dict)
    for style in styles:
        #: Whether what stands in each open brace holds on a screen.
        outer: list[bool] = []
        prelude, selectors = "", []
        for part in re.findall(r"[^{}]+|[{}]", COMMENT.sub("", style)):
            if part == "{":
                at_rule = prelude.startswith("@")
                holds = not at_rule or prelude.lower().split() in (["@media", "screen"], ["@media", "all"])
                outer.append(holds and all(outer[-1:]))
                selectors = [] if at_rule or not outer[-1] else prelude.split(",")
            elif part == "}":
                if said := declared(prelude):
                    for selector in filter(SELECTOR.fullmatch, map(str.strip, selectors)):
                        rules[selector].update(said)
                selectors = []
                del outer[-1:]
            prelude = "" if part in "{}" else part.rpartition(";")[2].strip() if not outer else part.strip()
    return rules


def drop_unseen(root: Node, rules: dict[str, dict[str, str]]) -> None:
    """Removes elements that are not displayed, and the text of invisible ones.  Visible elements in invisible ones stay."""
    waiting = [(root, True)]
    while waiting:
        node, visible = waiting.pop()
        kept: list[Node | str] = []
        for child in node.children:
            if isinstance(child, str):
                kept += [child] * visible
                continue
            own = child.attributes
            said = {"display": "none"} if "hidden" in own else {}
            if rules:
                marks = [f".{c}" for c in own.get("class", "").split()] + [f"#{own.get('id')}"]
                for selector in (child.tag, *(tag + mark for mark in marks for tag in ("", child.tag))):
                    said |= rules.get(selector, {})
            said |= declared(own.get("style", ""))
            shown = said.get("visibility", "inherit")
            seen = visible if shown == "inherit" else shown not in ("hidden", "collapse")
            if child.tag not in UNSEEN and said.get("display") != "none" and (seen or child.tag not in VOID):
                kept.append(child)
                waiting.append((child, seen))
        node.children = kept


def span(cell: Node, name: str) -> int:
    value = cell.attributes.get(name, "").strip()
    return max(1, int(value)) if value.isascii() and value.isdigit() and len(value) < 6 else 1


def placed(rows: list[list[Node]]) -> list[dict[int, Node]]:
    """The cells of each row by column, beside cells of earlier rows that reach down."""
    grid, taken = [], {}
    for cells in rows:
        busy, column, row = taken, 0, {}
        taken = {c: left - 1 for c, left in busy.items() if left > 1}
        for cell in cells:
            while column in busy:
                column += 1
            row[column] = cell
            end = column + span(cell, "colspan")
            if (down := span(cell, "rowspan")) > 1:
                taken |= dict.fromkeys(range(column, min(end, ALIGNED_COLUMNS)), down - 1)
            column = end
        grid.append(row)
    return grid


class Layout:
    """Collects lines of text; blocks start new lines and ask for blank lines around them."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        #: The bullet or number that the next line begins with.
        self.mark, self.gap = "", 0

    def end_line(self, blank: int = 0, even_empty: bool = False) -> None:
        text = "".join(self.parts).rstrip(" ")
        if text or even_empty:
            self.lines += [""] * (self.gap if self.lines else 0)
            self.lines.append((self.mark + text).rstrip(" "))
            self.mark, self.gap = "", 0
        self.parts = []
        self.gap = max(self.gap, blank)

    def write(self, text: str, keep: bool) -> None:
        if keep:
            *ended, text = text.split("\n")
            for line in ended:
                self.parts.append(line)
                self.end_line(even_empty=True)
        else:
            text = SPACE.sub(" ", text)
            if not self.parts or self.parts[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self.parts.append(text)

    def add(self, root: Node) -> None:
        """Lays out a subtree with a stack of its own, so deep nesting is no problem."""
        waiting: list[tuple] = [(root, False, "")]
        while waiting:
            node, keep, mark = waiting.pop()
            if isinstance(node, str):
                self.write(node, keep)
            elif node is None:
                self.end_line(int(mark in SPACED))
                if mark == "li":
                    self.mark = ""
            elif node.tag == "br":
                self.end_line(even_empty=True)
            elif node.tag == "img":
                self.write(node.attributes.get("alt", ""), False)
            elif node.tag != "table" or node.holds_table or not self.table(node):
                if node.tag in BLOCK:
                    self.end_line(int(node.tag in SPACED))
                    waiting.append((None, keep, node.tag))
                if node.tag == "li":
                    self.mark += mark or "- "
                keep = keep or node.tag in ("pre", "textarea", "xmp")
                number = span(node, "start") - 1
                inner = []
                for child in node.children:
                    item = ""
                    if node.tag == "ol" and isinstance(child, Node) and child.tag == "li":
                        number += 1
                        item = f"{number}. "
                    inner.append((child, keep, item))
                waiting.extend(reversed(inner))

    def table(self, node: Node) -> bool:
        """Lays out a table in aligned columns, a cell's own lines joined; what stands between the cells comes before it.

        Tables of one column or with tables inside are left to the caller as a
        frame around blocks, so no text is laid out more than twice.
        """
        rows: list[list[Node]] = []
        loose: list[Node | str] = []
        parts = node.children[::-1]
        while parts:
            part = parts.pop()
            tag = "" if isinstance(part, str) else part.tag
            if tag in SECTIONS:
                parts.extend(reversed(part.children))
            elif tag == "tr":
                rows.append([c for c in part.children if isinstance(c, Node) and c.tag in CELLS])
                loose += [c for c in part.children if isinstance(c, str) or c.tag not in CELLS]
            else:
                loose.append(part)
        if max(map(len, rows), default=0) < 2:
            return False
        self.end_line(1)
        self.add(Node("div", children=loose))
        grid = [{c: (text_of(cell), span(cell, "colspan")) for c, cell in row.items()} for row in placed(rows)]
        widths = dict.fromkeys(range(ALIGNED_COLUMNS), 0)
        for row in grid:
            for column, (text, columns) in row.items():
                if len(row) > 1 and columns == 1 and column in widths and len(text) <= WIDEST_CELL:
                    widths[column] = max(widths[column], len(text))
        starts = dict(enumerate(accumulate((w + 2 if w else 0 for w in widths.values()), initial=0)))
        for row in grid:
            length = 0
            for column, (text, _) in row.items():
                gap = max(starts.get(column, 0) - length, 2 if length else 0) if text else 0
                self.parts += [" " * gap, text]
                length += gap + len(text)
            self.end_line()
        self.end_line(1)
        return True


def text_of(cell: Node) -> str:
    inner = Layout()
    inner.add(Node("div", children=cell.children))
    inner.end_line()
    return " ".join(filter(None, inner.lines))


def visible_text(page: str | None) -> str:
    """All text a reader would see.  Null, empty and textless pages give an empty text.

    The time taken follows the length of the page, however it is nested or broken.
    """
    if not page:
        return ""
    tree = Tree(page)
    drop_unseen(tree.root, style_rules(tree.styles))
    layout = Layout()
    layout.add(tree.root)
    layout.end_line()
    return "\n".join(layout.lines).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replaces ``html`` by ``text``, the page's visible text; other columns and repeated rows stay."""
    prepare_workers(pages.sparkSession)
    rest = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "html")):
            texts = pa.array(map(visible_text, batch.column("html").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), texts], [*rest, "text"])

    fields = "".join(f"`{c}` {t}, " for c, t in pages.select(*rest).dtypes)
    return pages.select(*rest, F.col("html")).mapInArrow(run, f"{fields}text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
