"""Visible text of web pages, laid out as a browser would: blocks, lists and aligned table cells."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.llm.tables import map_batches, read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("""head script style title template noscript iframe noembed noframes object audio video canvas datalist
    annotation annotation-xml""".split())
SVG_TEXTS = frozenset(("text", "foreignobject"))  # all that shows words in a drawing
SVG_UNDRAWN = frozenset("defs symbol clippath mask pattern marker metadata desc title".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table ul
    caption""".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())  # with an empty line around
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# A start tag ends these open elements, unless one of the second group stands between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}), "dt": ({"dt", "dd"}, {"dl", "table"}), "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})), "tr": ({"td", "th", "tr", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"})),
}
PAD_LIMIT = 40  # columns are aligned up to this width, so one long cell does not widen all rows

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|<([a-zA-Z][^\s/>]*+)[^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=][^\s>/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+)))?""")
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)", re.I)
_SPAN = re.compile(r"\s*(\d{1,3})")
_MAY_HIDE = re.compile("hidden|style", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def attribute_values(attributes: str) -> dict[str, str]:
    """Values by lower-case name; the first counts if a name comes again."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), html.unescape("".join(value)))
    return values


def is_hidden(element: Element) -> bool:
    """Whether the element's tag, its attribute ``hidden`` or its own style keeps it from view."""
    if element.tag in HIDDEN:
        return True
    if not _MAY_HIDE.search(element.attributes):
        return False
    values = attribute_values(element.attributes)
    style = {name.lower(): value.lower() for name, value in _STYLE.findall(values.get("style", ""))}
    return "hidden" in values or style.get("display") == "none" or style.get("visibility") == "hidden"


def drawn_texts(svg: Element) -> list[Element]:
    """The outermost elements of a drawing that show text, in order."""
    found, work = [], svg.children[::-1]
    while work:
        item = work.pop()
        if isinstance(item, str) or item.tag in SVG_UNDRAWN or is_hidden(item):
            continue
        if item.tag in SVG_TEXTS:
            found.append(item)
        else:
            work.extend(reversed(item.children))
    return found


def build_tree(page: str) -> Element:
    """Elements and texts of a page, with the start and end tags that authors may leave out."""
    root = Element("#root")
    open_ = [root]
    counts: Counter[str] = Counter()  # open elements by tag, so that nothing is searched in vain

    def leave(first: int) -> None:
        counts.subtract(e.tag for e in open_[first:])
        del open_[first:]

    def close(tags: set[str], until: set[str]) -> None:
        """End the outermost open element in ``tags`` that no element in ``until`` encloses, and all within."""
        last = 0
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in until or not any(counts[t] for t in tags):
                break
            if open_[i].tag in tags:
                last = i
                if open_[i - 1].tag not in tags:
                    break
        if last:
            leave(last)

    def start(tag: str, attributes: str = "") -> None:
        if open_[-1].tag == "head" and tag not in IN_HEAD:
            leave(-1)
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in ("td", "th") and open_[-1].tag in ("table", "thead", "tbody", "tfoot"):
            start("tr")
        element = Element(tag, attributes)
        open_[-1].children.append(element)
        closed = attributes.endswith("/") and (tag in ("svg", "math") or counts["svg"] or counts["math"])
        if tag not in VOID and not closed:
            open_.append(element)
            counts[tag] += 1

    def text(value: str) -> None:
        if value:
            if open_[-1].tag == "head" and not value.isspace():
                leave(-1)
            open_[-1].children.append(html.unescape(value) if "&" in value else value)

    at, tags_end = 0, page.rfind(">") + 1  # beyond it no tag can end, so none is looked for
    while tag := _TAG.search(page, at, max(at, tags_end)):
        text(page[at:tag.start()])
        at = tag.end()
        if page.startswith("<!--", tag.start()) and not (len(tag[0]) > 6 and tag[0].endswith("-->")):
            at = len(page)
        name = (tag[2] or tag[4] or "").lower()
        if not name:
            continue
        if not tag[1]:
            start(name, tag[3] or "")
            if name in RAW and open_[-1].tag == name:
                end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(page, at)
                raw = page[at:end.start() if end else len(page)]
                if name == "textarea":
                    text(raw)
                leave(-1)
                at = page.find(">", end.end()) + 1 or len(page) if end else len(page)
        elif name == "br":
            start("br")
        elif name not in VOID:
            close({name}, set() if name == "table" else {"table"} if name in IMPLIED_ENDS or name not in BLOCKS else {"td", "th"})
    text(page[at:].partition("<!--")[0])
    return root


class Layout:
    """Lines of text with pending breaks: white space collapses and empty lines never double."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.prefix = ""

    def line_break(self, count: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, count), False

    def write(self, text: str, indent: str = "") -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks + indent if self.breaks else " " if self.space else "")
        self.parts.append(self.prefix + text)
        self.breaks, self.space, self.prefix = 0, False, ""

    def words(self, text: str, indent: str) -> None:
        plain = _SPACE.sub(" ", text)
        if plain.strip(" "):
            self.space = self.space or plain[0] == " "
            self.write(plain.strip(" "), indent)
            self.space = plain[-1] == " "
        elif plain:
            self.space = not self.breaks

    def text(self) -> str:
        return "".join(self.parts)


def table_lines(rows: list[list[tuple[str, int]]]) -> Iterator[str]:
    """Rows of (text, columns) with the cells of each column under one another."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for value, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), *(len(v) if len(v) <= PAD_LIMIT else 0 for v in value.split("\n")))
            column += span
    for row in rows:
        cells = [value.split("\n") for value, _ in row]
        for i in range(max(map(len, cells), default=0)):
            line, column = [], 0
            for lines, (_, span) in zip(cells, row):
                width = sum(widths.get(c, 0) for c in range(column, column + span)) + 2 * (span - 1)
                line.append((lines[i] if i < len(lines) else "").ljust(width))
                column += span
            yield "  ".join(line).rstrip()


def visible_text(page: str | None) -> str:
    """All visible text of a page; empty for null. Works on any input, however deep its elements are nested."""
    if not page:
        return ""
    layouts, tables, lists = [Layout()], [], []
    preformatted = 0
    work: list = [build_tree(page)]
    while work:
        item = work.pop()
        out = layouts[-1]
        indent = "  " * (len(lists) - 1) if lists else ""
        if isinstance(item, str):
            if preformatted:
                for i, line in enumerate(item.replace("\r\n", "\n").split("\n")):
                    if i:
                        out.line_break(out.breaks + 1)
                    if line:
                        out.write(line, indent)
            else:
                out.words(item, indent)
            continue
        leaving = isinstance(item, tuple)
        element: Element = item[0] if leaving else item
        tag = element.tag
        if not leaving:
            if is_hidden(element) or tag == "desc":
                continue
            if tag == "br":
                out.line_break(min(out.breaks + 1, 2))
                continue
            work.append((element,))
            work.extend(reversed(drawn_texts(element) if tag == "svg" else element.children))
        if tag in SVG_TEXTS:
            out.space = not out.breaks
        if tag in ("td", "th") and tables:
            if leaving:
                layouts.pop()
                span = _SPAN.match(attribute_values(element.attributes).get("colspan", ""))
                tables[-1][-1].append((out.text(), max(1, int(span[1])) if span else 1))
            else:
                if not tables[-1]:
                    tables[-1].append([])
                layouts.append(Layout())
        elif tag == "tr" and tables:
            if not leaving:
                tables[-1].append([])
        elif tag == "table":
            out.line_break(2)
            if leaving:
                for line in table_lines(tables.pop()):
                    if line:
                        out.write(line, indent)
                    out.line_break()
                out.line_break(2)
            else:
                tables.append([])
        elif tag in BLOCKS:
            out.line_break(2 if tag in SPACED and not (tag in ("ul", "ol") and len(lists) > leaving) else 1)
            if tag in ("ul", "ol"):
                if leaving:
                    lists.pop()
                else:
                    lists.append(0 if tag == "ol" else None)
            elif tag == "li":
                out.prefix = ""
                if not leaving and lists and lists[-1] is not None:
                    lists[-1] += 1
                    out.prefix = f"{lists[-1]}. "
                elif not leaving:
                    out.prefix = "- "
            elif tag == "pre":
                preformatted += -1 if leaving else 1
    return layouts[0].text()


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, text``: the visible text of every page's ``html``, empty for null and empty pages."""

    def run(batch: pa.RecordBatch):
        yield {"page_id": batch.column("page_id"), "text": [visible_text(p) for p in batch.column("html").to_pylist()]}

    return map_batches(pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html")),
                       run, "page_id bigint, text string")


def html_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return extract_pages(read(spark, root, "pages"))
