"""Parse raw HTML into links and visible element text, in document order.

Spark expressions cannot handle nested or unclosed tags, so pages are parsed in Python, in Arrow
batches and without a shuffle. A page's text is rendered once, and each element is a span of it.

Runtime and output size are linear in page size regardless of nesting depth, because a long
container element emits only its own text, excluding its children's, and has ``whole`` set to
false. No text is lost, and no extraction rule reads these partial elements.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rentloom.harvest.tags import TagParser
from rentloom.shipping import ship_package

PARSED_SCHEMA = (
    "elements array<struct<tag: string, txt: string, href: string, whole: boolean>>, "
    "has_heading boolean"
)
MAX_WHOLE_CONTAINER_CHARS = 200
PAGES_PER_BATCH = 256

# Tag sets: read by the extraction rules, block-level, void (no content) and never rendered
HARVESTED_TAGS = frozenset("h1 span p a div li".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "li main nav ol p pre section table td th tr ul".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset("noscript script style template title".split())

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
HTML_WHITESPACE = " \t\n\f\r"
WHITESPACE_PATTERN = re.compile(f"[{HTML_WHITESPACE}]+")


@dataclass(slots=True)
class _Element:
    tag: str
    visible: bool
    href: str | None
    start: int
    # Nearest extracted descendants. Elements that are not extracted share their parent's list.
    children: list["_Element"] = field(repr=False)
    end: int = 0


class _PageLayout(TagParser):
    """HTML parser that renders a page's visible text and records each element's offsets in it."""

    def __init__(self) -> None:
        super().__init__()
        self.pieces: list[str] = []
        self.length = 0
        self.gap = ""
        self.has_heading = False
        self.found: list[_Element] = []
        self.open = [_Element("", True, None, 0, [])]
        self.depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        depths, is_block = self.depths, tag in BLOCK_TAGS
        # These tags cannot nest, so a new one implicitly closes the previous one in the same list.
        if tag in ("a", "li") and depths[tag][-1] > max(
            depths["ul"][-1], depths["ol"][-1]
        ):
            self.handle_endtag(tag)
        if is_block and depths["p"][-1]:
            self.handle_endtag("p")
        if tag == "h1":
            self.has_heading = True
        parent = self.open[-1]
        visible = parent.visible and tag not in INVISIBLE_TAGS
        href = None
        if attrs:
            attributes = dict(reversed(attrs))
            visible = visible and not _is_hidden(attributes)
            href = attributes.get("href") if tag == "a" else None
        if visible and (is_block or tag == "br"):
            self.gap = "\n"
        if tag in VOID:
            return
        should_emit = (visible and tag in HARVESTED_TAGS) or href is not None
        element = _Element(
            tag, visible, href, self.length, [] if should_emit else parent.children
        )
        if should_emit:
            self.found.append(element)
            parent.children.append(element)
        depths[tag].append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        if depth := self.depths[tag][-1]:
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not data or not self.open[-1].visible:
            return
        if data[0] in HTML_WHITESPACE:
            self.gap = self.gap or " "
        if text := data.strip(HTML_WHITESPACE):
            # Most text is already single-spaced; isprintable() catches tabs and line breaks.
            if "  " in text or not text.isprintable():
                text = WHITESPACE_PATTERN.sub(" ", text)
            fragment = self.gap + text
            self.pieces.append(fragment)
            self.length += len(fragment)
            self.gap = " " if data[-1] in HTML_WHITESPACE else ""

    def close(self) -> None:
        super().close()
        self._close_from(1)

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            element.end = self.length
            if element.visible and element.tag in BLOCK_TAGS:
                self.gap = "\n"


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and HIDDEN_STYLE_PATTERN.search(style))


def parse_page(url: str | None, html: str | None) -> tuple[list[tuple], bool]:
    """Return a page's elements in document order and whether it contains an ``h1``.

    Each element is a tuple of tag, visible text, link and whether the text is complete. Hidden
    elements are omitted, except for links. Links are resolved against ``url`` if it is given.
    """
    parser = _PageLayout()
    # Browsers read "<![" as the start of a comment; the parser would reject unknown sections.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    text, elements = "".join(parser.pieces), []
    title = next((element for element in parser.found if element.tag == "h1"), None)
    for element in parser.found:
        is_short = element.end - element.start <= MAX_WHOLE_CONTAINER_CHARS
        is_whole = is_short or element is title or not element.children
        content = (
            text[element.start : element.end].strip()
            if is_whole
            else _own_text(text, element)
        )
        elements.append(
            (element.tag, content, _resolve_url(url, element.href), is_whole)
        )
    return elements, parser.has_heading


def _own_text(text: str, element: _Element) -> str:
    starts = [element.start, *(child.end for child in element.children)]
    ends = [*(child.start for child in element.children), element.end]
    return "\n".join(
        filter(None, (text[start:end].strip() for start, end in zip(starts, ends)))
    )


def _resolve_url(url: str | None, href: str | None) -> str | None:
    try:
        return href if href is None or url is None else urljoin(url, href.strip())
    except ValueError:
        return href


def parse_pages(pages: DataFrame, resolve_links: bool = True) -> DataFrame:
    """Replace ``html`` with :data:`PARSED_SCHEMA` columns; optionally resolve links via ``url``."""
    fields = StructType.fromDDL(PARSED_SCHEMA)
    parsed_type = to_arrow_type(fields)
    schema = StructType([*pages.drop("html").schema, *fields])

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(PAGES_PER_BATCH):
                urls = (
                    batch["url"].to_pylist() if resolve_links else [None] * len(batch)
                )
                parsed = pa.array(
                    map(parse_page, urls, batch["html"].to_pylist()), parsed_type
                )
                passthrough_cols = batch.drop_columns("html").columns
                yield pa.record_batch(passthrough_cols + parsed.flatten(), schema.names)

    ship_package(pages.sparkSession)
    return pages.mapInArrow(parse_batches, schema)


def with_elements(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the ``elements`` used for field extraction; null without an ``h1``."""
    whole_elements = F.when(
        F.col("has_heading"), F.filter("elements", lambda elem: elem.whole)
    )
    parsed = parse_pages(pages, resolve_links=False)
    return parsed.withColumn("elements", whole_elements).drop("has_heading")


def explode_elements(pages: DataFrame) -> DataFrame:
    """Return one row per element that has text or a link, with its 1-based ``position``."""
    non_empty = F.filter(
        "elements", lambda elem: (elem.txt != "") | elem.href.isNotNull()
    )
    other_cols = pages.drop("url", "html").columns
    rows = parse_pages(pages).select(
        *other_cols, F.posexplode(non_empty).alias("position", "item")
    )
    return rows.select(*other_cols, (F.col("position") + 1).alias("position"), "item.*")
