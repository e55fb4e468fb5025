"""Category listings: extract binary entries from stored pages and rebuild a curated list.

A listing page is HTML in which each entry that ships a binary carries an element of
class ``bin`` three levels below the entry. The entry's name is the text of its first
child's first child; its download title is the ``title`` of the element of class
``downloads`` under its second child, or ``0 `` when there is none.

The curated list keeps a hand-written head, ends it with a marker line of 36 ``#``
characters, and appends the top names of the listing categories in text order, each
name once (the first occurrence wins).
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binforge.operators.ordering import positions_by_range
from binforge.session import ship_library

MARKER = "#" * 36
DEFAULT_TITLE = "0 "
LISTING_SCHEMA = "category string, page_no int, entry_no int, downloads_title string, package string"


class _Node:
    __slots__ = ("tag", "attrs", "children", "text", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "_Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[_Node] = []
        self.text: list[str] = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _TreeBuilder(HTMLParser):
    """A forgiving DOM builder on the standard library parser (HTML need not be XML)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.current = self.root
        self.order: list[_Node] = []

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v or "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        self.order.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v or "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        self.order.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.text.append(data)


def _own_text(node: _Node) -> str:
    return "".join(node.text).strip()


def parse_listing_page(html: str) -> list[tuple[str, str]]:
    """(downloads_title, package) for each binary entry of one page, in document order."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    entries: list[_Node] = []
    seen: set[int] = set()
    for node in builder.order:
        if "bin" not in node.classes():
            continue
        entry = node
        for _ in range(3):
            entry = entry.parent if entry is not None else None
        if entry is None or entry is builder.root or id(entry) in seen:
            continue
        seen.add(id(entry))
        entries.append(entry)
    # Entries come out in document order of their own start tags.
    position = {id(n): i for i, n in enumerate(builder.order)}
    entries.sort(key=lambda n: position[id(n)])
    out = []
    for entry in entries:
        name = ""
        if entry.children and entry.children[0].children:
            name = _own_text(entry.children[0].children[0])
        title = None
        if len(entry.children) > 1:
            for child in entry.children[1].children:
                if child.attrs.get("class") == "downloads":
                    title = child.attrs.get("title")
                    break
        out.append((DEFAULT_TITLE if title is None else title, name))
    return out


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for category, page_no, html in zip(pdf["category"], pdf["page_no"], pdf["html"]):
            for entry_no, (title, name) in enumerate(parse_listing_page(html)):
                rows.append((category, int(page_no), entry_no, title, name))
        yield pd.DataFrame(rows, columns=["category", "page_no", "entry_no", "downloads_title", "package"])


def extract_listings(pages: DataFrame) -> DataFrame:
    """(category, page_no, entry_no, downloads_title, package) for every binary entry.

    Pages are parsed where they lie, one Arrow batch at a time; nothing but the
    extracted entries leaves the task.
    """
    ship_library(pages.sparkSession)
    return pages.select("category", "page_no", "html").mapInPandas(_extract_batches, LISTING_SCHEMA)


def leading_number(line) -> F.Column:
    """The numeric prefix a general-numeric sort reads from ``line`` (0 when none)."""
    text = F.regexp_extract(line, r"^\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)", 1)
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def top_per_category(listings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most downloaded valid entries per category.

    Lines read ``{title}:{name}``; lines containing ``/`` or starting with ``0`` are
    dropped before the cut. Order is by the title's leading number, descending, ties in
    reverse text order. The per-category cut is a window group limit, so each task
    keeps at most ``k`` rows per category before the shuffle.
    """
    lines = listings.select("category", F.concat(F.col("downloads_title"), F.lit(":"), F.col("package")).alias("line"))
    valid = lines.filter(~F.col("line").contains("/") & ~F.col("line").startswith("0"))
    ranked = valid.withColumn("_n", leading_number(F.col("line"))).withColumn(
        "rank", F.row_number().over(Window.partitionBy("category").orderBy(F.desc("_n"), F.desc("line")))
    )
    top = ranked.filter(F.col("rank") <= k)
    return top.select(
        "category", F.col("rank").cast("int"), F.col("line"), F.regexp_extract("line", r"^.*:(.*)$", 1).alias("package")
    )


def merge_curated(curated: DataFrame, names: DataFrame) -> DataFrame:
    """Curated head (through its last marker line) followed by new names; each line once.

    ``curated`` is (line_no, line); ``names`` is (package). The head keeps its order; new
    names follow in text order; a line seen earlier is dropped. Output: (line_no, line),
    1-based.
    """
    is_marker = F.col("line").contains(MARKER)
    last_marker = curated.filter(is_marker).agg(F.max("line_no"))
    head = curated.filter(F.col("line_no") <= last_marker.scalar()).select(
        F.lit(0).alias("section"), F.col("line_no").cast("bigint").alias("pos"), "line"
    )
    tail = names.select(F.lit(1).alias("section"), F.lit(0).cast("bigint").alias("pos"), F.col("package").alias("line"))
    merged = head.unionByName(tail)
    first = merged.groupBy("line").agg(F.min(F.struct("section", "pos")).alias("first"))
    ordered = first.select("line", "first.section", "first.pos")
    numbered = positions_by_range(ordered, ["section", "pos", "line"], "_at")
    return numbered.select((F.col("_at") + 1).cast("int").alias("line_no"), "line")
