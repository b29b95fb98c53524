"""The main text of web pages, by comparing each page with its nearest pages.

A page becomes lines, one per block element.  Elements that are never text
(menus, forms, scripts and so on) are left out, and what stands in an article
belongs to the text.  Lines that the page's own marks leave open are decided
by comparison: pages are paired with their neighbours in the order of host and
URL path, the open lines of a pair are aligned by a longest common subsequence,
and lines that both pages have are deleted.

Comparison alone would delete paragraphs that articles share and keep menus
that only one page has, so lines inside articles take no part in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.llm.common import in_pieces, stored, table

#: Comments, elements whose content isn't text, and tags; each may be cut off by the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tr ul".split()
)
FURNITURE = frozenset("aside button dialog footer form head menu nav select".split())
TEXT = frozenset(["article", "main"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A new one of these ends the last one.
ENDED_BY_NEXT = frozenset("dd dt li option p tr".split())
#: Words in the names of a class, id or role that mark what isn't part of the text.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar "
    "social sponsored subscribe".split()
)
#: Words that only say where a marked part stands: ``site-footer``, ``comments-area``.
PLACES = frozenset(
    "area block bottom box container content global group header inner left list main outer page panel right section site top "
    "widget wrap wrapper".split()
)
_ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_LETTERS = re.compile("[a-z]+")
#: Host and path of a URL, with or without a scheme.
_LOCATION = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)"


def _marked(attributes: str) -> bool:
    """Whether a whole name marks the element: ``has-comments`` and ``ad-free-story`` say something else."""
    names = (name for m in _ATTRIBUTES.findall(attributes) for name in "".join(m).lower().split())
    words = (_LETTERS.findall(name) for name in names)
    return any(not MARKS.isdisjoint(name) and MARKS.union(PLACES).issuperset(name) for name in words)


def page_lines(html: str | None) -> tuple[list[str], list[int]]:
    """The page's lines, and the numbers of those that its marks leave open."""
    lines: list[str] = []
    opened: list[int] = []
    parts: list[str] = []
    inside, skipped, depth, at = 0, "", 0, 0
    html = html or ""

    def end_block() -> None:
        line = " ".join("".join(parts).split())
        parts.clear()
        if line:
            if not inside:
                opened.append(len(lines))
            lines.append(line)

    for tag in _MARKUP.finditer(html):
        if not skipped:
            parts.append(unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing = bool(tag[2])
        if skipped:
            if name == skipped:
                depth += -1 if closing else name not in ENDED_BY_NEXT
                if depth and not closing and name in ENDED_BY_NEXT:
                    depth = 0
                if not depth:
                    skipped = ""
            if skipped or closing:
                continue
        if name in BLOCKS:
            end_block()
        elif name == "br" or name in ("td", "th"):
            parts.append(" ")
        if name in TEXT and not (tag[4] and not closing and _marked(tag[4])):
            inside = max(inside + (-1 if closing else 1), 0)
        elif not closing and name not in VOID and (
            name in FURNITURE
            or name == "header" and not inside
            or tag[4] and name not in ("html", "body") and _marked(tag[4])
        ):
            skipped, depth = name, 1
    if not skipped:
        parts.append(unescape(html[at:]))
    end_block()
    return lines, opened


def common_lines(a: list, b: list) -> tuple[list[int], list[int]]:
    """Places in ``a`` and ``b`` of one longest common subsequence.

    The rows of the usual table are kept as the bits of one number each.
    """
    places: dict = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(a)) - 1
    row, rows = every, []
    for line in b:
        both = row & places.get(line, 0)
        row = ((row + both) | (row - both)) & every
        rows.append(row)
    in_a, in_b = [], []
    i, j = len(a), len(b)
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
            continue
        j -= 1
        if not j or rows[j - 1] >> (i - 1) & 1:
            i -= 1
            in_a.append(i)
            in_b.append(j)
    return in_a[::-1], in_b[::-1]


def _neighbours(pages: DataFrame) -> DataFrame:
    """Pairs of neighbours (a, a_lines, b, b_lines) in the order of host, path and id.

    The pages are range-partitioned and numbered there; only one row per partition
    is needed to pair the last page of one partition with the first of the next.
    """
    order = ["host", "path", "_id"]
    placed = stored(
        pages.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()),
        "page-order",
    )
    ends = placed.groupBy("part").agg(F.min("place").alias("first"), F.max("place").alias("place"))
    across = ends.select("place", F.lead("first").over(Window.orderBy("part")).alias("after"))
    first = placed.join(F.broadcast(across), "place", "left").withColumn("after", F.coalesce("after", F.col("place") + 1))
    return first.alias("x").join(placed.alias("y"), (F.col("x.after") == F.col("y.place")) & (F.col("x.host") == F.col("y.host"))).select(
        F.col("x._id").alias("a"), F.col("x.lines").alias("a_lines"), F.col("y._id").alias("b"), F.col("y.lines").alias("b_lines")
    )


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: the id, the URL and ``text``, its lines joined by line feeds.

    A null or empty page has the empty text.  Pages without a URL share the host ''.
    Ids must be unique; a repeated row gives its result again.  An empty table gives
    an empty result.
    """
    id_type = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"))

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_pieces(frames, 1000):
            found = [page_lines(html) for html in frame["_html"]]
            yield pd.DataFrame({"_id": frame["_id"], "_url": frame["_url"], "lines": [f[0] for f in found], "open": [f[1] for f in found]})

    parsed = stored(rows.mapInPandas(parse, f"_id {id_type}, _url string, lines array<string>, open array<int>"), "page-lines")
    url = F.coalesce("_url", F.lit(""))
    host, path = (F.regexp_extract(url, _LOCATION, group) for group in (1, 2))
    undecided = parsed.where(F.size("open") > 0)
    hashes = F.transform("open", lambda i: F.xxhash64(F.get("lines", i)))
    compared = _neighbours(undecided.select("_id", host.alias("host"), path.alias("path"), hashes.alias("lines")))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for a, a_lines, b, b_lines in frame.itertuples(index=False):
                for key, shared in zip((a, b), common_lines(list(a_lines), list(b_lines)), strict=True):
                    out.append((key, shared))
            yield pd.DataFrame(out, columns=["_id", "shared"])

    shared = compared.mapInPandas(align, f"_id {id_type}, shared array<int>").groupBy("_id").agg(
        F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared")
    )
    deleted = F.transform("shared", lambda i: F.get("open", i))
    kept = F.filter("lines", lambda line, i: ~F.coalesce(F.array_contains(deleted, i), F.lit(False)))
    decided = parsed.where(F.size("open") == 0).select("_id", "_url", F.array_join("lines", "\n").alias("text"))
    return decided.unionByName(
        undecided.join(shared, "_id", "left").select("_id", "_url", F.array_join(kept, "\n").alias("text"))
    ).select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), "text")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    found = extract_text(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
