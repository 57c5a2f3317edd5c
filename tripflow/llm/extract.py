"""Main-text extraction from web pages by wrapper induction.

The pages of a host share a template.  Every page's element tree is aligned with
that of one page of its host; an element that holds the same text on nearly all
pages belongs to the template, and one whose text varies holds content.
"""

from __future__ import annotations

import functools
import json

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import map_batches
from tripflow.llm.html_tree import Node, read_page
from tripflow.session import ensure_checkpoint_dir
from tripflow.sources.tables import read_data_table

#: Different pages that must show an element, and the share of them on which it holds one text, to make it template.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.9
#: Wrappers of up to this many bytes in all are sent to every task; more are joined by host.
BROADCAST_BYTES = 8_000_000


def _outline(node: Node) -> list:
    return [node.label, [_outline(c) for c in node.children]]


@functools.lru_cache(maxsize=256)
def _read_outline(outline: str) -> Node:
    """The tree of an outline, its elements numbered in page order."""
    number = iter(range(1 << 62))

    def build(item: list) -> Node:
        node = Node("", item[0], place=next(number))
        node.children = [build(c) for c in item[1]]
        return node

    return build(json.loads(outline))


def _table(a: list[Node], b: list[Node], memo: dict) -> list[list[int]]:
    """Most elements that the first i trees of ``a`` and the first j of ``b`` can share, in order."""
    rows = [[0] * (len(b) + 1)]
    for x in a:
        last, row = rows[-1], [0]
        for j, y in enumerate(b):
            best = max(last[j + 1], row[j])
            if x.label == y.label:
                best = max(best, last[j] + shared_elements(x, y, memo))
            row.append(best)
        rows.append(row)
    return rows


def shared_elements(a: Node, b: Node, memo: dict) -> int:
    """Simple tree matching: the size of the largest common tree that keeps order and ancestors (Yang, 1991)."""
    if a.label != b.label:
        return 0
    if not a.children or not b.children:
        return 1
    key = (id(a), id(b))
    if key not in memo:
        head, tail, x, y = _matching_ends(a.children, b.children)
        memo[key] = 1 + head + tail + _table(x, y, memo)[-1][-1]
    return memo[key]


def _matching_ends(a: list[Node], b: list[Node]) -> tuple[int, int, list[Node], list[Node]]:
    """How many childless elements the lists share at their start and end, and what lies between.

    Such a pair is part of some largest matching, so it need not enter the table.
    """
    same = lambda x, y: x.label == y.label and not x.children and not y.children
    limit, head, tail = min(len(a), len(b)), 0, 0
    while head < limit and same(a[head], b[head]):
        head += 1
    while tail < limit - head and same(a[-1 - tail], b[-1 - tail]):
        tail += 1
    return head, tail, a[head : len(a) - tail], b[head : len(b) - tail]


def align(page: Node, model: Node) -> None:
    """Set ``place`` on each element of ``page`` to that of its partner in ``model``."""
    memo: dict = {}
    todo = [(page, model)] if page.label == model.label else []
    while todo:
        a, b = todo.pop()
        a.place = b.place
        head, tail, x, y = _matching_ends(a.children, b.children)
        todo += zip(a.children[:head], b.children[:head])
        if tail:
            todo += zip(a.children[-tail:], b.children[-tail:])
        rows = _table(x, y, memo) if x and y else [[0]]
        i, j = len(rows) - 1, len(rows[0]) - 1
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((x[i], y[j]))


def _marked_part(blocks: list[tuple[Node, str]]) -> list[tuple[Node, str]]:
    """The blocks of the article if the page marks one, or else of its main part, or else all, without furniture."""
    blocks = [(node, text) for node, text in blocks if not node.furniture]
    marked = {node.landmark for node, _ in blocks}
    wanted = "article" if "article" in marked else "main" if "main" in marked else ""
    return [(node, text) for node, text in blocks if node.landmark == wanted]


def main_text(page: str | None, outline: str | None = None, template: list[int] | None = None) -> str:
    """The main text of a page: its blocks in page order, one on each line.

    Menus, headers, footers, sidebars, adverts, notices, forms and comments are
    known by their element or its names, and the host's template by alignment.
    If the page marks an article, or else a main part, only that is read.
    """
    root, blocks = read_page(page or "")
    blocks = _marked_part(blocks)
    if template:
        align(root, _read_outline(outline))
        constant = set(template)
        blocks = [(node, text) for node, text in blocks if node.place not in constant]
    return "\n".join(text for _, text in blocks)


def host_of(url: str | Column) -> Column:
    """The host of a URL in lower case, null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _with_wrappers(pages: DataFrame, wrappers: DataFrame, how: str) -> DataFrame:
    """Join pages to their host's wrapper, broadcast if the wrappers' measured size allows."""
    size = wrappers.agg(F.sum(F.octet_length("host") + F.octet_length("outline"))).first()[0] or 0
    return pages.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host", how)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host: the ``outline`` of one page and the numbers of its ``template`` elements.

    ``pages`` has ``host`` and ``html``.  All pages of a host are aligned with the
    one page, each in its own task, and only digests of the texts are counted.
    Pages with one main text count once, whatever menus and adverts are around
    it, so the paragraphs of an article with many copies do not pass for a template.
    """
    pages = pages.filter("host is not null and html != ''")
    models = pages.groupBy("host").agg(F.min_by("html", F.struct(F.xxhash64("html"), "html")).alias("html"))

    def outline(batch: pa.RecordBatch) -> dict[str, list]:
        trees = [read_page(page)[0] for page in batch.column("html").to_pylist()]
        return {"host": batch.column("host"), "outline": [json.dumps(_outline(t)) for t in trees]}

    outlines = map_batches(models, outline, "host string, outline string").checkpoint()

    def texts(batch: pa.RecordBatch) -> dict[str, list]:
        found: dict[str, list] = {"host": [], "place": [], "digest": [], "page": []}
        for host, page, model in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "outline"))):
            root, blocks = read_page(page)
            align(root, _read_outline(model))
            held: dict[int, list[str]] = {}
            for node, text in blocks:
                if node.place >= 0 and not node.furniture:
                    held.setdefault(node.place, []).append(text)
            number = xxhash.xxh64_intdigest("\n".join(text for _, text in _marked_part(blocks))) >> 1
            for place, lines in held.items():
                found["host"].append(host)
                found["place"].append(place)
                found["digest"].append(xxhash.xxh64_intdigest("\n".join(lines)) >> 1)
                found["page"].append(number)
        return found

    seen = map_batches(_with_wrappers(pages.select("host", "html"), outlines, "inner"), texts,
                       "host string, place int, digest long, page long").distinct()
    per_text = seen.groupBy("host", "place", "digest").agg(F.count(F.lit(1)).alias("n"))
    constant = per_text.groupBy("host", "place").agg(F.sum("n").alias("pages"), F.max("n").alias("most")).filter(
        (F.col("pages") >= TEMPLATE_PAGES) & (F.col("most") >= TEMPLATE_SHARE * F.col("pages")))
    templates = constant.groupBy("host").agg(F.collect_list("place").alias("template"))
    return outlines.join(templates, "host").checkpoint()


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, URL and main ``text`` of every page, learned and read from whole pages.

    Null and empty pages give the empty text.  Pages without a host, or whose
    host shows no template, are read by their markup alone.  Repeated rows and
    null ids are treated like any other row, and other columns are not returned.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                         F.col(html_col).cast("string").alias("html"))
    wrapped = _with_wrappers(pages, learn_wrappers(pages), "left")

    def step(batch: pa.RecordBatch) -> dict[str, list]:
        given = zip(*(batch.column(c).to_pylist() for c in ("html", "outline", "template")))
        return {"id": batch.column("id"), "url": batch.column("url"), "text": [main_text(*row) for row in given]}

    return map_batches(wrapped, step, f"id {pages.schema['id'].dataType.simpleString()}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters for every row of the pages table."""
    return extract_main_text(read_data_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
