"""The main text of web pages, without page furniture and site templates.

Each page is read once into blocks of text.  A block knows the hashes of the element
subtrees around it, and elements that are furniture by their tag, role or class
are left out.  Spark then counts on how many pages of a host each subtree recurs.
Subtrees found on a large share of a host's pages are part of its template, and
their blocks are deleted.  Copies of one page count as one page, so an article that
a site repeats is not taken for template.

A host can't have more template subtrees than its pages have subtrees on average,
divided by that share, so the list that is joined to each host's pages is short.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.texts import staged

TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 10

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split()
)
LEFT_OUT = set(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Roles, and words of classes and ids, that mark what isn't the article.
MARKS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer form gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_furniture(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element holds menus, notices, adverts and the like, or is hidden."""
    if tag in LEFT_OUT or "hidden" in attributes or tag == "header" and not in_article:
        return True
    named = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    if tag in ("html", "body", "main", "article") and "comment" not in named:
        return False
    style = (attributes.get("style") or "").replace(" ", "").lower()
    words = {word.lower() for word in _WORDS.findall(named)}
    return bool(words & MARKS) or "display:none" in style or "header" in words and not in_article


class PageReader(HTMLParser):
    """Collects ``blocks`` of ``(text, indexes of the elements around it, in article)``;
    ``hashes`` has each element's subtree hash by index."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[int], bool]] = []
        self.hashes: list[int] = []
        self.text: list[str] = []
        # Tag, index (None for inline elements), hash so far, left out, in article.
        self.open = [("", None, xxhash.xxh3_64(), False, False)]

    def end_block(self):
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((text, [e[1] for e in self.open if e[1] is not None], self.open[-1][4]))

    def close_to(self, depth: int):
        while len(self.open) > depth:
            tag, index, hashed, *_ = self.open[-1]
            if index is not None:
                self.end_block()
                self.hashes[index] = hashed.intdigest() >> 1
            self.open.pop()
            self.open[-1][2].update(b"<" + tag.encode("utf-8", "replace") + hashed.digest())

    def depth_of(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> int | None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return depth
            if self.open[depth][0] in within:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.text.append(" " if tag in ("br", "hr") and not self.open[-1][3] else "")
            return
        if tag not in INLINE:
            ends = self.depth_of(("li",), ("ul", "ol")) if tag == "li" else self.depth_of(("p",), ("button", "table"))
            if ends:
                self.close_to(ends)
            self.end_block()
        *_, left_out, in_article = self.open[-1]
        left_out = left_out or is_furniture(tag, dict(attrs), in_article)
        index = None
        if tag not in INLINE:
            index = len(self.hashes)
            self.hashes.append(0)
        self.open.append((tag, index, xxhash.xxh3_64(), left_out, in_article or tag == "article"))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        depth = self.depth_of((tag,))
        if depth and (tag not in INLINE or all(e[1] is None for e in self.open[depth:])):
            self.close_to(depth)

    def handle_data(self, data):
        self.open[-1][2].update(data.encode("utf-8", "replace"))
        if not self.open[-1][3]:
            self.text.append(data)

    def read(self, html: str) -> tuple[list[str], list[list[int]]]:
        """The blocks marked as article, or all that isn't furniture where those hold less than
        half of its text, as teasers do, and the subtree hashes around each."""
        self.feed(html)
        self.close()
        self.close_to(1)
        self.end_block()
        marked = [b for b in self.blocks if b[2]]
        size = lambda blocks: sum(len(text) for text, *_ in blocks)
        chosen = marked if 2 * size(marked) >= size(self.blocks) else self.blocks
        return [text for text, *_ in chosen], [[self.hashes[i] for i in around] for _, around, _ in chosen]


def page_blocks(pages: DataFrame) -> DataFrame:
    """``page_id, url, blocks, around, content``; ``content`` is a hash of all blocks."""

    def run(batches):
        for batch in batches:
            blocks, around, content = [], [], []
            for html in batch.column(2):
                texts, hashes = PageReader().read(html.as_py())
                blocks.append(texts)
                around.append(hashes)
                content.append(xxhash.xxh3_64_intdigest("\n".join(texts).encode("utf-8", "replace")) >> 1)
            columns = [batch.column(0), batch.column(1), pa.array(blocks, pa.list_(pa.string()))]
            columns += [pa.array(around, pa.list_(pa.list_(pa.int64()))), pa.array(content, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "blocks", "around", "content"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(
        run, f"page_id {kind}, url string, blocks array<string>, around array<array<bigint>>, content bigint"
    )


def template_subtrees(read: DataFrame, share: float, least_pages: int) -> DataFrame:
    """``host, template``: the subtrees on at least ``share`` of a host's different pages."""
    different = read.where("host IS NOT NULL").groupBy("host", "content").agg(F.first("around").alias("around"))
    hosts = different.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages")).where(F.col("n_pages") >= least_pages)
    found = different.select("host", F.explode(F.array_distinct(F.flatten("around"))).alias("subtree"))
    counted = found.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.join(hosts, "host").where(F.col("n") >= share * F.col("n_pages"))
        .groupBy("host").agg(F.collect_list("subtree").alias("template"))
    )


def main_texts(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    template_share: float = TEMPLATE_SHARE,
    template_pages: int = TEMPLATE_PAGES,
) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by one space in page order.  NULL or empty HTML gives an
    empty text.  A page without a readable host is never compared with others, and
    neither are the pages of hosts with fewer than ``template_pages`` different ones.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    host = F.lower(F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    read = staged(page_blocks(rows).withColumn("host", host), "blocks")
    # Written out, so that its size is known: a small table is broadcast and leaves the
    # pages where they are, and in a shuffled join a host with many pages can be split.
    templates = staged(template_subtrees(read, template_share, template_pages), "templates")
    own = F.filter(
        F.arrays_zip("blocks", "around"), lambda b: F.col("template").isNull() | ~F.arrays_overlap(b["around"], "template")
    )
    text = F.concat_ws(" ", F.transform(own, lambda b: b["blocks"]))
    return read.join(templates, "host", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
