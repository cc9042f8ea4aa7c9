"""Main text of web pages, without what a site repeats on its pages.

A page is read once into blocks of text. Every element's subtree is hashed; Spark counts on how
many different pages of a host each hash stands, and blocks in recurring subtrees are deleted, inside
articles too. Menus, footers, adverts, forms and comments also go by their tags and classes. If article
and main elements hold most of what is left, the rest goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.staging import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
UNSEEN = frozenset("head button select svg object audio video canvas math".split())
SET_ASIDE = frozenset("nav footer aside form dialog menu".split())
# inside an article these are running text or say little alone: they go only with the box around them
PARTS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption".split())
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# whole names in class, id and role attributes that mark parts other than the article
ASIDE = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal sidebar nav navbar navigation menu breadcrumb breadcrumbs"
    " footer masthead comment comments disqus respond reply related share social subscribe newsletter signup login search contentinfo complementary".split()
)
BLOCKS = "blocks array<struct<text:string,main:boolean>>, boxes array<struct<mark:long,first:int,end:int>>, body long, opening long"


class _Element:
    __slots__ = ("tag", "unseen", "aside", "main", "items", "blocks", "holds_article", "first")

    def __init__(self, tag: str, unseen: bool, aside: bool, main: bool, first: int):
        self.tag, self.unseen, self.aside, self.main, self.first = tag, unseen, aside, main, first
        self.items, self.blocks, self.holds_article = [], [], False


class _Block:
    __slots__ = ("text", "place", "main", "asides")

    def __init__(self, text: str, place: int, main: bool):
        self.text, self.place, self.main, self.asides = text, place, main, []


def _set_aside(tag: str, attributes: str, inside_main: bool) -> bool:
    if tag in SET_ASIDE or (tag == "header" and not inside_main):
        return True
    if not attributes.strip() or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name in ("class", "id", "role") and not ASIDE.isdisjoint(value.split()):
            return True
    return False


def _hash(parts: list[str]) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _mostly_main(blocks: list[_Block]) -> bool:
    return 2 * sum(len(b.text) for b in blocks if b.main) >= sum(len(b.text) for b in blocks)


def page_blocks(html: str) -> tuple[list[_Block], list[tuple[int, int, int]], int, int]:
    """Blocks of text in page order, the hash of each subtree with its first block and its end, and hashes of the text and its opening.

    An element that is set aside stays if it holds the longest article or main element of the page. The two
    hashes cover the articles where these hold most of the text, and else the whole page, which then has no opening of its own.
    """
    root = _Element("", False, False, False, 0)
    stack, run = [root], []
    longest, around_longest = 0, set()
    boxes: list[tuple[int, int, int]] = []
    read = 0

    def flush() -> None:
        nonlocal read
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text and not stack[-1].unseen:
            stack[-1].items.append(text)
            stack[-1].blocks.append(_Block(text, read, stack[-1].main))
            read += 1

    def close() -> None:
        nonlocal longest, around_longest
        flush()
        done = stack.pop()
        if done.unseen:
            return
        if done.tag in ("article", "main") and not done.aside:
            size = sum(len(b.text) for b in done.blocks if not b.asides)
            stack[-1].holds_article |= size > 0
            if size > longest:
                longest, around_longest = size, set(stack)
        if done.aside:
            if not done.holds_article:
                return
            for block in done.blocks:
                block.asides.append(done)
        stack[-1].holds_article |= done.holds_article
        mark = _hash([done.tag, *done.items])
        stack[-1].items.append(str(mark))
        if done.tag not in ("html", "body") and not (done.main and done.tag in PARTS):
            boxes.append((mark, done.first, read))
        stack[-1].blocks.extend(done.blocks)

    at = 0
    while at < len(html):
        found = TOKEN.search(html, at)
        if not found:
            run.append(html[at:])
            break
        run.append(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in RAW:
            if not found[1]:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag in INLINE:
            if tag == "br":
                run.append(" ")
        elif found[1]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            else:
                flush()
        else:
            flush()
            ends = SAME_ENDS.get(tag, {"p"} if tag in CLOSES_P else ())
            while stack[-1].tag in ends:
                close()
            if tag not in VOID:
                above = stack[-1]
                aside = _set_aside(tag, found[3], above.main)
                stack.append(_Element(tag, above.unseen or tag in UNSEEN, aside, above.main or (tag in ("article", "main") and not aside), read))
    while len(stack) > 1:
        close()
    flush()
    blocks = [b for b in root.blocks if around_longest.issuperset(b.asides)]
    mostly_main = _mostly_main(blocks)
    own = [b.text for b in blocks if b.main or not mostly_main]
    # numbers of the blocks that are left
    left = np.searchsorted([b.place for b in blocks], [box[1:] for box in boxes]).tolist() if boxes else []
    boxes = [(mark, first, end) for (mark, _, _), (first, end) in zip(boxes, left) if end > first]
    return blocks, boxes, _hash(own), _hash(own[:2] if mostly_main else own)


def _characters(blocks: Column) -> Column:
    return F.aggregate(blocks, F.lit(0).cast("long"), lambda n, b: n + F.length(b["text"]))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", least_pages: int = 5) -> DataFrame:
    """Main text of every page: ``key``, ``url``, ``text`` (blocks joined by line ends; empty if none) and ``n_chars``.

    A subtree is deleted if it stands on at least ``least_pages`` pages of a host that differ in their text.
    If most of these articles open alike, they are versions of one story, and what they share stays. Null html is empty.
    A page without a host is compared with the others that have none.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_blocks(h or "") for h in batch.pop("html")]
            batch["blocks"] = [[{"text": b.text, "main": b.main} for b in blocks] for blocks, _, _, _ in found]
            batch["boxes"] = [[dict(zip(("mark", "first", "end"), box)) for box in boxes] for _, boxes, _, _ in found]
            yield batch.assign(body=[f[2] for f in found], opening=[f[3] for f in found])

    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("string").alias("page"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    parsed = stored(rows.mapInPandas(read, f"row long, page string, url string, {BLOCKS}"), "html-text")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    around = parsed.select("row", "body", "opening", host.alias("host"), F.explode(F.array_distinct("boxes.mark")).alias("mark"))
    openings = around.select("host", "mark", "opening", "body").distinct().groupBy("host", "mark", "opening").agg(F.count("*").alias("n"))
    seen = openings.groupBy("host", "mark").agg(F.sum("n").alias("n"), F.count("*").alias("openings"))
    recurring = seen.where((F.col("n") >= least_pages) & (2 * F.col("openings") >= F.col("n"))).select("host", "mark")
    # stored tables have a known size: while they are small, no text is shuffled
    recurring = stored(recurring, "html-text")
    deleted = stored(around.join(recurring, ["host", "mark"]).groupBy("row").agg(F.collect_set("mark").alias("marks")), "html-text")
    gone = F.filter("boxes", lambda box: F.array_contains("marks", box["mark"]))
    left = F.when(F.col("marks").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda b, i: ~F.exists("gone", lambda box: (box["first"] <= i) & (i < box["end"]))))
    rows = parsed.join(deleted, "row", "left").withColumn("gone", gone).select("page", "url", left.alias("blocks"))
    main = F.filter("blocks", lambda b: b["main"])
    rows = rows.withColumn("blocks", F.when(2 * _characters(main) >= _characters(F.col("blocks")), main).otherwise(F.col("blocks")))
    text = F.array_join(F.transform("blocks", lambda b: b["text"]), "\n")
    out = rows.select(F.col("page").cast(pages.schema[key].dataType).alias(key), F.col("url").alias(url), text.alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
