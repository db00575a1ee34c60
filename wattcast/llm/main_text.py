"""Main text of web pages by tag-path ratios.

A page's text is split into blocks, each with the path of tags from the root to it. Per path the
text length and the punctuation per block are added up, smoothed over neighbouring paths in page
order and multiplied. The element around all paths whose value comes near the best is the content node,
unless the page marks its article itself; all blocks inside are the article. Elements that never
hold an article's text (menus, headers, footers, forms, ...) are left out before.

Nulls and odd rows: a null or empty page has an empty text, unclosed tags end with their parent,
a page without any tag is one block, repeated rows are read row by row.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.llm.words import batch_slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^\"'>]|\"[^\"]*+\"|'[^']*+'|[\"'])*?)>"
    r"|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in a class, id or role, that mark page furniture.
FURNITURE_TAGS = frozenset("head nav header footer aside form menu button select dialog".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer header masthead menu modal nav navbar navigation newsletter notice popup "
    "promo promotion related respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?]")
MODIFIER = re.compile(r"\b(?:has|with|no|without|elementor)[-_]+[a-z]+")
NEAR_BEST = 0.5


class Block(NamedTuple):
    """A run of text without a block element inside, and the elements around it."""

    path: tuple[str, ...]  # tags from the root
    elements: tuple[int, ...]  # their numbers on the page
    named: tuple[int, ...]  # those among them that are named as furniture
    text: str


def _named_furniture(tag: str, attrs: str) -> bool:
    """Whether an element's class, id or role calls it furniture; ``has-sidebar`` only says what is beside it."""
    if not attrs or tag in ("html", "body"):
        return False
    names = MODIFIER.sub("", " ".join("".join(m) for m in NAMES.findall(attrs)).lower())
    return not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z]+", names))


def text_blocks(page: str) -> list[Block]:
    """Every block of text outside elements that are furniture by their tag, in page order."""
    blocks, pieces, n_elements = [], [], 0
    stack: list[tuple[str, int, bool, bool]] = []  # open elements: tag, number, furniture by tag, furniture by name

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not any(by_tag for _, _, by_tag, _ in stack):
            blocks.append(Block(tuple(t for t, *_ in stack), tuple(n for _, n, *_ in stack), tuple(n for _, n, _, by_name in stack if by_name), text))

    at = 0
    for m in TOKEN.finditer(page):
        pieces.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        close_block()
        if m["end"]:
            if any(t == tag for t, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not m["attrs"].endswith("/"):
            if stack and stack[-1][0] == "p":  # a paragraph ends where the next block begins
                stack.pop()
            n_elements += 1
            stack.append((tag, n_elements, tag in FURNITURE_TAGS, _named_furniture(tag, m["attrs"])))
    pieces.append(page[at:])
    close_block()
    return blocks


def _path_values(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """How much each tag path looks like an article's: long blocks with much punctuation, and many of them."""
    totals: dict[tuple[str, ...], list[int]] = {}
    for block in blocks:
        t = totals.setdefault(block.path, [0, 0, 0])
        t[0] += 1
        t[1] += len(block.text)
        t[2] += len(PUNCTUATION.findall(block.text))
    n, length, marks = np.array(list(totals.values()), float).T

    def smooth(x: np.ndarray) -> np.ndarray:
        padded = np.pad(x, 1, mode="edge")
        return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4

    return dict(zip(totals, (smooth(length / n) * (1 + smooth(marks / n)) * np.sqrt(length)).tolist(), strict=True))


def _outside_furniture(blocks: list[Block]) -> list[Block]:
    """Blocks in no element that is named as furniture.

    An element around the whole article may have such a name by chance. It counts as furniture only if an
    article or text of some length is left without it.
    """
    def left(spared: set[int]) -> list[Block]:
        return [b for b in blocks if spared.issuperset(b.named)]

    around = {n for b in blocks for tag, n in zip(b.path, b.elements, strict=True) if tag in CONTENT_TAGS}
    inner = {n for b in blocks if not around.isdisjoint(b.elements) for n in b.named if n < min(around.intersection(b.elements))}
    kept = left(inner)
    size = sum(len(b.text) for b in blocks)
    while 10 * sum(len(b.text) for b in kept) < size and len(kept) < len(blocks):
        # Hardly anything is left: the largest of the outermost named elements holds the article.
        sizes: dict[int, int] = {}
        for b in blocks:
            outer = next((n for n in b.named if n not in inner), None)
            if outer is not None:
                sizes[outer] = sizes.get(outer, 0) + len(b.text)
        inner.add(max(sizes, key=lambda n: (sizes[n], -n)))
        kept = left(inner)
    return kept


def main_text(page: str | None) -> str:
    """The page's article: its blocks in page order, one per line."""
    blocks = _outside_furniture(text_blocks(page or ""))
    if any(not CONTENT_TAGS.isdisjoint(b.path) for b in blocks):
        blocks = [b for b in blocks if not CONTENT_TAGS.isdisjoint(b.path)]
    elif blocks:
        values = _path_values(blocks)
        best = max(values.values())
        strong = [b.elements for b in blocks if values[b.path] >= NEAR_BEST * best]
        # The content node is the innermost element around all strong blocks; a single block's is its parent.
        shared = 0
        while shared < min(map(len, strong)) and len({e[shared] for e in strong}) == 1:
            shared += 1
        node = strong[0][: min(shared, min(map(len, strong)) - 1) if shared else 0]
        title = lambda b: b.path[-1:] == ("h1",) and b.elements[:-1] == node[: len(b.elements) - 1]
        blocks = [b for b in blocks if b.elements[: len(node)] == node or title(b)]
    return "\n".join(b.text for b in blocks)


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id, url, text, n_chars`` of every page; a row's work needs no other row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batch_slices(whole, "html"):
                texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    narrow = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    schema = T.StructType([*narrow.schema.fields[:2], T.StructField("text", T.StringType())])
    return narrow.mapInArrow(run, schema).select(
        F.col("page_id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars")
    )
