"""Main text of web pages by wrapper induction.

The trees of all pages of a host are aligned with the host's most common page by simple tree
matching. A text that stands in the same place on every page belongs to the template; what varies is
content, unless its element names it as navigation, advert, comments or the like, or the page has an
article element elsewhere. Like siblings, such as the paragraphs of a story, are one place with any
number of texts, each judged by itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.html_tree import Shape, align, read_page
from finmart.session import staged

# Elements, classes, ids and roles that mark what is not the article. A compound name counts only if
# all its parts do or tell a place: "site-footer" is a footer, but "has-sidebar" is about the layout.
_WORD = (
    r"(?:nav|navigation|menu|header|masthead|footer|aside|sidebar|side|form|ad|ads|advert|advertisement|adverts|"
    r"banner|promo|sponsor|sponsored|cookie|cookies|consent|notice|popup|modal|newsletter|subscribe|comment|comments|"
    r"respond|disqus|share|social|related|breadcrumb|breadcrumbs|search|login|contentinfo|complementary)"
)
_PLACE = (
    r"(?:site|page|entry|post|main|top|bottom|primary|secondary|area|section|list|item|body|box|bar|block|slot|links|buttons|"
    r"container|wrapper|wrap|inner|#)"
)
BOILERPLATE = re.compile(rf"(?:{_PLACE}[_-])*{_WORD}#?(?:[_-](?:{_WORD}|{_PLACE}))*")
OTHER_ARTICLE = re.compile(r"comment(?:[_-](?:body|item|#))*|ad|advert|advertisement|related")
"""Names of an article element that is not the page's own."""
MAIN = frozenset(["article", "main"])
"""Elements that hold the article where a page has them."""
CAPTIONS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption figcaption".split())
"""Elements that name the text beside them; in an article they belong to it, the same on every page or not."""


def _host(url: str | None) -> str:
    try:
        return urlsplit(url or "").netloc.lower()
    except ValueError:
        return ""


@lru_cache(maxsize=65536)
def _is_extra(label: str) -> bool:
    """Whether an element is named as something else than the article."""
    element, *names = label.split(".")
    if element in ("page", "html", "body", "main"):  # their names describe the whole page
        return False
    if element == "article":
        return any(map(OTHER_ARTICLE.fullmatch, names))
    return any(map(BOILERPLATE.fullmatch, (element, *names)))


def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def _parsed(pages: DataFrame) -> DataFrame:
    """Each page with its host, shape, blocks of text, the node and key of each block and a key that copies share."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part, rows = batch.slice(first, 500), []
                for url, html in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    shape, blocks, slots = read_page(html or "")
                    rows.append((_host(url), json.dumps(shape), blocks, slots, [_key(b) for b in blocks], _key("\n".join(blocks))))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names)

    types = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int64()]
    names = ["page_id", "url", "host", "shape", "blocks", "slots", "keys", "copy"]
    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return source.mapInArrow(
        parse,
        "page_id long, url string, host string, shape string, blocks array<string>, slots array<int>, keys array<long>, copy long",
    )


def _shape(text: str) -> Shape:
    return [(parent, label) for parent, label in json.loads(text)]


def describe_nodes(shape: Shape, model: Shape) -> list[dict]:
    """For each node its place in the model (-1: none), and what its element and those around it say."""
    nodes: list[dict] = []
    for (parent, label), place in zip(shape, align(shape, model), strict=True):
        above = nodes[parent] if parent >= 0 else {"extra": False, "main": False, "caption": False}
        element = label.split(".")[0]
        nodes.append({
            "place": place,
            "extra": above["extra"] or _is_extra(label),
            "main": above["main"] or element in MAIN,
            "caption": above["caption"] or element in CAPTIONS,
        })
    return nodes


def _aligned(shapes: DataFrame) -> DataFrame:
    """The described nodes of each (host, shape), aligned with the host's model."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            found = [describe_nodes(_shape(shape), _shape(model)) for shape, model in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["host", "shape", "nodes"])

    kind = pa.list_(pa.struct([("place", pa.int32()), ("extra", pa.bool_()), ("main", pa.bool_()), ("caption", pa.bool_())]))
    return shapes.select("host", "shape", "model").mapInArrow(
        match, "host string, shape string, nodes array<struct<place: int, extra: boolean, main: boolean, caption: boolean>>"
    )


def _template(parsed: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each host the texts (place, key) that all of its different pages with that place have there."""
    different = parsed.select("host", "shape", "copy", "slots", "keys").dropDuplicates(["host", "shape", "copy"])
    # a row without a key counts the pages that have any text in the place
    seen = F.expr("""array_distinct(concat(
        transform(slots, (s, i) -> struct(s as slot, keys[i] as key)), transform(slots, s -> struct(s as slot, cast(null as long) as key))))""")
    counted = different.select("host", "shape", F.inline(seen)).groupBy("host", "shape", "slot", "key").count()
    places = nodes.select("host", "shape", F.posexplode("nodes").alias("slot", "node")).where("node.place >= 0 and not node.extra")
    placed = counted.join(places, ["host", "shape", "slot"]).groupBy("host", F.col("node.place").alias("place"), "key")
    placed = staged(placed.agg(F.sum("count").alias("pages")).where("pages > 1"), "places")
    constant = placed.where("key is not null").join(placed.where("key is null").drop("key"), ["host", "place", "pages"])
    # all of them stand on one page, so the list is no longer than a page
    return constant.groupBy("host").agg(F.collect_list(F.struct("place", "key")).alias("template"))


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    White space inside a block becomes one space and blocks are joined by a line feed, in page
    order. A null or empty page, or one without an article, gives an empty text. Pages with a null
    or broken url form a host of their own; null and repeated ids are kept as they are. What all
    different pages of a host repeat in one place is template, from two pages on; copies of a page
    count once. An article or main element keeps its captions, and all its text if most of it is the
    same on every page: those are versions of one article. Other columns are not read.
    """
    parsed = staged(_parsed(pages), "pages")
    shapes = parsed.groupBy("host", "shape").count()
    model = shapes.groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("model"))
    nodes = staged(_aligned(shapes.join(model, "host")), "nodes")
    rules = staged(nodes.join(_template(parsed, nodes), "host", "left"), "rules")

    joined = parsed.select("page_id", "url", "host", "shape", "blocks", "slots", "keys").join(rules, ["host", "shape"], "left")
    rated = F.expr("""transform(
        filter(transform(blocks, (b, i) -> struct(b as text, nodes[slots[i]] as node, keys[i] as key)), b -> not b.node.extra),
        b -> struct(b.text as text, b.node.main as main, b.node.caption as caption,
                    not coalesce(array_contains(template, struct(b.node.place as place, b.key as key)), false) as varies))""")
    has_article = F.exists("nodes", lambda n: n["main"] & ~n["extra"])
    joined = joined.select("page_id", "url", has_article.alias("has_article"), rated.alias("rated"))
    # where a page has an article or main element, only that is read
    chosen = F.expr("""case
        when not has_article then filter(rated, b -> b.varies)
        when size(filter(rated, b -> b.main and not b.caption and b.varies))
             >= greatest(1, size(filter(rated, b -> b.main and not b.caption and not b.varies)))
        then filter(rated, b -> b.main and (b.varies or b.caption))
        else filter(rated, b -> b.main) end""")
    text = F.coalesce(F.array_join(F.transform(chosen, lambda b: b["text"]), "\n"), F.lit(""))
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
