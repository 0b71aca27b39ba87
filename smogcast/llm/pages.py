"""Main text of web pages, cleaned with a style tree for every site.

Each page is parsed once into text blocks; a block knows its style path: the
tags and classes from the body down to it.  Merging the blocks of one host by
path gives the site's style tree.  A node's importance comes from two
entropies over the host's distinct pages: of its contents (a text found on every page
counts 0, one found on a single page counts 1) and of its presentation (how
much the number of its blocks varies between pages).

A page keeps the branches whose importance reaches ``MIN_IMPORTANCE``; standing
in a marked article (``article`` or ``main``) adds ``ARTICLE_EVIDENCE`` to it.
Branches that name themselves as menus, adverts, notices, forms or comments go
in any case.  A site's statistics are sums over its pages, combined before they are
shuffled, so one host may hold most of the rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.tables import read_table, written

MIN_IMPORTANCE = 0.3
#: Share of content in a node's importance; the rest is presentation.
CONTENT_SHARE = 0.8
#: Importance added to branches inside a marked article.
ARTICLE_EVIDENCE = 0.25
#: Tasks that may share the pages of one host.
SALTS = 64

#: Elements that never hold an article's text.
DROPPED_TAGS = frozenset(
    "head title nav footer aside script style noscript template iframe object svg canvas "
    "button select textarea datalist dialog menu audio video".split())
#: Elements that stand in a page's head; any other one ends it, closed or not.
HEAD_TAGS = frozenset("head title meta link base script style noscript template".split())
#: A form with this many times the text of the rest of a page surrounds the page and isn't part of it.
FORM_AROUND_PAGE = 10
#: Elements that mark the article.
MAIN_TAGS = frozenset(["article", "main"])
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Elements that a new sibling of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option thead tbody tfoot".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names, in a class, id or role, of a branch beside the article.
_NAMES = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe"
          r"|sidebar|side|menu|nav|navbar|navigation|navmenu|navlinks|breadcrumbs?|footer|masthead|site-header|comments?|respond|replies"
          r"|disqus|share|sharing|social|related|recommended|widget|complementary|contentinfo|search|login)")
#: Names that tell how a page is laid out, such as "no-sidebar" or "has-banner".
LAYOUT_NAME = re.compile(r"(?:^|(?<=\s))(?:\S*[_-])?(?:no|not|has|with|without|hide)[_-]\S+", re.I)
WHOLE_NAME = re.compile(rf"(?:^|\s){_NAMES}(?:$|\s)", re.I)
PART_OF_NAME = re.compile(rf"(?:^|[\s_-]){_NAMES}(?:$|[\s_-])", re.I)


def named_beside(tag: str, attrs: list[tuple[str, str | None]], article: bool) -> bool:
    """Whether an element names itself as something beside the article.

    Inside an article only whole names count.  Ids of headings, and there of
    sections too, are made from titles and say nothing.
    """
    titled = tag in HEADINGS or article and tag == "section"
    names = " ".join(v for k, v in attrs if v and (k in ("class", "role") or k == "id" and not titled))
    return bool((WHOLE_NAME if article else PART_OF_NAME).search(LAYOUT_NAME.sub("", names)))


class BlockParser(HTMLParser):
    """Collects (style path, in article, text) for every text block outside dropped branches, those in forms apart."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bytes, bool, bool]] = []  # tag, path, in article, dropped
        self.blocks: list[tuple[int, bool, str]] = []
        self.in_form: list[bool] = []
        self.pieces: list[str] = []
        self.where = (b"", False, False)

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        path, article, dropped = self.where
        if text and not dropped:
            self.blocks.append((int.from_bytes(path, signed=True), article, text))
            self.in_form.append(any(tag == "form" for tag, *_ in self.open))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append("\n")
        if tag not in HEAD_TAGS and any(x[0] == "head" for x in self.open[:2]):
            self.close("head")
        if tag in INLINE_TAGS or tag in VOID_TAGS:
            if tag == "hr":
                self.flush()
            if tag in VOID_TAGS or not attrs:
                return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        beside = named_beside(tag, attrs, self.where[1])
        if tag in INLINE_TAGS:
            if not beside:
                return
        self.flush()
        if tag in SELF_CLOSING:
            self.close(tag, within=True)
        path, article, dropped = self.where
        style = next((v for k, v in attrs if k == "class" and v), "")
        path = blake2b(f"{tag}.{style}".encode(errors="replace"), key=path, digest_size=8).digest()
        article = article or tag in MAIN_TAGS
        dropped = dropped or tag in DROPPED_TAGS or tag not in ("html", "body") and (
            beside or not article and (tag == "header" or "header" in LAYOUT_NAME.sub("", names).lower()))
        self.open.append((tag, *self.where))
        self.where = (path, article, dropped)

    def close(self, tag: str, within: bool = False) -> None:
        """Close the innermost open ``tag``; with ``within``, not beyond a container around it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.flush()
                self.where = self.open[i][1:]
                del self.open[i:]
                return
            if within and self.open[i][0] not in INLINE_TAGS and self.open[i][0] not in SELF_CLOSING:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS or any(x[0] == tag for x in self.open[-8:]):
            self.close(tag)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)


def page_blocks(html: str | None) -> list[tuple[int, bool, str]]:
    parser = BlockParser()
    parser.feed(html or "")
    HTMLParser.close(parser)
    parser.flush()
    size = lambda form: sum(len(text) for (_, _, text), inside in zip(parser.blocks, parser.in_form) if inside == form)
    if size(True) >= FORM_AROUND_PAGE * size(False):
        return parser.blocks
    return [block for block, inside in zip(parser.blocks, parser.in_form) if not inside]


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per page with its host and its blocks; null html has none."""
    fields = "page_id long, url string, host string, blocks array<struct<path: long, article: boolean, text: string>>"
    block = pa.struct([("path", pa.int64()), ("article", pa.bool_()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                blocks = [[dict(zip(("path", "article", "text"), b)) for b in page_blocks(h)] for h in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], part["host"], pa.array(blocks, pa.list_(block))],
                                                 names=["page_id", "url", "host", "blocks"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(parse, fields)


def style_tree(parsed: DataFrame) -> DataFrame:
    """Importance, from 0 to 1, of every style path of every host; equal pages count once."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for host, blocks in zip(batch["host"].to_pylist(), batch["blocks"].to_pylist()):
                texts = {(b["path"], b["text"]) for b in blocks}
                counts.update((host, path, "text", text) for path, text in texts)
                counts.update((host, path, "shape", n) for path, n in Counter(b["path"] for b in blocks).items())
            keys = list(zip(*counts)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int64()), pa.array(keys[2], pa.string()),
                 pa.array(keys[3], pa.int64()), pa.array(counts.values(), pa.int64())], names=["host", "path", "kind", "value", "n"])

    # copies of a page say nothing about what its site repeats
    hashed = F.transform("blocks", lambda b: F.struct(b["path"].alias("path"), F.xxhash64(b["text"]).alias("text")))
    counts = parsed.select("host", hashed.alias("blocks")).distinct().mapInArrow(tally, "host string, path long, kind string, value long, n long").groupBy(
        "host", "path", "kind", "value").agg(F.sum("n").alias("n"))
    text, shape = F.col("kind") == "text", F.col("kind") == "shape"
    log_n = F.log(F.col("n").cast("double"))
    sums = counts.groupBy("host", "path").agg(
        F.sum(F.when(shape, F.col("n"))).alias("pages"), F.avg(F.when(text, log_n)).alias("spread"),
        F.sum(F.when(shape, F.col("n") * log_n)).alias("shapes"))
    pages = F.log(F.greatest(F.col("pages"), F.lit(2)).cast("double"))
    content = 1 - F.col("spread") / pages
    presentation = (F.log(F.col("pages").cast("double")) - F.col("shapes") / F.col("pages")) / pages
    importance = F.when(F.col("pages") == 1, F.lit(1.0)).otherwise(CONTENT_SHARE * content + (1 - CONTENT_SHARE) * presentation)
    return sums.select("host", "path", importance.alias("importance"))


def main_texts(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """page_id, url and main text of every page; empty text where none is found."""
    parsed = written(parse_pages(pages), "page-blocks")
    importance = F.col("importance")
    # written first: Spark then knows its size and sends a short list to the pages, which stay where they are
    low = written(style_tree(parsed).where(importance < min_importance).groupBy("host").agg(
        F.collect_set("path").alias("low"),
        F.collect_set(F.when(importance + ARTICLE_EVIDENCE < min_importance, F.col("path"))).alias("low_in_article")), "low-branches")
    # a host's few low branches are repeated for each salt, so that its pages spread over tasks if the list is long
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    judged = parsed.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(
        low.withColumn("salt", salt), ["host", "salt"], "left")
    none = F.array().cast("array<bigint>")
    low_paths, low_in_article = F.coalesce("low", none), F.coalesce("low_in_article", none)
    return judged.select("page_id", "url", joined(F.filter("blocks", lambda b: ~F.when(
        b["article"], F.array_contains(low_in_article, b["path"])).otherwise(F.array_contains(low_paths, b["path"])))).alias("text"))


def joined(blocks: Column) -> Column:
    return F.array_join(F.transform(blocks, lambda b: b["text"]), " ")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
