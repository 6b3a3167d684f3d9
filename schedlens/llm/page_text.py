"""The main text of web pages, without what a site repeats around it.

Pages are read element by element. Each container (a division, list, table and so
on) is hashed with everything inside it, Spark counts the hashes per host, and
containers that recur on many different pages of a host are deleted as the
site's template. Elements that say themselves that they are menus, adverts,
forms or comments go on every page, also on hosts with few pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.storage import keep

#: A container on so many different pages of a host is part of its template, however large the host is.
TEMPLATE_PAGES = 10
ROWS_AT_ONCE = 256

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAME_PART = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style title textarea noscript iframe xmp noembed noframes".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot blockquote pre caption figcaption".split())
WHOLE_PAGE = frozenset("html body article main".split())
ARTICLE = frozenset(("article", "main"))
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
BOILERPLATE = frozenset("head nav header footer aside form button select dialog template svg object menu".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar form".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice newsletter subscribe share social nav navbar menu "
    "breadcrumb breadcrumbs sidebar footer comment comments disqus related popup modal pagination".split()
)
PAGE_COLUMNS = "page_id {id}, content long, has_article boolean, containers array<long>, blocks array<struct<text:string,in_article:boolean,containers:array<long>>>"
BLOCK = pa.struct([("text", pa.string()), ("in_article", pa.bool_()), ("containers", pa.list_(pa.int64()))])


class Element:
    """An open element: its place in the page and what it has held so far."""

    __slots__ = ("boilerplate", "hash", "in_article", "name", "parent", "parts")

    def __init__(self, name: str, parent: Element | None, boilerplate: bool):
        self.name, self.parent, self.parts, self.hash = name, parent, [name], None
        self.in_article = name in ARTICLE or (parent is not None and parent.in_article)
        self.boilerplate = boilerplate or (parent is not None and parent.boilerplate)


def is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element names itself as something other than the article's text."""
    if name in BOILERPLATE and not (in_article and name == "header"):
        return True
    if not attributes or name in WHOLE_PAGE:
        return False
    given = {key.lower(): a or b or c for key, a, b, c in ATTRIBUTE.findall(attributes)}
    named = f"{given.get('class', '')} {given.get('id', '')}".lower()
    return (
        "hidden" in given
        or given.get("aria-hidden") == "true"
        or "display:none" in given.get("style", "").replace(" ", "").lower()
        or given.get("role", "").lower() in BOILERPLATE_ROLES
        or (not in_article and not BOILERPLATE_WORDS.isdisjoint(NAME_PART.findall(named)))
    )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def read_page(source: str) -> tuple[int, bool, list[int], list[dict]]:
    """A page's content hash, whether it declares an article, its containers' hashes and its text blocks.

    Markup may be broken: unclosed elements end with their parent, end tags
    without a start are ignored, and markup that breaks off ends the page.
    """
    top = current = Element("html", None, False)
    containers: list[Element] = []
    blocks: list[tuple[str, Element]] = []
    words: list[str] = []
    has_article = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            current.parts.append(text)
            if not current.boilerplate:
                blocks.append((text, current))

    def close(element: Element) -> Element:
        element.hash = _signed(xxhash.xxh64_intdigest("\x1f".join(element.parts)))
        parent = element.parent
        parent.parts.append(str(element.hash))
        if element.name not in PROSE and element.name not in WHOLE_PAGE:
            containers.append(element)
        return parent

    at = 0
    while found := MARKUP.search(source, at):
        words.append(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            if name in INLINE and current.name != name:
                continue
            holder = current
            while holder is not top and holder.name != name:
                holder = holder.parent
            if holder is not top:
                end_block()
                while current is not holder:
                    current = close(current)
                current = close(current)
            continue
        if name in RAW_TEXT:
            end = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(source, at)
            at = end.start() if end else len(source)
            continue
        marked = is_boilerplate(name, found[3], current.in_article)
        if name in INLINE and (not marked or name in VOID):
            if name == "br":
                words.append(" ")
            continue
        end_block()
        if name in VOID:
            continue
        if current.name == "p" or (name in CLOSED_BY_SAME and current.name == name):
            current = close(current)
        current = Element(name, current, marked)
        has_article |= name in ARTICLE and not current.boilerplate
    words.append(source[at:])
    end_block()
    while current is not top:
        current = close(current)

    rows = []
    for text, element in blocks:
        around, holder = [], element
        while holder is not None:
            if holder.name not in PROSE and holder.name not in WHOLE_PAGE:
                around.append(holder.hash)
            holder = holder.parent
        rows.append({"text": text, "in_article": element.in_article, "containers": around})
    content = _signed(xxhash.xxh64_intdigest("\n".join(text for text, _ in blocks)))
    return content, has_article, list({c.hash for c in containers}), rows


def read_pages(pages: DataFrame) -> DataFrame:
    """Parse ``pages`` (``page_id``, ``html``); a null html is an empty page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                content, has_article, containers, blocks = zip(*(read_page(source.as_py() or "") for source in part["html"]), strict=True)
                arrays = [
                    part["page_id"], pa.array(content, pa.int64()), pa.array(has_article), pa.array(containers, pa.list_(pa.int64())), pa.array(blocks, pa.list_(BLOCK)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["page_id", "content", "has_article", "containers", "blocks"])

    columns = PAGE_COLUMNS.format(id=pages.schema["page_id"].dataType.simpleString())
    return pages.select("page_id", "html").mapInArrow(read, columns)


def page_templates(read: DataFrame) -> DataFrame:
    """Per ``row`` of ``read`` pages, the containers around its main text that many different pages of its ``host`` share.

    Copies of one page count once, so an article that a site published several
    times is no template.
    """
    read = read.where("host is not null")
    seen = read.select("host", "content", F.explode("containers").alias("container")).distinct()
    shared = keep(seen.groupBy("host", "container").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES).select("host", "container"), "site-templates")
    around = F.array_distinct(F.flatten(F.transform(main_blocks(), lambda block: block["containers"])))
    return read.select("row", "host", F.explode(around).alias("container")).join(shared, ["host", "container"]).groupBy("row").agg(F.collect_list("container").alias("templates"))


def main_blocks() -> Column:
    """The blocks of the article, or all where a page declares none."""
    return F.filter("blocks", lambda block: block["in_article"] | ~F.col("has_article"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (``page_id``, ``url``, ``html``), one row per row.

    Where a page declares an article, only that is its text. The text is empty
    when nothing remains; pages without a URL belong to no host's template.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select(F.struct("page_id", "url", F.when(host != "", host).alias("host")).alias("page_id"), "html")
    read = read_pages(pages).select("page_id.*", F.monotonically_increasing_id().alias("row"), "content", "has_article", "containers", "blocks")
    read = keep(read, "read-pages")
    main = F.filter(main_blocks(), lambda block: ~F.coalesce(F.arrays_overlap(block["containers"], F.col("templates")), F.lit(False)))
    # Most pages have no template around their main text, so this table is mostly small enough to go to every task.
    templates = keep(page_templates(read), "page-templates")
    return (
        read.select("row", "page_id", "url", "has_article", "blocks")
        .join(templates, "row", "left")
        .select("page_id", "url", F.array_join(F.transform(main, lambda block: block["text"]), "\n").alias("text"))
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
