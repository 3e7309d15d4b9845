"""Main text of web pages, with site templates removed.

Pages of a site repeat their menus, notices and boxes. Every container element of a page is hashed with all that it
holds, and Spark counts on how many different pages of its host each hash occurs. Containers that recur on a good share
of the pages are deleted (inside a marked article, on half of them), beside the elements whose tag or class says that they
are not the article.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.llm.tables import corpus_table, shielded, stored

MIN_PAGES = 10
MIN_SHARE = 0.05  # of the different pages of a host
ARTICLE_SHARE = 0.5  # of the host's pages: what recurs on so many is no part of an article, even inside it
MOST = 0.75  # of a page's text: a container with more is what the page is about, however often it recurs
BROADCAST_TEMPLATES = 1_000_000

# Elements without text of the page. The first ones hold no markup and last until their end tag or the end of the page; without
# an end tag, only the tags of the others are skipped. A formula's annotation repeats it in another notation.
RAW = "script|style|title|textarea"
HIDDEN = "template|noscript|iframe|svg|select|object|annotation|annotation-xml"
ASIDE = frozenset("nav header footer aside form button dialog menu head".split())
CONTAINERS = frozenset("div section ul ol dl table figure details fieldset nav header footer aside form".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr img svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(("article", "main"))
# Names in a class, id or role that mark parts beside the article. Only whole names count: "has-sidebar" or "no-comments"
# are said of the article's surroundings, while "site-footer" or "comments-area" are such parts.
BESIDE = re.compile(
    r"(?:(?:site|page|main|post|entry|article|top|bottom|left|right|primary|secondary|global|user|cookie|social|ad|share|related)[-_]+)*"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|"
    r"comments?|respond|replies|share|sharing|social|related|newsletter|subscribe|popup|modal|contentinfo|complementary)"
    r"(?:[-_]*(?:area|author|bar|block|body|box|buttons?|container|content|form|icons|inner|items?|links|list|menu|meta|posts|articles|section|text|thread|signup|slot|widget|wrap|wrapper|\d))*", re.I)
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?:\s[^>]*)?/>|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|"
    rf"<({HIDDEN})(?=[\s/>])[^>]*>.*?</\2\s*>|<[!?][^>]*>|"
    r"""<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-z][^\s/>]*)([^>]*)>""", re.I | re.S)


class Part(NamedTuple):
    """An element that spans the blocks from `start` to `end`."""

    start: int
    end: int
    key: int


class Page(NamedTuple):
    blocks: list[str]
    main: list[Part]
    beside: list[Part]
    forms: list[Part]
    containers: list[Part]


def _named_beside(attributes: str) -> bool:
    return any(BESIDE.fullmatch(name) for names in NAMING.findall(attributes) for name in names.strip("\"'").split())


def _key(*parts: str) -> int:
    digest = hashlib.blake2b("\x00".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def parse(page: str, host: str) -> Page:
    """Blocks of text in page order, and the elements that matter; a container's key is a hash of host and content."""
    blocks, parts, text = [], [], []
    main, beside, forms, containers = [], [], [], []
    stack: list[tuple[str, int, int, bool]] = []
    skipped: list[str] = []  # elements inside a line that are named like a part beside the article, and what is in them

    def flush() -> None:
        if text:
            if block := " ".join(entities.unescape("".join(text)).split()):
                blocks.append(block)
                parts.append(block)
            text.clear()

    def close() -> None:
        tag, start, first, aside = stack.pop()
        if tag in MAIN:
            main.append(Part(start, len(blocks), 0))
        elif aside:
            (forms if tag == "form" else beside).append(Part(start, len(blocks), 0))
        if tag in CONTAINERS and len(blocks) > start:
            containers.append(Part(start, len(blocks), _key(host, *parts[first:])))

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at and not skipped:
            text.append(page[at : found.start()])
        at = found.end()
        tag, ends = (found[4] or found[7] or "").lower(), found[3] or found[6]
        if not tag:
            continue
        if tag in INLINE:
            if skipped and ends and tag in skipped:
                while skipped.pop() != tag:
                    pass
            elif not ends and tag not in VOID and (skipped or _named_beside(found[5] or found[8] or "")):
                skipped.append(tag)
            continue
        skipped.clear()  # a block ends what was left open
        flush()
        if ends:
            if any(frame[0] == tag for frame in stack):
                while stack[-1][0] != tag:
                    close()
                close()
        elif tag not in VOID:
            while stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                close()  # these end where the next block or the next of their kind begins
            aside = tag in ASIDE or tag not in ("html", "body") and _named_beside(found[5] or found[8] or "")
            stack.append((tag, len(blocks), len(parts), aside))
            parts.append(f"<{tag}>")
    text.append(page[at:])
    flush()
    while stack:
        close()
    return Page(blocks, main, beside, forms, containers)


def _article(page: Page, sizes: np.ndarray) -> np.ndarray:
    """Which blocks are in a marked article (anywhere, if none is marked) and in no part beside it.

    A form, or a part that encloses marked articles, may be a frame around the content or hold replies and teasers: it is
    a frame if it has half of the text or more, or if nothing else is left."""
    kept, doubtful = np.full(len(sizes), not page.main), list(page.forms)
    for start, end, _ in page.main:
        kept[start:end] = True
    for part in page.beside:
        if any(part.start <= start < end <= part.end for start, end, _ in page.main):
            doubtful.append(part)
        else:
            kept[part.start : part.end] = False
    sizes = sizes * kept
    rest = kept.copy()
    for start, end, _ in doubtful:
        if 2 * sizes[start:end].sum() < sizes.sum():
            rest[start:end] = False
    return rest if rest.any() else kept


def main_text(page: Page, share_of: Callable[[int], float | None]) -> str:
    """The blocks of the article (of the whole page, if none is marked) without the site's templates.

    `share_of` gives the share of the host's pages that have a template, or None. In a marked article only those on half of
    the pages or more go. Templates that hold most of the text stay."""
    sizes = np.array([len(b) for b in page.blocks], np.int64)
    kept = _article(page, sizes)
    sizes *= kept
    most, content, least = MOST * sizes.sum(), np.zeros(len(kept), bool), ARTICLE_SHARE if page.main else 0
    for start, end, key in reversed(page.containers):  # outer ones first
        if kept[start:end].any() and not content[start:end].all() and (share_of(key) or -1) >= least:
            if sizes[start:end].sum() > most:
                content[start:end] = True
            else:
                kept[start:end] = False
    return " ".join(b for b, k in zip(page.blocks, kept) if k)


def _host(url: str | None) -> str:
    return re.sub(r"^[^:/?#]*://|[/?#:].*$", "", url or "", flags=re.S).lower()


def _pages(batch: pa.RecordBatch) -> Iterator[Page]:
    for url, page in zip(batch["url"], batch["html"]):
        yield parse(page.as_py() or "", _host(url.as_py()))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(key, share) of the containers that occur on at least `min_pages` pages and `min_share` of all pages of a host.

    Pages of a host with the same article count as one, under however many addresses they are served."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url, page in zip(batch["url"], _pages(batch)):
                host = _host(url.as_py())
                whole, article = _key(host), _key(host, main_text(page, lambda key: None))
                rows += [(whole, key, article) for key in {whole, *(part.key for part in page.containers)}]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ((), (), ()))], ["host", "key", "article"])

    # The key of a host itself is on all of its pages.
    often = stored(pages.select("url", "html").mapInArrow(keys, "host long, key long, article long").groupBy("host", "key")
                   .agg(F.count_distinct("article").alias("pages")).where(F.col("pages") >= min_pages), "recurring-containers")
    hosts = often.where("key = host").select("host", F.col("pages").alias("all_pages"))
    return often.where("key <> host").join(hosts, "host").select(
        "key", (F.col("pages") / F.col("all_pages")).alias("share")).where(F.col("share") >= min_share)


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Add text and n_chars, the article of each page and its code points, in place of html.

    A null or empty page has an empty text; pages without a url share one host. White space in a block becomes one
    space, and so does the gap between blocks. Own columns named text or n_chars are replaced. The templates go to
    all tasks while there are at most a million; beyond that, each page is joined with its own."""
    pages, unshielded = shielded(pages.drop("text", "n_chars"))
    others = [f for f in pages.schema.fields if f.name != "html"]
    templates = stored(site_templates(pages, min_pages), "site-templates")
    few = templates.count() <= BROADCAST_TEMPLATES
    known = pages.sparkSession.sparkContext.broadcast(dict(map(tuple, templates.collect())) if few else {})
    source = pages if few else _with_own_templates(pages, templates)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [known.value] * len(batch) if few else [dict(x or ()) for x in batch["_templates"].to_pylist()]
            texts = [main_text(page, keys.get) for page, keys in zip(_pages(batch), own)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             [*(f.name for f in others), "text", "n_chars"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return unshielded(source.mapInArrow(extract, f"{columns}text string, n_chars long"))


def _with_own_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add _templates, the key and share of each template on a page."""
    rows = stored(pages.withColumn("_row", F.monotonically_increasing_id()), "numbered-pages")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [list({part.key for part in page.containers}) for page in _pages(batch)]
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(lists, pa.list_(pa.int64()))], ["_row", "keys"])

    found = rows.select("_row", "url", "html").mapInArrow(keys, "_row long, keys array<long>").select("_row", F.explode("keys").alias("key"))
    own = found.join(templates, "key").groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("key", "share"))).alias("_templates"))
    return rows.join(own, "_row", "left").drop("_row")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
