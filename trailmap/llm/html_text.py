"""Main text of web pages, found by removing each site's templates.

Every element subtree is hashed; a subtree that recurs on many different pages of a host is a part of
the site, not of the page, and goes.  Elements that say what they are (nav, footer, ads ...) go
even on hosts with few pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches, give_back
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: A comment, an element whose content is no text, a tag, or a declaration; each may be cut off.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|iframe|object|select|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Elements that start a block of their own.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr caption figcaption summary".split())
BOXES = frozenset(
    "html head body title div section article main nav header footer aside form fieldset address details dialog figure "
    "ul ol dl menu table thead tbody tfoot button label".split()
)
#: Elements that never hold main text.
SITE_PARTS = frozenset("head title nav footer aside form dialog menu button fieldset".split())
#: What classes, ids and roles of such elements say.
SITE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|newsletter|subscri\w+|popup|modal|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|contentinfo|complementary|comments?|disqus|"
    r"respond|replies|share|sharing|social|related|recommend\w*|widget|pagination|pager|login|signup|search)(?:$|[\s_-])",
    re.I,
)
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies))(?:$|[\s_-])", re.I)
#: A start tag that ends an open element of its kind, unless one of these lies between.
ENDS_ITSELF = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}

#: Stands for the page itself among the hashes of its subtrees, which are never negative.
WHOLE_PAGE = -1


@dataclass
class Element:
    tag: str
    parent: Element | None
    site_part: bool
    parts: list[str] = field(default_factory=list)
    digest: int = 0
    has_article: bool = False
    #: Whether it is or lies in an article, and in comments; the nearest article or site part that it is or lies in.
    in_article: bool = False
    in_comments: bool = False
    owner: Element | None = None
    #: Characters of text inside, without lists.
    size: int = 0
    dropped: bool = False

    def __post_init__(self) -> None:
        own = self.tag in ("article", "main")
        self.has_article = own
        self.in_article = own or (self.parent is not None and self.parent.in_article)
        self.in_comments |= self.parent is not None and self.parent.in_comments
        self.owner = self if own or self.site_part else self.parent and self.parent.owner

    def lineage(self) -> Iterator[Element]:
        own: Element | None = self
        while own:
            yield own
            own = own.parent


def _said(attributes: str) -> str:
    return " ".join(value.strip("\"'") for _, value in ATTRIBUTE.findall(attributes))


def _is_site_part(tag: str, attributes: str, parent: Element) -> bool:
    if tag in SITE_PARTS:
        return True
    if tag == "header":
        return not parent.in_article
    if tag in ("html", "body", "main") or tag in PROSE:
        return False
    return bool((COMMENT_WORDS if tag == "article" else SITE_WORDS).search(_said(attributes)))


def parse(page: str | None) -> tuple[list[tuple[Element, str]], list[Element]]:
    """The blocks of text of a page, each with its element, and all elements.

    White space inside a block becomes one space.  Unclosed, misnested and cut-off elements are ended
    where their parent ends."""
    root = Element("", None, False)
    elements, blocks, pending = [], [], []
    still_open: Counter[str] = Counter()
    top, at = root, 0
    page = page or ""

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(pending)).split()):
            blocks.append((top, text))
            top.parts.append(text)
            top.size += len(text) if top.tag != "li" else 0
        pending.clear()

    def close(until: Element) -> None:
        nonlocal top
        while top is not until:
            top.digest = xxhash.xxh3_64_intdigest("\0".join([top.tag, *top.parts]).encode("utf-8", "replace")) >> 1
            top.parent.parts.append(f"{top.digest:x}" if top.parts else "")
            top.parent.has_article |= top.has_article
            top.parent.size += top.size
            still_open[top.tag] -= 1
            top = top.parent

    for mark in MARKUP.finditer(page):
        pending.append(page[at : mark.start()])
        at = mark.end()
        ending, tag, attributes = mark[2], (mark[3] or "").lower(), mark[4]
        if tag == "br":
            pending.append(" ")
        if tag not in PROSE and tag not in BOXES:
            continue
        end_block()
        if ending:
            if still_open[tag]:
                close(next(e for e in top.lineage() if e.tag == tag).parent)
            continue
        closes = "p" if tag in BOXES else tag
        for e in top.lineage():
            if e.tag == closes or e.tag == "p":
                close(e.parent)
                break
            if e.tag in BOXES or e.tag in ENDS_ITSELF.get(closes, ()):
                break
        site_part = _is_site_part(tag, attributes, top)
        comments = site_part and bool(COMMENT_WORDS.search(_said(attributes)))
        top = Element(tag, top, site_part, in_comments=comments)
        elements.append(top)
        still_open[tag] += 1
    pending.append(page[at:])
    end_block()
    close(root)
    return blocks, elements


def template_candidates(elements: list[Element]) -> set[int]:
    """Hashes of the subtrees that may be a site's template: boxes with text that neither are, hold nor
    belong to an article.  Paragraphs are no candidates, as pages may quote the same line."""
    return {
        e.digest
        for e in elements
        if e.tag in BOXES - {"html", "body", "head", "title"}
        and any(e.parts)
        and not e.has_article
        and not e.in_article
    }


def _around_main_text(blocks: list[tuple[Element, str]], elements: list[Element]) -> set[int]:
    """The ids of the elements that hold the page's main text, which are no site parts whatever
    they are called: a form around the whole page, or a layout "has-sidebar".

    The main article is the one with the most text, comments last.  If the page has more text outside
    articles and lists, that is the story, and articles in site parts are teasers.  A page without articles has its main text in the boxes that
    hold more than half of it, unless they are comments or of a kind that never holds any, such as a footer."""
    sizes: dict[int, int] = {}
    articles: dict[int, Element] = {}
    outside = 0
    for element, text in blocks:
        owner = element.owner
        if owner is None:
            outside += len(text) if element.tag != "li" else 0
        elif not owner.site_part:
            articles[id(owner)] = owner
            sizes[id(owner)] = sizes.get(id(owner), 0) + len(text)
    if not articles:
        total = sum(len(text) for element, text in blocks if element.tag != "li")
        return {id(e) for e in elements if 2 * e.size > total and not e.in_comments and e.tag not in SITE_PARTS - {"form", "fieldset"}}
    main = max(articles.values(), key=lambda a: (not a.in_comments, sizes[id(a)]))
    return {id(e) for e in main.lineage()} if sizes[id(main)] > outside else set()


def main_text(page: str | None, templates: set[int]) -> str:
    """The blocks of the article, or of the whole page if none is marked, one a line."""
    blocks, elements = parse(page)
    around = _around_main_text(blocks, elements)
    for e in elements:  # parents come first
        e.dropped = e.parent.dropped or (e.site_part and id(e) not in around) or e.digest in templates
    kept = [(element.in_article, text) for element, text in blocks if not element.dropped]
    marked = any(inside for inside, _ in kept)
    return "\n".join(text for inside, text in kept if inside or not marked)


def host_of(url: str | Column = "url") -> Column:
    """The host of a URL in lower case, or an empty string."""
    url = F.col(url) if isinstance(url, str) else url
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


def extract_text(pages: DataFrame, min_pages: int = 5, least_share: float = 0.1) -> DataFrame:
    """``pages`` (``page_id, url, html``) with ``text``, which an existing column gives way to.

    A subtree is a template if it stands on at least ``min_pages`` pages and ``least_share`` of all pages
    of one host.  Only pages that differ in their longest block count, so copies of one page count once.  Pages without a host have no
    templates; null and empty pages have an empty text.  Rows that share an id share the
    templates found on them.
    """
    keep = Materializer(pages.sparkSession, "templates")

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, host, page in zip(batch["page_id"], batch["host"], batch["html"]):
                blocks, elements = parse(page)
                longest = max((text for _, text in blocks), key=len, default="")
                content = xxhash.xxh3_64_intdigest(longest.encode("utf-8", "replace")) >> 1
                rows += [(page_id, host, digest, content) for digest in (WHOLE_PAGE, *template_candidates(elements))]
            yield pd.DataFrame(rows, columns=["page_id", "host", "subtree", "content"])
        give_back()

    bound_batches(pages.sparkSession)
    hosted = pages.where(F.col("page_id").isNotNull()).select(F.col("page_id").cast("long"), host_of().alias("host"), "html")
    found, _ = keep(
        hosted.where("host != ''").mapInPandas(hashes, "page_id long, host string, subtree long, content long")
    )
    counts, _ = keep(
        found.groupBy("host", "subtree").agg(F.count_distinct("content").alias("n")).where(F.col("n") >= min_pages)
    )
    hosts = counts.where(F.col("subtree") == WHOLE_PAGE).select("host", F.col("n").alias("n_pages"))
    recurring = (
        counts.where(F.col("subtree") != WHOLE_PAGE)
        .join(hosts, "host")
        .where(F.col("n") >= least_share * F.col("n_pages"))
        .select("host", "subtree")
    )
    on_page, _ = keep(
        found.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("__templates"))
    )

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set(t) if t is not None else set()) for h, t in zip(htmls, templates)], dtype=object)

    joined = pages.join(on_page.withColumnRenamed("page_id", "__page"), F.col("page_id") == F.col("__page"), "left")
    return joined.withColumn("text", text_of("html", "__templates")).drop("__page", "__templates")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
