"""Column expressions for referers and request paths.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
URL parsing uses the ``try_`` forms: a malformed referer yields null instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmap.site import (
    EMPTY_REFERERS,
    EMPTY_SOURCE,
    OTHER_SOURCE,
    REFERER_CLASS_SOURCES,
)

# Rule names of the referer attribution, in the order they are tested.
RULE_EMPTY, RULE_ARTICLE, RULE_CLASS, RULE_OTHER = "empty", "article", "class", "other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Host of an absolute URL; null when the URL is malformed or has no host."""
    return F.try_parse_url(_col(url), F.lit("HOST"))


def url_path(url: Column | str) -> Column:
    """Raw (still percent-encoded) path of a URL, without query or fragment."""
    return F.try_parse_url(_col(url), F.lit("PATH"))


def text_after(path: Column | str, marker: str) -> Column:
    """Everything after the first occurrence of ``marker`` in ``path``.

    An empty string when the marker does not occur, null when ``path`` is null.
    """
    return F.regexp_extract(_col(path), r"(?s)\Q" + marker + r"\E(.*)", 1)


def decode_title(title: Column | str) -> Column:
    """Percent-decodes a title as UTF-8, keeping a literal '+' (null on a bad escape)."""
    return F.try_url_decode(F.replace(_col(title), F.lit("+"), F.lit("%2B")))


def decoded_or_raw(title: Column) -> Column:
    """``title`` percent-decoded once; as it is where an escape or the decoded UTF-8 is invalid."""
    # decoding marks invalid bytes by U+FFFD; one that the title itself spells out is no such mark
    marks = decode_title(F.regexp_replace(title, "(?i)%EF%BF%BD|\\x{FFFD}", "x"))
    return F.when(marks.contains("\ufffd"), title).otherwise(F.coalesce(decode_title(title), title))


def host_matches(host: Column, hosts: Sequence[Column | str]) -> Column:
    """True when ``host`` equals one of ``hosts`` exactly (literals or columns)."""
    cond = None
    for h in hosts:
        term = host == (F.lit(h) if isinstance(h, str) else h)
        cond = term if cond is None else (cond | term)
    return cond


def referer_attribution(
    referer: Column | str,
    referer_class: Column | str,
    hosts: Sequence[Column | str],
    article_path: str = "/wiki/",
    min_title_length: int = 2,
    decode_titles: bool = False,
) -> tuple[Column, Column]:
    """Return ``(prev, rule)`` for a page view's referer.

    Rules, first match wins:

    1. ``empty``   - referer null, empty, '-' or not an absolute URL with a host: 'other-empty'.
    2. ``article`` - host is one of ``hosts`` (exact, case-sensitive) and the text after the
       first ``article_path`` of the raw path has at least ``min_title_length`` characters:
       that text, still percent-encoded unless ``decode_titles``.
    3. ``class``   - the upstream referer class names a source page.
    4. ``other``   - anything else, a null class included: 'other-other'.

    Host and path are parsed once and shared by the conditions.
    """
    ref = _col(referer)
    cls = _col(referer_class)
    host = url_host(ref)
    title = text_after(url_path(ref), article_path)
    if decode_titles:
        title = decoded_or_raw(title)

    is_empty = ref.isNull() | ref.isin(*EMPTY_REFERERS) | host.isNull()
    is_article = host_matches(host, hosts) & (F.length(title) >= min_title_length)
    class_source = F.lit(None).cast("string")
    for name, source in reversed(REFERER_CLASS_SOURCES):
        class_source = F.when(cls == name, F.lit(source)).otherwise(class_source)

    prev = (
        F.when(is_empty, F.lit(EMPTY_SOURCE))
        .when(is_article, title)
        .when(class_source.isNotNull(), class_source)
        .otherwise(F.lit(OTHER_SOURCE))
    )
    rule = (
        F.when(is_empty, F.lit(RULE_EMPTY))
        .when(is_article, F.lit(RULE_ARTICLE))
        .when(class_source.isNotNull(), F.lit(RULE_CLASS))
        .otherwise(F.lit(RULE_OTHER))
    )
    return prev, rule


def article_title_of_path(path: Column | str, article_path: str = "/wiki/") -> Column:
    """Decoded article title of a request path, or null when the path names no article.

    The path is percent-decoded first (a bad escape gives null); the title is the text after
    the first ``article_path`` and must be non-empty.
    """
    decoded = F.try_url_decode(_col(path))
    title = text_after(decoded, article_path)
    return F.when(F.length(title) > 0, title)
