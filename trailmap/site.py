"""The site a graph is built for, and the synthetic source pages.

A navigation graph is built for one language edition of one site family.  The site decides
which page views qualify (``project_class`` and ``lang``) and which referers count as the
site's own article URLs (``desktop_host``/``mobile_host`` plus ``article_path``).
"""

from __future__ import annotations

from dataclasses import dataclass

# Traffic that does not come from an article of the site is attributed to one of these five
# synthetic pages.  They live in namespace 0, are not redirects, and use negative ids so they
# can never collide with a real page id.  Values: (page_id, page_title).
SOURCE_PAGES: tuple[tuple[int, str], ...] = (
    (-1, "other-empty"),
    (-2, "other-internal"),
    (-3, "other-external"),
    (-4, "other-search"),
    (-5, "other-other"),
)

SOURCE_TITLES: tuple[str, ...] = tuple(title for _, title in SOURCE_PAGES)

EMPTY_SOURCE = "other-empty"
OTHER_SOURCE = "other-other"

# Upstream referer classes that name a source page, in the order they are tested.
REFERER_CLASS_SOURCES: tuple[tuple[str, str], ...] = (
    ("internal", "other-internal"),
    ("external", "other-external"),
    ("external (search engine)", "other-search"),
)

# Referer values that mean "no referer" before any URL parsing is attempted.
EMPTY_REFERERS: tuple[str, ...] = ("", "-")

ARTICLE_NAMESPACE = 0

# Transition types of a labelled pair.
EXTERNAL, LINK, OTHER = "external", "link", "other"

DEFAULT_MIN_COUNT = 10


@dataclass(frozen=True)
class Site:
    """One language edition of a site family.

    ``domain`` is the registered domain of the family; the desktop host is
    ``<lang>.<domain>`` and the mobile host ``<lang>.m.<domain>``.

    Titles in referers are percent-encoded where they are not plain ASCII.  ``decode_titles`` decodes them, so
    that articles with such titles keep the traffic they send.  Referring titles shorter than
    ``min_title_length`` characters do not count as articles.
    """

    lang: str = "en"
    project_class: str = "encyclopedia"
    domain: str = "encyclopedia.example"
    article_path: str = "/wiki/"
    decode_titles: bool = False
    min_title_length: int = 2

    @property
    def desktop_host(self) -> str:
        return f"{self.lang}.{self.domain}"

    @property
    def mobile_host(self) -> str:
        return f"{self.lang}.m.{self.domain}"

    @property
    def hosts(self) -> tuple[str, str]:
        return (self.desktop_host, self.mobile_host)
