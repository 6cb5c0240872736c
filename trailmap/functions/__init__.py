"""Column expressions shared by the operators."""

from trailmap.functions.urls import (
    RULE_ARTICLE,
    RULE_CLASS,
    RULE_EMPTY,
    RULE_OTHER,
    article_title_of_path,
    decode_title,
    host_matches,
    referer_attribution,
    text_after,
    url_host,
    url_path,
)

__all__ = [
    "RULE_ARTICLE",
    "RULE_CLASS",
    "RULE_EMPTY",
    "RULE_OTHER",
    "article_title_of_path",
    "decode_title",
    "host_matches",
    "referer_attribution",
    "text_after",
    "url_host",
    "url_path",
]
