"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.llm.columns import let

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w*|gclid|fbclid)(=|$)"

_ALIAS_TAG_PATTERN = r"(?i)<(?:link[^<>]*canonical|meta[^<>]*refresh)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?([^\s"'<>]+)"""
_META_REFRESH_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^<>]*?[;,\s]url\s*=\s*["']?([^\s"'<>]+)"""
)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent or null."""
    return lower_ascii(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def address_of(url: Column) -> Column:
    """Normalize a URL, stripping scheme, fragment and tracking parameters. Null without a host."""
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    host_path = F.concat(
        host_of(url), F.coalesce(F.nullif(path_of(url), F.lit("")), F.lit("/"))
    )
    return F.when(host_of(url) != "", F.concat_ws("?", host_path, query))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    origin = F.concat(F.lit("http://"), host_of(base))
    base_dir = F.regexp_extract(path_of(base), r"(?s)^(.*)/", 1)
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    abs_path = F.when(link.startswith("/"), path).otherwise(
        F.concat(base_dir, F.lit("/"), path)
    )
    query_and_fragment = F.regexp_extract(link, r"(?s)[?#].*", 0)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("#"), base)
        .when(link.startswith("?"), F.concat(origin, path_of(base), link))
        .otherwise(F.concat(origin, _remove_dot_segments(abs_path), query_and_fragment))
    )


def extract_url_aliases(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh URLs, ignoring comments and scripts."""

    def extract_targets(markup: Column) -> Column:
        patterns = (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        links = F.concat(
            *(F.regexp_extract_all(markup, F.lit(pattern), 1) for pattern in patterns)
        )
        return F.transform(
            links, lambda link: resolve_url(url, F.regexp_replace(link, "&amp;", "&"))
        )

    aliases = let(
        F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, ""), extract_targets
    )
    return F.when(html.rlike(_ALIAS_TAG_PATTERN), aliases).otherwise(F.array())


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_extract(acc, r"(?s)^(.*)/", 1)
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
