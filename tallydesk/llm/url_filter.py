"""Allowing and blocking pages by URL rules that follow redirects, with built-in functions only.

Redirects and canonical links join URLs into classes of aliases, found as connected components. A
rule that blocks one URL of a class blocks the others too, except those that a rule allows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.urls import (
    address_of,
    extract_url_aliases,
    host_of,
    lower_ascii,
    path_of,
)
from tallydesk.operators.components import connected_components
from tallydesk.operators.joins import null_safe_join, join_dimension
from tallydesk.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# First labels of a host that conventionally serve the same pages as the rest of its name.
MIRROR_LABELS = ("www", "m", "amp")


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirror_labels: Sequence[str] = MIRROR_LABELS,
) -> DataFrame:
    """Give each of ``pages``, which has ``page_id``, ``url`` and ``html``, a ``verdict``.

    ``rules`` are those of `match_rules`. Aliases come from a crawler's ``redirects`` (``url`` and
    ``target``) and from each page's canonical links and refresh tags. A page that declares none
    has as its canonical URL its own, less a mirror label. An alias need not be among the pages.

    A page's own ``rule`` decides. Without one it is blocked if an alias is, the least of which is
    ``blocked_alias``, and otherwise allowed. ``alias_class`` names its class. A null URL, or one
    without ``://``, has an empty ``host`` and ``path`` and no aliases. Repeated rows each get a
    row, and other columns are ignored.
    """
    url = F.col("url")
    seen = materialize(
        pages.select(
            "page_id", "url", extract_url_aliases(url, F.col("html")).alias("targets")
        )
    )
    mirror = "|".join(map(re.escape, mirror_labels)) or "(?!)"
    implied = F.regexp_replace(url, rf"(?i)^(\w+://)(?:{mirror})\.(?=[^/?#.]+\.)", "$1")
    targets = F.when(F.size("targets") > 0, F.col("targets")).otherwise(
        F.array(implied)
    )
    links = seen.select("url", F.explode(targets).alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    edges = materialize(
        links.filter("url != target").select(
            F.struct(*_url_part_columns(url)).alias("one"),
            F.struct(*_url_part_columns(F.col("target"))).alias("other"),
        )
    ).filter("one.address != other.address")
    roots = connected_components(edges.select("one.address", "other.address"))

    own = seen.select("page_id", *_url_part_columns(url))
    linked = edges.select(F.inline(F.array("one", "other")))
    ruled = materialize(match_rules(own.drop("page_id").union(linked), rules))

    def classified(rows: DataFrame) -> DataFrame:
        rooted = join_dimension(
            rows, roots.withColumnRenamed("node", "address"), ["address"]
        )
        classes = rooted.withColumn("alias_class", F.coalesce("root", "address"))
        return join_dimension(classes, ruled, ["host", "path"])

    blocked = classified(linked).filter(F.col("verdict") == BLOCK)
    causes = blocked.groupBy("alias_class").agg(F.min("address").alias("blocked_alias"))
    inherited = F.when(F.col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    return (
        join_dimension(classified(own), causes, ["alias_class"])
        .withColumn("verdict", F.coalesce("verdict", inherited))
        .select(
            "page_id", "host", "path", "rule", "verdict", "alias_class", "blocked_alias"
        )
    )


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``rule`` and ``verdict`` of each distinct ``host`` and ``path`` that some rule fits.

    A rule has ``host``, ``path`` (null as empty) and ``verdict``. It fits its host and all
    subdomains if the path starts with its own. The longest rule wins, and at equal length, allow.
    Rules are looked up by equi-joins on host endings and path beginnings, so there may be millions.
    """
    listed = rules.select(
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    valid = F.col("domain").isNotNull() & F.col("verdict").isin(
        ALLOW, BLOCK
    ).eqNullSafe(True)
    labels = F.size(F.split("domain", r"\."))
    most_labels, invalid = listed.agg(F.max(labels), F.count_if(~valid)).first()
    if invalid:
        raise ValueError(
            f"{invalid} rules lack a host, or a verdict of {ALLOW} or {BLOCK}"
        )

    endings = [
        F.substring_index("host", ".", -count - 1) for count in range(most_labels or 1)
    ]
    lengths = listed.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    domains = places.select("host", "path").distinct()
    domains = domains.withColumn(
        "domain", F.explode(F.array_distinct(F.array(*endings)))
    )
    beginnings = F.transform("lengths", lambda length: F.left("path", length))
    probes = null_safe_join(domains, lengths, ["domain"]).withColumn(
        "prefix", F.explode(beginnings)
    )
    name = F.concat("domain", "prefix")
    best = F.min(F.struct(-F.length(name), "verdict", name.alias("rule"))).alias("best")
    fitting = (
        null_safe_join(probes, listed, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(best)
    )
    return fitting.select("host", "path", "best.rule", "best.verdict")


def _url_part_columns(url: Column) -> list[Column]:
    parts = {"host": host_of, "path": path_of, "address": address_of}
    return [part(url).alias(name) for name, part in parts.items()]
