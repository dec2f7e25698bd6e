"""Redirect-aware URL filtering: blocking a page also blocks its aliases.

Rules apply directly to the URLs they match. Redirects and canonical links form a graph whose connected components
are the alias groups. A URL with no matching rule is blocked if an alias is blocked, unless another alias is
explicitly allowed.
"""

import json
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.llm.batches import make_text_udf
from feewright.llm.columns import sanitize_text
from feewright.llm.html_blocks import LenientParser
from feewright.operators.components import connected_components
from feewright.storage.workspace import prepare_skew_join_lookup, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)\??([^#]*)"
_RULES_BY_HOST_SCHEMA = (
    "map<string, array<struct<rank: int, verdict: string, name: string, path: string>>>"
)
# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)=|^$"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", re.I
)


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
) -> DataFrame:
    """Assign a verdict to each row of `pages` (id, url, html). `redirects` (source, target) adds crawler redirects.

    Returns the id, `host`, `path`, matching `rule`, `verdict`, `decided_by` ('rule', 'alias' or 'default') and
    `alias_group`, a representative URL of the group. The longest rule wins, with ties resolved to allow. A direct
    rule match always takes precedence over an alias; the default is to allow.

    A URL that is null or has no `://` has an empty host and path and no aliases. Null html has no links. Duplicate
    rows are preserved.
    """
    if invalid_rules := [rule for rule in rules if rule.verdict not in (ALLOW, BLOCK)]:
        raise ValueError(f"a rule must allow or block: {invalid_rules}")
    links_udf = make_text_udf(pages.sparkSession, _extract_url_aliases, "array<string>")
    html_to_parse = F.when(F.col("html").rlike("(?i)canonical|refresh"), F.col("html"))
    url = sanitize_text("url")
    crawled = materialize_to_parquet(
        pages.select(id_column, url, links_udf(html_to_parse, url)).toDF(
            "id", "url", "targets"
        )
    )

    links = crawled.select(
        F.col("url").alias("source"), F.explode("targets").alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    groups = connected_components(
        links.select(normalize_url("source"), normalize_url("target"))
    )
    groups = prepare_skew_join_lookup(groups.toDF("address", "component"))

    def annotate_urls(urls: DataFrame) -> DataFrame:
        annotated = (
            apply_rules(urls, rules)
            .withColumn("address", normalize_url("url"))
            .join(groups, "address", "left")
        )
        return annotated.withColumn("alias_group", F.coalesce("component", "address"))

    # URLs that were linked to but never fetched also propagate their verdicts.
    all_urls = annotate_urls(
        crawled.select("url").union(
            links.select(F.explode(F.array("source", "target")))
        )
    )
    # 'allow' sorts before 'block', so it takes precedence.
    group_verdicts = (
        all_urls.filter("ruled IS NOT NULL")
        .groupBy("alias_group")
        .agg(F.min("ruled").alias("inherited"))
    )
    decided_by = F.when(F.col("ruled").isNotNull(), "rule").when(
        F.col("inherited").isNotNull(), "alias"
    )
    annotated = annotate_urls(crawled).join(
        prepare_skew_join_lookup(group_verdicts), "alias_group", "left"
    )
    return annotated.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.coalesce("ruled", "inherited", F.lit(ALLOW)).alias("verdict"),
        decided_by.otherwise("default").alias("decided_by"),
        "alias_group",
    )


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule`, and its verdict as `ruled`."""
    rules_by_host = defaultdict(list)
    for verdict, host, path in rules:
        fields = {
            "rank": -len(host + path),
            "verdict": verdict,
            "name": host.lower() + path,
            "path": path,
        }
        rules_by_host[host.lower()].append(fields)
    rule_map = F.from_json(F.lit(json.dumps(rules_by_host)), _RULES_BY_HOST_SCHEMA)

    depths = sorted({host.count(".") + 1 for host in rules_by_host}) or [1]
    host_rules = F.flatten(
        F.array_compact(
            F.array(*(rule_map[F.substring_index("host", ".", -n)] for n in depths))
        )
    )
    best_rule = F.array_min(
        F.filter(host_rules, lambda rule: F.col("path").startswith(rule["path"]))
    )
    parsed = urls.withColumns(
        {
            "host": _extract_host("url"),
            "path": F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 2),
        }
    )
    return parsed.withColumns(
        {"rule": best_rule["name"], "ruled": best_rule["verdict"]}
    )


def normalize_url(url: str) -> Column:
    """Strip the scheme, default port, fragment and tracking parameters. Return null if the URL has no host."""
    host = F.nullif(F.regexp_replace(_extract_host(url), ":(80|443)$", ""), F.lit(""))
    path, query = (F.regexp_extract(url, _URL_PATTERN, group) for group in (2, 3))
    query = F.array_join(
        F.filter(
            F.split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    return F.concat(
        host,
        F.concat_ws(
            "?", F.when(path == "", "/").otherwise(path), F.nullif(query, F.lit(""))
        ),
    )


def _extract_host(url: str) -> Column:
    return F.translate(
        F.regexp_extract(sanitize_text(url), _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _extract_url_aliases(pages: pa.Array, urls: pa.Array) -> list[list[str]]:
    return [
        _AliasLinkParser(url).read(html) if html else []
        for html, url in zip(pages.to_pylist(), urls.to_pylist())
    ]


class _AliasLinkParser(LenientParser):
    """Extracts canonical link and meta refresh targets. Ignores the body, which may contain user-generated content."""

    def __init__(self, url: str):
        super().__init__()
        self.base = url
        self.targets = []
        self.in_body = False
        self.in_noscript = False

    def read(self, html: str) -> list[str]:
        self.feed(html)
        return self.targets

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        values = defaultdict(str, {name: value or "" for name, value in attributes})
        self.in_body |= tag == "body"
        self.in_noscript |= tag == "noscript"
        if self.in_body or self.in_noscript:
            return
        with suppress(ValueError):
            if tag == "base":
                self.base = urljoin(self.base, values["href"].strip())
            elif tag == "link" and "canonical" in values["rel"].lower().split():
                self._add(values["href"])
            elif tag == "meta" and values["http-equiv"].lower() == "refresh":
                self._add(
                    match[1]
                    if (match := _META_REFRESH_PATTERN.match(values["content"]))
                    else ""
                )

    def handle_endtag(self, tag: str) -> None:
        self.in_noscript &= tag != "noscript"

    def _add(self, target: str) -> None:
        if target.strip():
            self.targets.append(urljoin(self.base, target.strip()))
