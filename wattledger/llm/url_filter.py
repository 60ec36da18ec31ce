"""Allow or block pages by URL, using a few hand-written rules and then a blocklist of any size."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import literal
from wattledger.llm.bloom_cascade import BloomCascade
from wattledger.session import checkpoint, checkpoint_with_metrics

# Limits each cascade to 32 MB, since it is sent to every task.
MAX_KEYS_PER_CASCADE = 2_000_000

_HOST_AND_PATH_PATTERN = literal(r"://([^/?#]*)([^?#]*)")
_USER_OR_PORT_PATTERN = literal(r"(?s)^.*@|\.?(:\d*)?\z")
# Matches each host suffix that starts at a label boundary and fits the domain name length limit.
_DOMAIN_SUFFIX_PATTERN = literal(r"(?s)(?<![^.])(?=(.{1,253})\z)")


class UrlRule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_keys_per_cascade: int = MAX_KEYS_PER_CASCADE,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and listed for each row of `pages` (page_id, url).

    The longest matching rule takes precedence, and `block` wins ties. If no rule matches, a page is
    blocked when it is `listed`: a `key` in `blocklist` equals its domain or a parent domain
    (`example.com`), or its domain and exact path (`example.com/offer`). Blocklist domains must be
    lowercase and have no port. Instead of being joined to the blocklist, pages are tested against a
    Bloom filter cascade built over all their keys. A blocklist too large for one cascade is
    hash-partitioned and applied one partition at a time.

    A null URL, or one without `://`, has an empty host and path and is allowed. Null keys and other
    columns are ignored. Each row is classified independently, regardless of its id or URL length.
    Empty input returns no rows.
    """
    host = f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 1)"
    urls = pages.selectExpr(
        "page_id",
        f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host",
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 2) AS path",
        "false AS listed",
    )
    domain = f"regexp_replace(host, {_USER_OR_PORT_PATTERN}, '')"
    lookup_keys = F.expr(
        f"array_append(regexp_extract_all({domain}, {_DOMAIN_SUFFIX_PATTERN}), {domain} || path)"
    )
    candidate_keys = urls.select(F.explode(lookup_keys).alias("key"))
    blocked_keys, metrics = checkpoint_with_metrics(
        blocklist.select("key").filter("key != ''").distinct(), n_keys="count(*)"
    )
    n_partitions = math.ceil(metrics["n_keys"] / max_keys_per_cascade)
    for partition in range(n_partitions):
        cascade = BloomCascade.build(
            blocked_keys.filter(f"pmod(xxhash64(key), {n_partitions}) = {partition}"),
            candidate_keys,
        )
        previous = checkpoint(urls) if partition else urls
        urls = previous.withColumn(
            "listed", F.col("listed") | F.exists(lookup_keys, cascade.contains)
        )
    return urls.selectExpr("*", f"{_best_rule_expr(rules)} AS fit").selectExpr(
        "page_id",
        "host",
        "path",
        "fit.name AS rule",
        "coalesce(fit.verdict, IF(listed, 'block', 'allow')) AS verdict",
        "listed",
    )


def _best_rule_expr(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the name and verdict of the best rule matching `host` and `path`, or null."""
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_exprs = [
        f"""IF(endswith('.' || host, {literal("." + rule.host)})
                AND startswith(path, {literal(rule.path)}),
            struct({literal(rule.name)} AS name, {literal(rule.verdict)} AS verdict), NULL)"""
        for rule in ranked_rules
    ]
    no_rule = "CAST(NULL AS struct<name: string, verdict: string>)"
    return f"coalesce({', '.join([*rule_exprs, no_rule])})"
