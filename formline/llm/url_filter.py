"""Allow or block pages by URL, using a few host and path rules followed by a block list of any size."""

from collections.abc import Sequence
from itertools import batched
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.bloom_cascade import build_cascade, estimate_cascade_bytes, is_listed
from formline.llm.frames import let, unwrap_rows, wrap_rows
from formline.workspace import stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block `verdict` for URLs with the `path` prefix on `host` or any of its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_cascade_bytes: int = 2**23,
    max_pass_bytes: int = 2**27,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, longest matching `rule`, `listed` flag and `verdict`.

    A host is listed if it equals or is a subdomain of a `domain` in `block_list`, ignoring port, user info and
    trailing dot. A matching rule sets the verdict, with ties going to the first; otherwise listed hosts are blocked
    and the rest allowed. A URL that is null or has no `://` gets an empty host and path and is allowed. Null, empty
    and duplicate domains are ignored, duplicate pages get the same result, and empty input returns an empty
    DataFrame. URLs and domains are never truncated.

    Membership is tested with a Bloom filter cascade over all domains in `pages`, so it is exact and the pages need no
    join or shuffle. One megabyte holds about 300,000 listed domains that occur in the pages. If a cascade would exceed
    `max_cascade_bytes`, domains are hash-partitioned into several cascades that are probed in one pass. Each task gets
    at most `max_pass_bytes` (about 40 million such domains); beyond that, rows are staged and probed in further passes.
    """
    blocked_domains = block_list.select(
        _extract_domain(lower_ascii(F.col("domain"))).alias("domain")
    ).filter("domain != ''")
    # Safe to collect: a list with n distinct depths has at least n * n characters, so n is small.
    depths = sorted(
        blocked_domains.agg(F.collect_set(_domain_depth(F.col("domain")))).first()[0]
    )
    parsed_pages = wrap_rows(
        pages,
        url_host(F.col("url")).alias("host"),
        _url_part(F.col("url"), 2).alias("path"),
    )

    keys = let(
        _extract_domain(F.col("host")),
        lambda domain: _parent_domain_keys(domain, depths),
    )
    page_keys = parsed_pages.select(
        F.explode(keys).alias("key"), F.lit(True).alias("seen")
    )
    grouped_keys = page_keys.union(
        blocked_domains.select(_domain_key(F.col("domain")), F.lit(False))
    ).groupBy("key")
    universe = (
        grouped_keys.agg(F.max("seen").alias("seen"), (~F.min("seen")).alias("listed"))
        .filter("seen")
        .drop("seen")
    )
    universe = stage(universe)

    estimated_bytes = estimate_cascade_bytes(
        *universe.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    )
    num_partitions = max(ceil(estimated_bytes / max_cascade_bytes), 1)
    parsed_pages = parsed_pages.withColumn("listed", F.lit(False))
    for partition_ids in batched(
        range(num_partitions), max(max_pass_bytes // max_cascade_bytes, 1)
    ):
        parsed_pages = _probe_block_list(
            stage(parsed_pages) if partition_ids[0] else parsed_pages,
            keys,
            universe,
            partition_ids,
            num_partitions,
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return unwrap_rows(
        parsed_pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=_first_matching_rule_value(
            sorted_rules, [rule.host + rule.path for rule in sorted_rules]
        ),
        listed=F.col("listed"),
        verdict=F.coalesce(
            _first_matching_rule_value(
                sorted_rules, [rule.verdict for rule in sorted_rules]
            ),
            F.when(F.col("listed"), "block").otherwise("allow"),
        ),
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if there is none."""
    return lower_ascii(_url_part(url, 1))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _probe_block_list(
    pages: DataFrame,
    keys: Column,
    universe: DataFrame,
    partition_ids: Sequence[int],
    num_partitions: int,
) -> DataFrame:
    def is_in_partition(partition_id: int, key: Column) -> Column:
        return F.pmod(F.hash(key), num_partitions) == partition_id

    def is_in_block_list(key: Column) -> Column:
        lookups = (
            F.when(is_in_partition(partition_id, key), is_listed(levels, key))
            for partition_id, levels in cascades.items()
        )
        return F.coalesce(*lookups, F.lit(False))

    cascades = {
        partition_id: build_cascade(
            universe.filter(is_in_partition(partition_id, F.col("key")))
        )
        for partition_id in partition_ids
    }
    return pages.withColumn(
        "listed", F.col("listed") | F.exists(keys, is_in_block_list)
    )


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _extract_domain(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _domain_depth(domain: Column) -> Column:
    return F.size(F.split(domain, r"\."))


def _domain_key(domain: Column) -> Column:
    """Hash the domain so that keys have a fixed size regardless of domain length."""
    return F.unhex(F.sha2(domain, 224))


def _parent_domain_keys(domain: Column, depths: Sequence[int]) -> Column:
    """Return keys for the domain's suffixes whose label count is in `depths`; no other suffix can be listed."""
    valid_depths = let(
        _domain_depth(domain),
        lambda max_depth: F.filter(
            F.lit(depths).cast("array<int>"), lambda depth: depth <= max_depth
        ),
    )
    return F.transform(
        valid_depths,
        lambda depth: _domain_key(
            F.call_function("substring_index", domain, F.lit("."), -depth)
        ),
    )


def _first_matching_rule_value(
    rules: Sequence[UrlRule], values: Sequence[str]
) -> Column:
    def matches_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        return host_matches & F.col("path").startswith(rule.path)

    return F.coalesce(
        *(F.when(matches_rule(rule), value) for rule, value in zip(rules, values)),
        F.lit(None).cast("string"),
    )
