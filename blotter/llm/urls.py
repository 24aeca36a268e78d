"""Evaluate URLs against allow/block rules and a page blocklist, using only DataFrame functions.

Rules and blocklisted pages are stored as canonical keys in one blocked Bloom filter. Each URL probes it
with its canonical form and parent domains, then with its path prefixes for the domains that pass. Only
candidate matches reach the exact hash join, which removes the false positives. The verdict is computed
once per distinct URL and joined back to all pages with that URL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.bloom import BITS_PER_KEY, BloomFilter
from blotter.operators.joins import join_lookup
from blotter.storage import cut_lineage, empty_dataframe

URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Removed during canonicalization, as they do not identify a page: credentials, "www.", default ports, tracking parameters.
HOST_STRIP_PATTERN = r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?$"
IGNORED_PARAMETER_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid|msclkid)=|^$"

# Bounds the number of distinct path lengths, the only rule data that is collected to the driver.
MAX_RULE_PATH = 4096


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if ``://`` is missing."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL: drop the scheme, fragment, trailing slashes and ignored parts, and sort the query parameters."""
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(IGNORED_PARAMETER_PATTERN),
    )
    base_url = F.concat(
        F.regexp_replace(url_host(url), HOST_STRIP_PATTERN, ""),
        F.rtrim(url_path(url), F.lit("/")),
    )
    return F.concat_ws(
        "?",
        base_url,
        F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit("")),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest matching rule applies, with ties
    broken in favour of ``block``, then the longer host. If no rule matches, a page is blocked when its
    canonical URL equals that of a ``url`` in ``blocklist`` (flagged as ``listed``), and allowed otherwise.

    URLs that are null or lack ``://`` get an empty host and path and are allowed. A null rule path is treated
    as empty, and rules without a host are ignored. Each input row yields one output row, including duplicates
    and rows with a null id. Other columns are ignored, and any of the inputs may be empty.
    """
    lookup_df = cut_lineage(
        _build_lookup_table(
            rules,
            (
                empty_dataframe(pages.sparkSession, "url string")
                if blocklist is None
                else blocklist
            ),
        )
    )
    max_depth, path_lengths = _get_probe_bounds(lookup_df)
    bloom_keys_df = lookup_df.selectExpr(
        "explode(array_compact(array(key, domain))) AS key"
    )
    bloom = BloomFilter.of(bloom_keys_df, "key", bits_per_key)

    parsed_df = pages.select("page_id", F.col("url").cast("string")).select(
        "*", *_host_and_path(F.col("url"))
    )
    domains = F.array(
        *(
            F.substring_index("host", ".", -num_labels)
            for num_labels in range(1, max_depth + 1)
        )
    )
    domain_hits_df = bloom.possible_hits(
        parsed_df.withColumn("domain", F.explode(F.array_distinct(domains))), "domain"
    )
    prefixes_df = domain_hits_df.withColumn(
        "length", F.explode(F.lit(path_lengths))
    ).filter("length <= length(path)")
    probes_df = prefixes_df.select(
        "url", _rule_key(F.col("domain"), F.left("path", "length")).alias("key")
    )
    if blocklist is not None:
        probes_df = probes_df.union(parsed_df.select("url", _page_key(F.col("url"))))

    matched_df = join_lookup(
        bloom.possible_hits(probes_df, "key"),
        lookup_df,
        ["key"],
        strategy="shuffle_hash",
    )
    precedence = F.struct(F.length("rule"), "verdict", F.length("domain"), "rule")
    verdicts_df = matched_df.groupBy("url").agg(
        F.max(F.when(F.isnotnull("rule"), precedence)).alias("best"),
        F.bool_or(F.isnull("rule")).alias("listed"),
    )
    verdicts_df = cut_lineage(
        verdicts_df.select("url", "best.rule", "best.verdict", "listed")
    )
    is_listed = F.coalesce("listed", F.lit(False))
    verdict = F.coalesce("verdict", F.when(is_listed, "block").otherwise("allow"))
    return join_lookup(parsed_df, verdicts_df, ["url"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, group), F.lit(""))


def _host_and_path(url: Column) -> list[Column]:
    return [url_host(url).alias("host"), url_path(url).alias("path")]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule_key(domain: Column, path: Column) -> Column:
    return F.concat(domain, F.lit("#"), path)


def _page_key(url: Column) -> Column:
    return F.concat(F.lit("://"), canonical_url(url))


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return one row per ``key``. ``domain``, ``rule`` and ``verdict`` are null for blocklisted pages."""
    domain = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = F.col("verdict").isin("allow", "block") & (
        F.length(path) <= MAX_RULE_PATH
    )
    validation_error = F.raise_error(
        f"a rule needs the verdict allow or block, and a path of at most {MAX_RULE_PATH}"
    )
    rule_keys_df = rules.filter(F.length("host") > 0).select(
        _rule_key(domain, path).alias("key"),
        domain.alias("domain"),
        F.concat(domain, path).alias("rule"),
        F.when(is_valid, F.col("verdict")).otherwise(validation_error).alias("verdict"),
    )
    page_keys_df = blocklist.filter(url_host(F.col("url")) != "").select(
        _page_key(F.col("url")).alias("key")
    )
    grouped = rule_keys_df.unionByName(page_keys_df, allowMissingColumns=True).groupBy(
        "key", "domain", "rule"
    )
    return grouped.agg(F.max("verdict").alias("verdict"))


def _get_probe_bounds(lookup_df: DataFrame) -> tuple[int, list[int]]:
    """Return the rules' maximum host label count and distinct path lengths. Probes outside these cannot match."""
    agg_exprs = (
        "max(size(split(domain, '[.]')))",
        "sort_array(collect_set(length(rule) - length(domain)))",
    )
    max_depth, path_lengths = (
        lookup_df.filter("rule IS NOT NULL").selectExpr(*agg_exprs).first()
    )
    return max_depth or 1, path_lengths or [0]
