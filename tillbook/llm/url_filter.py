"""Allow or block pages using host and path rules and a URL blocklist.

Rules and blocklisted URLs share one lookup table. Each page URL generates a few candidate keys: its
canonical form, and its host suffixes combined with its path prefixes. A Bloom filter of bounded
size drops nearly all non-matching keys before the shuffle, and a hash join removes the false
positives. This supports lists that are far too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.bloom import BlockedBloomFilter
from tillbook.llm.columns import ascii_lower, join_results
from tillbook.sources.scratch import materialize, materialize_with_count, release

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid|msclkid)(=|$)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add or replace each page's ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    A ``(host, path, verdict)`` row of ``rules`` matches its host and all subdomains, if its path is
    a prefix of the path in the page's ``url``. The longest matching rule sets the verdict; ties go
    to the longer host, then to the blocking rule. If no rule matches, a page is blocked if it is
    ``listed``, meaning its canonical URL equals that of a ``url`` in ``blocklist``.

    A URL that is null or has no ``://`` has an empty host and path, matches nothing and is allowed.
    Such URLs in the blocklist, and rules containing a null, are ignored. Rules and blocklisted URLs
    are deduplicated, and duplicate pages all get the same verdict. URLs may have any length, and
    any of the three tables may be empty.
    """
    rules = rules.select(
        ascii_lower(col("host")).alias("host"), "path", "verdict"
    ).dropna()
    lookup, n_entries = materialize_with_count(_build_lookup_table(rules, blocklist))
    bloom = BlockedBloomFilter.of(lookup, col("entry"), n_entries, max_filter_bytes)

    url = col("url")
    url_parts = {"host": url_host(url), "path": url_path(url)}
    lookup_key = explode(
        array_append(_candidate_rule_keys(rules), canonical_url(url))
    ).alias("entry")
    probes = (
        pages.select(url)
        .filter(url.contains("://"))
        .withColumns(url_parts)
        .select(url, lookup_key)
    )
    candidates = probes.filter(bloom.might_contain(col("entry")))
    matches = candidates.join(lookup.hint("shuffle_hash"), "entry")
    best_matches = matches.groupBy(url).agg(
        F.max("ruling").alias("best"), F.max("listed").alias("listed")
    )
    # Materialize so the next join does not reuse this partitioning and can split a skewed URL.
    best_matches = materialize(
        best_matches.select(url, "best.rule", "listed", "best.verdict")
    )
    release(lookup)

    is_blocklisted = coalesce("listed", lit(False))
    verdict = coalesce("verdict", when(is_blocklisted, BLOCK).otherwise(ALLOW))
    with_matches = join_results(pages.withColumns(url_parts), best_matches, "url")
    return with_matches.withColumns({"listed": is_blocklisted, "verdict": verdict})


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no ``://``.

    Strips the scheme, user info, ``www.``, default port, trailing dot or slash, fragment and
    tracking parameters, and sorts the remaining parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(host, rtrim(url_path(url), lit("/")))
    return when(url.contains("://"), concat_ws("?", base_url, query))


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_idx)


def _rule_key(host: Column, path: Column) -> Column:
    # Canonical URLs never contain "#", so rule keys cannot collide with blocklist keys.
    return concat(host, lit("#"), path)


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Build the ``(entry, ruling, listed)`` lookup table. A greater ``ruling`` takes precedence."""
    rule = concat("host", "path")
    precedence = length(rule).alias("length"), length("host").alias("host_length")
    rule_entries = rules.select(
        _rule_key(col("host"), col("path")).alias("entry"),
        struct(*precedence, "verdict", rule.alias("rule")).alias("ruling"),
    )
    blocklist_entries = blocklist.select(canonical_url(col("url")).alias("entry"))
    blocklist_entries = blocklist_entries.withColumn("listed", lit(True))
    return rule_entries.unionByName(
        blocklist_entries, allowMissingColumns=True
    ).distinct()


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build lookup keys from a page's ``host`` suffixes and ``path`` prefixes.

    Only label counts and path lengths that occur in ``rules`` are used.
    """
    n_labels = F.size(split("host", r"\."))
    path_length = length("path")
    # Safe to collect: these are two sets of small integers, regardless of the number of rules.
    depths, lengths = rules.agg(collect_set(n_labels), collect_set(path_length)).first()
    depths, lengths = (
        lit(sorted(values)).cast("array<int>") for values in (depths, lengths)
    )
    prefix_lengths = F.filter(lengths, lambda size: size <= path_length)

    def keys_for_depth(depth: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -depth)
        return transform(
            prefix_lengths, lambda size: _rule_key(suffix, left("path", size))
        )

    return array_distinct(flatten(transform(depths, keys_for_depth)))
