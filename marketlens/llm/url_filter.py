"""Allowlists and blocklists of hosts and paths, matched by hash prefix.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
equi-joined with the rules on four bytes of their SHA-256, and each match is verified against the
full digest. The cost per URL does not grow with the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.expressions import ascii_lower, large_literal, null_to_empty
from marketlens.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
    with_join_hint,
)
from marketlens.operators.skew import LookupTable

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the best matching `rule` and its `verdict`.

    A rule (`RULE_SCHEMA`) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule wins; ties go to block rules, then to the lexicographically last rule. If none
    matches, `rule` is null and the verdict is `default`. Host matching is ASCII case-insensitive,
    and path matching is case-sensitive.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Rules without
    a host or a verdict are ignored, and a null rule path matches every path. Returns one row per
    input row regardless of `page_id`. Other columns are preserved unless an output column has the
    same name.
    """
    url = null_to_empty("url")
    rows = stash_columns(
        pages,
        page_id=F.col("page_id"),
        host=ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    rule_index = with_join_hint(_build_rule_index(rules, prefix_bytes))
    url_counts = rows.groupBy("host", "path").agg(F.count("*").alias("records"))
    candidates = _explode_lookup_keys(url_counts, rule_index, prefix_bytes).join(
        rule_index, "hash_prefix"
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    # Digests have equal length, so `startswith` tests equality. With `==`, Spark would add the
    # digest to the join key and hash all of it.
    matches = candidates.filter(F.startswith("digest", "rule_digest"))
    best_matches = (
        matches.groupBy("host", "path", "records")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "records", "best.rule", "best.verdict")
    )
    joined = LookupTable(best_matches, ["host", "path"], url_counts).attach(
        rows, ["page_id"], "left"
    )
    return restore_columns(
        joined.fillna({"verdict": default}), "host", "path", "rule", "verdict"
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = ascii_lower("host")
    path = null_to_empty("path")
    return rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        F.substring(_digest(host, path), 1, prefix_bytes).alias("hash_prefix"),
        _digest(host, path).alias("rule_digest"),
        F.concat(host, path).alias("rule"),
        "verdict",
        _label_count(host).alias("labels"),
        F.length(path).alias("path_chars"),
    )


def _explode_lookup_keys(
    url_counts: DataFrame, rule_index: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Explode each URL into the (host suffix, path prefix) keys whose lengths match some rule."""
    rule_lengths = [
        row.asDict()
        for row in rule_index.select("labels", "path_chars").distinct().collect()
    ]
    expanded = url_counts.select(
        "*",
        F.inline(
            large_literal(rule_lengths, "array<struct<labels: int, path_chars: int>>")
        ),
    ).filter(
        (F.col("labels") <= _label_count("host"))
        & (F.col("path_chars") <= F.length("path"))
    )
    host_suffix = F.array_join(
        F.slice(F.split("host", r"\."), -F.col("labels"), F.col("labels")), "."
    )
    hashed = with_columns_evaluated_once(
        expanded, digest=_digest(host_suffix, F.left("path", "path_chars"))
    )
    hash_prefix = F.substring("digest", 1, prefix_bytes).alias("hash_prefix")
    return hashed.select(*url_counts.columns, "digest", hash_prefix)


def _label_count(host: Column | str) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of host and path, delimited by `?` because neither can contain it."""
    return F.unhex(F.sha2(F.concat_ws("?", host, path), 256))
